from __future__ import annotations

import numpy as np
import pytest

from creditshare.llm import neighbours as module
from creditshare.llm.jobs import nearest_embeddings
from creditshare.llm.neighbours import drop_copies, find_neighbours


def _expected(ids, vectors, every, most=20):
    """The nearest rows of each query by comparing all pairs."""
    found = {}
    for q in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        found[int(ids[q])] = [(int(ids[k]), float(scores[k])) for k in order if ids[k] != ids[q]][:most]
    return found


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r[2], r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def _recall(found, expected):
    assert set(found) == set(expected)
    for q, rows in found.items():
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0])) and len(rows) == len(expected[q])
        assert q not in dict(rows)
    return np.mean([len(dict(found[q]).keys() & dict(expected[q]).keys()) / len(expected[q]) for q in expected])


def _table(spark, ids, vectors):
    rows = [(int(i), None if v is None else [None if e is None else float(e) for e in v], 1) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, "id long, v array<double>, _block int").repartition(4)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_recall_on_embeddings(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").toPandas()
    expected = _expected(table.vec_id.to_numpy(), np.array(table.embedding.tolist(), float), 20)
    found = _found(nearest_embeddings(spark, f"{data_root}/{folder}").collect())
    assert _recall(found, expected) >= 0.9
    scores = {(q, i): s for q, rows in found.items() for i, s in rows}
    assert all(scores.get((q, i), s) == s for q, rows in expected.items() for i, s in rows)


def test_clusters_and_many_copies(spark, monkeypatch):
    """Small blocks, so that leaves are split; a third of the rows is one vector."""
    monkeypatch.setattr(module, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.standard_normal((40, 8)), 75, axis=0) + rng.standard_normal((3000, 8)) / 20
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = rng.permutation(3000)
    found = _found(find_neighbours(_table(spark, ids, vectors), "id", "v", lambda i: i % 10 == 0).collect())
    expected = _expected(ids, vectors, 10)
    assert _recall(found, expected) >= 0.9
    copies = set(ids[::3].tolist())
    assert all(found[q] == expected[q] for q in copies & set(expected))


def test_odd_rows(spark):
    vectors = [[1, 0], [1, 0], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 0], [2, 1, 3], [], [3, 0], [0, 1]]
    table = _table(spark, range(len(vectors)), vectors)
    table = table.union(table).union(_table(spark, [99], [[1, 1]]).selectExpr("cast(null as long)", "v", "_block"))
    found = _found(find_neighbours(table, "id", "v", lambda i: i % 2 == 0).collect())
    assert found == {0: [(9, 3.0), (1, 1.0), (10, 0.0)], 10: [(0, 0.0), (1, 0.0), (9, 0.0)]}
    assert find_neighbours(table.limit(0), "id", "v", lambda i: i % 2 == 0).collect() == []
    assert find_neighbours(table, "id", "v", lambda i: i < 0).collect() == []


def test_copies_keep_their_smallest_ids():
    ids, vectors = drop_copies(np.array([5, 3, 3, 9, 1, 7]), np.array([[1.0], [1], [1], [2], [1], [1]]), 3)
    assert sorted(zip(ids.tolist(), vectors[:, 0].tolist())) == [(1, 1.0), (3, 1.0), (5, 1.0), (9, 2.0)]
