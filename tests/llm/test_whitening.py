from __future__ import annotations

import numpy as np
import pytest

from creditshare.llm.jobs import whitened_embeddings
from creditshare.llm.whitening import whiten


def _table(spark, vectors):
    rows = [(k, None if v is None else [None if e is None else int(e) for e in v], "clash") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, x array<long>, _vector string").repartition(3)


def _check(rows, x, components=16):
    """Results against the eigenvectors of the exact covariance of the distinct vectors."""
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.astype(object).sum(axis=0)
    apart = np.array([[int(n * int(v) - s) for v, s in zip(row, sums)] for row in fit], object)
    covariance = (apart.T @ apart).astype(float) / n**3
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    count = min(components, int((variances > variances[0] * 1e-12).sum()))
    values = np.array([r.whitened for r in rows])
    assert values.shape == (len(x), count)
    expected = ((x - (sums / n).astype(float)) @ axes[:, :count]) / np.sqrt(variances[:count])
    signs = np.sign((values * expected).sum(axis=0))
    assert np.allclose(values * signs, expected, atol=1e-6)
    assert np.allclose(rows[0].explained, variances[:count] / variances.sum(), rtol=1e-6)
    assert rows[0].identity_error < 1e-8
    for r, row in zip(rows, x):
        assert r.n == n and r.deviation == sum(int(n * int(v) - s) ** 2 for v, s in zip(row, sums))


def test_matches_an_exact_covariance(spark):
    rng = np.random.default_rng(3)
    spread = rng.standard_normal((300, 20)) * 2.0 ** -np.arange(20) * 5000
    x = np.floor(spread @ np.linalg.qr(rng.standard_normal((20, 20)))[0]).astype(np.int64) + 1_000_000
    x = np.concatenate([x, x[:1].repeat(200, axis=0), x[:50]])
    _check(whiten(_table(spark, x), "vec_id", "x").orderBy("vec_id").collect(), x)


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-50, 50, (40, 3)) @ rng.integers(-3, 4, (3, 9)) + 7
    _check(whiten(_table(spark, x), "vec_id", "x").orderBy("vec_id").collect(), x)
    few = rng.integers(-9, 9, (4, 9))
    _check(whiten(_table(spark, few), "vec_id", "x").orderBy("vec_id").collect(), few)


def test_odd_rows(spark):
    table = _table(spark, [[1, 2], [1, 2], None, [3, None], [], [5, 5, 5], [4, 2]])
    assert sorted((r.vec_id, r.n, r.deviation, len(r.whitened)) for r in whiten(table, "vec_id", "x").collect()) == [
        (0, 2, 9, 1), (1, 2, 9, 1), (6, 2, 9, 1)]
    equal = whiten(_table(spark, [[3, 3]] * 5), "vec_id", "x").collect()
    assert [(r.n, r.deviation, r.whitened) for r in equal] == [(1, 0, [])] * 5
    assert whiten(table.limit(0), "vec_id", "x").collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_of_a_folder(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").toPandas()
    usable = [v is not None and np.isfinite(np.array(v, float)).all() for v in table.embedding]
    rows = whitened_embeddings(spark, f"{data_root}/{folder}").toPandas()
    assert set(rows.vec_id) == set(table.vec_id[usable]) and len(rows) == 16 * sum(usable)
    assert rows.identity_error.max() < 1e-4
