from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditshare.llm.mixing import mix_sources, take_mix
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, words

SOURCES = ["a", "b", None, "B", "é", "c", "d"]


def _targets(sizes: dict, share: float = 1.5) -> dict:
    """Targets by handing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    budget, open_, done = share * sum(sizes.values()), set(order), {}
    while open_:
        rate = budget / sum(weight[s] for s in open_)
        over = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not over:
            return done | {s: rate * weight[s] for s in open_}
        for s in over:
            done[s] = 2.0 * sizes[s]
            budget -= done[s]
        open_ -= over
    return done


def _documents(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS[:-1] + [prose(rng, rng.randrange(1, 60)) for _ in range(600)]
    return texts, odd_documents(spark, texts, SOURCES)


def test_targets_and_taken_words(spark):
    texts, docs = _documents(spark)
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        source = SOURCES[r.doc_id % len(SOURCES)]
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
    targets = _targets(sizes)
    for r in rows:
        source = SOURCES[r.doc_id % len(SOURCES)]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 30


def test_reruns_agree_and_passes_come_first(spark):
    _, docs = _documents(spark)
    first = {(r.doc_id, r.copies) for r in mix_sources(docs).collect()}
    assert first == {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(7)).collect()}
    copies = defaultdict(set)
    for doc_id, n in first:
        copies[doc_id % len(SOURCES)].add(n)
    assert all(max(n) - min(n) <= 1 for n in copies.values())


def test_mix_repeats_rows(spark):
    _, docs = _documents(spark)
    expected = sum(r.copies for r in mix_sources(docs).collect())
    mixed = take_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == expected


def test_empty_table(spark):
    assert mix_sources(odd_documents(spark, ["a"]).limit(0)).count() == 0


def test_clashing_columns_and_different_texts_of_one_id(spark):
    _, docs = _documents(spark)
    clash = docs.withColumns({c: F.lit(c) for c in ("_copies", "_pass", "_doc", "_taken_id")})
    assert take_mix(clash).columns == clash.columns and take_mix(clash).count() == take_mix(docs).count()
    one_id = docs.withColumn("doc_id", F.lit(7))
    assert take_mix(one_id).count() < 2 * docs.count()
