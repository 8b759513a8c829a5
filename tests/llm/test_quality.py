from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditshare.llm.quality import FADING_ROWS, LENGTHS, SPREADS, judge, keep_good, limits, sketch_measures
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, words


def _counts(text):
    found = words(text)
    windows = list(zip(found, found[1:], found[2:]))
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(found),
        sum(map(len, found)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        sum(line in lines[:k] for k, line in enumerate(lines)),
        len(covered),
    )


def _texts():
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(1, 300), 12 if k % 5 == 0 else 4000) for k in range(60)]
    return ODD_TEXTS[:-1] + ["a b\n" * 40, "#a|b <c>& " * 9] + texts


def test_counts_match_brute_force(spark):
    texts = _texts()
    for r in judge(odd_documents(spark, texts)).collect():
        expected = _counts(texts[r.doc_id])
        assert tuple(r)[1:6] == expected, r.doc_id
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert r.base_failed == failed and not (failed and r.kept)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(4)
    clean = [prose(rng, 120, 5000) for _ in range(80)]
    junk = [" ".join(w + "%%%" for w in text.split()) for text in clean[:8]]  # made-up symbol spam
    docs = odd_documents(spark, clean + junk)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


@pytest.mark.parametrize("spoilt", ["{}|", "{}###", "LOUD{}"])  # made-up symbol spam and shouting
def test_junk_goes_where_a_third_is_junk(spark, spoilt):
    rng = random.Random(5)
    texts = [prose(rng, 120, 5000) for _ in range(120)]
    junk = [" ".join(map(spoilt.format, text.split())) for text in texts[80:]]
    kept = keep_good(odd_documents(spark, texts[:80] + junk))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_a_small_source_keeps_its_style(spark):
    rng = random.Random(6)
    texts = [prose(rng, 120, 5000) for _ in range(480)]
    tables = [" | ".join(text.split()) for text in texts[300:]]
    docs = odd_documents(spark, texts[:300] + tables, ["prose"] * 300 + ["tables"] * 180)
    assert keep_good(docs).count() == 480


def test_limits_follow_the_rows_smoothly(spark):
    sizes = [1, 2, 20, 21, 60, 61, 199, 200, 201, 900]
    rows = [(str(n), source, *[1296] * len(LENGTHS), *[share] * len(SPREADS)) for n in sizes for source, share, k in (("big", 0.0, 1000), ("small", 0.3, n)) for _ in range(k)]
    measures = spark.createDataFrame(rows, ["_lang", "_source", *LENGTHS, *SPREADS])
    most = {int(r._for_lang): r.most_symbol_share for r in limits(sketch_measures(measures)).filter("_for_source = 'small'").collect()}
    found = [most[n] for n in sizes]
    assert found == sorted(found) and found[0] < 0.07 and found[-1] == pytest.approx(0.35, rel=0.01)
    assert all(most[n + 1] - most[n] < 0.025 for n in (1, 20, 60, 199, 200))  # 0.3 / 20, and rounding


def test_empty_table(spark):
    assert judge(odd_documents(spark, ["a"]).limit(0)).count() == 0


def _exact_limits(group, language):
    """The limits of a language and source by exact quartiles."""
    def limit(rows, measure):
        distances, scatter, length = SPREADS[measure]
        low, middle, high = np.quantile(rows[measure], (0.25, 0.5, 0.75), method="inverted_cdf")
        return middle + max(2 * distances * min(middle - low, high - middle), scatter / np.quantile(rows[length], 0.5, method="inverted_cdf") ** 0.5)

    shared = np.exp(-len(group) / FADING_ROWS)
    return {m: shared * limit(language, m) + (1 - shared) * limit(group, m) for m in SPREADS}


def test_verdicts_match_exact_quantiles(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    judged = judge(docs).toPandas().merge(docs.select("doc_id", "lang", "source", "text").toPandas(), on="doc_id")
    judged["n_lines"] = [sum(bool(words(line)) for line in (text or "").split("\n")) for text in judged.text]
    seen, borderline = judged[judged.n_words > 0], 0
    most = {
        key: _exact_limits(group, seen[seen.lang.isna() if key[0] != key[0] else seen.lang == key[0]])
        for key, group in seen.groupby(["lang", "source"], dropna=False)
    }
    for r in seen.itertuples():
        exact = next(m for key, m in most.items() if all(a == b or (a != a and b is None) for a, b in zip(key, (r.lang, r.source))))
        assert all(getattr(r, f"most_{m}") == pytest.approx(exact[m], rel=0.1) for m in SPREADS)
        near = any(abs(getattr(r, m) - exact[m]) < 0.1 * exact[m] for m in SPREADS)
        borderline += near
        assert near or r.kept == (not r.base_failed and all(getattr(r, m) <= exact[m] for m in SPREADS)), r.doc_id
    assert borderline < len(seen) / 20
    assert all(seen[f"most_{m}"].nunique() > 5 for m in SPREADS)  # sources differ, and so do their limits


def test_limits_do_not_depend_on_how_rows_are_spread(spark):
    values = [F.abs(F.sin(F.col("id") * (k + 1))).alias(m) for k, m in enumerate(SPREADS)]
    rows = spark.range(200_000).select(F.lit("en").alias("_lang"), F.lit("web").alias("_source"), *values, *[(F.col("id") % 997 + 1).alias(n) for n in LENGTHS])
    assert len({tuple(limits(sketch_measures(rows.repartition(n))).first()) for n in (1, 3, 16)}) == 1
