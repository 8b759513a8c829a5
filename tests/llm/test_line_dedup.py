from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from creditshare.llm.line_dedup import drop_common_lines
from tests.llm.samples import ODD_TEXTS, odd_documents

SPACE = " \t\n\x0b\f\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _expected(texts):
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[_key(line)].add(k)
    rows = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 20 or len(holders[_key(x)]) < 3 or k == max(holders[_key(x)])]
        rows[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return rows


def test_matches_brute_force(spark):
    rng = random.Random(11)
    pool = [f"a shared line with number {k} ÄÖ" if k % 2 else f"\tA shared LINE, number {k} " for k in range(40)]
    pool += ["short", "", "   ", "exactly twenty chars", "exactly 19 chars ok", "a shared line, number 4"]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    texts = ODD_TEXTS + texts + ["the same line in a third of all\n" * 3] * 40 + ["x" * 30 + "\n"] * 2
    got = {r.doc_id: tuple(r)[1:] for r in drop_common_lines(odd_documents(spark, texts)).collect()}
    assert got == _expected(texts)


def test_repeated_rows_are_one_document_and_an_empty_table_is_fine(spark):
    docs = odd_documents(spark, ["the same line in both documents"] * 2)
    assert {r.n_dropped for r in drop_common_lines(docs.union(docs)).collect()} == {0}
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    shared = "a line that all of these documents hold"
    docs = odd_documents(spark, ["x\n" * 5 + shared, "short", shared, shared, shared])
    one_id = docs.withColumn("doc_id", F.when(F.col("doc_id") < 2, 0).otherwise(F.col("doc_id")))
    assert sorted((r.n_lines, r.n_dropped) for r in drop_common_lines(one_id).collect()) == [(1, 0), (1, 0), (1, 1), (1, 1), (6, 1)]
