from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from creditshare.llm.exact_dedup import deduplicate, find_copies
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, words


def _expected(texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups["".join(words(text))].append(k)
    rows = {}
    for body, ids in groups.items():
        keep = min(ids, key=lambda k: (-len(texts[k] or ""), k))
        for k in ids:
            rows[k] = (keep, len(ids), k == keep, hashlib.sha256(body.encode()).hexdigest())
    return rows


def _texts():
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(20)]
    return ODD_TEXTS + texts + [t.replace("\n", " \t") + " " * (k % 3) for k, t in enumerate(texts[:9])] + texts[:3] * 20


def test_groups_match_brute_force(spark):
    texts = _texts()
    got = {r[0]: tuple(r)[1:] for r in find_copies(odd_documents(spark, texts)).collect()}
    assert got == _expected(texts)


def test_texts_that_share_a_hash_stay_apart(spark):
    texts = _texts()
    short_hash = lambda text: F.length(text) % 3
    got = {r[0]: tuple(r)[1:] for r in find_copies(odd_documents(spark, texts), hash_text=short_hash).collect()}
    assert got == _expected(texts)


def test_one_row_of_each_group_remains(spark):
    texts = _texts()
    docs = odd_documents(spark, texts)
    kept = deduplicate(docs.union(docs.filter("doc_id < 6")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in _expected(texts).values()})


def test_empty_table(spark):
    assert find_copies(odd_documents(spark, ["a"]).limit(0)).count() == 0
