from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from creditshare.llm.substring_dedup import COVER, PERIOD, remove_repeated_passages
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, words


def _expected(texts, window=35):
    places = defaultdict(list)
    for k, text in enumerate(texts):
        found = words(text)
        for start in range(len(found) - window + 1):
            places[tuple(found[start : start + window])].append((k, start))
    gone = {(k, start + j) for group in places.values() if len(group) > 1 for k, start in group for j in range(window)}
    return {
        k: (len(words(t)), sum((k, j) in gone for j in range(len(words(t)))), " ".join(w for j, w in enumerate(words(t)) if (k, j) not in gone))
        for k, t in enumerate(texts)
    }


def test_cover_meets_every_pair_of_positions():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_matches_brute_force(spark):
    rng = random.Random(14)
    passages = [prose(rng, n, 9000) for n in (34, 35, 36, 50, 90, 200)]
    texts = [t for t in ODD_TEXTS if len(t or "") < 60000] + ["a b c " * 30]
    for _ in range(150):
        parts = [prose(rng, rng.randrange(0, 60), 9000)]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), prose(rng, rng.randrange(0, 60), 9000)]
        texts.append(" ".join(parts))
    texts += texts[20:24] * 6
    expected = _expected(texts)
    for r in remove_repeated_passages(odd_documents(spark, texts)).collect():
        assert tuple(r)[1:] == expected[r.doc_id], r.doc_id


def test_repeated_rows_repeat_their_passages(spark):
    docs = odd_documents(spark, [prose(random.Random(15), 60, 9000), "short"])
    assert {r.n_removed for r in remove_repeated_passages(docs).collect()} == {0}
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs.union(docs)).collect()} == {(0, 60), (1, 0)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    passage = prose(random.Random(16), 60, 9000)
    texts = [prose(random.Random(17), 200, 9000) + passage, "short", passage]
    docs = odd_documents(spark, texts).withColumn("doc_id", F.lit(1))
    assert sorted(r.n_words for r in remove_repeated_passages(docs).collect()) == [1, 60, 260]
