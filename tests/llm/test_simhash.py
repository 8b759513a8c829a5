from __future__ import annotations

import random

import numpy as np
import xxhash

from creditshare.llm.components import connected_components
from creditshare.llm.simhash import drop_near_copies, linked_forest, near_copies, simhash
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, words


def _fingerprint(text, width=4):
    found = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + width]).encode(), 42) for k in range(max(1, len(found) - width + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits=4):
    """The smallest reachable number of each item, by comparing all pairs until nothing changes."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def _texts():
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(30, 400)) for _ in range(40)]
    near = []
    for text in texts[:12]:
        for _ in range(4):
            changed = text.split(" ")
            changed[rng.randrange(len(changed))] = "other"
            near.append(" ".join(changed))
    return ODD_TEXTS + texts + near + texts[:2] * 5 + ["Straße Ärger EINS zwei drei"]


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    groups = _groups(prints)
    for r in near_copies(odd_documents(spark, texts)).collect():
        assert r.fingerprint == f"{prints[r.doc_id]:016x}", r.doc_id
        assert r.component_id == groups[r.doc_id]


def test_long_texts_are_hashed_in_parts():
    text = prose(random.Random(6), 70000)
    assert simhash(text.encode()) == _fingerprint(text)


def test_blocks_are_linked_like_all_pairs():
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 63, 60).astype(np.uint64)) for _ in range(40)]))
    expected = _groups([int(p) for p in prints])
    for cut in (0, 700):
        blocks = [prints] if not cut else [prints[:cut], prints[cut:]]
        label = {int(p): {int(p)} for p in prints}
        for i, a in enumerate(blocks):
            for b in blocks[i:]:
                for x, y in zip(*linked_forest(a, b, 4)):
                    if label[int(x)] is not label[int(y)]:
                        label[int(x)] |= label[int(y)]
                        for member in label[int(y)]:
                            label[member] = label[int(x)]
        for p, first in zip(prints, expected):
            assert min(label[int(p)]) == int(prints[first])


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    star = [(100, 100 + k) for k in range(1, 50)] + [(130, 99)]
    links = spark.createDataFrame(chain + star + [(5, 5), (3, 2), (200, 201)], "x long, y long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {k: 0 for k in range(1, 61)} | {k: 99 for k in range(100, 150)} | {201: 200}


def test_one_document_of_each_group_stays(spark):
    texts = _texts()
    docs = odd_documents(spark, texts)
    expected = sorted(set(_groups([_fingerprint(t) for t in texts])))
    kept = drop_near_copies(docs.union(docs.limit(9)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == expected


def test_empty_table(spark):
    assert near_copies(odd_documents(spark, ["a"]).limit(0)).count() == 0
