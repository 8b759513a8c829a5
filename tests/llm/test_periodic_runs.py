from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from creditshare.llm.periodic_runs import collapse_runs, summarize_runs
from tests.llm.samples import ODD_TEXTS, odd_documents, words


def _runs(text):
    """Start, length and period of each run, found by comparing all words at every distance."""
    w, seen, runs = words(text), set(), []
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q) and (start, end + q) not in seen:
                seen.add((start, end + q))  # a longer period of the same stretch isn't its smallest
                runs.append((start, end - start + q, q))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts(rng):
    """Made-up texts with repeated phrases that touch, overlap and nest."""
    texts = [t for t in ODD_TEXTS if len(t or "") < 5000] + ["a " * n for n in (5, 6, 7, 40)] + ["a b " * 4, "a b " * 3 + "a", "x " * 9 + "y x " * 9]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            phrase = [rng.choice("abc") for _ in range(rng.choice((1, 2, 3, 4, 5, 8, 9, 17, 33)))]
            parts += phrase * rng.randrange(1, 7) + phrase[: rng.randrange(len(phrase))]
            parts += [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
        texts.append(" ".join(parts))
    return texts


def test_finds_the_runs_of_a_plain_comparison(spark):
    texts = _texts(random.Random(5))
    found = {r.doc_id: r for r in collapse_runs(odd_documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        runs = _runs(text)
        assert [tuple(r) for r in found[k].runs] == runs, text
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[k].collapsed == " ".join(w for i, w in enumerate(words(text)) if i not in gone)


def test_summary_names_the_most_repeated_run(spark):
    texts = _texts(random.Random(6))[:80]
    for r in summarize_runs(odd_documents(spark, texts)).collect():
        runs = _runs(texts[r.doc_id])
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)


def test_long_text_repeated_rows_and_empty_table(spark):
    docs = odd_documents(spark, ["a b c " * 200_000, "one two"])
    assert {(r.doc_id, r.n_words, len(r.runs), r.collapsed) for r in collapse_runs(docs.union(docs)).collect()} == {(0, 600_000, 1, "a b c"), (1, 2, 0, "one two")}
    assert collapse_runs(docs).count() == 2
    assert summarize_runs(docs.limit(0)).count() == 0
