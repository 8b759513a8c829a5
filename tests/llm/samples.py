"""Small document tables with odd rows, and helpers to compare results."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, size string"

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up text of ``n`` words on several lines."""
    out = []
    for k in range(n):
        out.append(f"w{rng.randrange(vocabulary)}")
        out.append("\n" if k % 11 == 10 else " ")
    return "".join(out)


def odd_documents(spark, texts: list[str | None], sources: list[str | None] | None = None):
    """A documents table with columns whose names clash with those that operators use inside."""
    sources = sources or ["a", "b", None]
    rows = [
        (k, text, ["en", None, "de"][k % 3], sources[k % len(sources)], None, "clash", None)
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "o ne", " x ", "É\x0bé\x0c ퟿", "x" * 70000, "a b\n" * 4000]
