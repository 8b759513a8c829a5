"""Stretches of a text that repeat the same few words again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
identical) that is at least ``max(fewest_words, repeats * q)`` words long and that
no neighbouring word extends.

1. *Seeds.*  A run with a period from ``k / 2 + 1`` to ``k`` repeats at least ``k``
   consecutive words one period later.  So for ``k`` = 4, 8, 16, ... the windows of
   ``k`` words are numbered, equal ones alike, and each is paired with its next
   occurrence.  Within a run that is exactly one period away, as a window that
   covers a whole period can't recur sooner.  A window yields one pair at most,
   however often it occurs.
2. *Extension.*  Pairs of the same lag lie on one diagonal.  Going along it, the
   furthest word covered so far tells whether a pair lengthens the present stretch
   or begins another, so no stretch is extended twice.

Windows that occur once aren't looked at again with larger ``k``, so ordinary prose
is done after the first sizes.  Texts are handled many at a time, and a long one is
never cut.  Missing texts count as empty and have no runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare.llm.text import whole_text

FEWEST_WORDS = 6
REPEATS = 4
#: Texts are numbered together until they hold so many words.
WORDS_AT_ONCE = 1 << 19


def _same_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number per word of all texts; equal words of one text, and no others, share theirs."""
    numbers, first = [], 0
    for words in texts:
        seen: dict[bytes, int] = {}
        numbers.append(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words)) + first)
        first += len(seen)
    return np.concatenate(numbers) if numbers else np.array([], np.int64)


def _repeated(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small numbers for the names that occur more than once, and where those are."""
    _, numbers, counts = np.unique(names, return_inverse=True, return_counts=True)
    kept = counts[numbers] > 1
    return numbers[kept], at[kept]


def find_runs(numbers: np.ndarray, fewest_words: int = FEWEST_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """Rows of start, length and period, by start and period, of the runs in a sequence of word numbers."""
    if repeats < 3 or fewest_words < 5:
        raise ValueError("runs need at least three repeats and five words")
    found = [np.empty((0, 3), np.int64)]
    names, at = _repeated(numbers, np.arange(len(numbers)))
    width = 1
    while len(at):
        # Two neighbouring windows make one of twice the width.
        place = np.full(len(numbers) + width, -1)
        place[at] = names
        behind = place[at + width]
        both = behind >= 0
        names, at = _repeated(names[both] * len(numbers) + behind[both], at[both])
        width *= 2
        if width < 4:
            continue
        order = np.lexsort((at, names))
        here, following = at[order[:-1]], at[order[1:]]
        lag = following - here
        near = (names[order[:-1]] == names[order[1:]]) & (lag <= width) & ((lag > width // 2) | (width == 4))
        here, lag = here[near], lag[near]
        order = np.lexsort((here, lag))
        here, lag = here[order], lag[order]
        if len(here):
            covered = here + width
            begins = np.flatnonzero(np.r_[True, (lag[1:] != lag[:-1]) | (here[1:] > covered[:-1])])
            ends = covered[np.r_[begins[1:] - 1, len(here) - 1]] + lag[begins]
            found.append(np.column_stack([here[begins], ends - here[begins], lag[begins]]))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(fewest_words, repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words_after_first_period(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word lies in a run, behind the run's first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges[:-1]) > 0


def _groups(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, held = [], 0
    for words in texts:
        if group and held + len(words) > WORDS_AT_ONCE:
            yield group
            group, held = [], 0
        group.append(words)
        held += len(words)
    if group:
        yield group


def collapse_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fewest_words: int = FEWEST_WORDS, repeats: int = REPEATS
) -> DataFrame:
    """One row per document: id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period.  ``collapsed``
    holds the words, joined by single spaces, without those that only repeat a
    run's first period.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in _groups(text.as_py().split() for text in batch.column("_text")):
                runs = find_runs(_same_words(group), fewest_words, repeats)
                bounds = np.cumsum([0, *map(len, group)])
                dropped = _words_after_first_period(runs, bounds[-1])
                cuts = np.searchsorted(runs[:, 0], bounds[:-1])
                runs[:, 0] -= bounds[np.searchsorted(bounds, runs[:, 0], "right") - 1]
                texts = [
                    b" ".join([words[k] for k in np.flatnonzero(~dropped[a : a + len(words)])] if dropped[a : a + len(words)].any() else words)
                    for a, words in zip(bounds, group)
                ]
                listed = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_id").slice(done, len(group)),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(runs)], pa.int32()), listed),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    names=["_id", "n_words", "runs", "collapsed"],
                )
                done += len(group)

    rows = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).cast("binary").alias("_text"))
    shape = f"_id {rows.schema['_id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(collapse, shape).withColumnRenamed("_id", id_col)


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ``length / period`` (then the smallest
    start, then the smallest period); its columns are NULL where there is none.
    """
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r["length"].alias("length")
    ))
    written = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = F.array_max(ranked)
    start, period, length = -top["early"], -top["short"], top["length"]
    return collapse_runs(docs, id_col, text_col).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        ((length * 1000 - F.pmod(length * 1000, period)) / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(written, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
