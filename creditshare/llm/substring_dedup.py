"""Removing passages that occur more than once, in one document or in several.

A passage of ``WINDOW`` words is repeated if the same words start anywhere
else.  Hashing every window of a corpus would be several times its size.
Instead shorter anchors are hashed, and only at positions whose remainder by
``PERIOD`` is in a difference cover: for any two positions there is a shift
below the period that takes both to such remainders.  Two equal passages
therefore share an anchor at the same place inside them.  Around anchors that
occur twice, all windows that hold the anchor are then compared in full.

A common passage doesn't gather in one task: of equal keys each batch of
documents sends one on under that key, marked as repeated, and the others
under a key of their document.  Texts are shuffled once; both comparisons read them
from that shuffle.

Hashes have 64 bits, and a window only counts if it holds a repeated anchor
as well.  Missing texts have no words.  Rows are told apart by their id; a
repeated row repeats its passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.text import whole_text

WINDOW = 35
PERIOD = 21
#: Every remainder by 21 is the difference of two of these.
COVER = (3, 6, 7, 12, 14)
WORDS_KEPT = 500_000
#: Anchors only say where to compare windows, so 48 bits of their hashes do: a chance hit costs a comparison.
UNUSED_ANCHOR_BITS = np.uint64(16)


class WordHashes(dict):
    """64-bit hashes of words, kept while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words from each start: sums of word hashes, each place with a factor of its own."""
    total = np.zeros(len(starts), np.uint64)
    for place in range(length):
        factor = np.uint64(xxhash.xxh64_intdigest(place.to_bytes(4, "little")) | 1)
        total += words[starts + place] * factor
    return total


def anchor_starts(n_words: int, anchor: int) -> np.ndarray:
    starts = np.arange(n_words - anchor + 1) if n_words >= anchor else np.array([], np.int64)
    return starts[np.isin(starts % PERIOD, COVER)]


def _covered(n: int, starts: np.ndarray, before: int, after: int) -> np.ndarray:
    """Which of ``n`` positions lie from ``before`` ahead of a start to ``after`` behind it."""
    starts = starts[starts - before < n]  # others belong to a longer text of the same id
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.maximum(starts - before, 0), 1)
    np.add.at(edges, np.minimum(starts + after + 1, n), -1)
    return np.cumsum(edges[:n]) > 0


def _keyed(batch: pa.RecordBatch, rows: list[int], starts: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of key, id and start; of equal keys in the batch only the first keeps the key.

    The starts of keys that the batch holds several times are stored as their complement.  Those that lose
    their key get one of their document's own, so that they stay side by side in the shuffle and compress well.
    """
    owner = np.repeat(np.array(rows, np.int64), [len(s) for s in starts])
    start = np.concatenate([*starts, np.array([], np.int64)])
    key = np.concatenate([*keys, np.array([], np.uint64)])
    _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    start = np.where(count[group] > 1, ~start, start).astype(np.int32)
    later = first[group] != np.arange(len(key))
    places = np.flatnonzero(later)
    document, heads = np.unique(owner[places], return_index=True)
    own = (key[places[heads]] + document.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    key[places] = (own ^ (own >> np.uint64(31)))[np.searchsorted(document, owner[places])]
    columns = [pa.array(key.view(np.int64)), batch.column("_id").take(pa.array(owner)), pa.array(start)]
    return pa.RecordBatch.from_arrays(columns, names=["_key", "_of", "_start"])


def _repeated(texts: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Per document the starts whose key occurs twice or more."""
    id_type = texts.schema["_id"].dataType.simpleString()
    rows = texts.mapInArrow(keys_of, f"_key long, _of {id_type}, _start int")
    return (
        rows.withColumn("_n", F.sum(F.when(F.col("_start") < 0, 2).otherwise(1)).over(Window.partitionBy("_key")))
        .filter("_n > 1")
        .groupBy("_of")
        .agg(F.collect_list(F.when(F.col("_start") < 0, F.bitwise_not("_start")).otherwise(F.col("_start"))).alias("_starts"))
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, and the ``kept`` words joined by blanks.

    ``window`` must be at least ``PERIOD`` words.  Different texts should have different
    ids; of those that share one, each loses the places found in any of them.
    """
    anchor = window - PERIOD + 1
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).cast("binary").alias("_text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            starts, keys = [], []
            for text in batch.column("_text"):
                words = text.as_py().split()
                starts.append(anchor_starts(len(words), anchor))
                keys.append(window_hashes(hashes.of(words), starts[-1], anchor) >> UNUSED_ANCHOR_BITS)
            yield _keyed(batch, list(range(batch.num_rows)), starts, keys)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, starts, keys = [], [], []
            for row, (text, shared) in enumerate(zip(batch.column("_text"), batch.column("_starts"))):
                words = text.as_py().split()
                if len(words) >= window:
                    near = _covered(len(words) - window + 1, np.asarray(shared.values), window - anchor, 0)
                    rows.append(row)
                    starts.append(np.flatnonzero(near))
                    keys.append(window_hashes(hashes.of(words), starts[-1], window))
            yield _keyed(batch, rows, starts, keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, repeated in zip(batch.column("_text"), batch.column("_starts")):
                words = text.as_py().split()
                counts.append(len(words))
                if repeated.is_valid:
                    gone = _covered(len(words), np.asarray(repeated.values), 0, window - 1)
                    words = [words[k] for k in np.flatnonzero(~gone)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "n_words", "n_removed", "kept"])

    def with_starts(found: DataFrame, how: str) -> DataFrame:
        return texts.join(found, texts["_id"].eqNullSafe(found["_of"]), how).select("_id", "_text", "_starts")

    shared = _repeated(texts, anchors)
    repeated = _repeated(with_starts(shared, "inner"), windows)
    id_type = texts.schema["_id"].dataType.simpleString()
    return with_starts(repeated, "left").mapInArrow(cut, f"_id {id_type}, n_words long, n_removed long, kept binary").select(
        F.col("_id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept")
    )
