"""Packing documents into token sequences of a fixed length.

Only documents longer than a sequence are cut.  How many pieces there are of
each length is all that packing needs to know, so the plan is made from that
histogram, whose size doesn't depend on the corpus:

1. patterns of a few lengths that fill a sequence exactly are enumerated;
2. non-negative least squares fits how often to use each pattern, and the
   repeats are rounded down to what the histogram still holds;
3. what is left is packed greedily, the longest first and always with the
   longest length that still fits, whole groups of equal sequences at a time.

Pieces of a length are then numbered, and the plan says where the n-th piece
of a length goes.  Numbers are dealt per length and hash group.  A length has the
more groups the more pieces it has, so a common one is spread over many tasks.

Missing texts are empty documents: a single end token.  Rows that repeat a
document are packed once each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.text import whole_text
from creditshare.llm.tokens import encode, rank_file
from creditshare.plans.session import materialize

SEQUENCE_LENGTH = 1024
END_TOKEN = 2
#: Pieces that a group numbers, at least, and groups there are at most, about.
PIECES_IN_GROUP, GROUPS = 500, 1 << 20
#: Triples that are enumerated (more only fit a little better), and steps of the fit.
PATTERNS = 3_000
FIT_STEPS = 300


def cut(n_tokens: int, longest: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a shorter first one if they don't divide it."""
    first = n_tokens % longest or longest
    return [(0, first)] + [(start, longest) for start in range(first, n_tokens, longest)]


def token_pieces(
    docs: DataFrame, id_col: str, text_col: str, ranks: str, longest: int = SEQUENCE_LENGTH, with_ids: bool = False
) -> DataFrame:
    """``_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces, on demand with their ``ids``."""
    rows = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).alias("_text"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, pieces, chunks = [], [], []
            for row, text in enumerate(batch.column("_text")):
                ids = np.append(encode(text.as_py(), ranks), np.uint32(END_TOKEN)).astype("<u4")
                for piece, (start, length) in enumerate(cut(len(ids), longest)):
                    part = ids[start : start + length]
                    owners.append(row)
                    pieces.append((piece, start, length, zlib.crc32(part.tobytes())))
                    if with_ids:
                        chunks.append(part.view("<i4"))
            table = np.array(pieces, np.int64).reshape(-1, 4)
            columns = [batch.column("_id").take(pa.array(owners, pa.int64())), pa.array(table[:, 0].astype(np.int32))]
            columns += [pa.array(table[:, k]) for k in (1, 2, 3)]
            names = ["_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(chunks, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"_id {rows.schema['_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(encode_batches, schema + (", ids array<int>" if with_ids else ""))


def full_patterns(lengths: np.ndarray, longest: int) -> np.ndarray:
    """Patterns of two or three lengths that add up to ``longest``, one a row, an unused place 0.

    All pairs are there; of the triples, evenly spread ones, so that the number is bounded.
    """
    held = np.zeros(longest + 1, bool)
    held[lengths] = True
    a, b = (lengths[side] for side in np.triu_indices(len(lengths)))
    rest = longest - a - b
    pairs = np.flatnonzero(rest == 0)
    triples = np.flatnonzero((rest > 0) & (rest <= a) & held[np.maximum(rest, 0)])
    chosen = np.concatenate([pairs, triples[:: 1 + len(triples) // PATTERNS]])
    return np.stack([a[chosen], b[chosen], rest[chosen]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the lengths' counts are met.

    Multiplicative steps keep every repeat at or above zero and never raise the error.
    """
    used = patterns > 0
    owner = np.nonzero(used)[0]
    length = patterns[used]
    towards = np.bincount(owner, counts[length].astype(float), len(patterns))
    repeats = np.full(len(patterns), counts[1:].sum() / max(1, used.sum()))
    for _ in range(FIT_STEPS):
        made = np.bincount(length, repeats[owner], len(counts))
        repeats *= towards / np.maximum(np.bincount(owner, made[length], len(patterns)), 1e-12)
    return repeats


def pack_lengths(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences each fills; ``counts[n]`` pieces have length n."""
    left = counts.astype(np.int64)
    longest = len(left) - 1
    plan = [((longest,), int(left[longest]))] if left[longest] else []
    left[longest] = 0

    def use(pattern: list[int], most: int) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        repeats = min(most, int((left[lengths] // times).min()))
        if repeats > 0:
            left[lengths] -= times * repeats
            plan.append((tuple(pattern), repeats))

    held = np.flatnonzero(left)
    if len(held):
        patterns = full_patterns(held, longest)
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64) if len(patterns) else np.array([], np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 1:
                break
            use([int(n) for n in patterns[k] if n], int(repeats[k]))
    while left.any():
        pattern, room, taken = [], longest, np.zeros_like(left)
        while room:
            fitting = np.flatnonzero((left - taken)[: room + 1])
            if not len(fitting):
                break
            pattern.append(int(fitting[-1]))
            taken[fitting[-1]] += 1
            room -= pattern[-1]
        use(pattern, int(left.max()))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Per place of a pattern: its length, first piece number of that length, first sequence and offset; sorted."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + repeats
            offset += length
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, longest: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, and its ``sequence_id`` and ``offset`` there."""
    pieces = materialize(token_pieces(docs, id_col, text_col, ranks or rank_file(), longest))
    counts = np.zeros(longest + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    groups = 1 + counts // max(PIECES_IN_GROUP, int(counts.sum()) // GROUPS)
    first_group = np.cumsum(groups) - groups
    of_length = lambda numbers: F.element_at(F.lit(numbers.tolist()), F.col("length").cast("int") + 1)
    group = of_length(first_group) + F.pmod(F.xxhash64("_id", "piece"), of_length(groups))
    grouped = pieces.withColumn("_group", group)
    held = np.zeros(groups.sum(), np.int64)
    for number, count in grouped.groupBy("_group").count().toLocalIterator():
        held[number] = count
    slots = _slots(pack_lengths(counts))
    before = np.cumsum(held) - held
    before -= np.repeat(before[first_group], groups)
    bits = 44
    keys = (slots[:, 0] << bits) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number, position = (np.asarray(batch.column(c)) for c in ("length", "_group", "_position"))
            rank = before[number] + position - 1
            slot = slots[np.searchsorted(keys, (length << bits) + rank, side="right") - 1]
            found = [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *found], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    order = Window.partitionBy("_group").orderBy("_id", "piece")
    numbered = grouped.withColumn("_position", F.row_number().over(order).cast("long"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields[:5])
    return numbered.mapInArrow(place, f"{kept}, sequence_id long, offset long").withColumnRenamed("_id", id_col)


def token_sequences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, longest: int = SEQUENCE_LENGTH
) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, for documents with unique ids."""
    ranks = ranks or rank_file()
    places = pack_documents(docs, id_col, text_col, ranks, longest).select(F.col(id_col).alias("_of"), F.col("piece").alias("_number"), "sequence_id", "offset")
    ids = token_pieces(docs, id_col, text_col, ranks, longest, with_ids=True)
    parts = ids.join(places, ids["_id"].eqNullSafe(places["_of"]) & (F.col("piece") == F.col("_number")))
    joined = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"]))
    return parts.groupBy("sequence_id").agg(joined.alias("ids"))
