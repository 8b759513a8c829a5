"""Near-duplicate detection with 64-bit SimHash fingerprints.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it, so similar texts differ in few bits.  Fingerprints that differ
in at most ``max_bits`` bits are linked, and linked documents form groups.

The comparison is exact.  Distinct fingerprints are sorted by the population
counts of their four quarters and cut into blocks; tasks compare pairs of
blocks with numpy, tile by tile, and skip tiles whose counts differ by more
than the radius.  Pairs of whole blocks that differ so much are never formed.  A pair of blocks yields a spanning forest of its links (at
most one link per fingerprint), however many near copies a text has.  Exact
copies share a fingerprint and are compared once.

The work grows with the square of the number of distinct fingerprints, at
about a billion comparisons a second and core before skipping.

Missing texts count as empty.  Texts without words have fingerprint zero, and
are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare.llm.components import connected_components
from creditshare.llm.text import rows_with_ids, whole_text
from creditshare.plans.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that a tile holds, shingles hashed at a time, and the fingerprints of a block: at least, at most.
TILE = 512
HASHED_AT_ONCE = 1 << 16
BLOCK = (1 << 14, 1 << 22)
#: Blocks that are cut before blocks grow beyond the least size.
BLOCKS = 64
#: Comparisons worth a task of their own.
COMPARED_AT_ONCE = 1 << 29


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text, A to Z in lower case, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(joined))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    hash_of, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, len(starts), HASHED_AT_ONCE):
        part = slice(k, k + HASHED_AT_ONCE)
        hashes = np.array(
            [hash_of(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], np.uint64
        )
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Id and fingerprint (as a signed long) of each whole text."""
    rows = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).cast("binary").alias("_text"))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle_words) for text in batch.column("_text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(prints.view(np.int64))], names=["_id", "_print"])

    return rows.mapInArrow(hash_batches, f"_id {rows.schema['_id'].dataType.simpleString()}, _print long")


class Forest:
    """Groups of numbered nodes; each node points to a smaller one of its group or to itself."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while not np.array_equal(found, above := self.parent[found]):
            found = above
        return found

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int64)


def _tiles(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest quarter counts of each tile."""
    starts = np.arange(0, len(prints), TILE)
    counts = _quarter_counts(prints)
    return np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def linked_forest(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_bits`` bits between two sorted blocks, or inside one given twice."""
    same = left is right
    forest = Forest(len(left) if same else len(left) + len(right))
    (low, high), (other_low, other_high) = _tiles(left), _tiles(right)
    for i in range(len(low)):
        gap = np.maximum(0, np.maximum(low[i] - other_high, other_low - high[i])).sum(axis=1)
        mine = left[i * TILE : (i + 1) * TILE, None]
        for j in np.flatnonzero(gap <= max_bits):
            if same and j < i:
                continue
            x, y = np.nonzero(np.bitwise_count(mine ^ right[None, j * TILE : (j + 1) * TILE]) <= max_bits)
            forest.link(x + i * TILE, y + j * TILE + (0 if same else len(left)))
    nodes = left if same else np.concatenate([left, right])
    roots = forest.roots(np.arange(len(nodes)))
    moved = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[moved], nodes[roots[moved]]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.asarray(batch.column("_print")).view(np.uint64) for batch in batches]
    prints = np.concatenate(parts) if parts else np.array([], np.uint64)
    if len(prints):
        counts = _quarter_counts(prints)
        columns = [pa.array([prints[np.lexsort(counts.T[::-1])].tobytes()], pa.binary())]
        columns += [pa.array([ends.tolist()], pa.list_(pa.int64())) for ends in (counts.min(axis=0), counts.max(axis=0))]
        yield pa.RecordBatch.from_arrays(columns, names=["_block", "_low", "_high"])


def _near_pairs(blocks: list, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of block numbers whose quarter counts don't rule out a link."""
    low, high = (np.array([b[side] for b in blocks]) for side in ("_low", "_high"))
    pairs = []
    for k, block in enumerate(blocks):
        gap = np.maximum(0, np.maximum(low[k] - high[k:], low[k:] - high[k])).sum(axis=1)
        pairs += [(block["_number"], blocks[k + j]["_number"]) for j in np.flatnonzero(gap <= max_bits)]
    return pairs


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links among distinct fingerprints (column ``_print``) that connect all within ``max_bits`` bits of each other."""
    count = prints.count()
    blocks = max(1, -(-count // BLOCK[1]), min(BLOCKS, -(-count // BLOCK[0])))
    quarters = [F.bit_count(F.shiftrightunsigned("_print", shift).bitwiseAND(F.lit(0xFFFF))) for shift in (0, 16, 32, 48)]
    packed = materialize(
        prints.repartitionByRange(blocks, *quarters, "_print")
        .mapInArrow(_pack_blocks, "_block binary, _low array<long>, _high array<long>")
        .withColumn("_number", F.spark_partition_id())
    )
    near = _near_pairs(packed.select("_number", "_low", "_high").orderBy("_number").collect(), max_bits)
    side = lambda number, block: packed.select(F.col("_number").alias(number), F.col("_block").alias(block))
    pairs = (
        prints.sparkSession.createDataFrame(near, "_of int, _partner int")
        .join(side("_of", "_left"), "_of").join(side("_partner", "_right"), "_partner")
        .select("_of", "_partner", "_left", "_right")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of, partner, left, right = (column[row].as_py() for column in batch.columns)
                one = np.frombuffer(left, np.uint64)
                other = one if of == partner else np.frombuffer(right, np.uint64)
                ends = [pa.array(end.view(np.int64)) for end in linked_forest(one, other, max_bits)]
                yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    tasks = min(max(1, len(near)), 1 + count * count // COMPARED_AT_ONCE)
    return pairs.repartition(tasks, "_of", "_partner").mapInArrow(compare, "a long, b long")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its group."""
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    classes = materialize(rows.groupBy("_print").agg(F.min("_id").alias("_first")))
    roots = connected_components(link_fingerprints(classes.select("_print"), max_bits))
    rooted = classes.join(roots, classes["_print"] == roots["node"], "left").select(
        "_print", "_first", F.coalesce("root", "_print").alias("_root")
    )
    groups = materialize(rooted.groupBy("_root").agg(F.min("_first").alias("component_id")))
    named = materialize(rooted.join(groups, "_root").select("_print", "component_id"))
    return rows.join(named, "_print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with the document of the smallest id of each group."""
    first = near_copies(docs, id_col, text_col, shingle_words, max_bits).filter(F.col(id_col).eqNullSafe(F.col("component_id")))
    return rows_with_ids(docs, first, id_col).dropDuplicates([id_col, text_col])
