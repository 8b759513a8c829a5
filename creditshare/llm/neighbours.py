"""Approximate nearest neighbours by largest inner product, with a forest of random-projection trees.

1. *Trees.*  A bounded sample of vectors (``SAMPLED_ENTRIES`` numbers) shapes the
   trees: each node splits its part of the sample in half, across the direction
   between two of its vectors drawn at random.  Every vector of the table is then
   filed under one leaf of each tree.
2. *Search.*  The leaves of all trees wait in one priority queue, ordered by how far
   beyond the dividing planes they lie from the query, and the query visits the
   first of them.
3. *Reranking.*  Queries and vectors meet in the leaves.  There inner products are
   taken in double precision, and the best of all visited leaves are kept.

How deep the trees are used and how many leaves are visited isn't fixed.  Some trial
queries are first compared with all vectors; the cheapest depth and number of leaves
that would have found ``TARGET_RECALL`` of their neighbours serve all queries.
Clustered vectors need few leaves.  Vectors without any structure need most of
them, and the work then grows with queries times vectors.

A large leaf is dealt out over several blocks of bounded size, which its queries all
visit.  Of equal vectors only those of the smallest ids can be among a query's
neighbours; the others are dropped before they are shuffled and again in the leaf.

Missing, zero and unsound vectors (see ``sound_vectors``) and rows without an id take
no part.  Repeated rows count once.  Of equally near rows, the smaller id comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.vectors import as_matrix, sound_vectors

NEIGHBOURS = 20
TREES = 2
SAMPLED_ENTRIES = 1 << 22
#: Depth of the trees: at least if the sample allows it, and at most; sampled vectors that the deepest leaves hold.
LEAST_DEPTH, MOST_DEPTH = 4, 12
SAMPLED_IN_LEAF = 16
#: Vectors of a leaf that one task compares at once, and inner products it holds at once.
BLOCK_ROWS = 1 << 17
PRODUCTS_AT_ONCE = 1 << 22
TRIAL_QUERIES = 256
TARGET_RECALL = 0.95
#: Sending a query to one more leaf costs as much as comparing it with so many vectors.
SENDING_COST = 1_000


@dataclass
class Tree:
    """Per level, one dividing plane for each node: its direction and its place along that."""

    directions: list[np.ndarray]
    cuts: list[np.ndarray]

    def leaves(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """The leaf of each vector in the tree's first ``depth`` levels."""
        node = np.zeros(len(vectors), np.int64)
        for direction, cut in zip(self.directions[:depth], self.cuts):
            node = 2 * node + (np.einsum("ij,ij->i", vectors, direction[node]) > cut[node])
        return node

    def distances(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """For each query and leaf, the squared distances to the planes that part them, added up."""
        far = np.zeros((len(queries), 1))
        for direction, cut in zip(self.directions[:depth], self.cuts):
            side = queries @ direction.T - cut
            far = np.stack([far + np.maximum(side, 0) ** 2, far + np.minimum(side, 0) ** 2], axis=2).reshape(len(queries), -1)
        return far


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    tree, parts = Tree([], []), [np.arange(len(sample))]
    for _ in range(depth):
        directions, cuts, halves = [], [], []
        for part in parts:
            one, other = sample[rng.choice(part, 2)] if len(part) else np.zeros((2, sample.shape[1]))
            direction = one - other if np.any(one != other) else rng.standard_normal(sample.shape[1])
            direction = direction / np.linalg.norm(direction)
            along = sample[part] @ direction
            cut = np.median(along) if len(part) else 0.0
            directions.append(direction)
            cuts.append(cut)
            halves += [part[along <= cut], part[along > cut]]
        tree.directions.append(np.array(directions))
        tree.cuts.append(np.array(cuts))
        parts = halves
    return tree


def queue(forest: list[Tree], queries: np.ndarray, depth: int) -> np.ndarray:
    """Per query, the leaves of all trees in the order in which the shared queue gives them out."""
    return np.argsort(np.concatenate([tree.distances(queries, depth) for tree in forest], axis=1), axis=1, kind="stable")


def drop_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors only the ``most`` smallest ids, each once."""
    key = (vectors * np.sin(np.arange(1, vectors.shape[1] + 1))).sum(axis=1)
    order = np.lexsort((ids, key))
    ids, vectors = ids[order], vectors[order]
    same = np.r_[False, (vectors[1:] == vectors[:-1]).all(axis=1)][: len(ids)]
    new = ~same | np.r_[True, ids[1:] != ids[:-1]][: len(ids)]
    ids, vectors, same = ids[new], vectors[new], same[new]
    place = np.arange(len(ids))
    kept = place - np.maximum.accumulate(np.where(same, 0, place)) < most
    return ids[kept], vectors[kept]


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int) -> Iterator[tuple]:
    """Query numbers, places among ``ids`` and inner products of the ``most`` nearest vectors of each query."""
    at_once = max(1, PRODUCTS_AT_ONCE // max(1, len(ids)))
    for first in range(0, len(queries) if len(ids) else 0, at_once):
        part = queries[first : first + at_once]
        scores = part @ vectors.T
        scores[query_ids[first : first + at_once, None] == ids] = -np.inf
        least = np.partition(scores, -min(most, len(ids)), axis=1)[:, -min(most, len(ids))]
        # Products summed in another order differ in the last digits: take what is that near as well, and sum alike.
        slack = 1e-13 * len(vectors[0]) * np.linalg.norm(part, axis=1) * np.linalg.norm(vectors, axis=1).max()
        rows, places = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = (part[rows] * vectors[places]).sum(axis=1)
        order = np.lexsort((ids[places], -exact, rows))
        rows, places, exact = rows[order], places[order], exact[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < most
        yield rows[kept] + first, places[kept], exact[kept]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("_id").to_numpy(zero_copy_only=False)


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    return as_matrix(batch.column("_vector"), length).astype(np.float64)


@dataclass
class Search:
    """Trees with the depth they are used to and the number of leaves a query visits."""

    forest: list[Tree]
    depth: int
    visited: int


def plan_search(rows: DataFrame, queries: DataFrame, n_rows: int, sample: np.ndarray, neighbours: int, seed: int) -> Search:
    """Grows the trees and sets depth and breadth by trial queries, whose true neighbours one pass over all vectors finds."""
    rng, length = np.random.default_rng(seed), sample.shape[1]
    deepest = int(np.clip(np.log2(max(len(sample), 1) / SAMPLED_IN_LEAF), 0, MOST_DEPTH))
    forest = [grow_tree(sample, deepest, rng) for _ in range(TREES)]
    trials = queries.orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(TRIAL_QUERIES).toArrow().to_batches()
    if not sum(batch.num_rows for batch in trials):
        return Search(forest, 0, 1)
    trial_ids = np.concatenate([_ids(batch) for batch in trials])
    trial_vectors = np.concatenate([_matrix(batch, length) for batch in trials])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = drop_copies(_ids(batch), _matrix(batch, length), neighbours + 1)
            leaves = np.column_stack([tree.leaves(vectors, deepest) for tree in forest])
            for trial, places, scores in nearest(trial_ids, trial_vectors, ids, vectors, neighbours):
                ends = pa.array(np.arange(len(trial) + 1) * len(forest), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(trial), pa.array(ids[places]), pa.array(scores), pa.ListArray.from_arrays(ends, pa.array(leaves[places].ravel()))],
                    names=["trial", "id", "score", "leaves"],
                )

    id_type = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(compare, f"trial long, id {id_type}, score double, leaves array<long>")
    best = found.withColumn("_rank", F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "id")))
    true = best.filter(F.col("_rank") <= neighbours).select("trial", "leaves").collect()
    if not true:
        return Search(forest, 0, 1)
    of, leaves = np.array([r["trial"] for r in true]), np.array([r["leaves"] for r in true])
    plans = []
    for depth in range(min(LEAST_DEPTH, deepest), deepest + 1):
        turns = np.argsort(queue(forest, trial_vectors, depth), axis=1)
        held = (leaves >> (deepest - depth)) + (np.arange(len(forest)) << depth)
        needed = np.sort(np.take_along_axis(turns[of], held, axis=1).min(axis=1))
        visited = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
        plans.append((visited * (SENDING_COST + n_rows / 2**depth), depth, visited))
    return Search(forest, *min(plans)[1:])


def find_neighbours(
    table: DataFrame, id_col: str, vector_col: str, is_query: Callable[[Column], Column], neighbours: int = NEIGHBOURS, seed: int = 42
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the nearest other rows of each query.

    ``is_query`` makes the condition for being a query from the id column.
    """
    rows, length = sound_vectors(table, id_col, vector_col)
    rows = rows.filter(F.col("_id").isNotNull() & F.exists("_vector", lambda v: v != 0))
    queries = rows.filter(is_query(F.col("_id")))
    n_rows = rows.count()
    share = min(1.0, SAMPLED_ENTRIES / max(1, n_rows * length))
    drawn = rows.filter(F.pmod(F.xxhash64("_id", F.lit(seed + 1)), F.lit(1 << 30)) < int(share * (1 << 30))).select("_vector")
    batches = drawn.toArrow().to_batches()
    sample = np.concatenate([np.zeros((0, length)), *[_matrix(batch, length) for batch in batches]])
    search = plan_search(rows, queries, n_rows, sample, neighbours, seed)
    forest, depth = search.forest, search.depth

    # Blocks are numbered leaf by leaf; the sample tells how many a leaf needs.
    sampled = np.concatenate([np.bincount(tree.leaves(sample, depth), minlength=1 << depth) for tree in forest])
    blocks = np.maximum(1, np.ceil(sampled / max(1, len(sample)) * n_rows / BLOCK_ROWS)).astype(np.int64)
    first_block = np.cumsum(blocks) - blocks

    def sent(block: np.ndarray, of: np.ndarray, batch_ids: np.ndarray, vectors: np.ndarray, query: bool) -> pa.RecordBatch:
        ends = pa.array(np.arange(len(of) + 1) * length, pa.int32())
        columns = [pa.array(block), pa.array(np.full(len(of), query)), pa.array(batch_ids[of]), pa.ListArray.from_arrays(ends, pa.array(vectors[of].ravel()))]
        return pa.RecordBatch.from_arrays(columns, names=["_block", "_query", "_id", "_vector"])

    def file_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = drop_copies(_ids(batch), as_matrix(batch.column("_vector"), length), neighbours + 1)
            for number, tree in enumerate(forest):
                leaf = tree.leaves(vectors.astype(np.float64), depth) + (number << depth)
                yield sent(first_block[leaf] + np.arange(len(leaf)) % blocks[leaf], np.arange(len(leaf)), ids, vectors, False)

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_once = max(1, PRODUCTS_AT_ONCE // (len(forest) << depth))
        for batch in batches:
            for part in (batch.slice(k, at_once) for k in range(0, batch.num_rows, at_once)):
                leaf = queue(forest, _matrix(part, length), depth)[:, : search.visited]
                of, leaf = np.repeat(np.arange(len(leaf)), leaf.shape[1]), leaf.ravel()
                again = np.repeat(np.arange(len(leaf)), blocks[leaf])
                nth = np.arange(len(again)) - np.searchsorted(again, again)
                yield sent(first_block[leaf[again]] + nth, of[again], _ids(part), as_matrix(part.column("_vector"), length), True)

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each block the vectors come first, then the queries."""
        block, parts, held = None, [], None
        for batch in batches:
            key = np.asarray(batch.column("_block")) * 2 + batch.column("_query").to_numpy(zero_copy_only=False)
            edges = np.r_[np.flatnonzero(np.diff(key, prepend=-1)), len(key)]
            for start, end in zip(edges[:-1], edges[1:]):
                part = batch.slice(start, end - start)
                if key[start] // 2 != block:
                    block, parts, held = key[start] // 2, [], None
                if key[start] % 2 == 0:
                    parts.append((_ids(part), _matrix(part, length)))
                elif parts:
                    held = held or drop_copies(*map(np.concatenate, zip(*parts)), neighbours + 1)
                    ids, query_ids = held[0], _ids(part)
                    for of, places, scores in nearest(query_ids, _matrix(part, length), *held, neighbours):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query_ids[of]), pa.array(ids[places]), pa.array(scores)], names=["query_id", "id", "score"]
                        )

    id_type, vector_type = (rows.schema[c].dataType.simpleString() for c in ("_id", "_vector"))
    shape = f"_block long, _query boolean, _id {id_type}, _vector {vector_type}"
    met = rows.mapInArrow(file_vectors, shape).union(queries.mapInArrow(send_queries, shape))
    found = (
        met.repartition("_block").sortWithinPartitions("_block", "_query")
        .mapInArrow(rerank, f"query_id {id_type}, id {id_type}, score double")
        .repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    )
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= neighbours).select("query_id", "rank", "id", "score")
