"""Whitening of embeddings: uncorrelated components of variance one.

The fit uses every distinct vector once, so copies don't pull the axes towards
themselves.  It never forms a covariance matrix of the raw vectors to take
eigenvectors from, which would square their condition number.  Instead the
centred rows are orthogonalised by shifted Cholesky QR (Fukaya et al., "Shifted
Cholesky QR for computing the QR factorization of ill-conditioned matrices"):

1. A pass over the rows sums their Gram matrix; its Cholesky factor ``R1``, after
   a small shift that keeps it positive definite, makes the rows nearly orthogonal
   by a triangular solve.
2. Two more passes do the same to the solved rows, which are recomputed from the
   stored vectors each time.  ``R = R3 R2 R1`` is then the triangular factor of the
   centred rows to double precision.
3. The singular value decomposition of ``R`` gives components and variances.

Each pass returns one small matrix per task; they are added up in a few tasks
before they reach the driver.

Vectors hold whole numbers (such as quantised embeddings), so their sums are exact
and copies are well defined.  Means are subtracted before anything is multiplied.
Missing vectors and those of unusual length are left out.  Directions without
variance have no component, so a table of equal vectors has none at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare.llm.vectors import as_matrix, sound_vectors
from creditshare.plans.session import run_folder

COMPONENTS = 16
PASSES = 3
#: Tasks that add up the matrices of all others.
ADDING_TASKS = 8
#: Variance, relative to the first component's, that counts as none.
NO_VARIANCE = 1e-14
LARGEST_ENTRY = 2.0**53


def sum_over_rows(vectors: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix of some rows)`` over all rows of ``_vector``; 0 if there are none."""
    kind = part(np.zeros((0, length), np.int64))

    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(kind)
        for array in arrays:
            total += array
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(p.as_py(), kind.dtype).reshape(kind.shape) for batch in batches for p in batch.column("part"))

    parts = vectors.select("_vector").mapInArrow(
        lambda batches: added(part(as_matrix(batch.column("_vector"), length)) for batch in batches), "part binary"
    )
    few = parts.repartition(ADDING_TASKS).mapInArrow(lambda batches: added(read(batches)), "part binary").collect()
    return sum((np.frombuffer(r["part"], kind.dtype).reshape(kind.shape) for r in few), np.zeros_like(kind))


def solve_triangular(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor in turn."""
    for factor in factors:
        solved = np.empty_like(rows)
        for k in range(len(factor)):
            solved[:, k] = (rows[:, k] - solved[:, :k] @ factor[:k, k]) / factor[k, k]
        rows = solved
    return rows


def cholesky_factor(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, shifted by a bound of its rounding errors."""
    length = len(gram)
    shift = 11 * (n_rows * length + length * (length + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(length)).T


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """One row per sound vector: id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``whitened`` holds the values of up to ``components`` components, by falling
    variance, and ``explained`` their shares of the whole variance.  ``n`` counts the
    distinct vectors.  ``deviation`` is the exact squared distance to their mean,
    times the square of ``n``, or NULL if that is too large for a long.
    ``identity_error`` tells how far the covariance of the whitened distinct vectors
    is from the identity matrix, at most.
    """
    spark = vectors.sparkSession
    rows, length = sound_vectors(vectors, id_col, vector_col, LARGEST_ENTRY)
    rows = rows.withColumn("_vector", F.col("_vector").cast("array<long>"))
    folder = run_folder(spark, "distinct-vectors")
    rows.select("_vector").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)

    sums = sum_over_rows(distinct, length, lambda x: np.r_[len(x), x.sum(axis=0)])
    n = int(sums[0])
    whole, rest = np.divmod(sums[1:], max(n, 1))
    centred = lambda x: (x - whole) - rest / max(n, 1)

    factors: list[np.ndarray] = []
    for _ in range(PASSES if n > 1 else 0):
        gram = sum_over_rows(distinct, length, lambda x: (q := solve_triangular(centred(x), factors)).T @ q)
        # Later Gram matrices are near the identity and need no shift for the number of rows.
        factors = [*factors, cholesky_factor(gram, 0 if factors else n)]
    triangle = np.eye(length)
    for factor in factors:
        triangle = factor @ triangle
    _, scales, axes = np.linalg.svd(triangle) if factors else (None, np.zeros(0), np.zeros((0, length)))
    variances = scales**2 / max(n, 1)
    kept = np.flatnonzero(variances > max(variances.max(initial=0) * NO_VARIANCE, np.finfo(float).tiny))[:components]
    projection = axes[kept].T / np.sqrt(variances[kept])
    explained = (variances[kept] / variances.sum()).tolist() if len(kept) else []
    covariance = sum_over_rows(distinct, length, lambda x: (w := centred(x) @ projection).T @ w) / max(n, 1)
    error = float(np.abs(covariance - np.eye(len(kept))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("_vector"), length)
            values = centred(x) @ projection
            # Products beyond 64 bits wrap around, which cancels out if the sum fits.
            apart = n * (x - whole) - rest
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id"),
                    pa.array((apart * apart).sum(axis=1), mask=~fits),
                    pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                ],
                names=["_id", "deviation", "whitened"],
            )

    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"_id {id_type}, deviation long, whitened array<double>").select(
        F.col("_id").alias(id_col), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
