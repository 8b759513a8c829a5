"""Helpers of the operators on embedding tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(table: DataFrame, id_col: str, vector_col: str, largest: float = float("inf")) -> tuple[DataFrame, int]:
    """``_id`` and ``_vector`` of the rows that can be compared, and the vectors' length.

    Missing vectors and those with a missing, infinite or other entry of at
    least ``largest`` in size are left out, and so are vectors of another length
    than most have (of equally common lengths, the smallest counts).  The length
    is 0 if no vector is left.
    """
    wrong = lambda v: F.coalesce(~(F.abs(v) < F.lit(largest)), F.lit(True))
    rows = table.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector")).filter(
        F.col("_vector").isNotNull() & (F.size("_vector") > 0) & ~F.exists("_vector", wrong)
    )
    common = rows.groupBy(F.size("_vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else 0
    return rows.filter(F.size("_vector") == length), length


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of an Arrow list column as the rows of a matrix."""
    return np.asarray(column.flatten()).reshape(-1, length)
