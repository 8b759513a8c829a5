"""Session settings and shared storage of the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of two or three short columns that every executor can hold.
MOST_BROADCAST_ROWS = 1_000_000
#: Shuffled size up to which every task can hold its part of a join's smaller side.
MOST_HASHED_BYTES = "64m"
#: Columns up to which a stage is compiled into one method.  For wide history rows that method
#: gets so large that the JVM runs it several times slower than separate operators.
MOST_FUSED_COLUMNS = 50

#: Stored bytes of one scan task.  History rows grow about tenfold when read, so tasks of Spark's
#: default size are few and long, and cores wait for the last of them.
SCAN_TASK_BYTES = "32m"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings the jobs rely on.

    Dates and hours are UTC.  Adaptive execution re-plans joins from runtime
    sizes (a small shuffled side becomes a broadcast only once its real size
    is known) and splits skewed join partitions.  Operators on wide rows are
    compiled one by one, those on narrow rows together.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.codegen.maxFields", str(MOST_FUSED_COLUMNS))
    spark.conf.set("spark.sql.files.maxPartitionBytes", SCAN_TASK_BYTES)
    return spark


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hashed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Joins that run within it hash their smaller side, where its parts are small, and don't sort the other one.

    Adaptive execution measures the parts first; larger ones are sorted and merged as usual.
    """
    return _setting(spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", MOST_HASHED_BYTES)


def numeric_times(spark: SparkSession) -> AbstractContextManager[None]:
    """Tables written within it store times as numbers: faster than Spark's default, and readers can skip row groups by time."""
    return _setting(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and side tables, the same rule on every master.

    It is the session's ``spark.checkpoint.dir``, which a cluster must set to
    a shared folder; where that is unset, a folder in the session's warehouse.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables one run writes, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the checkpoint folder, its lineage cut.

    Used for small intermediates read by several branches of one plan (such
    as the daily rates), which would otherwise be recomputed per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """A narrow table, stored, and marked for broadcasting if it has at most ``most_rows`` rows.

    A larger one is left unmarked, and joins with it shuffle.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored
