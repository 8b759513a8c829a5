"""A versioned upsert table for streaming results, without a table format.

Each micro-batch writes the new values of the keys it changed into its own
partition ``batch_id`` with dynamic partition overwrite.  A batch that is
re-run after a failure (the streaming checkpoint replays it with the same
input) replaces its own partition, so nothing is written twice.  Readers take
the newest version of each key.

Compaction folds the versions into a snapshot with one row per key.  A snapshot
counts once a log entry names it and the last version it covers.  The entry is one
file, so readers switch at once; a compaction that stops before leaves them where
they were, and the next one starts anew.  Versions written meanwhile are newer than
the snapshot and stay.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COLUMN = "batch_id"
LOG_SCHEMA = StructType([StructField("snapshot", StringType()), StructField("upto", LongType())])
#: What a snapshot covers before the first compaction.
NO_VERSION = -1


def write_version(changed: DataFrame, target: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Stores the rows of one micro-batch as version ``batch_id`` (sub-folders by ``by``)."""
    (
        changed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *by)
        .parquet(target)
    )


def _newest(versions: DataFrame, schema: StructType, key: list[str]) -> DataFrame:
    """One grouping on the key: ``max_by`` keeps the newest row of each without sorting."""
    values = [c for c in schema.fieldNames() if c not in key]
    newest = versions.groupBy(*key).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return newest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def latest_versions(spark: SparkSession, target: str, schema: StructType, key: list[str]) -> DataFrame:
    """The newest stored row of every key, with the columns of ``schema``."""
    return VersionedTable(spark, target, schema, key).read()


@dataclass
class VersionedTable:
    """The table whose versions lie in ``target``, with its snapshots and their log beside it.

    ``written`` holds the versions and snapshots that this object wrote; it never
    deletes others.
    """

    spark: SparkSession
    target: str
    schema: StructType
    key: list[str]
    written: dict[int, str] = field(default_factory=dict)
    _replaced: list[str] = field(default_factory=list)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Stores the changed keys of a micro-batch."""
        write_version(changed, self.target, batch_id)
        self.written[batch_id] = f"{self.target}/{BATCH_COLUMN}={batch_id}"

    def _last_snapshot(self) -> tuple[str | None, int]:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.target}_log")
        except AnalysisException as err:  # never compacted
            if "PATH_NOT_FOUND" in str(err):
                return None, NO_VERSION
            raise
        last = log.orderBy(F.desc("upto"), "snapshot").first()
        return (last["snapshot"], last["upto"]) if last else (None, NO_VERSION)

    def _versions_after(self, upto: int) -> DataFrame:
        stored = StructType([*self.schema.fields, StructField(BATCH_COLUMN, LongType())])
        return self.spark.read.schema(stored).parquet(self.target).where(F.col(BATCH_COLUMN) > upto)

    def _rows(self, snapshot: str | None, upto: int, versions: DataFrame) -> DataFrame:
        if snapshot is not None:
            folded = self.spark.read.schema(self.schema).parquet(f"{self.target}_snapshots/{snapshot}")
            versions = versions.unionByName(folded.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")))
        return _newest(versions, self.schema, self.key)

    def read(self) -> DataFrame:
        """One row per key, its newest version."""
        snapshot, upto = self._last_snapshot()
        return self._rows(snapshot, upto, self._versions_after(upto))

    def compact(self) -> bool:
        """Folds all versions written so far into a new snapshot; False if there are none since the last one.

        What it replaces stays until :meth:`remove_replaced`, for readers that
        have already started.
        """
        snapshot, upto = self._last_snapshot()
        versions = self._versions_after(upto)
        newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
        if newest is None:
            return False
        name = uuid.uuid4().hex
        folder = f"{self.target}_snapshots/{name}"
        self._rows(snapshot, upto, versions.where(F.col(BATCH_COLUMN) <= newest)).write.parquet(folder)
        self._publish(name, newest)
        self._replaced += [self.written.pop(batch) for batch in sorted(self.written) if batch <= newest]
        return True

    def _publish(self, snapshot: str, upto: int) -> None:
        entry = self.spark.createDataFrame([(snapshot, upto)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.target}_log")

    def remove_replaced(self) -> int:
        """Deletes the versions that this object wrote and has since folded into a snapshot; returns their number.

        Call it once no reader is left that started before the compaction.
        """
        paths = self.spark._jvm.org.apache.hadoop.fs.Path
        for folder in self._replaced:
            path = paths(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        removed, self._replaced = len(self._replaced), []
        return removed
