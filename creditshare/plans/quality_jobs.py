"""Validation jobs: split a raw feed into a clean table and a quarantine table.

Each job flags every stored row in one pass and writes it once, partitioned
by status, so the clean table (``row_status=clean``) and the quarantine table
(``row_status=quarantined``, with the names of the failed checks) come from a
single shuffle of the feed.  The job returns the per-key check summary, read
back from the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditshare.operators import quality
from creditshare.plans.session import prepare_session, run_folder
from creditshare.sources import Tables


def _quarantined(flagged: DataFrame, target: str) -> DataFrame:
    """Writes both tables and returns the quarantine table, which may be empty."""
    flagged.write.mode("errorifexists").partitionBy("row_status").parquet(target)
    stored = flagged.sparkSession.read.schema(flagged.schema).parquet(target)
    return stored.filter(F.col("row_status") == quality.QUARANTINED)


def quarantine_history_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per statement and failed check, how many stored history rows fail it.

    ``target`` (a folder that must not exist yet) receives the clean and
    quarantined history; by default a new folder under the checkpoint folder.
    """
    prepare_session(spark)
    history = Tables(spark, tables_dir).query_history
    quarantined = _quarantined(quality.flag_history_rows(history), target or run_folder(spark, "history_quality"))
    summary = quality.failed_check_counts(quarantined, quality.HISTORY_KEY)
    return summary.select("account_locator", "query_id", "check_name", "rows_affected")


def quarantine_metering_rows(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per metered hour and failed check, how many stored metering rows fail it."""
    prepare_session(spark)
    metering = Tables(spark, tables_dir).warehouse_metering
    quarantined = _quarantined(quality.flag_metering_rows(metering), target or run_folder(spark, "metering_quality"))
    summary = quality.failed_check_counts(quarantined, quality.METERING_KEY)
    return summary.select("account_locator", "warehouse_id", "start_time", "check_name", "rows_affected")
