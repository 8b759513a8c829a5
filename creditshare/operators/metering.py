"""Operators on the hourly warehouse metering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import (
    epoch_hour,
    execution_start,
    hour_start_of,
    last_epoch_hour_before,
    utc_date,
)

HOUR_KEY = ["account_locator", "warehouse_id", "start_time"]

# Columns of a metered hour that the cost calculation reads.
CLEAN_COLUMNS = [*HOUR_KEY, "credits_used_compute", "credits_used_cloud_services"]


def dedupe_metering(metering: DataFrame) -> DataFrame:
    """Takes identical repeated deliveries of a metered hour once.

    Copies share account, warehouse and hour, so that key decides.
    """
    return metering.dropDuplicates(HOUR_KEY)


def metering_horizon(metering: DataFrame) -> DataFrame:
    """Per account, the latest metered ``end_time`` over all its warehouses."""
    return metering.groupBy("account_locator").agg(F.max("end_time").alias("horizon"))


def hourly_compute_credits(metering_clean: DataFrame) -> DataFrame:
    """Metered compute credits keyed like an hour slice."""
    return metering_clean.select(
        "account_locator",
        "warehouse_id",
        F.col("start_time").alias("hour_start"),
        F.col("credits_used_compute").alias("hour_credits"),
    )


def daily_billable_credits(
    metering_clean: DataFrame, allowance: float = config.CLOUD_SERVICES_ALLOWANCE
) -> DataFrame:
    """Per account and UTC day: compute and cloud credits, and the billable cloud part.

    Cloud-services credits are billed only above ``allowance`` times the day's
    compute credits.  A day whose cloud credits are all NULL has NULL billable
    credits.
    """
    daily = (
        metering_clean.groupBy("account_locator", utc_date("start_time").alias("date"))
        .agg(
            F.sum("credits_used_compute").alias("day_compute_credits"),
            F.sum("credits_used_cloud_services").alias("day_cloud_credits"),
        )
    )
    excess = F.col("day_cloud_credits") - F.lit(allowance) * F.col("day_compute_credits")
    return daily.withColumn(
        "day_billable_credits",
        F.when(
            F.col("day_cloud_credits").isNotNull() & F.col("day_compute_credits").isNotNull(),
            F.greatest(excess, F.lit(0.0)),
        ),
    )


def metering_gap_hours(metering_clean: DataFrame, history: DataFrame) -> DataFrame:
    """Hours missing from each warehouse's metering between its first and last metered hour.

    ``queries_in_hour`` counts the distinct warehouse statements of that
    account and warehouse executing in the missing hour.  The expected hours
    of a warehouse come from ``sequence`` over its own range, so the work is
    linear in the hours of the feed.
    """
    per_warehouse = metering_clean.groupBy("account_locator", "warehouse_id").agg(
        F.min(epoch_hour("start_time")).alias("first_h"),
        F.max(epoch_hour("start_time")).alias("last_h"),
    )
    expected = per_warehouse.select(
        "account_locator", "warehouse_id", F.explode(F.sequence("first_h", "last_h")).alias("h")
    )
    present = metering_clean.select("account_locator", "warehouse_id", epoch_hour("start_time").alias("h"))
    missing = expected.join(present, ["account_locator", "warehouse_id", "h"], "left_anti")

    statements = (
        history.where(F.col("warehouse_size").isNotNull() & F.col("warehouse_id").isNotNull())
        .select("account_locator", "query_id", "warehouse_id", "end_time", execution_start("start_time").alias("x"))
        .where(F.col("x").isNotNull() & F.col("end_time").isNotNull())
        .select(
            "account_locator",
            "query_id",
            "warehouse_id",
            epoch_hour("x").alias("first_h"),
            last_epoch_hour_before("end_time").alias("last_h"),
        )
    )
    # Only missing hours matter, and they lie within the warehouse's metered
    # range, so each statement's hours are clamped to that range before they
    # are expanded: a statement with a far-off start cannot blow up the rows.
    bounds = per_warehouse.withColumnsRenamed({"first_h": "_wh_first", "last_h": "_wh_last"})
    ranged = (
        statements.join(bounds, ["account_locator", "warehouse_id"])
        .select(
            "account_locator",
            "warehouse_id",
            "query_id",
            F.greatest("first_h", "_wh_first").alias("first_h"),
            F.least("last_h", "_wh_last").alias("last_h"),
        )
        .where(F.col("first_h") <= F.col("last_h"))
    )
    hours = ranged.select(
        "account_locator", "warehouse_id", "query_id", F.explode(F.sequence("first_h", "last_h")).alias("h")
    )
    counts = (
        hours.join(missing, ["account_locator", "warehouse_id", "h"], "left_semi")
        .groupBy("account_locator", "warehouse_id", "h")
        .agg(F.countDistinct("query_id").alias("queries_in_hour"))
    )
    return (
        missing.join(counts, ["account_locator", "warehouse_id", "h"], "left")
        .select(
            "account_locator",
            "warehouse_id",
            hour_start_of("h").alias("hour_start"),
            F.coalesce(F.col("queries_in_hour"), F.lit(0)).cast("bigint").alias("queries_in_hour"),
        )
    )
