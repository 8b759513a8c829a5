"""Sharing metered credits out to statements and pricing them.

Compute: each metered warehouse-hour's credits go to the statements that
executed in it, in proportion to executed milliseconds, and are priced at the
compute rate of the day each statement was submitted.  Cloud services: each
day's credits above the allowance go to statements in proportion to their own
cloud credits over the day's metered total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import div0, utc_date
from creditshare.operators.history import cutoff_column
from creditshare.operators.hours import HOUR_GROUP, WAREHOUSE_HOUR, hour_shares, with_hour_group
from creditshare.operators.metering import hourly_compute_credits
from creditshare.operators.rates import account_key, rate_lookup

QUERY_KEY = ["account_locator", "query_id"]
QUERY_ATTRIBUTES = ["start_time", "end_time", "execution_start_time", "credits_used_cloud_services"]


def compute_rates(daily: DataFrame) -> DataFrame:
    """Per account and day, the warehouse compute rate."""
    return rate_lookup(daily, config.COMPUTE_SERVICE_TYPE, config.COMPUTE_USAGE_TYPE, "compute")


def cloud_rates(daily: DataFrame) -> DataFrame:
    """Per account and day, the cloud-services rate."""
    return rate_lookup(daily, config.CLOUD_SERVICE_TYPE, config.CLOUD_USAGE_TYPE, "cloud")


def current_cloud_rates(daily: DataFrame) -> DataFrame:
    """Per account, the newest cloud-services rate: the fallback price (one row per account)."""
    return cloud_rates(daily.where(F.col("is_latest_rate"))).select(
        *account_key(daily),
        F.col("cloud_rate").alias("current_cloud_rate"),
        F.col("cloud_currency").alias("current_cloud_currency"),
    )


def metered_hours(metering_clean: DataFrame) -> DataFrame:
    """Compute credits per metered warehouse-hour, on the NULL-safe key of the slices."""
    return with_hour_group(hourly_compute_credits(metering_clean)).select(*HOUR_GROUP, "hour_credits")


def metered_hour_slices(slices: DataFrame, totals: DataFrame, metering_clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Slices whose warehouse-hour was metered, with their share and the hour's compute credits.

    Credits join the hour totals first, so the slices take part in one join only.
    ``by`` names the columns that the totals have besides the warehouse-hour.
    """
    return hour_shares(slices, totals.join(metered_hours(metering_clean), HOUR_GROUP), by)


def priced_hour_slices(metered: DataFrame, daily: DataFrame) -> DataFrame:
    """Metered slices priced at the compute rate of the statement's start day.

    Slices of hours that were not metered, or of statements whose start day
    has no compute rate, are left out (they still count in the hour's total).
    The rate table has one row per account and day; adaptive execution
    broadcasts it once its measured size allows.
    """
    rated = metered.withColumn("date", utc_date("start_time")).join(
        compute_rates(daily).select("account_locator", "date", "compute_rate"),
        ["account_locator", "date"],
    )
    return rated.withColumns(
        {
            "allocated_credits": F.col("hour_credits") * F.col("share"),
            "allocated_cost": F.col("hour_credits") * F.col("share") * F.col("compute_rate"),
            "hour_cost": F.col("hour_credits") * F.col("compute_rate"),
        }
    )


def _attributes(carry: Sequence[str]) -> list[str]:
    """The statement columns that pricing needs, and those in ``carry``."""
    return [c for c in dict.fromkeys([*QUERY_ATTRIBUTES, *carry]) if c not in QUERY_KEY]


def compute_credits_per_query(metered: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per warehouse statement with a metered hour: the sum of its parts of the hours' credits."""
    return metered.groupBy(*QUERY_KEY).agg(
        *[F.any_value(c).alias(c) for c in _attributes(carry)],
        F.sum(F.col("hour_credits") * F.col("share")).alias("compute_credits"),
    )


def compute_cost_per_query(credits: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute credits priced at the start day's rate; statements whose day has none are left out."""
    rates = compute_rates(daily).select("account_locator", "date", "compute_rate")
    return (
        credits.withColumn("date", utc_date("start_time"))
        .join(rates, ["account_locator", "date"])
        .select(
            *QUERY_KEY, *QUERY_ATTRIBUTES, "compute_credits",
            (F.col("compute_credits") * F.col("compute_rate")).alias("compute_cost"),
        )
    )


def zero_compute_queries(batch: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Statements of the batch that used no warehouse, with zero compute credits and cost."""
    return batch.where(~F.col("ran_on_warehouse")).select(
        *QUERY_KEY,
        *_attributes(carry),
        F.lit(0.0).alias("compute_credits"),
        F.lit(0.0).alias("compute_cost"),
    )


def all_queries(credits: DataFrame, zero: DataFrame) -> DataFrame:
    """Warehouse statements with their compute credits, and the warehouse-less ones."""
    return credits.withColumn("ran_on_warehouse", F.lit(True)).unionByName(
        zero.drop("compute_cost").withColumn("ran_on_warehouse", F.lit(False))
    )


def day_prices(daily_credits: DataFrame, daily: DataFrame) -> DataFrame:
    """All that pricing a statement needs to know of its account and start day, one row each.

    Only metered days of accounts with a current cloud-services rate can be
    priced.  The cloud rate and currency are the day's, else the current ones.
    ``has_compute_rate`` tells a day without a compute rate from an unknown one.
    """
    day = [*account_key(daily), "date"]
    compute = compute_rates(daily).select(*day, "compute_rate", F.lit(True).alias("_rated"))
    cloud = cloud_rates(daily).select(*day, "cloud_rate", "cloud_currency")
    return (
        daily_credits.select("account_locator", "date", "day_cloud_credits", "day_billable_credits")
        .join(current_cloud_rates(daily), "account_locator")
        .join(compute, day, "left")
        .join(cloud, day, "left")
        .select(
            *day,
            "day_cloud_credits",
            "day_billable_credits",
            "compute_rate",
            F.col("_rated").isNotNull().alias("has_compute_rate"),
            F.coalesce("cloud_rate", "current_cloud_rate").alias("cloud_rate"),
            F.coalesce("cloud_currency", "current_cloud_currency").alias("currency"),
        )
    )


def query_costs(queries: DataFrame, prices: DataFrame) -> DataFrame:
    """Prices each statement's compute credits and its share of the day's billable cloud-services credits.

    One join on account and day serves both.  Statements are left out whose day
    has no prices, or that ran on a warehouse on a day without a compute rate.
    """
    priced = (
        queries.withColumn("date", utc_date("start_time"))
        .join(prices, [*account_key(prices), "date"])
        .where(F.col("has_compute_rate") | ~F.col("ran_on_warehouse"))
    )
    share = div0(F.col("credits_used_cloud_services"), F.col("day_cloud_credits"))
    compute_cost = F.when(F.col("ran_on_warehouse"), F.col("compute_credits") * F.col("compute_rate")).otherwise(0.0)
    return priced.withColumns(
        {
            "compute_cost": compute_cost,
            "cloud_share": share,
            "cloud_services_credits": share * F.col("day_billable_credits"),
        }
    ).withColumn("cloud_services_cost", F.col("cloud_services_credits") * F.col("cloud_rate"))


CLOUD_COLUMNS = [
    "account_locator",
    "query_id",
    "day_cloud_credits",
    "day_billable_credits",
    "cloud_share",
    "cloud_services_credits",
    "cloud_rate",
    "cloud_services_cost",
    "currency",
]

COST_COLUMNS = [
    "account_locator",
    "query_id",
    "start_time",
    "end_time",
    "execution_start_time",
    "compute_cost",
    "compute_credits",
    "cloud_services_cost",
    "cloud_services_credits",
    "query_cost",
    "query_credits",
    "ran_on_warehouse",
    "currency",
]


def with_totals(costed: DataFrame) -> DataFrame:
    """Adds compute-plus-cloud totals of cost and credits."""
    return costed.withColumns(
        {
            "query_cost": F.col("compute_cost") + F.col("cloud_services_cost"),
            "query_credits": F.col("compute_credits") + F.col("cloud_services_credits"),
        }
    )


def unallocated_warehouse_credits(
    metering_clean: DataFrame, totals: DataFrame, daily: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Metered warehouse-hours before ``as_of`` that no statement of the batch executed in."""
    busy = totals.where((F.col("hour_total_ms") != 0) & ~F.col("_wh_null")).select(
        "account_locator", F.col("_wh").alias("warehouse_id"), "hour_start"
    )
    idle = (
        hourly_compute_credits(metering_clean)
        .where(F.col("hour_start") < cutoff_column(as_of))
        .join(busy, WAREHOUSE_HOUR, "left_anti")
    )
    return (
        idle.withColumn("date", utc_date("hour_start"))
        .join(compute_rates(daily).select("account_locator", "date", "compute_rate"), ["account_locator", "date"], "left")
        .select(
            "account_locator",
            "warehouse_id",
            "hour_start",
            F.col("hour_credits").alias("credits"),
            "compute_rate",
            (F.col("hour_credits") * F.col("compute_rate")).alias("cost"),
        )
    )
