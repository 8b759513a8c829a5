"""Chargeback reports over the priced history and the cost intermediates.

Each report is a plain grouping (partial aggregation runs map-side, so a hot
account or warehouse never gathers its raw rows in one task) or a window over
an already aggregated, bounded result.  Groups keep NULL keys as their own
group and sums skip NULLs, as SQL does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import month_of, normalize_statement, utc_date
from creditshare.operators.hours import HOUR_GROUP, WAREHOUSE_HOUR, with_hour_group
from creditshare.operators.metering import hourly_compute_credits

COST_SUMS = [
    "compute_credits",
    "compute_cost",
    "cloud_services_credits",
    "cloud_services_cost",
    "query_credits",
    "query_cost",
]


def start_date() -> Column:
    """UTC date a statement was submitted on: the day whose rates apply to it."""
    return utc_date("start_time").alias("date")


def start_month() -> Column:
    """First day of the UTC month a statement was submitted in."""
    return month_of(utc_date("start_time")).alias("month")


def rollup(rows: DataFrame, keys: list, sums: list[str], count_name: str = "queries") -> DataFrame:
    """Row count and column sums per group, in the order ``keys, count, sums``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), *[F.sum(c).alias(c) for c in sums]
    )


# Rollups of the priced history ------------------------------------------------

def daily_account_cost(enriched: DataFrame) -> DataFrame:
    return rollup(enriched, ["account_locator", start_date(), "currency"], COST_SUMS)


def monthly_account_invoice(enriched: DataFrame) -> DataFrame:
    return rollup(enriched, ["account_locator", start_month(), "currency"], COST_SUMS)


def cost_by_user_daily(enriched: DataFrame) -> DataFrame:
    return rollup(
        enriched, ["account_locator", "user_name", start_date(), "currency"], ["query_credits", "query_cost"]
    )


def cost_by_role_monthly(enriched: DataFrame) -> DataFrame:
    return rollup(
        enriched, ["account_locator", "role_name", start_month(), "currency"], ["query_credits", "query_cost"]
    )


def cost_by_query_tag(enriched: DataFrame) -> DataFrame:
    """Tags are grouped exactly as stored: the empty tag and a missing tag differ."""
    return rollup(
        enriched, ["account_locator", "query_tag", start_month(), "currency"], ["query_credits", "query_cost"]
    )


def cost_by_database(enriched: DataFrame) -> DataFrame:
    return rollup(
        enriched,
        ["account_locator", "database_name", start_month(), "currency"],
        ["compute_cost", "cloud_services_cost", "query_cost"],
    )


def query_type_cost_mix(enriched: DataFrame) -> DataFrame:
    return rollup(
        enriched,
        ["account_locator", "query_type", start_month(), "currency"],
        ["compute_cost", "cloud_services_cost", "query_cost"],
    )


def cost_by_warehouse_daily(enriched: DataFrame) -> DataFrame:
    return rollup(
        enriched.where(F.col("ran_on_warehouse")),
        ["account_locator", "warehouse_id", "warehouse_name", start_date(), "currency"],
        ["compute_credits", "compute_cost", "query_cost"],
    )


def failed_query_cost(enriched: DataFrame, statuses: tuple[str, ...] = ("FAIL", "INCIDENT")) -> DataFrame:
    """What statements that failed (by exact status) cost, per day and error code."""
    return rollup(
        enriched.where(F.col("execution_status").isin(list(statuses))),
        ["account_locator", start_date(), "error_code", "currency"],
        ["query_credits", "query_cost"],
        count_name="failed_queries",
    )


def session_cost(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("account_locator", "session_id", "currency").agg(
        F.count(F.lit(1)).alias("queries"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum("query_credits").alias("query_credits"),
        F.sum("query_cost").alias("query_cost"),
    )


def warehouse_size_cost_mix(enriched: DataFrame) -> DataFrame:
    """Compute spend per warehouse size and its share of the account's month.

    The share divides by a window total over the already aggregated rows (a
    handful of sizes per account and month), so the window is tiny.
    """
    per_size = (
        enriched.where(F.col("ran_on_warehouse"))
        .groupBy("account_locator", start_month(), "currency", "warehouse_size")
        .agg(F.sum("compute_credits").alias("compute_credits"), F.sum("compute_cost").alias("compute_cost"))
    )
    month_total = F.sum("compute_cost").over(Window.partitionBy("account_locator", "month", "currency"))
    return per_size.withColumn(
        "share", F.when(month_total != 0, F.col("compute_cost") / month_total)
    )


def cost_per_scanned_gb(enriched: DataFrame) -> DataFrame:
    per_month = (
        enriched.where(F.col("ran_on_warehouse"))
        .groupBy("account_locator", "warehouse_id", start_month(), "currency")
        .agg(F.sum("compute_cost").alias("compute_cost"), F.sum("data_scanned_gb").alias("scanned_gb"))
    )
    return per_month.withColumn(
        "cost_per_gb", F.when(F.col("scanned_gb") != 0, F.col("compute_cost") / F.col("scanned_gb"))
    )


def spill_heavy_queries(enriched: DataFrame) -> DataFrame:
    """Statements that spilled to remote storage, with their spill volume and cost."""
    return enriched.where(F.col("bytes_spilled_to_remote_storage") > 0).select(
        "account_locator",
        "query_id",
        "warehouse_name",
        "warehouse_size",
        "data_spilled_to_local_storage_gb",
        "data_spilled_to_remote_storage_gb",
        "execution_time_s",
        "query_cost",
        "currency",
    )


def top_expensive_queries(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most expensive statements of each account and day.

    Ties in cost go to the smaller query id.  A ``row_number`` filter is
    planned as a group limit that keeps only ``top`` rows per group before
    and after the shuffle, so a busy day never sorts all its rows in one task.
    """
    costed = enriched.where(F.col("query_cost").isNotNull()).select(
        "account_locator", start_date(), "query_id", "user_name", "warehouse_name", "query_cost",
        "query_credits", "currency",
    )
    order = Window.partitionBy("account_locator", "date").orderBy(F.col("query_cost").desc(), F.col("query_id"))
    return (
        costed.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
        .select(
            "account_locator", "date", "rank", "query_id", "user_name", "warehouse_name", "query_cost",
            "query_credits", "currency",
        )
    )


def cumulative_monthly_spend(enriched: DataFrame) -> DataFrame:
    """Month-to-date spend per account and currency, one row per day with statements."""
    daily = enriched.groupBy("account_locator", "currency", start_date()).agg(
        F.sum("query_cost").alias("day_cost")
    )
    to_date = (
        Window.partitionBy("account_locator", "currency", month_of("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date_cost", F.sum("day_cost").over(to_date))


def user_cost_rank_monthly(enriched: DataFrame) -> DataFrame:
    """Dense rank of users by monthly spend within each account and currency."""
    per_user = (
        enriched.groupBy("account_locator", start_month(), "currency", "user_name")
        .agg(F.sum("query_cost").alias("query_cost"))
        .where(F.col("query_cost").isNotNull())
    )
    order = Window.partitionBy("account_locator", "month", "currency").orderBy(F.col("query_cost").desc())
    return per_user.withColumn("rank", F.dense_rank().over(order).cast("bigint"))


def repeated_statement_cost(enriched: DataFrame, min_executions: int = 2) -> DataFrame:
    """Statements run at least ``min_executions`` times, compared without case and white space."""
    return (
        enriched.select("account_locator", normalize_statement("query_text").alias("statement"), "currency",
                        "query_cost")
        .groupBy("account_locator", "statement", "currency")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.sum("query_cost").alias("total_cost"),
            F.avg("query_cost").alias("mean_cost"),
            F.max("query_cost").alias("max_cost"),
        )
        .where(F.col("executions") >= min_executions)
    )


# Reports over the cost intermediates --------------------------------------------

def warehouse_hour_usage(slices: DataFrame, metering_clean: DataFrame) -> DataFrame:
    """Per warehouse-hour: statements, executed milliseconds, largest share, metered credits.

    One grouping of the slices gives everything: the largest share is the
    largest slice over a positive total (the smallest over a negative one),
    and 0 when the total is 0, exactly as the per-slice shares.
    """
    per_hour = slices.groupBy(*WAREHOUSE_HOUR).agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("slice_ms").alias("total_slice_ms"),
        F.max("slice_ms").alias("_max_ms"),
        F.min("slice_ms").alias("_min_ms"),
    )
    total = F.col("total_slice_ms")
    max_share = (
        F.when(total > 0, F.col("_max_ms") / total)
        .when(total < 0, F.col("_min_ms") / total)
        .otherwise(F.lit(0.0))
    )
    metered = hourly_compute_credits(metering_clean).withColumnRenamed("hour_credits", "metered_credits")
    return (
        per_hour.withColumn("max_share", max_share)
        .join(metered, WAREHOUSE_HOUR, "left")
        .select(*WAREHOUSE_HOUR, "queries", "total_slice_ms", "max_share", "metered_credits")
    )


def hourly_compute_cost(priced: DataFrame) -> DataFrame:
    """Allocated compute credits and cost per account and clock hour, over all warehouses."""
    return priced.groupBy("account_locator", "hour_start").agg(
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.sum("allocated_credits").alias("allocated_credits"),
        F.sum("allocated_cost").alias("allocated_cost"),
    )


def idle_cost_by_warehouse_monthly(unallocated: DataFrame) -> DataFrame:
    return unallocated.groupBy("account_locator", "warehouse_id", month_of(utc_date("hour_start")).alias("month")).agg(
        F.count(F.lit(1)).alias("idle_hours"),
        F.sum("credits").alias("idle_credits"),
        F.sum("cost").alias("idle_cost"),
    )


def warehouse_queue_waits_daily(history_clean: DataFrame) -> DataFrame:
    """Queueing, provisioning and repair waits of the statements sent to each warehouse."""
    waits = ["queued_overload_time", "queued_provisioning_time", "queued_repair_time"]
    queued = sum((F.coalesce(F.col(w), F.lit(0)) for w in waits[1:]), F.coalesce(F.col(waits[0]), F.lit(0)))
    return (
        history_clean.where(F.col("warehouse_size").isNotNull())
        .groupBy("account_locator", "warehouse_id", start_date())
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.count(F.when(queued > 0, 1)).alias("queued_queries"),
            *[(F.sum(w) / F.lit(1000.0)).alias(name) for w, name in
              zip(waits, ["overload_s", "provisioning_s", "repair_s"])],
        )
    )


def allocation_reconciliation(metering_clean: DataFrame, priced: DataFrame, as_of: dt.date) -> DataFrame:
    """Metered against allocated compute credits per warehouse and day, before ``as_of``."""
    cutoff = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    metered = (
        metering_clean.where(F.col("start_time") < F.lit(cutoff))
        .groupBy("account_locator", "warehouse_id", utc_date("start_time").alias("date"))
        .agg(F.sum("credits_used_compute").alias("metered_credits"))
    )
    allocated = priced.groupBy("account_locator", "warehouse_id", utc_date("hour_start").alias("date")).agg(
        F.sum("allocated_credits").alias("_allocated"), F.count(F.lit(1)).alias("_slices")
    )
    key = ["account_locator", "warehouse_id", "date"]
    return (
        metered.join(allocated, key, "left")
        .withColumn("allocated_credits", F.when(F.col("_slices").isNull(), F.lit(0.0)).otherwise(F.col("_allocated")))
        .select(*key, "metered_credits", "allocated_credits",
                (F.col("metered_credits") - F.col("allocated_credits")).alias("unallocated_credits"))
    )


def cloud_services_reconciliation(daily_credits: DataFrame, costs: DataFrame, as_of: dt.date) -> DataFrame:
    """Billable against allocated cloud-services credits per account and day, before ``as_of``."""
    allocated = costs.groupBy("account_locator", start_date()).agg(
        F.sum("cloud_services_credits").alias("_allocated"), F.count(F.lit(1)).alias("_queries")
    )
    key = ["account_locator", "date"]
    billable = F.col("day_billable_credits")
    return (
        daily_credits.where(F.col("date") < F.lit(as_of))
        .join(allocated, key, "left")
        .withColumn("allocated_cloud_credits",
                    F.when(F.col("_queries").isNull(), F.lit(0.0)).otherwise(F.col("_allocated")))
        .select(*key, "day_cloud_credits", "day_billable_credits", "allocated_cloud_credits",
                F.when(billable != 0, F.col("allocated_cloud_credits") / billable).alias("coverage"))
    )


def overage_cost_impact(costs: DataFrame, daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute cost charged on overage-priced days against the cost at the normal rate."""
    overage_days = daily.where(
        (F.col("service_type") == config.COMPUTE_SERVICE_TYPE)
        & (F.col("usage_type") == config.COMPUTE_USAGE_TYPE)
        & F.col("is_overage_rate")
    ).select("account_locator", "date")
    normal = grid.where(
        (F.col("service_type") == config.COMPUTE_SERVICE_TYPE) & (F.col("usage_type") == config.COMPUTE_USAGE_TYPE)
    ).select("account_locator", "date", F.col("effective_rate").alias("normal_rate"))
    per_day = (
        costs.groupBy("account_locator", start_date())
        .agg(F.sum("compute_credits").alias("compute_credits"), F.sum("compute_cost").alias("charged_compute_cost"))
        .join(overage_days, ["account_locator", "date"])
        .join(normal, ["account_locator", "date"], "left")
    )
    normal_cost = F.col("compute_credits") * F.col("normal_rate")
    return per_day.select(
        "account_locator", "date", "compute_credits", "charged_compute_cost", "normal_rate",
        normal_cost.alias("normal_compute_cost"), (F.col("charged_compute_cost") - normal_cost).alias("extra_cost"),
    )


DROP_REASONS = (
    "no_execution_start",
    "no_hour_in_range",
    "no_metered_hour",
    "no_compute_rate",
    "no_daily_metering",
    "no_cloud_rate",
)


def dropped_queries(
    batch: DataFrame,
    slices: DataFrame,
    metered_hours: DataFrame,
    compute_rates: DataFrame,
    daily_credits: DataFrame,
    current_cloud: DataFrame,
) -> DataFrame:
    """Batch statements that cannot be priced, with the first reason that applies.

    Pricing leaves a statement out exactly when one of the reasons holds, so
    the costs themselves aren't needed: the slices are read once, to see which
    statements have any and whether one lies in a metered hour.
    """
    key = ["account_locator", "query_id"]
    sliced = (
        with_hour_group(slices).join(metered_hours.select(*HOUR_GROUP, F.lit(True).alias("_hour")), HOUR_GROUP, "left")
        .groupBy(*key).agg(F.lit(True).alias("_sliced"), F.max("_hour").alias("_metered"))
    )
    rate_days = compute_rates.select("account_locator", "date", F.lit(True).alias("_rated"))
    metered_days = daily_credits.select("account_locator", "date", F.lit(True).alias("_day_metered"))
    clouds = current_cloud.select("account_locator", F.lit(True).alias("_cloud"))
    flagged = (
        batch.withColumn("date", utc_date("start_time"))
        .join(sliced, key, "left")
        .join(rate_days, ["account_locator", "date"], "left")
        .join(metered_days, ["account_locator", "date"], "left")
        .join(clouds, "account_locator", "left")
    )
    wh = F.col("ran_on_warehouse")
    reason = (
        F.when(wh & F.col("execution_start_time").isNull(), F.lit(DROP_REASONS[0]))
        .when(wh & F.col("_sliced").isNull(), F.lit(DROP_REASONS[1]))
        .when(wh & F.col("_metered").isNull(), F.lit(DROP_REASONS[2]))
        .when(wh & F.col("_rated").isNull(), F.lit(DROP_REASONS[3]))
        .when(F.col("_day_metered").isNull(), F.lit(DROP_REASONS[4]))
        .when(F.col("_cloud").isNull(), F.lit(DROP_REASONS[5]))
    )
    return flagged.select(*key, "ran_on_warehouse", reason.alias("reason")).where(F.col("reason").isNotNull())


# Everything metered, charged to users ------------------------------------------

GROUP_MONTH = ["account_locator", "warehouse_id", "month"]


def user_warehouse_days(slices: DataFrame, priced: DataFrame) -> DataFrame:
    """Per warehouse, day and user: milliseconds executed, and the credits and cost of the user's own slices.

    Both tables of slices carry ``user_name``.  Days are those of the hours, not of
    the statements' starts.
    """
    key = ["account_locator", "warehouse_id", utc_date("hour_start").alias("date"), "user_name"]
    executed = slices.select(
        *key, F.greatest("slice_ms", F.lit(0)).alias("executed_ms"), F.lit(0.0).alias("own_credits"), F.lit(0.0).alias("own_cost")
    )
    charged = priced.select(
        *key, F.lit(0).cast("bigint").alias("executed_ms"),
        F.col("allocated_credits").alias("own_credits"), F.col("allocated_cost").alias("own_cost"),
    )
    sums = [F.sum(c).alias(c) for c in ("executed_ms", "own_credits", "own_cost")]
    return executed.unionByName(charged).groupBy("account_locator", "warehouse_id", "date", "user_name").agg(*sums)


def full_chargeback_by_user_monthly(
    user_days: DataFrame, metering_clean: DataFrame, compute_rates: DataFrame, as_of: dt.date
) -> DataFrame:
    """Charges every metered credit of a warehouse and month to its users.

    ``user_days`` comes from :func:`user_warehouse_days`.  What no statement was
    charged for (idle hours, and statements that couldn't be priced) is left over.
    It is priced at the rate of its own day and shared out in proportion to the
    time each user's statements executed.  Where nobody's did, a row without a user
    bears it.  So a month's totals add up to its metered credits.
    """
    month = month_of("date").alias("month")
    day = ["account_locator", "warehouse_id", "date"]
    metered = (
        hourly_compute_credits(metering_clean)
        .where(F.col("hour_start") < F.lit(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)))
        .groupBy("account_locator", "warehouse_id", utc_date("hour_start").alias("date"))
        .agg(F.sum("hour_credits").alias("_metered"))
    )
    allocated = user_days.groupBy(*day).agg(F.sum("own_credits").alias("_allocated"))
    left = F.col("_metered") - F.coalesce("_allocated", F.lit(0.0))
    leftover = (
        metered.join(allocated, day, "left")
        .join(compute_rates.select("account_locator", "date", "compute_rate"), ["account_locator", "date"], "left")
        .groupBy("account_locator", "warehouse_id", month)
        .agg(F.sum(left).alias("_left_credits"), F.sum(left * F.coalesce("compute_rate", F.lit(0.0))).alias("_left_cost"))
    )
    users = user_days.groupBy("account_locator", "warehouse_id", month, "user_name").agg(
        *[F.sum(c).alias(c) for c in ("executed_ms", "own_credits", "own_cost")]
    )
    executed = users.groupBy(*GROUP_MONTH).agg(F.sum("executed_ms").alias("_executed"))
    groups = leftover.join(executed, GROUP_MONTH, "left").withColumn("_executed", F.coalesce("_executed", F.lit(0)))
    part = F.when(F.col("_executed") > 0, F.col("executed_ms") / F.col("_executed")).otherwise(0.0)
    borne = groups.join(users, GROUP_MONTH).withColumn("_part", part)
    nobody = groups.where(F.col("_executed") == 0).select(
        *groups.columns,
        F.lit(None).cast("string").alias("user_name"),
        F.lit(0).cast("bigint").alias("executed_ms"),
        F.lit(0.0).alias("own_credits"),
        F.lit(0.0).alias("own_cost"),
        F.lit(1.0).alias("_part"),
    )
    idle = {"idle_credits": F.col("_left_credits") * F.col("_part"), "idle_cost": F.col("_left_cost") * F.col("_part")}
    return borne.unionByName(nobody).withColumns(idle).select(
        *GROUP_MONTH, "user_name", "executed_ms", "own_credits", "own_cost", "idle_credits", "idle_cost",
        (F.col("own_credits") + F.col("idle_credits")).alias("total_credits"),
        (F.col("own_cost") + F.col("idle_cost")).alias("total_cost"),
    )


# Unusual days --------------------------------------------------------------------

#: Part of a day's cost by which it must also leave the baseline, as sums of doubles are never exactly equal.
ROUNDING = 1e-9


def daily_spend_anomalies(costs: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Each account's daily spend against the ``baseline_days`` days before it.

    A day is an anomaly if it lies more than ``threshold`` standard deviations off
    their mean, up or down.  Days without statements count as zero: each row fills
    the days up to the next one, so no calendar has to be joined.  The first
    ``baseline_days`` days of an account and currency have no row.
    """
    daily = costs.groupBy("account_locator", "currency", start_date()).agg(
        F.sum(F.coalesce("query_cost", F.lit(0.0))).alias("_cost")
    )
    ordered = Window.partitionBy("account_locator", "currency").orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(ordered), 1), F.col("date"))
    filled = (
        daily.withColumn("_until", until)
        .select("account_locator", "currency", "_cost", F.posexplode(F.sequence("date", "_until")).alias("_nth", "date"))
        .select("account_locator", "currency", "date", F.when(F.col("_nth") == 0, F.col("_cost")).otherwise(0.0).alias("day_cost"))
    )
    before = ordered.rowsBetween(-baseline_days, -1)
    compared = filled.withColumns({
        "baseline_mean": F.avg("day_cost").over(before),
        "baseline_stddev": F.stddev_samp("day_cost").over(before),
        "_day": F.row_number().over(ordered),
    }).where(F.col("_day") > baseline_days)
    off = F.abs(F.col("day_cost") - F.col("baseline_mean"))
    least = threshold * F.col("baseline_stddev") + ROUNDING * F.greatest(F.abs("day_cost"), F.abs("baseline_mean"))
    return compared.withColumn("is_anomaly", off > least).drop("_day")
