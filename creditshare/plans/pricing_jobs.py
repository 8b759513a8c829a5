"""Jobs of the pricing core: each reads a tables folder and returns one result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame; no result is collected.  Intermediates that a plan reads several times
are stored while it is built.  ``as_of`` is the load day:
statements that ended before 00:00 UTC of that day are priced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructField, StructType

from creditshare import config
from creditshare.operators import allocation, balances, enrich, history, metering, rates
from creditshare.plans.costing import CostModel
from creditshare.plans.session import materialize, prepare_session, run_folder
from creditshare.sources import Tables
from creditshare.sources.buckets import append_to_buckets, open_buckets


def cost_model(spark: SparkSession, tables_dir: str, as_of: dt.date | str = config.DEFAULT_AS_OF, **kw) -> CostModel:
    """The cost model of a default load (every account from the epoch) at ``as_of``."""
    prepare_session(spark)
    return CostModel(Tables(spark, tables_dir), history.as_date(as_of), **kw)


# Statements and their execution -------------------------------------------

def execution_start_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each logged statement began executing, and whether it used a warehouse."""
    prepare_session(spark)
    return history.execution_start_times(Tables(spark, tables_dir).query_history)


def query_unit_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gigabyte and second conversions of every logged statement's sizes and durations."""
    prepare_session(spark)
    raw = Tables(spark, tables_dir).query_history
    needed = {"account_locator", "query_id", "warehouse_size", "percentage_scanned_from_cache"}
    needed |= set(enrich.DURATIONS) | {src for src, _ in enrich.GIGABYTES}
    clean = history.dedupe_queries(raw.select(*sorted(needed)))
    return enrich.query_unit_metrics(clean)


def queries_in_load_window(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Statements eligible for a load: ended after the watermark, before the cutoff, and metered."""
    m = cost_model(spark, tables_dir, as_of)
    return m.batch.select(
        "account_locator", "query_id", "warehouse_id", "warehouse_size", "start_time", "end_time",
        "credits_used_cloud_services",
    )


# Hours and shares -----------------------------------------------------------

def query_hour_slices(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Clock-hour slices of the batch's warehouse statements with executed milliseconds."""
    m = cost_model(spark, tables_dir, as_of)
    return m.slices.select("account_locator", "query_id", "warehouse_id", "hour_start", "hour_end", "slice_ms")


def warehouse_hour_shares(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Each slice's share of its warehouse-hour among the batch's statements."""
    m = cost_model(spark, tables_dir, as_of)
    return m.shares.select(
        "account_locator", "query_id", "warehouse_id", "hour_start", "slice_ms", "hour_total_ms", "share"
    )


def priced_hour_slices(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Slices priced with their hour's metered credits and the start day's compute rate."""
    m = cost_model(spark, tables_dir, as_of)
    return m.priced.select(
        "account_locator", "query_id", "warehouse_id", "hour_start", "share", "hour_credits", "compute_rate",
        "allocated_credits", "allocated_cost", "hour_cost",
    )


# Costs ------------------------------------------------------------------------

def compute_cost_per_query(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Time-weighted compute credits and cost per warehouse statement of the batch."""
    return cost_model(spark, tables_dir, as_of).compute_costs


def zero_compute_queries(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Statements of the batch that used no warehouse, with zero compute cost."""
    return cost_model(spark, tables_dir, as_of).zero_compute


def cloud_services_cost_per_query(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Each statement's share of its day's billable cloud-services credits, priced."""
    return cost_model(spark, tables_dir, as_of).cloud.select(*allocation.CLOUD_COLUMNS)


def cost_per_query(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Compute plus cloud-services cost and credits of every statement of the batch."""
    return cost_model(spark, tables_dir, as_of).costs


def enrich_query_history(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The batch's history rows with their costs and unit conversions (87 columns)."""
    return cost_model(spark, tables_dir, as_of).enriched


def enrich_bucketed_history(
    spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, table: str | None = None, buckets: int = 64
) -> DataFrame:
    """The priced history, its wide rows read from buckets of the statement key and never shuffled.

    ``table`` names an open table of :mod:`creditshare.sources.buckets` that holds the
    history.  Without it the history is first stored in a new one, which pays off
    only when several loads read it.
    """
    prepare_session(spark)
    if table is None:
        folder = run_folder(spark, "query_history")
        table = folder.rsplit("/", 1)[1].replace("-", "_")
        open_buckets(spark, table, folder, buckets)
        append_to_buckets(Tables(spark, tables_dir).query_history, table, buckets)
    return cost_model(spark, tables_dir, as_of, history_rows=spark.table(table)).enriched


def unallocated_warehouse_credits(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Metered warehouse-hours no statement of the batch ran in: credits charged to nobody."""
    return cost_model(spark, tables_dir, as_of).unallocated


# Metering -----------------------------------------------------------------------

def metering_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, the latest metered time."""
    prepare_session(spark)
    return metering.metering_horizon(Tables(spark, tables_dir).warehouse_metering)


def daily_billable_credits(
    spark: SparkSession, tables_dir: str, allowance: float = config.CLOUD_SERVICES_ALLOWANCE
) -> DataFrame:
    """Per account and day: metered credits and the cloud credits above the allowance."""
    prepare_session(spark)
    clean = metering.dedupe_metering(Tables(spark, tables_dir).warehouse_metering)
    return metering.daily_billable_credits(clean, allowance)


def metering_gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours missing from each warehouse's metering, with the statements that ran in them."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return metering.metering_gap_hours(t.warehouse_metering, t.query_history)


# Balances and rates -------------------------------------------------------------

def daily_balance_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each balance date's deciding contract, remaining balance and overage state."""
    prepare_session(spark)
    return balances.daily_balance_state(Tables(spark, tables_dir).remaining_balance_daily)


def overage_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of consecutive days the organisation spends in overage."""
    prepare_session(spark)
    return balances.overage_periods(Tables(spark, tables_dir).remaining_balance_daily)


def rate_date_ranges(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per account, the date range over which daily prices are built."""
    return cost_model(spark, tables_dir, as_of).rate_ranges


def filled_rate_grid(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Gap-free grid of rate candidates with overage flags and priority."""
    return cost_model(spark, tables_dir, as_of).rate_grid.select(*rates.GRID_COLUMNS)


def write_daily_rates(daily: DataFrame, target: str, as_of: dt.date, accounts: DataFrame | None = None) -> None:
    """Writes daily rates as a table replaced per account and load day.

    ``accounts`` are those the run covers, by default every account stored for
    the day.  One that has no prices any more gets a row without a date, which
    replaces its old prices and is skipped by readers.

    The table is partitioned by ``as_of`` and ``account_locator``; dynamic
    partition overwrite replaces exactly the partitions written, so a rerun
    for some accounts leaves the others untouched.  Rates are small per
    account (days times rate series), so each account's rows are gathered
    into one task and written as one file.
    """
    covered = _stored_accounts(daily.sparkSession, target, as_of) if accounts is None else accounts
    if covered is not None:
        emptied = covered.select("account_locator").join(daily, "account_locator", "left_anti")
        daily = daily.unionByName(emptied, allowMissingColumns=True)
    (
        daily.withColumn("as_of", F.lit(as_of))
        .repartition("account_locator")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of", "account_locator")
        .parquet(target)
    )


def _stored_accounts(spark: SparkSession, target: str, as_of: dt.date) -> DataFrame | None:
    """Accounts with a folder for the load day, stored apart from the table; None before the first write."""
    try:
        stored = _read_rates_table(spark, target, as_of)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return materialize(stored.select("account_locator").distinct())


def read_daily_rates(spark: SparkSession, target: str, as_of: dt.date) -> DataFrame:
    """The daily rates stored for one load day, in their column order."""
    return _read_rates_table(spark, target, as_of).where("date is not null").select(
        "account_locator", "date", "usage_type", "service_type", "effective_rate", "currency",
        "is_overage_rate", "is_latest_rate",
    )


def _read_rates_table(spark: SparkSession, target: str, as_of: dt.date) -> DataFrame:
    schema = StructType(
        [
            StructField("date", DateType()),
            StructField("usage_type", StringType()),
            StructField("service_type", StringType()),
            StructField("effective_rate", DoubleType()),
            StructField("currency", StringType()),
            StructField("is_overage_rate", BooleanType()),
            StructField("is_latest_rate", BooleanType()),
            StructField("as_of", DateType()),
            StructField("account_locator", StringType()),
        ]
    )
    # Declared, so partition values (account codes, days) are never re-typed by inference.
    return spark.read.schema(schema).parquet(target).where(F.col("as_of") == F.lit(as_of))


def daily_rates(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """One price per account, day, service and usage type, stored and read back.

    ``target`` is the rates table; by default a new folder under the
    checkpoint folder.
    """
    m = cost_model(spark, tables_dir, as_of)
    target = target or run_folder(spark, "daily_rates")
    write_daily_rates(m.daily_rates, target, m.as_of)
    return read_daily_rates(spark, target, m.as_of)


def current_rates(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The newest daily price of every account, service and usage type."""
    return cost_model(spark, tables_dir, as_of).current_rates


def rate_changes(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Days on which an account's daily price or overage status changes."""
    return rates.rate_changes(cost_model(spark, tables_dir, as_of).daily_rates)


def rate_fill_coverage(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Stated versus filled days of each account's rate series."""
    return rates.rate_fill_coverage(cost_model(spark, tables_dir, as_of).rate_grid)
