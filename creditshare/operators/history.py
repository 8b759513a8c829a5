"""Query-history operators: deduplication, execution start and the load window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import execution_start, timestamp_at_midnight

QUERY_KEY = ["account_locator", "query_id"]

# Columns of the narrow row that the cost calculation carries.
COST_COLUMNS = [
    "account_locator",
    "query_id",
    "warehouse_id",
    "warehouse_size",
    "start_time",
    "end_time",
    "credits_used_cloud_services",
    "queued_overload_time",
    "compilation_time",
    "queued_provisioning_time",
    "queued_repair_time",
    "list_external_files_time",
]

# What pricing reads of a statement.
PRICED_COLUMNS = [
    "account_locator",
    "query_id",
    "warehouse_id",
    "start_time",
    "end_time",
    "credits_used_cloud_services",
    "execution_start_time",
    "ran_on_warehouse",
]


def midnight_utc(day: dt.date) -> dt.datetime:
    """00:00 UTC at the start of ``day`` as an aware datetime (a literal for pushdown)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def dedupe_queries(history: DataFrame) -> DataFrame:
    """Takes identical repeated deliveries of a statement once.

    Copies of a statement are identical rows with one ``query_id``, so the
    deduplication keys on the account and query id instead of comparing every
    (possibly very long) column.  Copies collapse map-side before the shuffle,
    so even a statement delivered very many times never gathers its copies in
    one task; the shuffle is hash-partitioned on the query key, which later
    joins on the same key reuse.
    """
    return history.dropDuplicates(QUERY_KEY)


def with_execution_start(queries: DataFrame) -> DataFrame:
    """Adds ``execution_start_time`` and ``ran_on_warehouse``.

    Execution starts after the queueing, compilation, provisioning, repair and
    file-listing waits; it is NULL when any of them is.  A statement ran on a
    warehouse exactly when it reports a warehouse size.
    """
    return queries.withColumns(
        {
            "execution_start_time": execution_start("start_time"),
            "ran_on_warehouse": F.col("warehouse_size").isNotNull(),
        }
    )


def execution_start_times(history: DataFrame) -> DataFrame:
    """One row per logged statement with its execution start and warehouse flag."""
    narrow = history.select(*COST_COLUMNS)
    return with_execution_start(dedupe_queries(narrow)).select(
        "account_locator",
        "query_id",
        "warehouse_id",
        "ran_on_warehouse",
        "start_time",
        "execution_start_time",
        "end_time",
    )


def filter_load_window(
    history: DataFrame,
    horizon: DataFrame,
    as_of: dt.date | str,
    lower_bounds: DataFrame | None = None,
    lowest_bound: dt.datetime | None = None,
) -> DataFrame:
    """Rows eligible for one cost load, before deduplication.

    Keeps ``lower_bound < end_time < as_of 00:00 UTC`` and ``end_time <=`` the
    account's metering horizon.  ``lower_bounds`` holds one ``lower_bound`` per
    account (the account's watermark); accounts missing from it start at the
    epoch.  ``lowest_bound``, the smallest of those bounds, is applied as a
    literal so that it reaches the Parquet scan.  ``horizon`` has one row per
    account; callers that know it is small mark it for broadcasting, which
    spares the history a shuffle.
    """
    cutoff = midnight_utc(as_date(as_of))
    lowest = lowest_bound or config.EPOCH
    rows = history.where(F.col("end_time") < F.lit(cutoff))
    rows = rows.where(F.col("end_time") > F.lit(lowest))
    if config.HISTORY_END_DATE_COLUMN in history.columns:
        # A history stored in end-date folders: skip the folders outside the window.
        margin = dt.timedelta(days=config.END_DATE_MARGIN_DAYS)
        rows = rows.where(
            F.col(config.HISTORY_END_DATE_COLUMN).between(
                F.lit(lowest.date() - margin), F.lit(as_date(as_of) + margin)
            )
        )
    if lower_bounds is not None:
        rows = rows.join(lower_bounds.select("account_locator", "lower_bound"), "account_locator", "left")
        rows = rows.where(F.col("end_time") > F.coalesce(F.col("lower_bound"), F.lit(config.EPOCH))).drop("lower_bound")
    rows = rows.join(horizon.select("account_locator", "horizon"), "account_locator")
    return rows.where(F.col("end_time") <= F.col("horizon")).drop("horizon")


def queries_in_load_window(
    history: DataFrame,
    horizon: DataFrame,
    as_of: dt.date | str,
    lower_bounds: DataFrame | None = None,
    lowest_bound: dt.datetime | None = None,
) -> DataFrame:
    """The deduplicated narrow rows of one cost load (see :func:`filter_load_window`)."""
    rows = filter_load_window(history.select(*COST_COLUMNS), horizon, as_of, lower_bounds, lowest_bound)
    return dedupe_queries(rows)


def cutoff_column(as_of: dt.date | str):
    """The load cutoff, 00:00 UTC of ``as_of``, as a column."""
    return timestamp_at_midnight(F.lit(as_date(as_of)))
