"""Cutting statements into clock-hour slices and sharing out each warehouse-hour.

A range join of statements against an hour spine would be planned as a
nested-loop join.  Instead each statement's own hour range is expanded with
``sequence`` and ``explode``, which is linear in the number of slices and
needs no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import (
    div0,
    epoch_hour,
    hour_start_of,
    last_epoch_hour_before,
    millis_between,
)
from creditshare.operators.history import as_date

WAREHOUSE_HOUR = ["account_locator", "warehouse_id", "hour_start"]

# What every slice holds besides the columns it is told to carry.
SLICE_COLUMNS = [
    "account_locator", "query_id", "warehouse_id", "hour_start", "hour_end", "slice_ms", "execution_start_time", "end_time",
]


def spine_hours(as_of: dt.date | str, lookback_days: int = config.HOUR_LOOKBACK_DAYS) -> tuple[int, int]:
    """First and last epoch hour of the spine that ends at midnight after ``as_of``."""
    day = as_date(as_of) + dt.timedelta(days=1)
    end = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) // 3600
    return end - 24 * lookback_days, end - 1


def split_into_hours(
    queries: DataFrame,
    as_of: dt.date | str | None = None,
    lookback_days: int = config.HOUR_LOOKBACK_DAYS,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per warehouse statement and clock hour it executed in.

    A statement gets the hours ``h`` with ``floor_hour(execution_start) <= h <
    end_time``; with ``as_of`` the hours are also limited to the
    ``lookback_days`` before the midnight that follows ``as_of``.
    ``slice_ms`` counts the milliseconds from ``max(execution_start, h)`` to
    ``min(end_time, h + 1 hour)``: 0 for a zero-length run and negative when
    execution starts after ``end_time`` within the hour.  ``carry`` names
    further columns of ``queries`` to keep on every slice.
    """
    carry = carry or []
    first = epoch_hour("execution_start_time")
    last = last_epoch_hour_before("end_time")
    if as_of is not None:
        spine_first, spine_last = spine_hours(as_of, lookback_days)
        first = F.greatest(first, F.lit(spine_first))
        last = F.least(last, F.lit(spine_last))
    ranged = (
        queries.where(
            F.col("ran_on_warehouse")
            & F.col("execution_start_time").isNotNull()
            & F.col("end_time").isNotNull()
        )
        .withColumns({"_first_h": first, "_last_h": last})
        .where(F.col("_first_h") <= F.col("_last_h"))
    )
    slices = ranged.select(
        "account_locator",
        "query_id",
        "warehouse_id",
        "execution_start_time",
        "end_time",
        *carry,
        F.explode(F.sequence("_first_h", "_last_h")).alias("_h"),
    )
    hour_start = hour_start_of(F.col("_h"))
    hour_end = hour_start_of(F.col("_h") + 1)
    return slices.select(
        "account_locator",
        "query_id",
        "warehouse_id",
        hour_start.alias("hour_start"),
        hour_end.alias("hour_end"),
        millis_between(
            F.greatest("execution_start_time", hour_start), F.least("end_time", hour_end)
        ).alias("slice_ms"),
        "execution_start_time",
        "end_time",
        *carry,
    )


# Warehouse-hour key in which a NULL warehouse id is one group of its own, so
# that joins on it are plain equi-joins.
HOUR_GROUP = ["account_locator", "_wh", "_wh_null", "hour_start"]


def with_hour_group(rows: DataFrame) -> DataFrame:
    """Adds the NULL-safe warehouse-hour key columns ``_wh`` and ``_wh_null``."""
    return rows.withColumns(
        {"_wh": F.coalesce(F.col("warehouse_id"), F.lit(0).cast("bigint")), "_wh_null": F.col("warehouse_id").isNull()}
    )


def hour_totals(slices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Milliseconds executed per warehouse-hour, summed within tasks before they are shuffled.

    ``by`` names slice columns whose values each get totals of their own.
    """
    return with_hour_group(slices).groupBy(*HOUR_GROUP, *by).agg(F.sum("slice_ms").alias("hour_total_ms"))


def hour_shares(slices: DataFrame, totals: DataFrame | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``hour_total_ms`` and ``share``, the slice's part of its warehouse-hour.

    The share is 0 when the hour's total is 0.  ``totals`` may hold further
    columns per warehouse-hour, or only some hours; by default all hours of the
    slices.  Slices meet the totals in one join: adaptive execution broadcasts
    a small table of totals, and otherwise splits a busy hour over several tasks.
    """
    joined = with_hour_group(slices).join(hour_totals(slices, by) if totals is None else totals, [*HOUR_GROUP, *by])
    return joined.withColumn("share", div0(F.col("slice_ms"), F.col("hour_total_ms")))
