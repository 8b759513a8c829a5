"""Daily price operators: from a gappy rate sheet to one price per day.

Per account the rate sheet is clipped to a date range, densified to every day
of the range and usage type, filled forward (then backward) per usage and
service type, and the normal or overage variant of each usage type is picked
from the organisation's overage state of the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare import config
from creditshare.operators.balances import daily_balance_state, overage_state_by_date
from creditshare.operators.history import as_date

RATE_COLUMNS = ["account_locator", "date", "usage_type", "service_type", "effective_rate", "currency"]

#: Optional column of a rate sheet whose rows stand there once for each of several
#: load days.  Prices are then built for each day as if it were ``as_of``.
LOAD_DAY = "load_day"


def account_key(df: DataFrame) -> list[str]:
    """The key of an account's prices: the account, and the load day where there are several."""
    return [c for c in (LOAD_DAY, "account_locator") if c in df.columns]


def rate_date_ranges(rates: DataFrame, balances: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per account, the range over which daily prices are built.

    It starts at the later of the account's first rate date and the first
    balance date (the first rate date if there are no balances) and ends at
    ``as_of``.  An empty range (start after end) is kept.
    """
    first_balance = balances.select(F.min("date")).scalar()
    key = account_key(rates)
    return rates.groupBy(*key).agg(
        F.greatest(F.min("date"), first_balance).alias("start_date"),
        (F.col(LOAD_DAY) if LOAD_DAY in key else F.lit(as_date(as_of))).alias("end_date"),
    )


def _clip(rates: DataFrame, ranges: DataFrame) -> DataFrame:
    key = account_key(rates)
    columns = list(dict.fromkeys([*key, *RATE_COLUMNS]))
    return (
        rates.select(*columns)
        .join(ranges, key)
        .where(F.col("date").between(F.col("start_date"), F.col("end_date")))
        .select(*columns)
    )


def filled_rate_grid(rates: DataFrame, balances: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Gap-free grid of rate candidates per account, day, usage type and service type.

    Rates dated outside the account's range are dropped and never carry in.
    Each rate and currency is filled on its own: the day's value, else the
    latest earlier value, else the earliest later one.  The day's overage
    state (else the newest state, else false) decides ``rate_priority``: 1 when
    the rate's kind, normal or overage, matches the state.
    """
    ranges = rate_date_ranges(rates, balances, as_of)
    clipped = _clip(rates, ranges)
    account = account_key(rates)
    series_key = [*account, "usage_type", "service_type"]
    series = clipped.select(*series_key).distinct()
    grid = (
        series.join(ranges.where(F.col("start_date") <= F.col("end_date")), account)
        .select(*series_key, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    )
    stated = clipped.withColumnsRenamed({"effective_rate": "stated_rate", "currency": "stated_currency"})
    joined = grid.join(stated, [*series_key, "date"], "left")

    upto = Window.partitionBy(*series_key).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*series_key).orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def fill(c: str):
        return F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(onward))

    state = daily_balance_state(balances)
    per_date, fallback = overage_state_by_date(state)
    is_overage_rate = F.col("usage_type").startswith(config.OVERAGE_PREFIX)
    return (
        joined.select(
            *account,
            "date",
            "usage_type",
            "service_type",
            fill("stated_rate").alias("effective_rate"),
            fill("stated_currency").alias("currency"),
            F.col("stated_rate").isNotNull().alias("_stated"),
        )
        .join(F.broadcast(per_date), "date", "left")
        .withColumns(
            {
                "is_overage_rate": is_overage_rate,
                "base_usage_type": F.replace(F.col("usage_type"), F.lit(config.OVERAGE_PREFIX), F.lit("")),
                "in_overage": F.coalesce(F.col("day_in_overage"), fallback, F.lit(False)),
            }
        )
        .withColumn(
            "rate_priority",
            F.when(F.col("in_overage") == F.col("is_overage_rate"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        )
        .select(
            *account,
            "date",
            "usage_type",
            "service_type",
            "effective_rate",
            "currency",
            "is_overage_rate",
            "base_usage_type",
            "in_overage",
            "rate_priority",
            "_stated",
        )
    )


GRID_COLUMNS = [
    "account_locator",
    "date",
    "usage_type",
    "service_type",
    "effective_rate",
    "currency",
    "is_overage_rate",
    "base_usage_type",
    "in_overage",
    "rate_priority",
]


def pick_daily_rates(grid: DataFrame) -> DataFrame:
    """One price per account, day, service type and base usage type.

    The candidate whose kind matches the day's overage state wins; a lone
    candidate wins even when it does not match.  ``is_latest_rate`` marks the
    newest day of each account, service type and usage type.
    """
    account = account_key(grid)
    per_day = Window.partitionBy(*account, "date", "service_type", "base_usage_type").orderBy(
        F.col("rate_priority").desc(), F.col("usage_type")
    )
    per_series = Window.partitionBy(*account, "service_type", "base_usage_type")
    return (
        grid.withColumn("_rank", F.row_number().over(per_day))
        .where(F.col("_rank") == 1)
        .select(
            *account,
            "date",
            F.col("base_usage_type").alias("usage_type"),
            "service_type",
            "effective_rate",
            "currency",
            "is_overage_rate",
            (F.col("date") == F.max("date").over(per_series)).alias("is_latest_rate"),
        )
    )


def daily_rates(rates: DataFrame, balances: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Daily prices with overage pricing applied (see :func:`pick_daily_rates`)."""
    return pick_daily_rates(filled_rate_grid(rates, balances, as_of))


def current_rates(daily: DataFrame) -> DataFrame:
    """The newest daily price of every account, service type and usage type."""
    return daily.where(F.col("is_latest_rate")).select(
        "account_locator", "service_type", "usage_type", "date", "effective_rate", "currency", "is_overage_rate"
    )


def rate_lookup(daily: DataFrame, service_type: str, usage_type: str, prefix: str) -> DataFrame:
    """Per account and day, the price of one service and usage type."""
    return daily.where((F.col("service_type") == service_type) & (F.col("usage_type") == usage_type)).select(
        *account_key(daily),
        "date",
        F.col("effective_rate").alias(f"{prefix}_rate"),
        F.col("currency").alias(f"{prefix}_currency"),
        F.col("is_overage_rate").alias(f"{prefix}_is_overage"),
    )


def rate_changes(daily: DataFrame) -> DataFrame:
    """Days on which a daily price or its overage status changes, with the first day."""
    in_order = Window.partitionBy("account_locator", "service_type", "usage_type").orderBy("date")
    with_previous = daily.select(
        "account_locator",
        "service_type",
        "usage_type",
        "date",
        F.lag("effective_rate").over(in_order).alias("previous_rate"),
        "effective_rate",
        "is_overage_rate",
        F.lag("is_overage_rate").over(in_order).alias("_previous_overage"),
        (F.row_number().over(in_order) == 1).alias("_first"),
    )
    changed = (
        F.col("_first")
        | ~F.col("effective_rate").eqNullSafe(F.col("previous_rate"))
        | ~F.col("is_overage_rate").eqNullSafe(F.col("_previous_overage"))
    )
    return with_previous.where(changed).drop("_previous_overage", "_first")


def rate_fill_coverage(grid: DataFrame) -> DataFrame:
    """Per account and rate series: days in the grid, and how many were stated or filled."""
    return (
        grid.groupBy("account_locator", "usage_type", "service_type")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count(F.when(F.col("_stated"), 1)).alias("stated_days"),
            F.min(F.when(F.col("_stated"), F.col("date"))).alias("first_stated"),
            F.max(F.when(F.col("_stated"), F.col("date"))).alias("last_stated"),
        )
        .select(
            "account_locator",
            "usage_type",
            "service_type",
            "days",
            "stated_days",
            (F.col("days") - F.col("stated_days")).alias("filled_days"),
            "first_stated",
            "last_stated",
        )
    )
