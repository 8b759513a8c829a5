"""Contract-balance operators: the organisation's daily overage state.

The balance table is organisation-wide and has at most one row per day and
contract, so everything derived from it is bounded by the length of the
calendar and is broadcast where it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BALANCE_PARTS = (
    "free_usage_balance",
    "capacity_balance",
    "on_demand_consumption_balance",
    "rollover_balance",
)


def daily_balance_state(balances: DataFrame) -> DataFrame:
    """Each balance date's deciding contract, remaining balance and overage state.

    The highest contract number decides a date; a NULL contract number ranks
    above every number.  The balance is the sum of its four parts (NULL if one
    is NULL) and a negative sum means overage.  ``is_latest`` marks the newest
    date of the table.
    """
    by_date = Window.partitionBy("date").orderBy(F.col("contract_number").desc_nulls_first())
    deciding = (
        balances.withColumn("_rank", F.row_number().over(by_date))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    remaining = F.col(BALANCE_PARTS[0])
    for part in BALANCE_PARTS[1:]:
        remaining = remaining + F.col(part)
    newest = balances.select(F.max("date")).scalar()
    return deciding.select(
        "date",
        "contract_number",
        remaining.alias("remaining_balance"),
        (remaining < 0).alias("is_account_in_overage"),
        (F.col("date") == newest).alias("is_latest"),
    )


def latest_overage_state(state: DataFrame) -> Column:
    """The overage state of the newest balance date, as a scalar column."""
    return state.where(F.col("is_latest")).select("is_account_in_overage").scalar()


def overage_state_by_date(state: DataFrame) -> tuple[DataFrame, Column]:
    """Per-date overage states and the fallback state for dates without one."""
    per_date = state.select("date", F.col("is_account_in_overage").alias("day_in_overage"))
    return per_date, latest_overage_state(state)


def overage_periods(balances: DataFrame) -> DataFrame:
    """Maximal runs of consecutive days in overage.

    Every date from the first to the last balance date gets a state: its own
    overage flag, else that of the newest date, else false.  Runs are found
    with the gaps-and-islands rule: in a run, the date minus its position in
    the ordered run dates is constant.
    """
    state = daily_balance_state(balances)
    per_date, fallback = overage_state_by_date(state)
    bounds = balances.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("date"))
    flagged = days.join(F.broadcast(per_date), "date", "left").select(
        "date",
        F.coalesce(F.col("day_in_overage"), fallback, F.lit(False)).alias("in_overage"),
        F.col("day_in_overage").isNotNull().alias("stated"),
    )
    # The calendar is bounded (one row per day), so one ordered window is cheap.
    in_order = Window.orderBy("date")
    runs = flagged.where("in_overage").withColumn(
        "run", F.date_sub(F.col("date"), F.row_number().over(in_order).cast("int"))
    )
    return runs.groupBy("run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("stated"), 1)).alias("stated_days"),
    ).drop("run")
