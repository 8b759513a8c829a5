"""Trends: when balances run out, and statements that a new platform release made slower."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare.functions import normalize_statement

BALANCES = ("free_usage_balance", "capacity_balance", "on_demand_consumption_balance", "rollover_balance")
CONTRACT = ["organization_name", "contract_number"]
#: Standard errors to each side of the slope that the range covers (95% of a normal distribution).
RANGE = 1.96
#: Days ahead beyond which a date can't be written.
LAST_DAY = 2_900_000


def _total(points: str, value) -> Column:
    return F.aggregate(points, F.lit(0.0), lambda total, point: total + value(point))


def balance_run_out_forecast(balances: DataFrame, lookback_days: int = 28) -> DataFrame:
    """For each contract and day with a balance, when it runs out at the pace of the last ``lookback_days`` days.

    The pace is the slope of a least-squares line through the balances of those
    days; days without one are not filled in.  ``change_low`` and ``change_high``
    bound it.  There is no forecast for a balance that doesn't fall or is already
    used up.
    """
    balance = sum((F.col(c) for c in BALANCES[1:]), F.col(BALANCES[0]))
    known = balances.where(F.col("contract_number").isNotNull()).select(*CONTRACT, "date", balance.alias("balance"))
    known = known.where(F.col("balance").isNotNull()).dropDuplicates([*CONTRACT, "date"])
    day = F.unix_date("date").cast("double")
    recent = Window.partitionBy(*CONTRACT).orderBy(F.unix_date("date")).rangeBetween(1 - lookback_days, 0)
    # At most lookback_days points; they are centred before anything is multiplied.
    fitted = known.withColumn("_points", F.collect_list(F.struct(day.alias("x"), F.col("balance").alias("y"))).over(recent))
    fitted = fitted.withColumn("points", F.size("_points").cast("bigint"))
    fitted = fitted.withColumns({"_x": _total("_points", lambda p: p["x"]) / F.col("points"), "_y": _total("_points", lambda p: p["y"]) / F.col("points")})
    fitted = fitted.withColumns({
        "_xx": _total("_points", lambda p: (p["x"] - F.col("_x")) * (p["x"] - F.col("_x"))),
        "_xy": _total("_points", lambda p: (p["x"] - F.col("_x")) * (p["y"] - F.col("_y"))),
    }).withColumn("daily_change", F.when(F.col("points") > 1, F.col("_xy") / F.col("_xx")))
    off = lambda p: p["y"] - F.col("_y") - F.col("daily_change") * (p["x"] - F.col("_x"))
    error = F.when(F.col("points") > 2, F.sqrt(_total("_points", lambda p: off(p) * off(p)) / (F.col("points") - 2) / F.col("_xx")))
    ranged = fitted.withColumn("_error", error).withColumns({
        "change_low": F.col("daily_change") - RANGE * F.col("_error"), "change_high": F.col("daily_change") + RANGE * F.col("_error"),
    })
    left = lambda change: F.when((F.col(change) < 0) & (F.col("balance") >= 0), F.col("balance") / -F.col(change))
    forecast = ranged.withColumns({
        "days_left": left("daily_change"), "days_left_min": left("change_low"), "days_left_max": left("change_high"),
    })
    # A whole number of days stays one, whatever the last digits of the slope are.
    whole_days = F.ceil(F.col("days_left") * (1 - 1e-12)).cast("int")
    run_out = F.when(F.col("days_left") < LAST_DAY, F.date_add("date", whole_days))
    return forecast.select(
        *CONTRACT, "date", "balance", "points", "daily_change", "change_low", "change_high",
        "days_left", "days_left_min", "days_left_max", run_out.alias("run_out_date"),
    )


def statement_shape(text: Column | str) -> Column:
    """Statement text without regard to case, white space, the numbers it holds and the length of lists of them."""
    numbers = F.regexp_replace(normalize_statement(text), "[0-9]+", "?")
    return F.regexp_replace(numbers, r"(?<=\?)[, ]*\?", "")


def release_slowdowns(history_clean: DataFrame) -> DataFrame:
    """Median run times of recurring statements under each account's latest two releases.

    Releases are ordered by when an account first ran a successful warehouse
    statement under them.  Statements are compared by :func:`statement_shape`.
    """
    runs = history_clean.where(
        (F.col("execution_status") == "SUCCESS") & F.col("warehouse_size").isNotNull()
        & F.col("release_version").isNotNull() & F.col("execution_time").isNotNull()
    )
    first = runs.groupBy("account_locator", "release_version").agg(F.min("start_time").alias("since"))
    latest = Window.partitionBy("account_locator").orderBy(F.desc("since"), F.desc("release_version"))
    releases = (
        first.withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= 2)
        .groupBy("account_locator")
        .agg(*[F.max(F.when(F.col("_nth") == n, F.col("release_version"))).alias(name) for n, name in ((2, "old_release"), (1, "new_release"))])
        .where(F.col("old_release").isNotNull())
    )
    compared = runs.join(releases, "account_locator").where(F.col("release_version").isin(F.col("old_release"), F.col("new_release")))
    under = lambda release: F.when(F.col("release_version") == F.col(release), F.col("execution_time"))
    medians = compared.groupBy(
        "account_locator", "warehouse_size", statement_shape("query_text").alias("statement"), "old_release", "new_release"
    ).agg(
        F.count(under("old_release")).alias("old_runs"), F.count(under("new_release")).alias("new_runs"),
        F.median(under("old_release")).alias("old_median_ms"), F.median(under("new_release")).alias("new_median_ms"),
    )
    slowdown = F.when(F.col("old_median_ms") != 0, F.col("new_median_ms") / F.col("old_median_ms"))
    return medians.where((F.col("old_runs") > 0) & (F.col("new_runs") > 0)).withColumn("slowdown", slowdown)
