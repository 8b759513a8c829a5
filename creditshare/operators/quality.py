"""Validation of the raw feeds: repeated deliveries and malformed rows set aside.

Identical copies are counted by grouping on every column (collapsed map-side
before the shuffle), and every distinct stored row gets the list of checks it
fails; the other checks are row-local expressions.  The flagged rows are
written once, split by status into a clean table (one copy of each row that
fails none of the other checks) and a quarantine table (the failing and the
repeated rows with their number of copies and their check names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditshare.functions import EXECUTION_WAITS, execution_start
from creditshare.functions.columns import MICROS_PER_HOUR

HISTORY_KEY = ["account_locator", "query_id"]
METERING_KEY = ["account_locator", "warehouse_id", "start_time"]
CREDIT_COLUMNS = ("credits_used", "credits_used_compute", "credits_used_cloud_services")

CLEAN = "clean"
QUARANTINED = "quarantined"


def _checks(named: list[tuple[str, Column]]) -> Column:
    """Names of the failing checks of a row, as an array (empty when none fails)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]), lambda c: c.isNotNull())


def _flag(rows: DataFrame, named: list[tuple[str, Column]]) -> DataFrame:
    """Distinct stored rows with their number of ``copies``, failed checks and status.

    A row whose only fault is that it was delivered repeatedly has two rows
    here: a clean one, and a quarantined one that records the repetition.

    Identical copies are counted by grouping on every column; the grouping
    runs map-side first, so a row delivered very many times collapses before
    the shuffle instead of gathering its copies in one task.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    repeated = F.col("copies") > 1
    flagged = counted.withColumn("failed_checks", _checks([("repeated_row", repeated), *named]))
    only_repeated = repeated & (F.size("failed_checks") == 1)
    statuses = (
        F.when(F.size("failed_checks") == 0, F.array(F.lit(CLEAN)))
        .when(only_repeated, F.array(F.lit(CLEAN), F.lit(QUARANTINED)))
        .otherwise(F.array(F.lit(QUARANTINED)))
    )
    return flagged.withColumn("row_status", F.explode(statuses))


def flag_history_rows(history: DataFrame) -> DataFrame:
    """Query-history rows with ``failed_checks`` and ``row_status``.

    Checks: ``repeated_row`` (a further copy of a stored row), ``no_end_time``,
    ``null_wait`` (one of the five execution waits is NULL),
    ``waits_after_end`` (execution starts after ``end_time``) and
    ``warehouse_without_id`` (a warehouse size without a warehouse id).
    """
    any_null_wait = F.lit(False)
    for w in EXECUTION_WAITS:
        any_null_wait = any_null_wait | F.col(w).isNull()
    named = [
        ("no_end_time", F.col("end_time").isNull()),
        ("null_wait", any_null_wait),
        ("waits_after_end", F.coalesce(execution_start("start_time") > F.col("end_time"), F.lit(False))),
        ("warehouse_without_id", F.col("warehouse_size").isNotNull() & F.col("warehouse_id").isNull()),
    ]
    return _flag(history, named)


def flag_metering_rows(metering: DataFrame) -> DataFrame:
    """Metering rows with ``failed_checks`` and ``row_status``.

    Checks: ``repeated_row``, ``null_cloud_credits``, ``not_on_the_hour``
    (``start_time`` is not a whole UTC hour), ``not_one_hour`` (``end_time``
    is not one hour after ``start_time``) and ``negative_credits``.
    """
    negative = F.lit(False)
    for c in CREDIT_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    length = F.unix_micros("end_time") - F.unix_micros("start_time")
    named = [
        ("null_cloud_credits", F.col("credits_used_cloud_services").isNull()),
        ("not_on_the_hour", F.pmod(F.unix_micros("start_time"), F.lit(MICROS_PER_HOUR)) != 0),
        ("not_one_hour", F.coalesce(length != F.lit(MICROS_PER_HOUR), F.lit(True))),
        ("negative_credits", negative),
    ]
    return _flag(metering, named)


def failed_check_counts(quarantined: DataFrame, key: list[str]) -> DataFrame:
    """Per row key and failed check, the number of stored rows affected.

    A repeated row affects its copies beyond the first; any other check
    affects every stored copy of a failing row.
    """
    affected = F.when(F.col("check_name") == "repeated_row", F.col("copies") - 1).otherwise(F.col("copies"))
    return (
        quarantined.select(*key, "copies", F.explode("failed_checks").alias("check_name"))
        .groupBy(*key, "check_name")
        .agg(F.sum(affected).alias("rows_affected"))
    )
