"""When warehouses were executing statements: peak concurrency and suspension.

A statement executes from its execution start up to, but not including, its end.
Executions are first cut at midnight (UTC), so the work on a busy warehouse is
spread over its days.  Each day is then reduced to few rows before days of one
warehouse meet: a level per moment at which it changes, or stretches of activity
that are at least a shortest idle time apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.functions.columns import MICROS_PER_DAY, floor_div
from creditshare.operators.history import COST_COLUMNS, dedupe_queries, with_execution_start

WAREHOUSE = ["account_locator", "warehouse_id"]
WAREHOUSE_DAY = [*WAREHOUSE, "day"]
IDLE_TIMEOUTS = (60, 300, 600, 1800)
MICROS = 1_000_000


def daily_executions(history: DataFrame) -> DataFrame:
    """One row per warehouse statement and UTC day it executed on.

    ``day`` counts from the epoch; ``begins`` and ``ends`` are microseconds since the
    epoch, within that day.  Statements without a warehouse id, or that didn't
    execute for any time, have no rows.
    """
    ran = with_execution_start(dedupe_queries(history.select(*COST_COLUMNS))).where(
        F.col("ran_on_warehouse") & F.col("warehouse_id").isNotNull() & (F.col("execution_start_time") < F.col("end_time"))
    )
    begins, ends = F.unix_micros("execution_start_time"), F.unix_micros("end_time")
    days = F.sequence(floor_div(begins, MICROS_PER_DAY), floor_div(ends - 1, MICROS_PER_DAY))
    pieces = ran.select(*WAREHOUSE, begins.alias("_begins"), ends.alias("_ends"), F.explode(days).alias("day"))
    return pieces.select(
        *WAREHOUSE_DAY,
        F.greatest("_begins", F.col("day") * MICROS_PER_DAY).alias("begins"),
        F.least("_ends", (F.col("day") + 1) * MICROS_PER_DAY).alias("ends"),
    )


def peak_concurrency(executions: DataFrame) -> DataFrame:
    """Per warehouse and day, the most statements executing at one moment, when first, and for how long in all.

    Starts and ends at one moment are added up before the shuffle, so statements
    that follow each other without a gap don't overlap, and a day has at most one
    row per moment.
    """
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = (
        executions.select(*WAREHOUSE_DAY, F.explode(F.array(change("begins", 1), change("ends", -1))).alias("c"))
        .groupBy(*WAREHOUSE_DAY, F.col("c.at").alias("at"))
        .agg(F.sum("c.by").alias("by"))
    )
    order = Window.partitionBy(*WAREHOUSE_DAY).orderBy("at")
    levels = changes.select(
        *WAREHOUSE_DAY, "at", F.sum("by").over(order).alias("level"), (F.lead("at").over(order) - F.col("at")).alias("lasts")
    )
    per_level = levels.groupBy(*WAREHOUSE_DAY, "level").agg(F.min("at").alias("first"), F.sum("lasts").alias("lasts"))
    top = per_level.groupBy(*WAREHOUSE_DAY).agg(F.max(F.struct("level", "first", "lasts")).alias("top"))
    return top.select(
        *WAREHOUSE,
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        F.col("top.level").alias("peak_queries"),
        F.timestamp_micros("top.first").alias("peak_start"),
        (F.col("top.lasts") / MICROS).alias("peak_s"),
    )


def busy_stretches(executions: DataFrame, shortest_gap: int) -> DataFrame:
    """Per warehouse and day, stretches of activity with longer gaps than ``shortest_gap`` microseconds between them.

    ``executing`` counts the microseconds of a stretch in which at least one
    statement executes, however many there are.  The number of stretches is
    bounded by the length of the day, not by the number of statements.
    """
    order = Window.partitionBy(*WAREHOUSE_DAY).orderBy("begins", "ends")
    until = F.max("ends").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = executions.withColumn("_until", F.coalesce(until, F.col("begins")))
    parted = placed.select(
        *WAREHOUSE_DAY, "begins", "ends",
        F.greatest(F.col("ends") - F.greatest("begins", "_until"), F.lit(0)).alias("adds"),
        F.sum(F.when(F.col("begins") - F.col("_until") > shortest_gap, 1).otherwise(0)).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("_stretch"),
    )
    return parted.groupBy(*WAREHOUSE_DAY, "_stretch").agg(
        F.min("begins").alias("begins"), F.max("ends").alias("ends"), F.sum("adds").alias("executing")
    ).drop("_stretch")


def auto_suspend_what_if(executions: DataFrame, idle_timeouts: Sequence[int] = IDLE_TIMEOUTS) -> DataFrame:
    """How long each warehouse would run, and how often resume, if it suspended after each of ``idle_timeouts`` seconds.

    It resumes when a statement starts executing while it is off, and suspends
    once none has executed for the timeout; a statement that starts at that very
    moment keeps it running.  The last idle time counts too.  Activity is merged
    once, for all timeouts.
    """
    timeouts = sorted(set(idle_timeouts))
    stretches = busy_stretches(executions, timeouts[0] * MICROS)
    order = Window.partitionBy(*WAREHOUSE).orderBy("begins")
    gaps = stretches.withColumn("gap", F.coalesce(F.col("begins") - F.lag("ends").over(order), F.lit(0)))
    per_timeout = lambda t: F.struct(
        F.lit(t).cast("bigint").alias("idle_timeout_s"),
        (F.count(F.when(F.col("gap") > t * MICROS, 1)) + 1).alias("resumes"),
        (F.sum(F.col("ends") - F.col("begins") + F.least("gap", F.lit(t * MICROS))) + t * MICROS).alias("running"),
    )
    totals = gaps.groupBy(*WAREHOUSE).agg(
        F.sum("executing").alias("executing"), *[per_timeout(t).alias(f"_{k}") for k, t in enumerate(timeouts)]
    )
    each = totals.select(*WAREHOUSE, "executing", F.explode(F.array(*[f"_{k}" for k in range(len(timeouts))])).alias("t"))
    return each.select(
        *WAREHOUSE, "t.idle_timeout_s", "t.resumes",
        (F.col("t.running") / MICROS).alias("running_s"),
        (F.col("executing") / MICROS).alias("executing_s"),
        ((F.col("t.running") - F.col("executing")) / MICROS).alias("idle_s"),
    )
