"""Settling what the running load charged: lost statements priced later, and corrections of wrong charges.

The running load prices each statement once, with what had arrived by then.  It
misses statements that arrive behind their account's watermark or have no price
yet, and it shares out an hour or a day anew for each load that meets it.  Both
jobs compare its table with the costs of the whole history priced together; with
their results, an account's charges add up to those costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import timestamp_at_midnight
from creditshare.operators import loads
from creditshare.operators.history import QUERY_KEY, as_date
from creditshare.plans import load_jobs, pricing_jobs
from creditshare.plans.session import materialize, run_folder
from creditshare.plans.stream_jobs import first_arrivals, stream_incremental_cost_load
from creditshare.sources import Tables

#: Days between the loads of the running load, where this module has to run it.
LOAD_EVERY_DAYS = 28
#: Request id of the load that catches up.
CATCH_UP_REQUEST = -1


def late_query_catch_up(
    spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, target: str | None = None, load_every_days: int = LOAD_EVERY_DAYS
) -> DataFrame:
    """Loads the statements that the running load lost, and returns their costs and why they were lost.

    ``target`` is the folder of a running load, which first reads what has come
    since; by default a new one reads the whole feed.  The priced history is the
    record of what has been loaded, so a second call appends nothing.  ``reason`` is
    ``not_arrived`` without an arrival, ``late`` if the account's watermark had passed
    the statement's end when the load that covers its arrival began, and ``dropped``
    if that load had no price for it.
    """
    root = target or run_folder(spark, "settled_load")
    stream_incremental_cost_load(spark, tables_dir, root, as_of=as_of, load_every_days=load_every_days)
    t = Tables(spark, tables_dir)
    tables = load_jobs.LoadTables.under(root)
    running = load_jobs.read_audit_table(spark, tables).where((F.col("request_id") >= 0) & (F.col("status") == "loaded"))
    bounds = materialize(running.select("account_locator", "upper_bound", "lower_bound"))
    accounts = sorted(r[0] for r in loads.history_account_codes(t.database_catalog).collect())
    load_jobs.run_load_request(spark, t, tables, CATCH_UP_REQUEST, as_date(as_of), accounts, [], catch_up=True)

    caught_up = load_jobs.appended_rows(spark, tables).select(*load_jobs.DIRECT_COLUMNS)
    arrived = caught_up.join(first_arrivals(t.history_arrivals), "query_id", "left")
    # The load that covers an arrival is the first one after it, or else the last.
    days = materialize(bounds.agg(F.collect_set("upper_bound").alias("_days")))
    covering = F.coalesce(F.array_min(F.filter("_days", lambda day: day > F.col("arrived_at"))), F.array_max("_days"))
    watermark = bounds.groupBy("account_locator", F.col("upper_bound").alias("_covering")).agg(F.max("lower_bound").alias("_watermark"))
    reason = (
        F.when(F.col("arrived_at").isNull(), "not_arrived").when(F.col("end_time") <= F.col("_watermark"), "late").otherwise("dropped")
    )
    return (
        arrived.join(F.broadcast(days), how="cross").withColumn("_covering", covering)
        .join(watermark, ["account_locator", "_covering"], "left")
        .select(*load_jobs.DIRECT_COLUMNS, "arrived_at", reason.alias("reason"))
    )


def load_charge_corrections(
    spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, target: str | None = None, load_every_days: int = LOAD_EVERY_DAYS
) -> DataFrame:
    """Per statement of the running load: what it was charged, what is due, and the credit note or extra charge.

    Due is the statement's cost when the whole history is priced together, 0 if it
    has none.  An unknown amount stays NULL, and so does its correction.
    """
    charged = stream_incremental_cost_load(spark, tables_dir, target, as_of=as_of, load_every_days=load_every_days)
    due = pricing_jobs.cost_per_query(spark, tables_dir, as_of).select(
        *QUERY_KEY, F.col("query_credits").alias("_credits"), F.col("query_cost").alias("_cost"), F.lit(True).alias("_priced")
    )
    amount = lambda name: F.when(F.col("_priced"), F.col(name)).otherwise(0.0)
    return (
        charged.where(F.col("end_time") < timestamp_at_midnight(F.lit(as_date(as_of))))
        .join(due, QUERY_KEY, "left")
        .select(
            *QUERY_KEY,
            F.date_from_unix_date(F.col(load_jobs.REQUEST_COLUMN).cast("int")).alias("load_as_of"),
            "currency",
            F.col("query_credits").alias("charged_credits"),
            amount("_credits").alias("due_credits"),
            F.col("query_cost").alias("charged_cost"),
            amount("_cost").alias("due_cost"),
            (amount("_cost") - F.col("query_cost")).alias("correction"),
        )
    )
