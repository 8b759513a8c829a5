"""Streaming jobs: the history and metering feeds processed as they arrive.

Each job starts a Structured Streaming query with ``trigger(availableNow=True)``
(everything delivered so far, in micro-batches, then stop), waits for it and
returns the result table.  Progress and operator state live in a checkpoint
folder, so a restarted job neither loses nor repeats rows; sinks write each
micro-batch idempotently.  Repeated deliveries are dropped with streaming
deduplication and no event-time watermark, so a row counts however late it
arrives; that state is kept in RocksDB.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from creditshare import config
from creditshare.functions import utc_date
from creditshare.operators import history, hours, loads, metering
from creditshare.operators.history import as_date, midnight_utc
from creditshare.plans import load_jobs
from creditshare.plans.session import materialize, prepare_session, run_folder
from creditshare.sources import STORED_ROW, Tables
from creditshare.sources.readers import with_stored_row
from creditshare.streaming.restate import KEY, CostRestatement, LandedTables, land
from creditshare.streaming.sinks import VersionedTable, latest_versions, write_version
from creditshare.streaming.sources import stream_table, use_rocksdb_state

DAILY_CREDITS_SCHEMA = StructType(
    [
        StructField("account_locator", StringType()),
        StructField("date", DateType()),
        StructField("day_compute_credits", DoubleType()),
        StructField("day_cloud_credits", DoubleType()),
        StructField("day_billable_credits", DoubleType()),
    ]
)

HOUR_USAGE_SCHEMA = StructType(
    [
        StructField("account_locator", StringType()),
        StructField("warehouse_id", LongType()),
        StructField("hour_start", TimestampType()),
        StructField("queries", LongType()),
        StructField("total_slice_ms", LongType()),
    ]
)

def _start(spark: SparkSession, root: str):
    prepare_session(spark)
    use_rocksdb_state(spark)
    return f"{root}/checkpoint"


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_metered_credits(
    spark: SparkSession, tables_dir: str, target: str | None = None, max_files_per_trigger: int | None = None,
    allowance: float = config.CLOUD_SERVICES_ALLOWANCE,
) -> DataFrame:
    """Daily metered and billable credits per account, kept current from the metering feed.

    Streaming deduplication drops repeated hours; a streaming aggregation
    keeps each day's sums in state, and every micro-batch upserts the days
    it changed (a late hour updates its day).
    """
    root = target or run_folder(spark, "stream_daily_credits")
    checkpoint = _start(spark, root)
    feed = stream_table(spark, tables_dir, "warehouse_metering", max_files_per_trigger)
    daily = (
        feed.dropDuplicates(metering.HOUR_KEY)
        .groupBy("account_locator", utc_date("start_time").alias("date"))
        .agg(
            F.sum("credits_used_compute").alias("day_compute_credits"),
            F.sum("credits_used_cloud_services").alias("day_cloud_credits"),
        )
    )
    excess = F.col("day_cloud_credits") - F.lit(allowance) * F.col("day_compute_credits")
    billable = F.when(F.col("day_cloud_credits").isNotNull() & F.col("day_compute_credits").isNotNull(),
                      F.greatest(excess, F.lit(0.0)))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_version(changed.withColumn("day_billable_credits", billable), f"{root}/daily", batch_id)

    _run(daily, upsert, checkpoint)
    return latest_versions(spark, f"{root}/daily", DAILY_CREDITS_SCHEMA, ["account_locator", "date"])


def stream_warehouse_hour_usage(
    spark: SparkSession, tables_dir: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Statements and executed milliseconds per warehouse-hour, kept current from the history feed.

    Every delivered warehouse statement with an execution start and an end
    is cut into clock-hour slices (no load window, no hour range); each
    statement has one slice per hour, so the slice count of an hour is its
    number of distinct statements.
    """
    root = target or run_folder(spark, "stream_hour_usage")
    checkpoint = _start(spark, root)
    feed = stream_table(spark, tables_dir, "query_history", max_files_per_trigger)
    statements = history.with_execution_start(feed.select(*history.COST_COLUMNS).dropDuplicates(KEY))
    usage = (
        hours.split_into_hours(statements)
        .groupBy(*hours.WAREHOUSE_HOUR)
        .agg(F.count(F.lit(1)).alias("queries"), F.sum("slice_ms").alias("total_slice_ms"))
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        write_version(changed, f"{root}/usage", batch_id)

    _run(usage, upsert, checkpoint)
    return latest_versions(spark, f"{root}/usage", HOUR_USAGE_SCHEMA, hours.WAREHOUSE_HOUR)


def _restate_costs(
    spark: SparkSession, tables_dir: str, root: str, max_files_per_trigger: int | None, as_of: dt.date | str
) -> VersionedTable:
    """Reads the history feed to its end and returns the table of statement costs it leaves."""
    checkpoint = _start(spark, root)
    feed = stream_table(spark, tables_dir, "query_history", max_files_per_trigger)
    handler = CostRestatement(spark, Tables(spark, tables_dir), root, as_date(as_of))
    _run(feed.select(*history.COST_COLUMNS).dropDuplicates(KEY), handler, checkpoint, output_mode="append")
    return handler.costs


def stream_query_cost(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date | str = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Statement costs kept current as the history arrives, restating statements that share an hour.

    Once the whole feed is read, the result equals the costs of a load at
    ``as_of`` over the whole history, whatever order or lateness the rows
    arrived with.
    """
    return _restate_costs(spark, tables_dir, target or run_folder(spark, "stream_query_cost"), max_files_per_trigger, as_of).read()


def compact_streamed_costs(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date | str = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The table of :func:`stream_query_cost` with its restated versions folded into one row per statement.

    First reads what the feed has brought since the last run.  Versions that this
    run wrote are deleted once folded; readers skip older ones without reading them.
    """
    costs = _restate_costs(spark, tables_dir, target or run_folder(spark, "compact_costs"), max_files_per_trigger, as_of)
    costs.compact()
    costs.remove_replaced()
    return costs.read()


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """When each statement first reached the loader."""
    return arrivals.groupBy("query_id").agg(F.min("arrived_at").alias("arrived_at"))


def load_days(first: dt.date, last: dt.date, every_days: int) -> list[dt.date]:
    """The days on which a load runs: each ``every_days`` days after ``first``, and ``last``."""
    between = range(every_days, (last - first).days, every_days)
    return [first + dt.timedelta(days=n) for n in between] + [last]


def stream_incremental_cost_load(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: dt.date | str = config.DEFAULT_AS_OF,
    load_every_days: int | None = None,
) -> DataFrame:
    """The watermark load of every history account, run on each micro-batch of the history feed.

    New statements land in a store, with the columns that their costs need; each micro-batch then prices and appends,
    per account, what ended after the account's watermark and before
    ``as_of`` (one load request per micro-batch, audited like a requested
    load).  As with requested loads, a statement that arrives after its
    account's watermark has passed its end time is not priced.

    With ``load_every_days``, statements come at their first arrival in
    ``history_arrivals`` (or never, without one), and a micro-batch is loaded as it
    would have been while it arrived: every so many days, with what had arrived by
    then.  Request ids are then the load days, as days since 1970.
    """
    root = (target or run_folder(spark, "stream_cost_load")).rstrip("/")
    checkpoint = _start(spark, root)
    t = Tables(spark, tables_dir)
    accounts = sorted(r[0] for r in loads.history_account_codes(t.database_catalog).collect())
    landed = LandedTables(spark, tables_dir, landing=f"{root}/landed")
    out = load_jobs.LoadTables.under(root)
    last_day = as_date(as_of)

    def load(new: DataFrame, batch_id: int) -> None:
        land(new, landed.landing, batch_id)
        if load_every_days is None:
            load_jobs.run_load_request(spark, landed, out, batch_id, last_day, accounts, [])
            return
        first, last = landed.arrival_dates(batch_id)
        if first is None:
            return
        days = load_days(first, min(last + dt.timedelta(days=1), last_day), load_every_days)
        arrived = {day: replace(landed, until=None if day == last_day else midnight_utc(day)) for day in days}
        load_jobs.run_daily_loads(spark, arrived, out, accounts)

    delivered = with_stored_row(stream_table(spark, tables_dir, "query_history", max_files_per_trigger))
    feed = delivered.select(*history.COST_COLUMNS, STORED_ROW).dropDuplicates(KEY)
    if load_every_days is not None:
        feed = feed.join(first_arrivals(t.history_arrivals), "query_id")
    _run(feed, load, checkpoint, output_mode="append")
    return load_jobs.appended_rows(spark, out).select(*load_jobs.enrich.ENRICHED_COLUMNS, load_jobs.REQUEST_COLUMN)


#: A time by which every hour's wait has ended.
END_OF_FEED = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)
TICK_SCHEMA = StructType([StructField("hour_end", TimestampType())])
CLOSED_HOUR_SCHEMA = StructType(
    [
        StructField("account_locator", StringType()),
        StructField("warehouse_id", LongType()),
        StructField("hour_start", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("queries", LongType()),
        StructField("total_slice_ms", LongType()),
        StructField("metered_credits", DoubleType()),
    ]
)


def stream_closed_warehouse_hours(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    max_files_per_trigger: int | None = None,
    wait_hours: int = 24,
    feed_ended: bool = True,
) -> DataFrame:
    """Emits each warehouse-hour's usage and credits once, when late statements are no longer waited for.

    A statement comes at its first arrival in ``history_arrivals``.  An hour closes
    ``wait_hours`` after it ends, if the account was metered to its end.  Slices that
    come later go to the side table ``late`` in ``target``.

    Slices and metered hours are summed per hour in streaming state.  The watermark
    follows the newest hour that both feeds have brought, ``wait_hours`` and one
    behind; as it passes an hour, Spark emits that hour and forgets it.  Files must
    come in the order in which their statements arrived.  ``feed_ended`` closes the
    last hours too, which no later statement would; leave it off for a feed that goes on.
    """
    root = (target or run_folder(spark, "closed_hours")).rstrip("/")
    checkpoint = _start(spark, root)
    t = Tables(spark, tables_dir)
    horizon = materialize(metering.metering_horizon(t.warehouse_metering))
    arrivals = materialize(first_arrivals(t.history_arrivals))
    wait = F.expr(f"INTERVAL {int(wait_hours)} HOURS")

    def tick(at: dt.datetime) -> None:
        spark.createDataFrame([(at,)], TICK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/clock")

    def clocked(hours_: DataFrame) -> DataFrame:
        """Hours of a feed that will close, and the clock's ticks, which move the watermark on where the feed doesn't."""
        known = hours_.join(horizon, "account_locator").where(F.col("hour_end") <= F.col("horizon"))
        ticks = spark.readStream.schema(TICK_SCHEMA).parquet(f"{root}/clock")
        rows = known.select(*hours.WAREHOUSE_HOUR, "hour_end", "slice_ms", "credits")
        return rows.unionByName(ticks, allowMissingColumns=True).withWatermark("hour_end", f"{int(wait_hours) + 1} hours")

    def slices() -> DataFrame:
        feed = stream_table(spark, tables_dir, "query_history", max_files_per_trigger)
        statements = history.with_execution_start(feed.select(*history.COST_COLUMNS).dropDuplicates(KEY).join(arrivals, "query_id"))
        return hours.split_into_hours(statements, carry=["arrived_at"]).withColumn("closed_at", F.col("hour_end") + wait)

    def close(closed: DataFrame, batch_id: int) -> None:
        write_version(closed.where(F.col("account_locator").isNotNull()), f"{root}/closed", batch_id)

    def set_aside(late: DataFrame, batch_id: int) -> None:
        write_version(late, f"{root}/late", batch_id)

    def run() -> None:
        in_time = slices().where(F.col("arrived_at") < F.col("closed_at")).withColumn("credits", F.lit(None).cast("double"))
        metered = stream_table(spark, tables_dir, "warehouse_metering", max_files_per_trigger).select(
            "account_locator", "warehouse_id", F.col("start_time").alias("hour_start"), F.col("end_time").alias("hour_end"),
            F.lit(None).cast("bigint").alias("slice_ms"), F.col("credits_used_compute").alias("credits"),
        )
        closed = clocked(in_time).unionByName(clocked(metered)).groupBy(*hours.WAREHOUSE_HOUR, "hour_end").agg(
            F.count("slice_ms").alias("queries"),
            F.coalesce(F.sum("slice_ms"), F.lit(0)).alias("total_slice_ms"),
            F.max("credits").alias("metered_credits"),  # repeated rows of an hour are equal
        )
        _run(closed.withColumn("closed_at", F.col("hour_end") + wait).drop("hour_end"), close, checkpoint, output_mode="append")

    tick(config.EPOCH)
    run()
    late = slices().where(F.col("arrived_at") >= F.col("closed_at"))
    _run(late.select("query_id", *hours.WAREHOUSE_HOUR, "slice_ms", "arrived_at", "closed_at"), set_aside, f"{checkpoint}_late", "append")
    if feed_ended:
        tick(END_OF_FEED)
        run()
    return spark.read.schema(CLOSED_HOUR_SCHEMA).parquet(f"{root}/closed").select(*CLOSED_HOUR_SCHEMA.names)
