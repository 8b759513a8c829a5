"""Micro-batch handlers that price a history stream.

:class:`CostRestatement` keeps every statement delivered so far, with the columns
that its cost depends on, and its clock-hour slices in two stores.  When a micro-batch brings new statements, a
statement's compute cost can change only if a new statement shares one of its
warehouse-hours (cloud-services shares depend on the metered daily total,
not on other statements).  So each batch re-prices exactly the affected
statements, from the statements that share an hour with them, and upserts
their new costs.  All lookups are equi-joins on the warehouse-hour or the
statement key; no pass compares statements pairwise.

Both stores are partitioned by date (statements by end date, slices by hour
date), and each batch reads only the dates its statements can reach, so the
work per micro-batch follows the batch, not the whole history.

:class:`LandedTables` lets the watermark load read the statements a stream has
landed so far as its query history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from creditshare import config
from creditshare.functions import utc_date
from creditshare.operators import history, hours
from creditshare.plans.costing import CostModel
from creditshare.sources import STORED_ROW, Tables
from creditshare.sources.schemas import QUERY_HISTORY
from creditshare.streaming.sinks import BATCH_COLUMN, VersionedTable, write_version

KEY = ["account_locator", "query_id"]
HOUR_KEY = ["account_locator", "warehouse_id", "hour_start"]
FIRST_BATCH = 0

SLICE_SCHEMA = StructType(
    [
        StructField("account_locator", StringType()),
        StructField("warehouse_id", LongType()),
        StructField("hour_start", TimestampType()),
        StructField("query_id", StringType()),
        StructField("first_date", DateType()),
        StructField("end_date", DateType()),
        StructField(BATCH_COLUMN, LongType()),
        StructField("hour_date", DateType()),
    ]
)

STATEMENT_SCHEMA = StructType(
    [*[QUERY_HISTORY[c] for c in history.COST_COLUMNS], StructField(BATCH_COLUMN, LongType()), StructField("end_date", DateType())]
)

COST_OUTPUT = [
    "account_locator",
    "query_id",
    "compute_cost",
    "compute_credits",
    "cloud_services_cost",
    "cloud_services_credits",
    "query_cost",
    "query_credits",
    "currency",
]

COST_SCHEMA = StructType(
    [
        StructField(c, StringType() if c in ("account_locator", "query_id", "currency") else DoubleType())
        for c in COST_OUTPUT
    ]
)


def _read(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _semi_on_hours(rows: DataFrame, hours_: DataFrame) -> DataFrame:
    """Rows whose warehouse-hour is in ``hours_`` (NULL warehouse ids match each other)."""
    h = hours_.select(*[F.col(c).alias(f"_h_{c}") for c in HOUR_KEY])
    cond = (
        (F.col("account_locator") == F.col("_h_account_locator"))
        & F.col("warehouse_id").eqNullSafe(F.col("_h_warehouse_id"))
        & (F.col("hour_start") == F.col("_h_hour_start"))
    )
    return rows.join(h, cond, "left_semi")


@dataclass
class CostRestatement:
    """``foreachBatch`` handler that keeps the costs of all delivered statements current."""

    spark: SparkSession
    tables: Tables
    root: str
    as_of: dt.date = config.DEFAULT_AS_OF
    lookback_days: int = config.HOUR_LOOKBACK_DAYS
    statements: str = field(init=False)
    slices: str = field(init=False)
    costs: VersionedTable = field(init=False)

    def __post_init__(self) -> None:
        self.statements = f"{self.root}/statements"
        self.slices = f"{self.root}/slices"
        self.costs = VersionedTable(self.spark, f"{self.root}/costs", COST_SCHEMA, KEY)

    def __call__(self, new: DataFrame, batch_id: int) -> None:
        spark = self.spark
        statements = new.select(*history.COST_COLUMNS).withColumn("end_date", utc_date("end_time"))
        write_version(statements, self.statements, batch_id, ("end_date",))
        stored = _read(spark, STATEMENT_SCHEMA, self.statements)
        arrived = stored.where(F.col(BATCH_COLUMN) == batch_id)
        narrow = history.with_execution_start(arrived.select(*history.COST_COLUMNS, "end_date"))
        sliced = hours.split_into_hours(narrow, self.as_of, self.lookback_days, carry=["end_date"])
        first = F.min(utc_date("hour_start")).over(Window.partitionBy(*KEY))
        new_slices = sliced.select(
            *HOUR_KEY, "query_id", first.alias("first_date"), "end_date", utc_date("hour_start").alias("hour_date")
        )
        write_version(new_slices, self.slices, batch_id, ("hour_date",))
        if batch_id == FIRST_BATCH:
            # Nothing was delivered before, so these are all statements, and all of them are new.
            self._price(arrived, None, batch_id)
            return
        all_slices = _read(spark, SLICE_SCHEMA, self.slices)

        def dates(df: DataFrame, low: str, high: str):
            # Only the bounds of the affected dates reach the driver; they prune the stores' folders.
            return df.agg(F.min(low), F.max(high)).first()

        affected = arrived.select(*KEY, "end_date")
        needed = affected
        touched = all_slices.where(F.col(BATCH_COLUMN) == batch_id).select(*HOUR_KEY, "hour_date").distinct()
        lo, hi = dates(touched, "hour_date", "hour_date")
        if lo is not None:
            # Statements with a slice in an hour the batch touched (the new ones included) ...
            sharing = _semi_on_hours(all_slices.where(F.col("hour_date").between(lo, hi)), touched)
            lo, hi = dates(sharing, "first_date", "end_date")
            # ... and every statement sharing any of their hours, whose slices lie in [lo, hi].
            window = all_slices.where(F.col("hour_date").between(lo, hi))
            their_hours = window.join(sharing.select(*KEY), KEY, "left_semi").select(*HOUR_KEY).distinct()
            affected = affected.unionByName(sharing.select(*KEY, "end_date")).distinct()
            needed = _semi_on_hours(window, their_hours).select(*KEY, "end_date").unionByName(affected).distinct()
        lo, hi = dates(needed, "end_date", "end_date")
        rows = stored.where(F.col("end_date").between(lo, hi)).join(needed.select(*KEY), KEY, "left_semi")
        self._price(rows, affected, batch_id)

    def _price(self, statements: DataFrame, affected: DataFrame | None, batch_id: int) -> None:
        model = CostModel(self.tables, self.as_of, history_rows=statements.select(*history.COST_COLUMNS),
                          lookback_days=self.lookback_days)
        changed = model.costs if affected is None else model.costs.join(affected.select(*KEY), KEY, "left_semi")
        self.costs.write(changed.select(*COST_OUTPUT), batch_id)


ARRIVED_COLUMN = "arrived_at"
#: Tasks that share the landed statements of one end date.
TASKS_PER_DATE = 8


def land(new: DataFrame, landing: str, batch_id: int) -> None:
    """Stores the cost columns of a micro-batch of statements in end-date folders, so loads read only recent dates.

    A few tasks write each date; otherwise every task would write a file for every date.
    """
    arrived = F.col(ARRIVED_COLUMN) if ARRIVED_COLUMN in new.columns else F.lit(None).cast("timestamp").alias(ARRIVED_COLUMN)
    rows = new.select(*history.COST_COLUMNS, STORED_ROW, arrived).withColumn(config.HISTORY_END_DATE_COLUMN, utc_date("end_time"))
    spread = F.pmod(F.xxhash64("query_id"), F.lit(TASKS_PER_DATE))
    write_version(rows.repartition(config.HISTORY_END_DATE_COLUMN, spread), landing, batch_id, (config.HISTORY_END_DATE_COLUMN,))


@dataclass(frozen=True)
class LandedTables(Tables):
    """Input tables whose query history is the statements a stream has landed, with the columns that costs need.

    Their other columns stay where the stream read them, in :attr:`full_history`.
    The history keeps its end-date column, so a load window prunes the
    landing folders to the dates it can load.  With ``until``, only statements
    that arrived before it are there.
    """

    landing: str = ""
    until: dt.datetime | None = None

    @property
    def query_history(self) -> DataFrame:
        return self.stored_history.drop(STORED_ROW)

    def _landed(self) -> DataFrame:
        schema = StructType(
            [*[QUERY_HISTORY[c] for c in history.COST_COLUMNS], StructField(STORED_ROW, LongType()),
             StructField(ARRIVED_COLUMN, TimestampType()), StructField(BATCH_COLUMN, LongType()),
             StructField(config.HISTORY_END_DATE_COLUMN, DateType())]
        )
        return self.spark.read.schema(schema).parquet(self.landing)

    def arrival_dates(self, batch_id: int) -> tuple[dt.date | None, dt.date | None]:
        """The first and last day on which a landed micro-batch's statements arrived, read without computing it again."""
        arrived = utc_date(ARRIVED_COLUMN)
        return tuple(self._landed().where(F.col(BATCH_COLUMN) == batch_id).agg(F.min(arrived), F.max(arrived)).first())

    @property
    def stored_history(self) -> DataFrame:
        landed = self._landed()
        if self.until is not None:
            landed = landed.where(F.col(ARRIVED_COLUMN) < F.lit(self.until))
        return landed.select(*history.COST_COLUMNS, config.HISTORY_END_DATE_COLUMN, STORED_ROW)

    @property
    def full_history(self) -> DataFrame:
        return Tables(self.spark, self.tables_dir).stored_history
