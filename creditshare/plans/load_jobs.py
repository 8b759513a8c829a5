"""The incremental cost load: load requests priced and appended account by account.

A load request names accounts (or ``ALL``) and a load day.  For each request,
in the order they were made, every named account with a history database is
priced in **one plan keyed by account**: its statements that ended after the
account's watermark (the latest ``end_time`` already loaded) and before the
load day are priced and appended to the priced-history table, and an audit
row per account records the bounds, the rows loaded and dropped, or why the
account failed.

Each request starts where the previous loads of its accounts ended.  A run works
out all those bounds first and prices its requests together, so its time follows
the history and not the number of requests.  If that fails, requests run one after
another, and a failing account doesn't stop the others.  Only control data reaches
the driver: account codes and their watermarks (one timestamp per account),
captured before the write, and the list of requests where they run singly.  The
statements themselves never leave the executors.

Both tables are append-only.  Each attempt to write priced rows has a folder of
its own, which counts only once an audit row names it.  So an attempt that stops
halfway leaves nothing that readers see, and the next run loads its rows again.
A rerun appends nothing: each account's watermark (kept in the audit) has already
passed its statements.

A statement that arrives behind its account's watermark is not loaded by default.
With ``catch_up``, a load also takes the statements that the priced history lacks,
however old, and prices them within the whole history.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from creditshare import config
from creditshare.functions import timestamp_at_midnight
from creditshare.operators import enrich, loads
from creditshare.operators.history import QUERY_KEY, midnight_utc
from creditshare.operators.rates import LOAD_DAY
from creditshare.plans.costing import CostModel
from creditshare.plans.joint_loads import JointLoads
from creditshare.plans.session import hashed_joins, materialize, numeric_times, prepare_session, run_folder
from creditshare.sources import STORED_ROW, Tables

logger = logging.getLogger(__name__)

REQUEST_COLUMN = "load_request_id"
RUN_COLUMN = "load_run_id"
ATTEMPT_COLUMN = "load_attempt"

AUDIT_SCHEMA = StructType(
    [
        StructField("logged_at", TimestampType()),
        StructField("request_id", LongType()),
        StructField("account_locator", StringType()),
        StructField("lower_bound", TimestampType()),
        StructField("upper_bound", TimestampType()),
        StructField("rows_loaded", LongType()),
        StructField("rows_dropped", LongType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
        StructField(RUN_COLUMN, StringType()),
        StructField("watermark_after", TimestampType()),
        StructField(ATTEMPT_COLUMN, StringType()),
    ]
)


#: Request id of loads that no stored request asked for, and the columns they return.
DIRECT_REQUEST = 0
DIRECT_COLUMNS = (
    "account_locator", "query_id", "start_time", "end_time", "execution_start_time", "compute_cost", "compute_credits",
    "cloud_services_cost", "cloud_services_credits", "query_cost", "query_credits", "ran_on_warehouse", "currency",
)


@dataclass(frozen=True)
class LoadTables:
    """Where one load run keeps its priced history and its audit.

    Requests or days that are loaded together have their audit rows in a table beside the audit.
    """

    priced_history: str
    audit: str
    run_id: str = ""

    @property
    def joint_audit(self) -> str:
        return f"{self.audit}_joint"

    @classmethod
    def under(cls, root: str, run_id: str | None = None) -> "LoadTables":
        root = root.rstrip("/")
        return cls(f"{root}/priced_history", f"{root}/load_audit", run_id or uuid.uuid4().hex)


def _utc(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return config.EPOCH + dt.timedelta(microseconds=micros)


def _is_missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def _write_priced(priced: DataFrame, tables: LoadTables) -> str:
    """Writes priced rows into a new folder, each file in order of start time, and returns the attempt's name."""
    attempt = uuid.uuid4().hex
    in_order = priced.sortWithinPartitions("start_time", "account_locator", "query_id")
    plain = {f"parquet.enable.dictionary#{name}": "false" for name in enrich.DISTINCT_COLUMNS}
    with hashed_joins(priced.sparkSession), numeric_times(priced.sparkSession):
        in_order.write.options(**plain).parquet(f"{tables.priced_history}/{attempt}")
    return attempt


def priced_history_schema() -> StructType:
    """Schema of the stored priced history: the priced columns and the request id."""
    return StructType(
        [*enrich.enriched_schema().fields, StructField(RUN_COLUMN, StringType()), StructField(REQUEST_COLUMN, LongType())]
    )


def _read_attempts(spark: SparkSession, tables: LoadTables, attempts: list[str]) -> DataFrame:
    return spark.read.schema(priced_history_schema()).parquet(*[f"{tables.priced_history}/{a}" for a in attempts])


def read_priced_history(spark: SparkSession, tables: LoadTables, run_id: str | None = None) -> DataFrame | None:
    """The loaded priced history, or what one run appended; None where nothing was loaded.

    Only the folders that the audit names are listed and read.
    """
    audit = read_audit_table(spark, tables)
    if audit is None:
        return None
    published = audit.where(F.col(ATTEMPT_COLUMN).isNotNull())
    if run_id is not None:
        published = published.where(F.col(RUN_COLUMN) == run_id)
    attempts = sorted(r[0] for r in published.select(ATTEMPT_COLUMN).distinct().collect())
    return _read_attempts(spark, tables, attempts) if attempts else None


def appended_rows(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """What the load run of ``tables`` appended to the priced history."""
    loaded = read_priced_history(spark, tables, tables.run_id)
    return spark.createDataFrame([], priced_history_schema()) if loaded is None else loaded


def read_audit(spark: SparkSession, tables: LoadTables) -> DataFrame:
    """The audit rows that the load run of ``tables`` wrote, in audit column order."""
    audit = read_audit_table(spark, tables)
    if audit is None:
        audit = spark.createDataFrame([], AUDIT_SCHEMA)
    return audit.where(F.col(RUN_COLUMN) == tables.run_id).select(*loads.AUDIT_COLUMNS)


def read_audit_table(spark: SparkSession, tables: LoadTables) -> DataFrame | None:
    """The audit rows of all runs, or None before the first."""
    found = []
    for path in (tables.audit, tables.joint_audit):
        try:
            found.append(spark.read.schema(AUDIT_SCHEMA).parquet(path).select(*AUDIT_SCHEMA.names))
        except AnalysisException as err:  # the table does not exist yet
            if not _is_missing(err):
                raise
    return functools.reduce(DataFrame.unionByName, found) if found else None


def _watermarks_before(
    spark: SparkSession, tables: LoadTables, accounts: list[str]
) -> dict[str, dt.datetime]:
    """Each account's watermark (latest loaded end time), collected before writing."""
    marks = {a: config.EPOCH for a in accounts}
    audit = read_audit_table(spark, tables)
    if audit is not None:
        latest = (
            audit.where((F.col("status") == "loaded") & F.col("account_locator").isin(accounts))
            .groupBy("account_locator")
            .agg(F.max(F.unix_micros("watermark_after")).alias("m"))
        )
        marks |= {r["account_locator"]: _utc(r["m"]) for r in latest.collect() if r["m"] is not None}
    return marks


def _price_accounts(
    spark: SparkSession, t: Tables, as_of: dt.date, marks: dict[str, dt.datetime], rates: Callable[[], DataFrame] | None = None
) -> CostModel:
    """The cost model of one request's accounts, from their watermarks on."""
    bounds = spark.createDataFrame(
        [(a, m) for a, m in marks.items()],
        StructType([StructField("account_locator", StringType()), StructField("lower_bound", TimestampType())]),
    )
    return CostModel(
        t, as_of, lower_bounds=bounds, lowest_bound=min(marks.values()), accounts=sorted(marks), carry=(STORED_ROW,), rates=rates
    )


@dataclass(frozen=True)
class AccountLoad:
    """What one request loaded of an account, and from how many statements."""

    batch_rows: int = 0
    rows: int = 0
    latest: dt.datetime | None = None
    attempt: str | None = None


def _audit_rows(
    spark: SparkSession,
    request_id: int,
    as_of: dt.date,
    marks: dict[str, dt.datetime],
    loaded: dict[str, AccountLoad],
    failures: dict[str, str],
    run_id: str,
) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for account, load in sorted(loaded.items()):
        after = max(marks[account], load.latest or marks[account])
        rows.append((now, request_id, account, marks[account], midnight_utc(as_of), load.rows, load.batch_rows - load.rows,
                     "loaded", None, run_id, after, load.attempt))
    for account, message in sorted(failures.items()):
        rows.append((now, request_id, account, None, None, None, None, "failed", message, run_id, None, None))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _load(
    spark: SparkSession, tables: LoadTables, model: CostModel, request_id: int, accounts: list[str], catch_up: bool
) -> dict[str, AccountLoad]:
    """Writes the priced rows of a model's batch; nothing is priced or written if the batch is empty."""
    known = read_priced_history(spark, tables) if catch_up else None
    lacking = lambda df: df if known is None else df.join(known.select(*QUERY_KEY), QUERY_KEY, "left_anti")
    end = F.unix_micros("end_time")
    sizes = lacking(model.stored_batch.select(*QUERY_KEY, "end_time")).groupBy("account_locator").agg(
        F.count(F.lit(1)).alias("n"), F.min(end).alias("first"), F.max(end).alias("last")
    ).collect()
    loaded = {a: AccountLoad() for a in accounts} | {r["account_locator"]: AccountLoad(r["n"]) for r in sizes}
    if not sizes:
        return loaded
    # The history may hold much that the batch doesn't, such as what a stream has yet to deliver.
    ends = [F.lit(_utc(pick(r[name] for r in sizes))) for pick, name in ((min, "first"), (max, "last"))]
    rows = model.full_rows.where(F.col("end_time").between(*ends))
    priced = enrich.enrich_history(rows, lacking(model.costs), row_key=[STORED_ROW]).withColumns(
        {RUN_COLUMN: F.lit(tables.run_id), REQUEST_COLUMN: F.lit(request_id).cast("bigint")}
    )
    attempt = _write_priced(priced, tables)
    written = _read_attempts(spark, tables, [attempt]).groupBy("account_locator").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("end_time")).alias("m")
    )
    for r in written.collect():
        loaded[r[0]] = AccountLoad(loaded[r[0]].batch_rows, r["n"], _utc(r["m"]), attempt)
    return loaded


def run_load_request(
    spark: SparkSession,
    t: Tables,
    tables: LoadTables,
    request_id: int,
    as_of: dt.date,
    known: list[str],
    unknown: list[str],
    log_zone: str = "UTC",
    rates: Callable[[], DataFrame] | None = None,
    catch_up: bool = False,
) -> None:
    """Prices and appends one request's known accounts, and appends its audit rows.

    All known accounts are written in one job.  If planning or running it
    fails, each account is retried on its own, so one failing account does
    not stop the others; its audit row carries the error.  ``rates`` may give the
    stored daily rates of the load day.  With ``catch_up`` the statements that the
    priced history lacks are loaded, whether they ended before the watermark or
    after; the costs count all statements of their hours, charged or not.
    """
    failures = {a: f"account '{a}' has no query history database" for a in unknown}
    marks = _watermarks_before(spark, tables, known)
    loaded: dict[str, AccountLoad] = {}

    def load(accounts: list[str], rates: Callable[[], DataFrame] | None) -> dict[str, AccountLoad]:
        bounds = {a: config.EPOCH if catch_up else marks[a] for a in accounts}
        return _load(spark, tables, _price_accounts(spark, t, as_of, bounds, rates), request_id, accounts, catch_up)

    try:
        loaded = load(known, rates) if known else {}
    except Exception:
        for account in known:
            try:
                loaded |= load([account], None)
            except Exception as err:
                failures[account] = f"pricing failed: {err}"
    audit = _audit_rows(spark, request_id, as_of, marks, loaded, failures, tables.run_id).withColumn(
        "logged_local", F.convert_timezone(F.lit("UTC"), F.lit(log_zone), F.col("logged_at").cast("timestamp_ntz"))
    )
    # One file, so the request's rows are published all at once.
    audit.coalesce(1).write.mode("append").partitionBy("request_id").parquet(tables.audit)


def run_daily_loads(spark: SparkSession, arrived: dict[dt.date, Tables], tables: LoadTables, accounts: list[str]) -> None:
    """Loads the accounts once for each day, in order, from the tables as they were on that day.

    Request ids are the days, as days since 1970.  Each day is priced by itself, from where the day
    before ended.  The full history rows are then read once, and the priced rows of all days appended in
    one job, with all audit rows in one file.  If that fails, the days are loaded one after another.
    """
    number = lambda day: (day - config.EPOCH.date()).days
    try:
        _load_days(spark, {number(day): (day, t) for day, t in arrived.items()}, tables, accounts)
    except Exception:
        logger.warning("Days couldn't be loaded together; loading them one after another.", exc_info=True)
        for day, t in arrived.items():
            run_load_request(spark, t, tables, number(day), day, accounts, [])


def _load_days(spark: SparkSession, days: dict[int, tuple[dt.date, Tables]], tables: LoadTables, accounts: list[str]) -> None:
    if not (days and accounts):
        return
    first = marks = _watermarks_before(spark, tables, accounts)
    costs, loads_of = [], []
    for request_id, (day, t) in days.items():
        model = _price_accounts(spark, t, day, marks)
        sizes = {r[0]: r[1] for r in model.stored_batch.groupBy("account_locator").count().collect()}
        loaded = {a: AccountLoad(sizes.get(a, 0)) for a in accounts}
        if sizes:
            costs.append(materialize(model.costs.withColumn(REQUEST_COLUMN, F.lit(request_id).cast("bigint"))))
            for r in costs[-1].groupBy("account_locator").agg(F.count(F.lit(1)), F.max(F.unix_micros("end_time"))).collect():
                loaded[r[0]] = AccountLoad(sizes[r[0]], r[1], _utc(r[2]))
        loads_of.append((request_id, day, marks, loaded))
        marks = {a: max(mark, loaded[a].latest or mark) for a, mark in marks.items()}
    attempt = None
    if any(load.rows for *_, loaded in loads_of for load in loaded.values()):
        rows = _price_accounts(spark, t, max(day for day, _ in days.values()), first).full_rows
        priced = enrich.enrich_history(rows, functools.reduce(DataFrame.unionByName, costs), [REQUEST_COLUMN], [STORED_ROW])
        attempt = _write_priced(priced.withColumn(RUN_COLUMN, F.lit(tables.run_id)), tables)
    audits = [
        _audit_rows(spark, request_id, day, before, {a: replace(x, attempt=attempt if x.rows else None) for a, x in loaded.items()}, {}, tables.run_id)
        for request_id, day, before, loaded in loads_of
    ]
    # One file, so the rows of all days are published at once.
    functools.reduce(DataFrame.unionByName, audits).coalesce(1).write.mode("append").parquet(tables.joint_audit)


def _run_together(spark: SparkSession, t: Tables, tables: LoadTables, resolved: DataFrame) -> None:
    """Prices and appends what all requests load, in one job, and then their audit rows, in one file."""
    named = resolved.withColumnRenamed("as_of", LOAD_DAY)
    unknown = named.where(~F.col("known")).select(
        "request_id", "account_locator", F.lit("failed").alias("status"),
        F.format_string("account '%s' has no query history database", "account_locator").alias("message"),
    )
    audit = unknown
    known = named.where("known")
    accounts = sorted(r[0] for r in known.select("account_locator").distinct().collect())
    if accounts:
        last_day = known.agg(F.max(LOAD_DAY)).first()[0]
        requested = known.drop("known").join(t.load_requests.select("request_id", "requested_at"), "request_id")
        joint = JointLoads(
            _price_accounts(spark, t, last_day, _watermarks_before(spark, tables, accounts)),
            requested.withColumnRenamed("request_id", REQUEST_COLUMN), REQUEST_COLUMN,
        )
        bounds, sizes = joint.bounds, joint.batch_sizes()
        attempt = _write_priced(joint.priced_history().withColumn(RUN_COLUMN, F.lit(tables.run_id)), tables)
        written = _read_attempts(spark, tables, [attempt]).groupBy("account_locator", REQUEST_COLUMN).agg(
            F.count(F.lit(1)).alias("_rows"), F.max("end_time").alias("_latest")
        )
        key, rows = ["account_locator", REQUEST_COLUMN], F.coalesce("_rows", F.lit(0))
        loaded = bounds.join(sizes, key, "left").join(written, key, "left").select(
            F.col(REQUEST_COLUMN).alias("request_id"), "account_locator", "lower_bound",
            timestamp_at_midnight(LOAD_DAY).alias("upper_bound"),
            rows.alias("rows_loaded"), (F.coalesce("batch_rows", F.lit(0)) - rows).alias("rows_dropped"), F.lit("loaded").alias("status"),
            F.greatest("lower_bound", "_latest").alias("watermark_after"),
            F.when(rows > 0, F.lit(attempt)).alias(ATTEMPT_COLUMN),
        )
        audit = unknown.unionByName(loaded, allowMissingColumns=True)
    now = dt.datetime.now(dt.timezone.utc)
    audit = audit.withColumns({"logged_at": F.lit(now), RUN_COLUMN: F.lit(tables.run_id)})
    missing = {c.name: F.lit(None).cast(c.dataType) for c in AUDIT_SCHEMA if c.name not in audit.columns}
    audit.withColumns(missing).select(*AUDIT_SCHEMA.names).coalesce(1).write.mode("append").parquet(tables.joint_audit)


def run_cost_loads(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    suffix: str = config.HISTORY_DATABASE_SUFFIX,
    catch_up: bool = False,
) -> LoadTables:
    """Runs every load request of the tables folder, with the results of running them in request order.

    ``target`` is the folder of the load's tables (priced history and audit);
    by default a new folder under the checkpoint folder.  Requests are loaded
    together, but with ``catch_up``, or if that fails, one after another; daily
    rates are then built once for each load day.
    """
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    tables = LoadTables.under(target or run_folder(spark, "cost_load"))
    resolved = materialize(loads.resolve_load_accounts(t.load_requests, loads.history_account_codes(t.database_catalog, suffix)))
    if not catch_up:
        try:
            _run_together(spark, t, tables, resolved)
            return tables
        except Exception:
            logger.warning("Requests couldn't be loaded together; loading them one after another.", exc_info=True)
    rates_of = functools.cache(lambda day: CostModel(t, day).daily_rates)
    for req in t.load_requests.select("request_id", "as_of").orderBy("requested_at", "request_id").collect():
        named = resolved.where(F.col("request_id") == req["request_id"]).collect()
        known, unknown = (sorted(r["account_locator"] for r in named if r["known"] == wanted) for wanted in (True, False))
        rates = functools.partial(rates_of, req["as_of"])
        run_load_request(spark, t, tables, req["request_id"], req["as_of"], known, unknown, rates=rates, catch_up=catch_up)
    return tables


# Jobs -------------------------------------------------------------------------

def load_accounts(
    spark: SparkSession,
    tables_dir: str,
    accounts_arg: str = config.ALL_ACCOUNTS,
    as_of=config.DEFAULT_AS_OF,
    target: str | None = None,
    log_zone: str = "Asia/Kolkata",
    catch_up: bool = False,
) -> DataFrame:
    """Loads the named accounts (a comma list, or ``ALL``) without a stored request, and returns the appended costs.

    The load's tables are under ``target``, by default in a new folder.  A
    repeated call with the same target appends nothing.  The audit gives the
    time of each account's log line in UTC and in ``log_zone``.  ``catch_up`` also
    loads statements that arrived too late for earlier loads.
    """
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    tables = LoadTables.under(target or run_folder(spark, "account_load"))
    day = dt.date.fromisoformat(str(as_of))
    request = spark.createDataFrame([(DIRECT_REQUEST, accounts_arg, day)], "request_id bigint, accounts_arg string, as_of date")
    named = loads.resolve_load_accounts(request, loads.history_account_codes(t.database_catalog)).collect()
    known, unknown = (sorted(r["account_locator"] for r in named if r["known"] == wanted) for wanted in (True, False))
    run_load_request(spark, t, tables, DIRECT_REQUEST, day, known, unknown, log_zone, catch_up=catch_up)
    return appended_rows(spark, tables).select(*DIRECT_COLUMNS)


def incremental_cost_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Runs all load requests and returns the priced history they appended."""
    tables = run_cost_loads(spark, tables_dir, target)
    return appended_rows(spark, tables).select(*enrich.ENRICHED_COLUMNS, REQUEST_COLUMN)


def load_audit(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One audit row per load request and account: bounds and row counts, or the failure."""
    return read_audit(spark, run_cost_loads(spark, tables_dir, target))


def account_watermarks(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per history account, the latest loaded end time after all load requests."""
    tables = run_cost_loads(spark, tables_dir, target)
    t = Tables(spark, tables_dir)
    accounts = loads.history_account_codes(t.database_catalog)
    loaded = read_priced_history(spark, tables)
    if loaded is None:
        loaded = spark.createDataFrame([], "account_locator string, end_time timestamp")
    return loads.watermarks(loaded.select("account_locator", "end_time"), accounts)


def load_run_summary(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One line per load request: accounts loaded and failed, rows loaded and dropped."""
    tables = run_cost_loads(spark, tables_dir, target)
    requests = Tables(spark, tables_dir).load_requests
    return loads.load_run_summary(requests, read_audit(spark, tables))


def history_accounts_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with a query-history database, with their stored statement count."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return loads.history_accounts(t.database_catalog, t.query_history.select("account_locator", "query_id"))


def resolve_load_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts each load request names, flagged known or unknown."""
    prepare_session(spark)
    t = Tables(spark, tables_dir)
    return loads.resolve_load_accounts(t.load_requests, loads.history_account_codes(t.database_catalog))
