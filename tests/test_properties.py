"""Properties checked against brute force: hour slicing, and a single load against the priced history."""

from __future__ import annotations

import datetime as dt
import random

from creditshare.operators import hours
from creditshare.plans import load_jobs, pricing_jobs
from tests import worked_example as ex

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _brute_force_slices(start, end):
    """Every clock hour h with floor(start) <= h < end, and the milliseconds of [start, end) in it."""
    if start is None or end is None:
        return {}
    h = start.replace(minute=0, second=0, microsecond=0)
    out = {}
    while h < end:
        lo, hi = max(start, h), min(end, h + dt.timedelta(hours=1))
        ms = _millis(hi) - _millis(lo)
        out[h] = ms
        h += dt.timedelta(hours=1)
    return out


def _millis(t):
    # Whole milliseconds since the epoch, rounded down (microseconds are cut off).
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def _random_intervals(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = rnd.random()
        start = BASE + dt.timedelta(microseconds=rnd.randrange(0, 5 * 86_400_000_000))
        if kind < 0.1:
            start = start.replace(minute=0, second=0, microsecond=0)
        length = dt.timedelta(microseconds=rnd.choice([0, 1, 999, 1000, 3_600_000_000, rnd.randrange(0, 30 * 3_600_000_000)]))
        end = start + length
        if kind > 0.9:
            end = start - dt.timedelta(microseconds=rnd.randrange(1, 3_000_000_000))
        if 0.45 < kind < 0.5:
            start = None
        rows.append(("A", f"q{i}", 1, start, end, True))
    return rows


def test_slices_match_brute_force(spark):
    rows = _random_intervals()
    schema = "account_locator string, query_id string, warehouse_id bigint, execution_start_time timestamp, " \
             "end_time timestamp, ran_on_warehouse boolean"
    got = {}
    for r in hours.split_into_hours(spark.createDataFrame(rows, schema)).collect():
        got.setdefault(r["query_id"], {})[r["hour_start"].replace(tzinfo=UTC)] = r["slice_ms"]
    for _, q, _, start, end, _ in rows:
        expected = _brute_force_slices(start, end)
        if start is not None and end is not None and end < start:
            # Execution after the end: one negative slice when both fall in the same hour.
            same_hour = start.replace(minute=0, second=0, microsecond=0) < end
            expected = {start.replace(minute=0, second=0, microsecond=0): _millis(end) - _millis(start)} if same_hour else {}
        assert got.get(q, {}) == expected, q
        if expected and end >= start:
            assert sum(expected.values()) == _millis(end) - _millis(start)


def test_one_load_from_the_epoch_appends_the_priced_history(spark, tmp_path):
    tables = ex.rows()
    tables["load_requests"] = [(1, ex.ts(4, 1), "ALL", ex.AS_OF, "tester")]
    folder = ex.write_tables(spark, str(tmp_path / "tables"), tables)
    run = load_jobs.run_cost_loads(spark, folder, str(tmp_path / "load"))
    loaded = load_jobs.read_priced_history(spark, run).drop("load_request_id", "load_run_id")
    priced = pricing_jobs.enrich_query_history(spark, folder, ex.AS_OF)
    assert loaded.columns == priced.columns
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, priced.collect()))


def test_history_in_end_date_folders_prices_the_same_and_prunes(spark, data_root, tmp_path):
    import os

    from pyspark.sql import functions as F

    src = f"{data_root}/sf0.001"
    dst = str(tmp_path / "tables")
    os.makedirs(dst)
    for name in os.listdir(src):
        if name != "query_history.parquet":
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    history = spark.read.parquet(f"{src}/query_history.parquet")
    history.withColumn("end_date", F.to_date("end_time")).write.partitionBy("end_date").parquet(
        f"{dst}/query_history.parquet")
    as_of = "2026-11-15"
    cols = ["account_locator", "query_id", "query_cost", "query_credits", "compute_credits"]
    plain = pricing_jobs.cost_per_query(spark, src, as_of).select(*cols)
    folders = pricing_jobs.cost_per_query(spark, dst, as_of).select(*cols)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, folders.collect()))
    batch = pricing_jobs.cost_model(spark, dst, as_of).batch
    plan = batch._sc._jvm.PythonSQLUtils.explainString(batch._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(end_date" in plan
