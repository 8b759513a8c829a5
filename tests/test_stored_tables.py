"""What the jobs store: clean tables, replaced rates, and loads that survive a failing account."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditshare.functions import div0
from creditshare.plans import load_jobs, pricing_jobs, quality_jobs
from creditshare.sources import Tables

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def _sound(rows, key, checks):
    """Keys of the rows that fail none of the conditions."""
    failed = F.lit(False)
    for check in checks:
        failed |= F.coalesce(F.expr(check), F.lit(False))
    return sorted(tuple(r) for r in rows.where(~failed).select(*key).distinct().collect())


@pytest.mark.parametrize("table, key, job, checks", [
    ("query_history", ["account_locator", "query_id"], quality_jobs.quarantine_history_rows, [
        "end_time is null", "queued_overload_time is null", "compilation_time is null", "queued_provisioning_time is null",
        "queued_repair_time is null", "list_external_files_time is null", "warehouse_size is not null and warehouse_id is null",
        "unix_millis(start_time) + queued_overload_time + compilation_time + queued_provisioning_time + queued_repair_time"
        " + list_external_files_time > unix_millis(end_time)"]),
    ("warehouse_metering", ["account_locator", "warehouse_id", "start_time"], quality_jobs.quarantine_metering_rows, [
        "credits_used_cloud_services is null", "minute(start_time) <> 0 or second(start_time) <> 0",
        "end_time is null or end_time <> start_time + interval 1 hour", "least(credits_used, credits_used_compute, credits_used_cloud_services) < 0"]),
])
def test_clean_table_has_one_copy_of_every_sound_row(spark, tables_dir, scratch_dir, table, key, job, checks):
    target = f"{scratch_dir}/split"
    job(spark, tables_dir, target).count()
    clean = spark.read.parquet(target).where("row_status = 'clean'").select(*key).collect()
    assert sorted(tuple(r) for r in clean) == _sound(getattr(Tables(spark, tables_dir), table), key, checks)


def test_feeds_without_faults_give_no_rows(spark, tables_dir, scratch_dir):
    good = Tables(spark, tables_dir).warehouse_metering.where("credits_used_cloud_services is not null")
    good.dropDuplicates(["account_locator", "warehouse_id", "start_time"]).write.parquet(f"{scratch_dir}/warehouse_metering.parquet")
    assert quality_jobs.quarantine_metering_rows(spark, scratch_dir).count() == 0


def test_no_load_requests_give_no_rows(spark, tables_dir, scratch_dir):
    for name in ("query_history", "warehouse_metering", "rate_sheet_daily", "remaining_balance_daily", "database_catalog"):
        getattr(Tables(spark, tables_dir), name).write.parquet(f"{scratch_dir}/{name}.parquet")
    Tables(spark, tables_dir).load_requests.limit(0).write.parquet(f"{scratch_dir}/load_requests.parquet")
    assert load_jobs.incremental_cost_load(spark, scratch_dir).count() == 0
    assert load_jobs.load_audit(spark, scratch_dir).count() == 0


def test_direct_load_survives_a_failing_account_and_appends_once(spark, tables_dir, scratch_dir, monkeypatch):
    costs = pricing_jobs.cost_per_query(spark, tables_dir, AS_OF)
    by_account = {r[0]: r[1] for r in costs.groupBy("account_locator").count().collect()}
    known = {r[0] for r in load_jobs.history_accounts_from_catalog(spark, tables_dir).select("account_locator").collect()}
    first, second = sorted(known & set(by_account))[:2]
    price = load_jobs._price_accounts

    def fail_for_first(spark, t, as_of, marks, *rest):
        if first in marks:
            raise ValueError("no prices " + "x" * 5000)
        return price(spark, t, as_of, marks, *rest)

    target, names = f"{scratch_dir}/load", f" {second}, nobody,,{first},{second} "
    monkeypatch.setattr(load_jobs, "_price_accounts", fail_for_first)
    loaded = load_jobs.load_accounts(spark, tables_dir, names, AS_OF, target)
    assert loaded.columns == costs.columns
    assert {r[0]: r[1] for r in loaded.groupBy("account_locator").count().collect()} == {second: by_account[second]}
    audit = {r.account_locator: r for r in spark.read.parquet(f"{target}/load_audit").collect()}
    assert {a: r.status for a, r in audit.items()} == {first: "failed", second: "loaded", "nobody": "failed"}
    assert len(audit[first].message) > 5000
    assert audit[second].logged_local - audit[second].logged_at.replace(tzinfo=None) == dt.timedelta(hours=5, minutes=30)
    monkeypatch.setattr(load_jobs, "_price_accounts", price)
    again = load_jobs.load_accounts(spark, tables_dir, names, AS_OF, target)
    assert {r[0]: r[1] for r in again.groupBy("account_locator").count().collect()} == {first: by_account[first]}
    assert load_jobs.load_accounts(spark, tables_dir, names, AS_OF, target).count() == 0
    assert load_jobs.load_accounts(spark, tables_dir, "nobody", AS_OF).count() == 0


def test_rates_of_an_account_without_prices_are_cleared(spark, tables_dir, scratch_dir):
    daily = pricing_jobs.daily_rates(spark, tables_dir)
    first, second, *_ = sorted(r[0] for r in daily.select("account_locator").distinct().collect())
    target = f"{scratch_dir}/rates"
    rows = lambda day: {r[0]: r[1] for r in pricing_jobs.read_daily_rates(spark, target, day).groupBy("account_locator").count().collect()}
    other = dt.date(2026, 12, 30)
    for day in (AS_OF, other):
        pricing_jobs.write_daily_rates(daily, target, day)
    before = rows(AS_OF)
    covered = daily.where(F.col("account_locator") == first).select("account_locator").distinct()
    pricing_jobs.write_daily_rates(daily.limit(0), target, AS_OF, covered)
    assert rows(AS_OF) == {a: n for a, n in before.items() if a != first}
    pricing_jobs.write_daily_rates(daily.where(F.col("account_locator") == second), target, AS_OF)
    assert rows(AS_OF) == {second: before[second]}
    assert rows(other) == before


def test_div0_passes_null_through(spark):
    row = spark.range(1).select(div0(F.lit(None).cast("double"), F.lit(0.0)), div0(F.lit(1.0), F.lit(0.0)), div0(F.lit(1.0), F.lit(2.0))).first()
    assert tuple(row) == (None, 0.0, 0.5)
