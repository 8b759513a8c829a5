"""Boundary cases of the operators, on rows built in the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from creditshare.functions import div0, millis_between, strict_greatest
from creditshare.operators import balances, history, hours, metering
from creditshare.sources import SCHEMAS

UTC = dt.timezone.utc


def t(h, m=0, s=0, us=0, day=2):
    return dt.datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


def _statements(spark, rows):
    schema = "account_locator string, query_id string, warehouse_id bigint, execution_start_time timestamp, " \
             "end_time timestamp, ran_on_warehouse boolean"
    return spark.createDataFrame(rows, schema)


def test_hour_slices_at_the_edges(spark):
    rows = [
        ("A", "ends_on_hour", 1, t(10, 30), t(11), True),
        ("A", "zero_on_hour", 1, t(11), t(11), True),
        ("A", "zero_inside", 1, t(11, 15), t(11, 15), True),
        ("A", "starts_after_end", 1, t(11, 40), t(11, 20), True),
        ("A", "no_warehouse", None, t(10), t(12), False),
        ("A", "null_start", 1, None, t(12), True),
    ]
    got = {
        (r["query_id"], r["hour_start"].hour): r["slice_ms"]
        for r in hours.split_into_hours(_statements(spark, rows)).collect()
    }
    assert got == {
        ("ends_on_hour", 10): 30 * 60_000,
        ("zero_inside", 11): 0,
        ("starts_after_end", 11): -20 * 60_000,
    }


def test_hour_spine_limits_old_statements(spark):
    rows = [("A", "old", 1, t(10, day=1), t(10, 30, day=1), True), ("A", "new", 1, t(10), t(10, 30), True)]
    got = hours.split_into_hours(_statements(spark, rows), as_of=dt.date(2024, 1, 2), lookback_days=1)
    assert [r["query_id"] for r in got.collect()] == ["new"]


def test_milliseconds_count_boundaries(spark):
    df = spark.createDataFrame([(t(10, us=900), t(10, us=1100))], "a timestamp, b timestamp")
    assert df.select(millis_between("a", "b")).first()[0] == 1


def test_shares_are_zero_for_an_hour_without_time(spark):
    rows = [("A", "q1", None, t(11, 15), t(11, 15), True), ("A", "q2", None, t(11, 30), t(11, 30), True)]
    shares = hours.hour_shares(hours.split_into_hours(_statements(spark, rows))).collect()
    assert sorted((r["query_id"], r["hour_total_ms"], r["share"]) for r in shares) == [("q1", 0, 0.0), ("q2", 0, 0.0)]


def test_shares_of_a_busy_hour_add_up_to_one(spark):
    rows = [("A", f"q{i}", 5, t(10, i), t(11, 30), True) for i in range(7)]
    shares = hours.hour_shares(hours.split_into_hours(_statements(spark, rows)))
    per_hour = shares.groupBy("hour_start").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in per_hour) and len(per_hour) == 2


def test_load_window_bounds(spark):
    schema = SCHEMAS["query_history"]
    cutoff = dt.datetime(2024, 1, 3, tzinfo=UTC)
    ends = {"at_cutoff": cutoff, "at_horizon": t(20), "after_horizon": t(21), "at_bound": t(5), "inside": t(6)}
    rows = [tuple({"query_id": q, "account_locator": "A", "end_time": e}.get(f.name) for f in schema.fields)
            for q, e in ends.items()]
    history_rows = spark.createDataFrame(rows, schema)
    horizon = spark.createDataFrame([("A", t(20))], "account_locator string, horizon timestamp")
    bounds = spark.createDataFrame([("A", t(5))], "account_locator string, lower_bound timestamp")
    kept = history.filter_load_window(history_rows, horizon, dt.date(2024, 1, 3), bounds)
    assert sorted(r["query_id"] for r in kept.collect()) == ["at_horizon", "inside"]


def test_balance_state_rules(spark):
    rows = [
        ("O", 1, dt.date(2024, 1, 1), "USD", 0.0, 5.0, -5.0, 0.0),      # sums to exactly 0: not overage
        ("O", None, dt.date(2024, 1, 2), "USD", 0.0, -1.0, 0.0, 0.0),   # a NULL contract wins its day
        ("O", 9, dt.date(2024, 1, 2), "USD", 0.0, 100.0, 0.0, 0.0),
        ("O", 1, dt.date(2024, 1, 3), "USD", None, 1.0, 0.0, 0.0),      # a NULL part: unknown state
    ]
    state = {r["date"].day: r for r in balances.daily_balance_state(
        spark.createDataFrame(rows, SCHEMAS["remaining_balance_daily"])).collect()}
    assert state[1]["is_account_in_overage"] is False
    assert state[2]["contract_number"] is None and state[2]["is_account_in_overage"] is True
    assert state[3]["remaining_balance"] is None and state[3]["is_account_in_overage"] is None
    assert state[3]["is_latest"] and not state[2]["is_latest"]


def test_day_without_cloud_metering_has_no_billable_credits(spark):
    schema = SCHEMAS["warehouse_metering"]
    rows = [
        ("A", "a", "r", 1, "w", t(h, day=day), t(h, day=day) + dt.timedelta(hours=1), 1.0, c, cloud)
        for day, h, c, cloud in [(1, 1, 10.0, None), (1, 2, 10.0, None), (2, 1, 10.0, 3.0), (2, 2, 10.0, None)]
    ]
    daily = {r["date"].day: r for r in metering.daily_billable_credits(spark.createDataFrame(rows, schema)).collect()}
    assert daily[1]["day_cloud_credits"] is None and daily[1]["day_billable_credits"] is None
    assert daily[2]["day_billable_credits"] == 1.0


def test_division_and_strict_greatest(spark):
    df = spark.createDataFrame([(1.0, 0.0, None), (3.0, 2.0, 1.0)], "a double, b double, c double")
    got = df.select(div0("a", "b").alias("d"), strict_greatest("a", "c").alias("g")).collect()
    assert [tuple(r) for r in got] == [(0.0, None), (1.5, 3.0)]
