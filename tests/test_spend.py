"""Full chargeback and spend anomalies over made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creditshare.operators.reports import daily_spend_anomalies
from creditshare.operators.trends import balance_run_out_forecast
from creditshare.plans import report_jobs
from tests import worked_example as ex

FIRST = dt.date(2024, 1, 1)


def _costs(spark, spent, currency="USD"):
    rows = [("A", currency, dt.datetime.combine(FIRST + dt.timedelta(days=day), dt.time(12)), cost) for day, cost in spent]
    return spark.createDataFrame(rows, "account_locator string, currency string, start_time timestamp, query_cost double")


def test_anomalies_against_a_filled_calendar(spark):
    # Alternating 1 and 3 has mean 2 and a sample deviation of just over 1; day 30 is missing and counts as 0.
    spent = [(day, 1.0 + 2 * (day % 2)) for day in range(30)] + [(31, 4.9), (32, None), (33, 9.0)]
    rows = {(r.date - FIRST).days: r for r in daily_spend_anomalies(_costs(spark, spent)).collect()}
    assert sorted(rows) == [28, 29, 30, 31, 32, 33]
    assert rows[28].baseline_mean == 2.0 and rows[28].baseline_stddev == pytest.approx((28 / 27) ** 0.5)
    assert (rows[30].day_cost, rows[32].day_cost) == (0.0, 0.0)
    assert [day for day, r in rows.items() if r.is_anomaly] == [33]


def test_anomalies_do_not_depend_on_prices(spark):
    spent = [(day, 0.1 if day < 40 else 0.1000001) for day in range(45)] + [(45, 0.3)]
    flags = [
        [r.is_anomaly for r in daily_spend_anomalies(_costs(spark, [(d, c * factor) for d, c in spent], None)).orderBy("date").collect()]
        for factor in (1.0, 7.3, 1e-9)
    ]
    assert flags[0] == flags[1] == flags[2]
    assert not any(flags[0][:12]) and flags[0][12] and flags[0][-1]


def test_every_metered_credit_is_charged_to_somebody(spark, tmp_path):
    """q2 (20 of 60 minutes executed in January) belongs to V; warehouse 8 is metered, but nobody used it."""
    tables = ex.rows()
    user = [f.name for f in ex.SCHEMAS["query_history"].fields].index("user_name")
    tables["query_history"] = [r[:user] + ("V",) + r[user + 1 :] if r[0] == "q2" else r for r in tables["query_history"]]
    idle = dict(zip((f.name for f in ex.SCHEMAS["warehouse_metering"].fields), tables["warehouse_metering"][0]))
    tables["warehouse_metering"].append(tuple((idle | {"warehouse_id": 8}).values()))
    folder = ex.write_tables(spark, str(tmp_path), tables)
    rows = report_jobs.full_chargeback_by_user_monthly(spark, folder, ex.AS_OF).collect()
    got = {(r.warehouse_id, r.user_name): r for r in rows}
    assert set(got) == {(7, "U"), (7, "V"), (8, None)}
    # 10:00-11:00 runs q1 for 30 and q2 for 10 minutes; 11:00-12:00 q2 for 20.  12:00 on day 1 and 9:00 on day 3 are partly or wholly idle.
    assert got[7, "V"].own_credits == pytest.approx(4.0 / 4 + 2.0)
    assert sum(r.total_credits for r in rows if r.warehouse_id == 7) == pytest.approx(sum(c for _, c, _ in ex.METERING))
    assert got[7, "V"].idle_credits / got[7, "U"].idle_credits == pytest.approx(got[7, "V"].executed_ms / got[7, "U"].executed_ms)
    nobody = got[8, None]
    assert (nobody.executed_ms, nobody.own_credits, nobody.total_credits, nobody.total_cost) == (0, 0.0, 4.0, 8.0)


def test_forecast_of_a_steady_balance(spark):
    """80 credits, 2 less each day, day 5 missing; a second contract has one balance only."""
    row = lambda contract, day, balance: ("O", contract, FIRST + dt.timedelta(days=day), "USD", balance, 0.0, 0.0, 0.0)
    rows = [row(1, day, 80.0 - 2 * day) for day in range(45) if day != 5] + [row(2, 0, 5.0), row(None, 0, 5.0)]
    rows.append(row(1, 50, None))
    table = spark.createDataFrame(rows, ex.SCHEMAS["remaining_balance_daily"])
    got = {(r.contract_number, (r.date - FIRST).days): r for r in balance_run_out_forecast(table).collect()}
    assert len(got) == 45
    steady = got[1, 30]
    assert (steady.points, steady.daily_change, steady.days_left) == (27, pytest.approx(-2.0), pytest.approx(10.0))
    assert steady.change_low == pytest.approx(-2.0) == steady.change_high and steady.run_out_date == FIRST + dt.timedelta(days=40)
    assert got[1, 44].days_left is None  # used up
    assert (got[2, 0].points, got[2, 0].daily_change, got[2, 0].days_left) == (1, None, None)
    assert got[1, 1].daily_change is not None and got[1, 1].change_low is None
