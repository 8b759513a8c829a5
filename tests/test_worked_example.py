"""The hand-priced example: daily rates, costs of one batch, and the same history in two loads."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditshare.plans import load_jobs, pricing_jobs, report_jobs
from tests import worked_example as ex


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return ex.write_tables(spark, str(tmp_path_factory.mktemp("example")))


def by_query(df):
    return {r["query_id"]: r for r in df.collect()}


def test_daily_rates_follow_the_overage_state(spark, tables_dir, scratch_dir):
    rates = pricing_jobs.daily_rates(spark, tables_dir, ex.AS_OF, target=scratch_dir)
    got = {
        (r["date"].day, r["usage_type"]): (r["effective_rate"], r["is_overage_rate"], r["is_latest_rate"])
        for r in rates.collect()
    }
    assert got[(1, "compute")] == (2.0, False, False)
    assert got[(1, "cloud services")] == (2.0, False, False)
    assert got[(2, "compute")] == (3.0, True, False)
    assert got[(2, "cloud services")] == (4.0, True, False)
    assert got[(3, "compute")] == (2.5, False, False)
    assert got[(3, "cloud services")] == (2.0, False, False)
    assert got[(4, "compute")] == (2.5, False, True)
    assert got[(4, "cloud services")] == (2.0, False, True)
    assert len(got) == 8


def test_balance_state_prefers_the_highest_contract(spark, tables_dir):
    state = {r["date"].day: r for r in pricing_jobs.daily_balance_state(spark, tables_dir).collect()}
    assert state[1]["contract_number"] == 2 and state[1]["is_account_in_overage"] is False
    assert state[2]["is_account_in_overage"] is True
    assert state[4]["is_latest"] is True and state[1]["is_latest"] is False


EXPECTED = {
    # query: compute credits, compute cost, cloud credits, cloud cost
    "q1": (3.0, 6.0, 0.2, 0.4),
    "q2": (3.0, 6.0, 0.3, 0.6),
    "q3": (0.0, 0.0, 0.1, 0.2),
    "q4": (1.5, 3.0, 0.15, 0.3),
    "q5": (3.5, 7.0, 0.25, 0.5),
    "q6": (4.0, 12.0, 0.0, 0.0),
    "q7": (0.0, 0.0, 0.0, 0.0),
}


def test_costs_of_one_batch(spark, tables_dir):
    costs = by_query(pricing_jobs.cost_per_query(spark, tables_dir, ex.AS_OF))
    assert set(costs) == set(EXPECTED)
    for q, (credits, cost, cloud_credits, cloud_cost) in EXPECTED.items():
        r = costs[q]
        assert math.isclose(r["compute_credits"], credits, abs_tol=1e-9), q
        assert math.isclose(r["compute_cost"], cost, abs_tol=1e-9), q
        assert math.isclose(r["cloud_services_credits"], cloud_credits, abs_tol=1e-9), q
        assert math.isclose(r["cloud_services_cost"], cloud_cost, abs_tol=1e-9), q
        assert math.isclose(r["query_cost"], cost + cloud_cost, abs_tol=1e-9), q
        assert r["currency"] == "USD"


def test_dropped_and_held_back_statements(spark, tables_dir, scratch_dir):
    dropped = by_query(report_jobs.dropped_query_report(spark, tables_dir, ex.AS_OF, target=f"{scratch_dir}/dropped"))
    assert {q: r["reason"] for q, r in dropped.items()} == {"q8": "no_metered_hour"}
    window = by_query(pricing_jobs.queries_in_load_window(spark, tables_dir, ex.AS_OF))
    assert "q9" not in window and "q8" in window


def test_idle_hours_are_charged_to_nobody(spark, tables_dir):
    recon = report_jobs.allocation_reconciliation(spark, tables_dir, ex.AS_OF)
    totals = recon.agg(F.sum("metered_credits"), F.sum("allocated_credits")).first()
    assert math.isclose(totals[0], 17.0) and math.isclose(totals[1], 15.0)
    idle = pricing_jobs.unallocated_warehouse_credits(spark, tables_dir, ex.AS_OF).collect()
    assert sorted((r["hour_start"].day, r["hour_start"].hour, r["credits"]) for r in idle) == [(1, 12, 1.0), (3, 9, 1.0)]


def test_two_loads_allocate_the_shared_hour_twice(spark, tables_dir, scratch_dir):
    tables = load_jobs.run_cost_loads(spark, tables_dir, scratch_dir)
    loaded = load_jobs.read_priced_history(spark, tables)
    credits = {
        (r["load_request_id"], r["query_id"]): r["compute_credits"]
        for r in loaded.select("load_request_id", "query_id", "compute_credits").collect()
    }
    assert credits.keys() == {(1, "q1"), (1, "q2"), (1, "q3"), (1, "q4"), (2, "q5"), (2, "q6"), (2, "q7")}
    assert math.isclose(credits[(1, "q4")], 3.0) and math.isclose(credits[(2, "q5")], 5.0)
    assert math.isclose(sum(credits.values()), 18.0)
    audit = {r["request_id"]: r for r in load_jobs.read_audit(spark, tables).collect()}
    assert audit[1]["rows_loaded"] == 4 and audit[2]["rows_loaded"] == 3 and audit[3]["rows_loaded"] == 0
    assert audit[3]["lower_bound"] == ex.ts(3, 9, 15).replace(tzinfo=None)
    # q8 is in the second batch but its hour was never metered.
    assert audit[2]["rows_dropped"] == 1 and audit[1]["rows_dropped"] == 0


def test_a_rerun_appends_nothing(spark, tables_dir, scratch_dir):
    first = load_jobs.run_cost_loads(spark, tables_dir, scratch_dir)
    before = load_jobs.read_priced_history(spark, first).count()
    again = load_jobs.run_cost_loads(spark, tables_dir, scratch_dir)
    assert again.run_id != first.run_id
    assert load_jobs.read_priced_history(spark, again).count() == before
    audit = load_jobs.read_audit(spark, again).collect()
    assert len(audit) == 3
    # Bounds are those from before each write: the watermark the first run left.
    assert {(r["rows_loaded"], r["rows_dropped"], r["lower_bound"]) for r in audit} == {
        (0, 0, ex.ts(3, 9, 15).replace(tzinfo=None))
    }


def test_several_accounts_price_like_separate_runs(spark, tmp_path):
    one = ex.rows("ACC")
    two = ex.rows("BCC")
    both = {name: one[name] + (two[name] if name != "remaining_balance_daily" else []) for name in one}
    together = ex.write_tables(spark, str(tmp_path / "both"), both)
    alone = ex.write_tables(spark, str(tmp_path / "one"), two)
    cols = ["account_locator", "query_id", "query_cost", "query_credits"]
    joint = sorted(tuple(r) for r in pricing_jobs.cost_per_query(spark, together, ex.AS_OF).select(*cols).collect())
    single = sorted(tuple(r) for r in pricing_jobs.cost_per_query(spark, alone, ex.AS_OF).select(*cols).collect())
    assert [r for r in joint if r[0] == "BCC"] == single
    assert len(joint) == 2 * len(single)


def test_a_load_that_stops_halfway_leaves_every_row_once(spark, tables_dir, tmp_path, monkeypatch):
    """The first write of a load fails after its rows are stored; the retry and a later run load them once."""
    target, write, stops = str(tmp_path / "load"), load_jobs._write_priced, [RuntimeError("disk"), KeyboardInterrupt()]

    def stop_after_writing(priced, tables):
        attempt = write(priced, tables)
        if stops:
            raise stops.pop(0)
        return attempt

    monkeypatch.setattr(load_jobs, "_write_priced", stop_after_writing)
    with pytest.raises(KeyboardInterrupt):  # the process ends during the retry
        load_jobs.run_cost_loads(spark, tables_dir, target)
    run = load_jobs.run_cost_loads(spark, tables_dir, target)
    keys = load_jobs.read_priced_history(spark, run).select("account_locator", "query_id")
    assert keys.count() == keys.distinct().count() == 7
    audit = {r["request_id"]: r for r in load_jobs.read_audit(spark, run).collect()}
    assert (audit[1]["rows_loaded"], audit[2]["rows_loaded"], audit[3]["rows_loaded"]) == (4, 3, 0)


def test_late_statements_are_loaded_once_on_request(spark, tmp_path):
    """q2 arrives after the first load has passed its end."""
    tables, target = ex.rows(), str(tmp_path / "load")
    late = [r for r in tables["query_history"] if "q2" in r]
    early = ex.write_tables(spark, str(tmp_path / "early"), tables | {"query_history": [r for r in tables["query_history"] if r not in late]})
    whole = ex.write_tables(spark, str(tmp_path / "whole"), tables)
    load = lambda folder, **how: sorted(
        (r.query_id, r.compute_credits) for r in load_jobs.load_accounts(spark, folder, as_of=ex.AS_OF, target=target, **how).collect()
    )
    assert len(load(early)) == 6
    assert load(whole) == []
    # q2 ran 10 of the 40 minutes executed from 10:00 (4 credits) and all of those from 11:00 (2 credits).
    assert load(whole, catch_up=True) == [("q2", pytest.approx(3.0))]
    assert load(whole, catch_up=True) == []
