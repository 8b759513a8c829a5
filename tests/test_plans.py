"""Physical plan checks: no Python in the hot path, no pairwise joins, pushdown reaches the scans."""

from __future__ import annotations

import re

from creditshare.operators import history
from creditshare.plans import costing, pricing_jobs, report_jobs
from creditshare.plans.session import prepare_session
from creditshare.sources import STORED_ROW, Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cost_plan_stays_in_the_jvm_without_pairwise_joins(spark, data_root):
    df = pricing_jobs.enrich_query_history(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def _history_scans(text: str) -> list[str]:
    return [s for s in text.split("Scan parquet")[1:] if re.search(r"Location: .*query_history", s)]


def test_history_scan_is_pruned_and_filtered(spark, data_root):
    text = _formatted(pricing_jobs.cost_model(spark, f"{data_root}/sf0.001").batch)
    scans = _history_scans(text)
    assert len(scans) == 1
    for scan in scans:
        read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
        assert "query_text" not in read_schema
        assert "end_time" in re.search(r"PushedFilters: (.*)", scan).group(1)


def test_top_queries_limit_each_day_before_sorting_it(spark, data_root):
    df = report_jobs.top_expensive_queries(spark, f"{data_root}/sf0.001")
    assert "WindowGroupLimit" in _formatted(df)


def test_costs_read_the_stored_batch_instead_of_the_history(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    assert not _history_scans(_formatted(pricing_jobs.cost_per_query(spark, tables_dir)))
    # The wide rows, which the costs join.
    assert len(_history_scans(_formatted(pricing_jobs.enrich_query_history(spark, tables_dir)))) == 1


def test_raw_slices_are_not_dealt_out_by_hour_before_they_are_summed(spark, data_root):
    plan = re.sub(r"#\d+L?", "", _plan(pricing_jobs.cost_per_query(spark, f"{data_root}/sf0.001")))
    assert "REPARTITION_BY" not in plan
    # Hour totals, metered hours, and the slices once, to meet both.
    assert plan.count("Exchange hashpartitioning(account_locator, _wh, _wh_null, hour_start") <= 3


def test_only_narrow_history_rows_are_read_by_one_compiled_method(spark, data_root):
    rows = Tables(prepare_session(spark), f"{data_root}/sf0.001").stored_history
    assert "*(" in _plan(rows.select(*history.COST_COLUMNS))
    assert "*(" not in _plan(rows)


def test_copies_in_a_batch_are_found_without_sorting(spark, data_root, monkeypatch):
    monkeypatch.setattr(costing, "materialize", lambda df: df)
    plan = _plan(costing.CostModel(Tables(spark, f"{data_root}/sf0.001"), carry=(STORED_ROW,)).stored_batch)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
