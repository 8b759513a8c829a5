"""Reports over the hand-priced example, against answers worked out from its costs by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from creditshare.plans import report_jobs
from tests import worked_example as ex

FIRST, SECOND, THIRD, MONTH = ex.d(1), ex.d(2), ex.d(3), ex.d(1)
NOON = dt.datetime(2024, 1, 1, 9, 59)


def hour(day: int, of_day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, of_day)


# Report: the columns compared, and their expected rows.  Five statements start on the first day
# (one without a warehouse), one on each of the next two.
WORKED = {
    report_jobs.daily_account_cost: (
        "date queries compute_credits compute_cost cloud_services_credits cloud_services_cost query_credits query_cost",
        [(FIRST, 5, 11.0, 22.0, 1.0, 2.0, 12.0, 24.0), (SECOND, 1, 4.0, 12.0, 0.0, 0.0, 4.0, 12.0),
         (THIRD, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
    ),
    report_jobs.monthly_account_invoice: (
        "month queries compute_credits compute_cost cloud_services_credits cloud_services_cost query_credits query_cost",
        [(MONTH, 7, 15.0, 34.0, 1.0, 2.0, 16.0, 36.0)],
    ),
    report_jobs.cumulative_monthly_spend: (
        "date day_cost month_to_date_cost", [(FIRST, 24.0, 24.0), (SECOND, 12.0, 36.0), (THIRD, 0.0, 36.0)],
    ),
    report_jobs.cost_by_user_daily: (
        "date user_name queries query_credits query_cost",
        [(FIRST, "U", 5, 12.0, 24.0), (SECOND, "U", 1, 4.0, 12.0), (THIRD, "U", 1, 0.0, 0.0)],
    ),
    report_jobs.cost_by_role_monthly: ("role_name queries query_credits query_cost", [("R", 7, 16.0, 36.0)]),
    report_jobs.cost_by_query_tag: ("query_tag queries query_credits query_cost", [(None, 7, 16.0, 36.0)]),
    report_jobs.query_type_cost_mix: (
        "query_type queries compute_cost cloud_services_cost query_cost", [("SELECT", 7, 34.0, 2.0, 36.0)],
    ),
    report_jobs.cost_by_warehouse_daily: (
        "date warehouse_id queries compute_credits compute_cost query_cost",
        [(FIRST, 7, 4, 11.0, 22.0, 23.8), (SECOND, 7, 1, 4.0, 12.0, 12.0), (THIRD, 7, 1, 0.0, 0.0, 0.0)],
    ),
    report_jobs.warehouse_size_cost_mix: ("warehouse_size compute_credits compute_cost share", [("XSMALL", 15.0, 34.0, 1.0)]),
    report_jobs.cost_per_scanned_gb: ("warehouse_id compute_cost scanned_gb cost_per_gb", [(7, 34.0, 12.0, 34.0 / 12.0)]),
    report_jobs.session_cost: (
        "session_id queries first_start last_end query_cost", [(1, 7, NOON, dt.datetime(2024, 1, 3, 9, 15), 36.0)],
    ),
    report_jobs.user_cost_rank_monthly: ("user_name query_cost rank", [("U", 36.0, 1)]),
    report_jobs.top_expensive_queries: (
        "date rank query_id query_cost",
        [(FIRST, 1, "q5", 7.5), (FIRST, 2, "q2", 6.6), (FIRST, 3, "q1", 6.4), (FIRST, 4, "q4", 3.3), (FIRST, 5, "q3", 0.2),
         (SECOND, 1, "q6", 12.0), (THIRD, 1, "q7", 0.0)],
    ),
    report_jobs.cost_by_database: ("database_name queries compute_cost cloud_services_cost query_cost", [(None, 7, 34.0, 2.0, 36.0)]),
    report_jobs.warehouse_hour_usage: (
        "hour_start queries total_slice_ms max_share metered_credits",
        [(hour(1, 10), 2, 2_400_000, 0.75, 4.0), (hour(1, 11), 1, 1_200_000, 1.0, 2.0), (hour(1, 23), 2, 3_600_000, 0.5, 3.0),
         (hour(2, 0), 2, 3_600_000, 2 / 3, 6.0), (hour(2, 5), 1, 600_000, 1.0, None), (hour(3, 9), 1, 0, 0.0, 1.0)],
    ),
    # From midnight on, q5 still pays the price of the day it started on.
    report_jobs.hourly_compute_cost: (
        "hour_start warehouses allocated_credits allocated_cost",
        [(hour(1, 10), 1, 4.0, 8.0), (hour(1, 11), 1, 2.0, 4.0), (hour(1, 23), 1, 3.0, 6.0), (hour(2, 0), 1, 6.0, 16.0),
         (hour(3, 9), 1, 0.0, 0.0)],
    ),
    report_jobs.idle_cost_by_warehouse_monthly: ("month idle_hours idle_credits idle_cost", [(MONTH, 2, 2.0, 4.5)]),
    report_jobs.allocation_reconciliation: (
        "date metered_credits allocated_credits unallocated_credits", [(FIRST, 10.0, 9.0, 1.0), (SECOND, 6.0, 6.0, 0.0), (THIRD, 1.0, 0.0, 1.0)],
    ),
    report_jobs.overage_cost_impact: (
        "date compute_credits charged_compute_cost normal_rate normal_compute_cost extra_cost", [(SECOND, 4.0, 12.0, 2.0, 8.0, 4.0)],
    ),
    report_jobs.cloud_services_reconciliation: (
        "date day_cloud_credits day_billable_credits allocated_cloud_credits coverage",
        [(FIRST, 2.0, 1.0, 1.0, 1.0), (SECOND, 0.2, 0.0, 0.0, None), (THIRD, 0.0, 0.0, 0.0, None)],
    ),
}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return ex.write_tables(spark, str(tmp_path_factory.mktemp("reports")))


@pytest.mark.parametrize("report", WORKED, ids=lambda report: report.__name__)
def test_report_matches_the_worked_answer(spark, tables_dir, report):
    columns, expected = WORKED[report]
    order = columns.split()
    got = report(spark, tables_dir, ex.AS_OF).select(*order).orderBy(*order[:2]).collect()
    assert len(got) == len(expected)
    for row, wanted in zip(got, expected):
        for name, value, answer in zip(order, row, wanted):
            assert value == (pytest.approx(answer) if isinstance(answer, float) else answer), name


def test_failed_repeated_and_spilling_statements(spark, tmp_path):
    """q6 fails, q1 and q2 differ in case and white space only, and q4 spills three gigabytes."""
    changes = {
        "q6": {"execution_status": "FAIL", "error_code": "E1"}, "q1": {"query_text": "Select  1"}, "q2": {"query_text": "select 1 "},
        "q4": {"bytes_spilled_to_remote_storage": 3 * 1024**3, "bytes_spilled_to_local_storage": 1024**3},
    }
    folder = ex.write_tables(spark, str(tmp_path), ex.rows_with(changes))
    (failed,) = report_jobs.failed_query_cost(spark, folder, ex.AS_OF).collect()
    assert (failed.date, failed.error_code, failed.failed_queries, failed.query_credits, failed.query_cost) == (SECOND, "E1", 1, 4.0, 12.0)
    (repeated,) = report_jobs.repeated_statement_cost(spark, folder, ex.AS_OF).collect()
    assert (repeated.statement, repeated.executions) == ("select 1", 2)
    assert (repeated.total_cost, repeated.mean_cost, repeated.max_cost) == pytest.approx((13.0, 6.5, 6.6))
    (spilt,) = report_jobs.spill_heavy_queries(spark, folder, ex.AS_OF).collect()
    assert (spilt.query_id, spilt.data_spilled_to_remote_storage_gb, spilt.data_spilled_to_local_storage_gb) == ("q4", 3.0, 1.0)
    assert spilt.query_cost == pytest.approx(3.0 / 2 * 2 + 0.3)


def test_queue_waits(spark, tmp_path):
    """q1 waits in a queue for 90 seconds, q2 for a warehouse to start and be repaired; q4's waits are unknown, q3 has no warehouse."""
    changes = {
        "q1": {"queued_overload_time": 90_000}, "q2": {"queued_provisioning_time": 2_000, "queued_repair_time": 500},
        "q3": {"queued_overload_time": 7_000},
        "q4": {"queued_overload_time": None, "queued_provisioning_time": None, "queued_repair_time": None},
    }
    folder = ex.write_tables(spark, str(tmp_path), ex.rows_with(changes))
    got = report_jobs.warehouse_queue_waits_daily(spark, folder).orderBy("date", "warehouse_id")
    columns = ["date", "warehouse_id", "queries", "queued_queries", "overload_s", "provisioning_s", "repair_s"]
    assert [tuple(r) for r in got.select(*columns).collect()] == [
        (FIRST, 7, 4, 2, 90.0, 2.0, 0.5), (SECOND, 7, 2, 0, 0.0, 0.0, 0.0), (THIRD, 7, 2, 0, 0.0, 0.0, 0.0),
    ]
