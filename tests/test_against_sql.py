"""Every job with a SQL statement of its result, compared with DuckDB over the same tables.

The statements are independent formulations (an inequality join against an
hour spine for the slices, ``lag``/``lead ... IGNORE NULLS`` for rate gaps,
correlated subqueries for the drop reasons), run over the test tables with
nulls, repeated rows and repeated keys, and over the smallest scale.
"""

from __future__ import annotations

import pytest

from creditshare.plans import (
    load_jobs,
    load_sql,
    pricing_jobs,
    quality_jobs,
    quality_sql,
    report_jobs,
    report_sql,
    sql_equivalents as core_sql,
    stream_jobs,
    stream_sql,
)
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "execution_start_times": (pricing_jobs.execution_start_times, core_sql.EXECUTION_START_TIMES_SQL),
    "queries_in_load_window": (pricing_jobs.queries_in_load_window, core_sql.QUERIES_IN_LOAD_WINDOW_SQL),
    "query_hour_slices": (pricing_jobs.query_hour_slices, core_sql.QUERY_HOUR_SLICES_SQL),
    "warehouse_hour_shares": (pricing_jobs.warehouse_hour_shares, core_sql.WAREHOUSE_HOUR_SHARES_SQL),
    "priced_hour_slices": (pricing_jobs.priced_hour_slices, core_sql.PRICED_HOUR_SLICES_SQL),
    "query_unit_metrics": (pricing_jobs.query_unit_metrics, core_sql.QUERY_UNIT_METRICS_SQL),
    "compute_cost_per_query": (pricing_jobs.compute_cost_per_query, core_sql.COMPUTE_COST_PER_QUERY_SQL),
    "zero_compute_queries": (pricing_jobs.zero_compute_queries, core_sql.ZERO_COMPUTE_QUERIES_SQL),
    "cloud_services_cost_per_query": (pricing_jobs.cloud_services_cost_per_query,
                                      core_sql.CLOUD_SERVICES_COST_PER_QUERY_SQL),
    "cost_per_query": (pricing_jobs.cost_per_query, core_sql.COST_PER_QUERY_SQL),
    "enrich_query_history": (pricing_jobs.enrich_query_history, core_sql.ENRICH_QUERY_HISTORY_SQL),
    "enrich_bucketed_history": (pricing_jobs.enrich_bucketed_history, core_sql.ENRICH_QUERY_HISTORY_SQL),
    "unallocated_warehouse_credits": (pricing_jobs.unallocated_warehouse_credits,
                                      report_sql.UNALLOCATED_WAREHOUSE_CREDITS_SQL),
    "metering_horizon": (pricing_jobs.metering_horizon, core_sql.METERING_HORIZON_SQL),
    "daily_billable_credits": (pricing_jobs.daily_billable_credits, core_sql.DAILY_BILLABLE_CREDITS_SQL),
    "metering_gap_hours": (pricing_jobs.metering_gap_hours, core_sql.METERING_GAP_HOURS_SQL),
    "daily_balance_state": (pricing_jobs.daily_balance_state, core_sql.DAILY_BALANCE_STATE_SQL),
    "overage_periods": (pricing_jobs.overage_periods, core_sql.OVERAGE_PERIODS_SQL),
    "rate_date_ranges": (pricing_jobs.rate_date_ranges, core_sql.RATE_DATE_RANGES_SQL),
    "filled_rate_grid": (pricing_jobs.filled_rate_grid, core_sql.FILLED_RATE_GRID_SQL),
    "daily_rates": (pricing_jobs.daily_rates, core_sql.DAILY_RATES_SQL),
    "current_rates": (pricing_jobs.current_rates, core_sql.CURRENT_RATES_SQL),
    "rate_changes": (pricing_jobs.rate_changes, core_sql.RATE_CHANGES_SQL),
    "rate_fill_coverage": (pricing_jobs.rate_fill_coverage, core_sql.RATE_FILL_COVERAGE_SQL),
    "daily_account_cost": (report_jobs.daily_account_cost, report_sql.DAILY_ACCOUNT_COST_SQL),
    "monthly_account_invoice": (report_jobs.monthly_account_invoice, report_sql.MONTHLY_ACCOUNT_INVOICE_SQL),
    "cost_by_user_daily": (report_jobs.cost_by_user_daily, report_sql.COST_BY_USER_DAILY_SQL),
    "cost_by_role_monthly": (report_jobs.cost_by_role_monthly, report_sql.COST_BY_ROLE_MONTHLY_SQL),
    "cost_by_query_tag": (report_jobs.cost_by_query_tag, report_sql.COST_BY_QUERY_TAG_SQL),
    "cost_by_database": (report_jobs.cost_by_database, report_sql.COST_BY_DATABASE_SQL),
    "query_type_cost_mix": (report_jobs.query_type_cost_mix, report_sql.QUERY_TYPE_COST_MIX_SQL),
    "cost_by_warehouse_daily": (report_jobs.cost_by_warehouse_daily, report_sql.COST_BY_WAREHOUSE_DAILY_SQL),
    "failed_query_cost": (report_jobs.failed_query_cost, report_sql.FAILED_QUERY_COST_SQL),
    "session_cost": (report_jobs.session_cost, report_sql.SESSION_COST_SQL),
    "warehouse_size_cost_mix": (report_jobs.warehouse_size_cost_mix, report_sql.WAREHOUSE_SIZE_COST_MIX_SQL),
    "cost_per_scanned_gb": (report_jobs.cost_per_scanned_gb, report_sql.COST_PER_SCANNED_GB_SQL),
    "spill_heavy_queries": (report_jobs.spill_heavy_queries, report_sql.SPILL_HEAVY_QUERIES_SQL),
    "top_expensive_queries": (report_jobs.top_expensive_queries, report_sql.TOP_EXPENSIVE_QUERIES_SQL),
    "cumulative_monthly_spend": (report_jobs.cumulative_monthly_spend, report_sql.CUMULATIVE_MONTHLY_SPEND_SQL),
    "user_cost_rank_monthly": (report_jobs.user_cost_rank_monthly, report_sql.USER_COST_RANK_MONTHLY_SQL),
    "repeated_statement_cost": (report_jobs.repeated_statement_cost, report_sql.REPEATED_STATEMENT_COST_SQL),
    "warehouse_hour_usage": (report_jobs.warehouse_hour_usage, report_sql.WAREHOUSE_HOUR_USAGE_SQL),
    "hourly_compute_cost": (report_jobs.hourly_compute_cost, report_sql.HOURLY_COMPUTE_COST_SQL),
    "idle_cost_by_warehouse_monthly": (report_jobs.idle_cost_by_warehouse_monthly,
                                       report_sql.IDLE_COST_BY_WAREHOUSE_MONTHLY_SQL),
    "warehouse_queue_waits_daily": (report_jobs.warehouse_queue_waits_daily,
                                    report_sql.WAREHOUSE_QUEUE_WAITS_DAILY_SQL),
    "allocation_reconciliation": (report_jobs.allocation_reconciliation, report_sql.ALLOCATION_RECONCILIATION_SQL),
    "cloud_services_reconciliation": (report_jobs.cloud_services_reconciliation,
                                      report_sql.CLOUD_SERVICES_RECONCILIATION_SQL),
    "overage_cost_impact": (report_jobs.overage_cost_impact, report_sql.OVERAGE_COST_IMPACT_SQL),
    "warehouse_peak_concurrency": (report_jobs.warehouse_peak_concurrency, report_sql.WAREHOUSE_PEAK_CONCURRENCY_SQL),
    "auto_suspend_what_if": (report_jobs.auto_suspend_what_if, report_sql.AUTO_SUSPEND_WHAT_IF_SQL),
    "full_chargeback_by_user_monthly": (report_jobs.full_chargeback_by_user_monthly,
                                        report_sql.FULL_CHARGEBACK_BY_USER_MONTHLY_SQL),
    "daily_spend_anomalies": (report_jobs.daily_spend_anomalies, report_sql.DAILY_SPEND_ANOMALIES_SQL),
    "balance_run_out_forecast": (report_jobs.balance_run_out_forecast, report_sql.BALANCE_RUN_OUT_FORECAST_SQL),
    "release_slowdowns": (report_jobs.release_slowdowns, report_sql.RELEASE_SLOWDOWNS_SQL),
    "dropped_query_report": (report_jobs.dropped_query_report, report_sql.DROPPED_QUERY_REPORT_SQL),
    "quarantine_history_rows": (quality_jobs.quarantine_history_rows, quality_sql.QUARANTINE_HISTORY_ROWS_SQL),
    "quarantine_metering_rows": (quality_jobs.quarantine_metering_rows, quality_sql.QUARANTINE_METERING_ROWS_SQL),
    "history_accounts_from_catalog": (load_jobs.history_accounts_from_catalog,
                                      load_sql.HISTORY_ACCOUNTS_FROM_CATALOG_SQL),
    "resolve_load_accounts": (load_jobs.resolve_load_accounts, load_sql.RESOLVE_LOAD_ACCOUNTS_SQL),
    "stream_daily_metered_credits": (stream_jobs.stream_daily_metered_credits, core_sql.DAILY_BILLABLE_CREDITS_SQL),
    "stream_warehouse_hour_usage": (stream_jobs.stream_warehouse_hour_usage,
                                    stream_sql.STREAM_WAREHOUSE_HOUR_USAGE_SQL),
    "stream_closed_warehouse_hours": (stream_jobs.stream_closed_warehouse_hours, stream_sql.STREAM_CLOSED_WAREHOUSE_HOURS_SQL),
    "compact_streamed_costs": (stream_jobs.compact_streamed_costs, stream_sql.STREAM_QUERY_COST_SQL),
    "stream_query_cost": (stream_jobs.stream_query_cost, stream_sql.STREAM_QUERY_COST_SQL),
}

# The smallest scale checks the pipeline end to end; the odd tables check every job.
SMALL = ["enrich_query_history", "daily_rates", "dropped_query_report", "quarantine_history_rows",
         "stream_query_cost", "metering_gap_hours", "top_expensive_queries", "warehouse_peak_concurrency", "auto_suspend_what_if",
         "full_chargeback_by_user_monthly", "daily_spend_anomalies"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/odd"
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))


@pytest.mark.parametrize("name", SMALL)
def test_smallest_scale(spark, data_root, name):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/sf0.001"
    assert_same_rows(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))
