"""Chargeback report jobs: each reads a tables folder and returns one report.

Reports over the priced history use the rows a load at ``as_of`` would
append (every account, from the epoch).  Most need a few short columns of a
statement beside its costs; these are carried through the pricing.  Only reports
on statement texts and sizes join the costs to the wide history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditshare import config
from creditshare.operators import allocation, approx, history, occupancy, reports, trends
from creditshare.plans.pricing_jobs import cost_model
from creditshare.plans.session import materialize, prepare_session, run_folder
from creditshare.sources import Tables


def _enriched(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return cost_model(spark, tables_dir, as_of).enriched


def _costs(spark: SparkSession, tables_dir: str, as_of, *carry: str) -> DataFrame:
    """The costs, with the history columns in ``carry``."""
    return cost_model(spark, tables_dir, as_of, carry=carry).costs


def daily_account_cost(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Daily chargeback per account: statements, compute and cloud-services credits and cost."""
    return reports.daily_account_cost(_costs(spark, tables_dir, as_of))


def monthly_account_invoice(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly invoice lines per account."""
    return reports.monthly_account_invoice(_costs(spark, tables_dir, as_of))


def cost_by_user_daily(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Chargeback per user and day."""
    return reports.cost_by_user_daily(_costs(spark, tables_dir, as_of, "user_name"))


def cost_by_role_monthly(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Chargeback per role and month."""
    return reports.cost_by_role_monthly(_costs(spark, tables_dir, as_of, "role_name"))


def cost_by_query_tag(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Chargeback per query tag (as stored) and month."""
    return reports.cost_by_query_tag(_costs(spark, tables_dir, as_of, "query_tag"))


def cost_by_database(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Chargeback per database and month."""
    return reports.cost_by_database(_costs(spark, tables_dir, as_of, "database_name"))


def query_type_cost_mix(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly spend per statement type."""
    return reports.query_type_cost_mix(_costs(spark, tables_dir, as_of, "query_type"))


def cost_by_warehouse_daily(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Chargeback per warehouse and day."""
    return reports.cost_by_warehouse_daily(_costs(spark, tables_dir, as_of, "warehouse_id", "warehouse_name"))


def failed_query_cost(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """What failed statements cost, per account, day and error code."""
    return reports.failed_query_cost(_costs(spark, tables_dir, as_of, "execution_status", "error_code"))


def session_cost(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Cost per client session."""
    return reports.session_cost(_costs(spark, tables_dir, as_of, "session_id"))


def warehouse_size_cost_mix(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly compute spend per warehouse size and its share of the account's spend."""
    return reports.warehouse_size_cost_mix(_costs(spark, tables_dir, as_of, "warehouse_size"))


def cost_per_scanned_gb(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Compute cost per gigabyte scanned, per warehouse and month."""
    return reports.cost_per_scanned_gb(_enriched(spark, tables_dir, as_of))


def spill_heavy_queries(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Statements that spilled to remote storage, with spill volume and cost."""
    return reports.spill_heavy_queries(_enriched(spark, tables_dir, as_of))


def top_expensive_queries(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The ten most expensive statements of each account and day."""
    return reports.top_expensive_queries(_costs(spark, tables_dir, as_of, "user_name", "warehouse_name"))


def cumulative_monthly_spend(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Running month-to-date spend per account, day by day."""
    return reports.cumulative_monthly_spend(_costs(spark, tables_dir, as_of))


def user_cost_rank_monthly(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Users ranked by monthly spend within each account."""
    return reports.user_cost_rank_monthly(_costs(spark, tables_dir, as_of, "user_name"))


def repeated_statement_cost(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Statements run repeatedly (ignoring case and white space) and what the repetitions cost."""
    return reports.repeated_statement_cost(_enriched(spark, tables_dir, as_of))


def warehouse_hour_usage(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Concurrency per warehouse-hour: statements, milliseconds, largest share, metered credits."""
    m = cost_model(spark, tables_dir, as_of)
    return reports.warehouse_hour_usage(m.slices, m.metering_clean)


def hourly_compute_cost(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Allocated compute credits and cost per account and clock hour."""
    return reports.hourly_compute_cost(cost_model(spark, tables_dir, as_of).priced)


def idle_cost_by_warehouse_monthly(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Monthly idle spend per warehouse: metered hours in which no statement ran."""
    return reports.idle_cost_by_warehouse_monthly(cost_model(spark, tables_dir, as_of).unallocated)


def warehouse_queue_waits_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncharged queueing, provisioning and repair waits per warehouse and day."""
    prepare_session(spark)
    raw = Tables(spark, tables_dir).query_history.select(
        "account_locator", "query_id", "warehouse_id", "warehouse_size", "start_time",
        "queued_overload_time", "queued_provisioning_time", "queued_repair_time",
    )
    return reports.warehouse_queue_waits_daily(history.dedupe_queries(raw))


def allocation_reconciliation(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Metered against allocated compute credits per warehouse and day."""
    m = cost_model(spark, tables_dir, as_of)
    return reports.allocation_reconciliation(m.metering_clean, m.priced, m.as_of)


def cloud_services_reconciliation(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Billable against allocated cloud-services credits per account and day."""
    m = cost_model(spark, tables_dir, as_of)
    return reports.cloud_services_reconciliation(m.daily_credits, m.costs, m.as_of)


def overage_cost_impact(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """On overage-priced days: compute cost charged against the cost at the normal rate."""
    m = cost_model(spark, tables_dir, as_of)
    return reports.overage_cost_impact(m.costs, m.daily_rates, m.rate_grid)


def full_chargeback_by_user_monthly(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every metered warehouse credit charged to users: their own statements and their part of what is left over."""
    m = cost_model(spark, tables_dir, as_of, carry=("user_name",))
    user_days = materialize(reports.user_warehouse_days(m.stored_slices, m.priced))
    return reports.full_chargeback_by_user_monthly(
        user_days, m.metering_clean, allocation.compute_rates(m.daily_rates), m.as_of
    )


def daily_spend_anomalies(
    spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Days on which an account's spend departs sharply from its previous four weeks."""
    return reports.daily_spend_anomalies(_costs(spark, tables_dir, as_of), baseline_days, threshold)


def warehouse_peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most statements each warehouse executed at the same moment of each day."""
    prepare_session(spark)
    return occupancy.peak_concurrency(occupancy.daily_executions(Tables(spark, tables_dir).query_history))


def auto_suspend_what_if(
    spark: SparkSession, tables_dir: str, idle_timeouts: tuple[int, ...] = occupancy.IDLE_TIMEOUTS
) -> DataFrame:
    """How long each warehouse would have run, and how often resumed, with other idle times before it suspends."""
    prepare_session(spark)
    executions = occupancy.daily_executions(Tables(spark, tables_dir).query_history)
    return occupancy.auto_suspend_what_if(executions, idle_timeouts)


def dropped_query_report(
    spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Batch statements the cost calculation drops, with the first reason, kept in a side table.

    ``target`` is the side table (a folder that must not exist yet); by
    default a new folder under the checkpoint folder.  The report is read
    back from it.
    """
    m = cost_model(spark, tables_dir, as_of)
    dropped = reports.dropped_queries(
        m.stored_batch,
        m.stored_slices,
        allocation.metered_hours(m.metering_clean),
        allocation.compute_rates(m.daily_rates),
        m.daily_credits,
        allocation.current_cloud_rates(m.daily_rates),
    )
    target = target or run_folder(spark, "dropped_queries")
    dropped.write.mode("errorifexists").partitionBy("reason").parquet(target)
    return spark.read.schema(dropped.schema).parquet(target).select("account_locator", "query_id", "ran_on_warehouse", "reason")


def balance_run_out_forecast(spark: SparkSession, tables_dir: str, lookback_days: int = 28) -> DataFrame:
    """When each contract's balance runs out at its recent pace, day by day, with a range."""
    prepare_session(spark)
    return trends.balance_run_out_forecast(Tables(spark, tables_dir).remaining_balance_daily, lookback_days)


def release_slowdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring statements' median run times before and after the latest platform release."""
    prepare_session(spark)
    raw = Tables(spark, tables_dir).query_history.select(
        "account_locator", "query_id", "query_text", "warehouse_size", "release_version", "execution_status", "execution_time", "start_time"
    )
    return trends.release_slowdowns(history.dedupe_queries(raw))


# Sketches -----------------------------------------------------------------------

def approx_query_cost_percentiles(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of statement cost per account and warehouse."""
    return approx.approx_query_cost_percentiles(_costs(spark, tables_dir, as_of, "warehouse_id"))


def approx_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of execution time per warehouse and day."""
    prepare_session(spark)
    raw = Tables(spark, tables_dir).query_history.select(
        "account_locator", "query_id", "warehouse_id", "warehouse_size", "start_time", "execution_time"
    )
    return approx.approx_duration_percentiles(history.dedupe_queries(raw))


def approx_distinct_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active users per account and day."""
    prepare_session(spark)
    return approx.approx_distinct_users_daily(Tables(spark, tables_dir).query_history)


def approx_distinct_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct statements per account and month, ignoring case and white space."""
    prepare_session(spark)
    return approx.approx_distinct_statements(Tables(spark, tables_dir).query_history)


def trailing_usage_profile(spark: SparkSession, tables_dir: str, window_days: int = 28, target: str | None = None) -> DataFrame:
    """Approximate users, statements and run times of each account over the four weeks up to each day.

    One summary per account and day is stored in ``target`` (a folder that must not
    exist yet, by default a new one under the checkpoint folder); every window is
    answered from these summaries.
    """
    prepare_session(spark)
    target = target or run_folder(spark, "usage_summaries")
    summaries = approx.daily_usage_summaries(Tables(spark, tables_dir).query_history)
    summaries.write.mode("errorifexists").parquet(target)
    return approx.trailing_usage_profile(spark.read.schema(summaries.schema).parquet(target), window_days)
