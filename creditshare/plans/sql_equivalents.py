"""The jobs' results restated as DuckDB SQL over the input tables.

These statements are an independent formulation of what the jobs compute,
written from the cost formulas rather than from the Spark code: the hour
slices come from an inequality join against an hour spine, gaps in the rate
sheet are filled by as-of joins, and shares use window sums.  The tests run them in DuckDB over the same Parquet tables (registered
as views under the table names) and compare with the Spark jobs, at the
default load day.  Timestamps are compared as naive UTC values.
"""

from __future__ import annotations

import datetime as dt

from creditshare import config

AS_OF = config.DEFAULT_AS_OF.isoformat()
NEXT_DAY = (config.DEFAULT_AS_OF + dt.timedelta(days=1)).isoformat()
SPINE_HOURS = 24 * config.HOUR_LOOKBACK_DAYS


def _utc(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS TIMESTAMP) AS {col}"


# Inputs with identical repeated rows once and times as naive UTC.
CLEAN_INPUTS_CTES = f"""
h AS (SELECT DISTINCT * REPLACE ({_utc('start_time')}, {_utc('end_time')}) FROM query_history),
m AS (SELECT DISTINCT * REPLACE ({_utc('start_time')}, {_utc('end_time')}) FROM warehouse_metering)
"""

# Prices by day.  A rate series is one usage and service type of an account; a day without a
# price takes the one in force, found by an as-of join, and days before the first take the first.
DAILY_RATES_CTES = f"""
deciding AS (
  SELECT date, CASE WHEN bool_and(contract_number IS NOT NULL) THEN max(contract_number) END AS contract_number
  FROM remaining_balance_daily GROUP BY date),
bstate AS (
  SELECT DISTINCT d.date, d.contract_number,
    b.free_usage_balance + b.capacity_balance + b.on_demand_consumption_balance + b.rollover_balance AS remaining_balance,
    remaining_balance < 0 AS is_account_in_overage, d.date = (SELECT max(date) FROM deciding) AS is_latest
  FROM deciding d JOIN remaining_balance_daily b
    ON b.date = d.date AND b.contract_number IS NOT DISTINCT FROM d.contract_number),
ranges AS (
  SELECT account_locator, greatest(min(date), (SELECT min(date) FROM deciding)) AS start_date, DATE '{AS_OF}' AS end_date
  FROM rate_sheet_daily GROUP BY account_locator),
series AS (
  SELECT account_locator, usage_type, service_type, start_date,
    arg_min(effective_rate, date) FILTER (effective_rate IS NOT NULL) AS first_rate,
    arg_min(currency, date) FILTER (currency IS NOT NULL) AS first_currency
  FROM rate_sheet_daily JOIN ranges USING (account_locator)
  WHERE date BETWEEN start_date AND end_date GROUP BY ALL),
series_days AS (
  SELECT *, CAST(unnest(generate_series(start_date, DATE '{AS_OF}', INTERVAL 1 DAY)) AS DATE) AS date FROM series),
rates_in_force AS (
  SELECT r.* FROM rate_sheet_daily r JOIN ranges g ON g.account_locator = r.account_locator AND r.date >= g.start_date
  WHERE r.effective_rate IS NOT NULL),
currencies_in_force AS (
  SELECT r.* FROM rate_sheet_daily r JOIN ranges g ON g.account_locator = r.account_locator AND r.date >= g.start_date
  WHERE r.currency IS NOT NULL),
grid AS (
  SELECT s.account_locator, s.date, s.usage_type, s.service_type,
    coalesce(r.effective_rate, s.first_rate) AS effective_rate, coalesce(c.currency, s.first_currency) AS currency,
    s.usage_type LIKE '{config.OVERAGE_PREFIX}%' AS is_overage_rate,
    replace(s.usage_type, '{config.OVERAGE_PREFIX}', '') AS base_usage_type,
    coalesce(b.is_account_in_overage, newest.is_account_in_overage, false) AS in_overage,
    CAST(in_overage = is_overage_rate AS BIGINT) AS rate_priority, coalesce(r.date = s.date, false) AS stated
  FROM series_days s
  ASOF LEFT JOIN rates_in_force r ON r.account_locator = s.account_locator AND r.usage_type = s.usage_type
    AND r.service_type = s.service_type AND r.date <= s.date
  ASOF LEFT JOIN currencies_in_force c ON c.account_locator = s.account_locator AND c.usage_type = s.usage_type
    AND c.service_type = s.service_type AND c.date <= s.date
  LEFT JOIN bstate b ON b.date = s.date
  LEFT JOIN bstate newest ON newest.is_latest),
fitting AS (SELECT account_locator, date, service_type, base_usage_type FROM grid WHERE rate_priority = 1),
daily_rates AS (
  SELECT account_locator, date, base_usage_type AS usage_type, service_type, effective_rate, currency, is_overage_rate,
    date = DATE '{AS_OF}' AS is_latest_rate
  FROM (FROM grid WHERE rate_priority = 1
        UNION ALL
        FROM grid ANTI JOIN fitting USING (account_locator, date, service_type, base_usage_type)))
"""

# The load batch at the default day, its slices, shares and costs.
COSTS_CTES = f"""
horizon AS (SELECT account_locator, max(end_time) AS horizon FROM m GROUP BY account_locator),
batch AS (
  SELECT h.* FROM h JOIN horizon z ON h.account_locator = z.account_locator
  WHERE h.end_time > TIMESTAMP '1970-01-01' AND h.end_time < TIMESTAMP '{AS_OF}' AND h.end_time <= z.horizon),
q AS (
  SELECT account_locator, query_id, warehouse_id, warehouse_size, start_time, end_time, credits_used_cloud_services,
    warehouse_size IS NOT NULL AS ran_on_warehouse,
    start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                                 + queued_repair_time + list_external_files_time) AS execution_start_time
  FROM batch),
spine AS (
  SELECT unnest(generate_series(TIMESTAMP '{NEXT_DAY}' - INTERVAL {SPINE_HOURS} HOUR,
                                TIMESTAMP '{NEXT_DAY}' - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_start),
slices AS (
  SELECT q.account_locator, q.query_id, q.warehouse_id, s.hour_start, s.hour_start + INTERVAL 1 HOUR AS hour_end,
    date_diff('millisecond', greatest(q.execution_start_time, s.hour_start),
              least(q.end_time, s.hour_start + INTERVAL 1 HOUR)) AS slice_ms,
    q.start_time
  FROM q JOIN spine s ON s.hour_start >= date_trunc('hour', q.execution_start_time) AND s.hour_start < q.end_time
  WHERE q.ran_on_warehouse),
shares AS (
  SELECT *, CASE WHEN hour_total_ms = 0 THEN 0.0 ELSE CAST(slice_ms AS DOUBLE) / hour_total_ms END AS share
  FROM (SELECT *, CAST(sum(slice_ms) OVER (PARTITION BY account_locator, warehouse_id, hour_start) AS BIGINT) AS hour_total_ms
        FROM slices)),
compute_rate AS (
  SELECT account_locator, date, effective_rate FROM daily_rates
  WHERE service_type = '{config.COMPUTE_SERVICE_TYPE}' AND usage_type = '{config.COMPUTE_USAGE_TYPE}'),
priced AS (
  SELECT s.*, mm.credits_used_compute AS hour_credits, r.effective_rate AS compute_rate,
    mm.credits_used_compute * s.share AS allocated_credits,
    mm.credits_used_compute * s.share * r.effective_rate AS allocated_cost,
    mm.credits_used_compute * r.effective_rate AS hour_cost
  FROM shares s
  JOIN m mm ON mm.account_locator = s.account_locator AND mm.warehouse_id = s.warehouse_id AND mm.start_time = s.hour_start
  JOIN compute_rate r ON r.account_locator = s.account_locator AND r.date = CAST(s.start_time AS DATE)),
compute AS (
  SELECT account_locator, query_id, sum(allocated_credits) AS compute_credits, sum(allocated_cost) AS compute_cost
  FROM priced GROUP BY account_locator, query_id),
allq AS (
  SELECT q.account_locator, q.query_id, q.start_time, q.end_time, q.execution_start_time, q.credits_used_cloud_services,
    c.compute_credits, c.compute_cost, true AS ran_on_warehouse
  FROM q JOIN compute c ON c.account_locator = q.account_locator AND c.query_id = q.query_id
  UNION ALL
  SELECT account_locator, query_id, start_time, end_time, execution_start_time, credits_used_cloud_services,
    0.0, 0.0, false
  FROM q WHERE NOT ran_on_warehouse),
daily_credits AS (
  SELECT *, CASE WHEN day_cloud_credits IS NULL THEN NULL
                 ELSE greatest(day_cloud_credits - {config.CLOUD_SERVICES_ALLOWANCE} * day_compute_credits, 0.0) END
            AS day_billable_credits
  FROM (SELECT account_locator, CAST(start_time AS DATE) AS date,
          sum(credits_used_compute) AS day_compute_credits, sum(credits_used_cloud_services) AS day_cloud_credits
        FROM m GROUP BY account_locator, CAST(start_time AS DATE))),
cloud_rate AS (
  SELECT account_locator, date, effective_rate, currency, is_latest_rate FROM daily_rates
  WHERE service_type = '{config.CLOUD_SERVICE_TYPE}' AND usage_type = '{config.CLOUD_USAGE_TYPE}'),
cloud AS (
  SELECT a.*, d.day_cloud_credits, d.day_billable_credits,
    CASE WHEN d.day_cloud_credits = 0 THEN 0.0 ELSE a.credits_used_cloud_services / d.day_cloud_credits END AS cloud_share,
    coalesce(dr.effective_rate, cr.effective_rate) AS cloud_rate,
    coalesce(dr.currency, cr.currency) AS currency
  FROM allq a
  JOIN daily_credits d ON d.account_locator = a.account_locator AND d.date = CAST(a.start_time AS DATE)
  JOIN cloud_rate cr ON cr.account_locator = a.account_locator AND cr.is_latest_rate
  LEFT JOIN cloud_rate dr ON dr.account_locator = a.account_locator AND dr.date = CAST(a.start_time AS DATE)),
costs AS (
  SELECT *, compute_cost + cloud_services_cost AS query_cost, compute_credits + cloud_services_credits AS query_credits
  FROM (SELECT *, cloud_services_credits * cloud_rate AS cloud_services_cost
        FROM (SELECT *, cloud_share * day_billable_credits AS cloud_services_credits FROM cloud)))
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_ALL = _with(CLEAN_INPUTS_CTES, DAILY_RATES_CTES, COSTS_CTES)
_RATES = _with(DAILY_RATES_CTES)

DAILY_BALANCE_STATE_SQL = _RATES + """
SELECT date, contract_number, remaining_balance, is_account_in_overage, is_latest FROM bstate"""

RATE_DATE_RANGES_SQL = _RATES + "SELECT account_locator, start_date, end_date FROM ranges"

FILLED_RATE_GRID_SQL = _RATES + """
SELECT account_locator, date, usage_type, service_type, effective_rate, currency, is_overage_rate,
  base_usage_type, in_overage, rate_priority FROM grid"""

DAILY_RATES_SQL = _RATES + """
SELECT account_locator, date, usage_type, service_type, effective_rate, currency, is_overage_rate, is_latest_rate
FROM daily_rates"""

CURRENT_RATES_SQL = _RATES + """
SELECT account_locator, service_type, usage_type, date, effective_rate, currency, is_overage_rate
FROM daily_rates WHERE is_latest_rate"""

RATE_CHANGES_SQL = _RATES + """
SELECT account_locator, service_type, usage_type, date, previous_rate, effective_rate, is_overage_rate
FROM (SELECT *, lag(effective_rate) OVER w AS previous_rate, lag(is_overage_rate) OVER w AS previous_overage,
        row_number() OVER w AS n
      FROM daily_rates WINDOW w AS (PARTITION BY account_locator, service_type, usage_type ORDER BY date))
WHERE n = 1 OR effective_rate IS DISTINCT FROM previous_rate OR is_overage_rate IS DISTINCT FROM previous_overage"""

RATE_FILL_COVERAGE_SQL = _RATES + """
SELECT account_locator, usage_type, service_type, count(*) AS days,
  count(*) FILTER (WHERE stated) AS stated_days, count(*) - count(*) FILTER (WHERE stated) AS filled_days,
  min(date) FILTER (WHERE stated) AS first_stated, max(date) FILTER (WHERE stated) AS last_stated
FROM grid GROUP BY account_locator, usage_type, service_type"""

METERING_HORIZON_SQL = f"""
SELECT account_locator, {_utc('horizon')}
FROM (SELECT account_locator, max(end_time) AS horizon FROM warehouse_metering GROUP BY account_locator)"""

DAILY_BILLABLE_CREDITS_SQL = _with(CLEAN_INPUTS_CTES, DAILY_RATES_CTES, COSTS_CTES) + """
SELECT account_locator, date, day_compute_credits, day_cloud_credits, day_billable_credits FROM daily_credits"""

QUERIES_IN_LOAD_WINDOW_SQL = _ALL + """
SELECT account_locator, query_id, warehouse_id, warehouse_size, start_time, end_time, credits_used_cloud_services
FROM batch"""

EXECUTION_START_TIMES_SQL = _with(CLEAN_INPUTS_CTES) + """
SELECT account_locator, query_id, warehouse_id, warehouse_size IS NOT NULL AS ran_on_warehouse, start_time,
  start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                               + queued_repair_time + list_external_files_time) AS execution_start_time,
  end_time
FROM h"""

QUERY_HOUR_SLICES_SQL = _ALL + """
SELECT account_locator, query_id, warehouse_id, hour_start, hour_end, slice_ms FROM slices"""

WAREHOUSE_HOUR_SHARES_SQL = _ALL + """
SELECT account_locator, query_id, warehouse_id, hour_start, slice_ms, hour_total_ms, share FROM shares"""

PRICED_HOUR_SLICES_SQL = _ALL + """
SELECT account_locator, query_id, warehouse_id, hour_start, share, hour_credits, compute_rate,
  allocated_credits, allocated_cost, hour_cost FROM priced"""

COMPUTE_COST_PER_QUERY_SQL = _ALL + """
SELECT account_locator, query_id, start_time, end_time, execution_start_time, credits_used_cloud_services,
  compute_credits, compute_cost
FROM allq WHERE ran_on_warehouse"""

ZERO_COMPUTE_QUERIES_SQL = _ALL + """
SELECT account_locator, query_id, start_time, end_time, execution_start_time, credits_used_cloud_services,
  compute_credits, compute_cost
FROM allq WHERE NOT ran_on_warehouse"""

CLOUD_SERVICES_COST_PER_QUERY_SQL = _ALL + """
SELECT account_locator, query_id, day_cloud_credits, day_billable_credits, cloud_share, cloud_services_credits,
  cloud_rate, cloud_services_cost, currency FROM costs"""

COST_PER_QUERY_SQL = _ALL + """
SELECT account_locator, query_id, start_time, end_time, execution_start_time, compute_cost, compute_credits,
  cloud_services_cost, cloud_services_credits, query_cost, query_credits, ran_on_warehouse, currency FROM costs"""

_UNIT_COLUMNS = """
  total_elapsed_time AS total_elapsed_time_ms, compilation_time AS compilation_time_ms,
  queued_provisioning_time AS queued_provisioning_time_ms, queued_repair_time AS queued_repair_time_ms,
  queued_overload_time AS queued_overload_time_ms, transaction_blocked_time AS transaction_blocked_time_ms,
  list_external_files_time AS list_external_files_time_ms, execution_time AS execution_time_ms,
  warehouse_size IS NOT NULL AS ran_on_warehouse,
  bytes_scanned / 1073741824.0 AS data_scanned_gb,
  bytes_scanned / 1073741824.0 * percentage_scanned_from_cache AS data_scanned_from_cache_gb,
  bytes_spilled_to_local_storage / 1073741824.0 AS data_spilled_to_local_storage_gb,
  bytes_spilled_to_remote_storage / 1073741824.0 AS data_spilled_to_remote_storage_gb,
  bytes_sent_over_the_network / 1073741824.0 AS data_sent_over_the_network_gb,
  total_elapsed_time / 1000.0 AS total_elapsed_time_s, compilation_time / 1000.0 AS compilation_time_s,
  queued_provisioning_time / 1000.0 AS queued_provisioning_time_s, queued_repair_time / 1000.0 AS queued_repair_time_s,
  queued_overload_time / 1000.0 AS queued_overload_time_s, transaction_blocked_time / 1000.0 AS transaction_blocked_time_s,
  list_external_files_time / 1000.0 AS list_external_files_time_s, execution_time / 1000.0 AS execution_time_s"""

QUERY_UNIT_METRICS_SQL = _with(CLEAN_INPUTS_CTES) + f"""
SELECT * EXCLUDE (total_elapsed_time_ms) FROM (
SELECT account_locator, query_id, {_UNIT_COLUMNS} FROM h)"""

ENRICH_QUERY_HISTORY_SQL = _ALL + f""",
enriched AS (
SELECT c.account_locator, c.query_id, c.compute_cost, c.compute_credits, c.cloud_services_cost,
  c.cloud_services_credits, c.query_cost, c.query_credits, c.execution_start_time,
  b.query_text, b.database_id, b.database_name, b.schema_id, b.schema_name, b.query_type, b.session_id,
  b.user_name, b.role_name, b.warehouse_id, b.warehouse_name, b.warehouse_size, b.warehouse_type,
  b.cluster_number, b.query_tag, b.execution_status, b.error_code, b.error_message, b.start_time, b.end_time,
  b.total_elapsed_time, b.bytes_scanned, b.percentage_scanned_from_cache, b.bytes_written,
  b.bytes_written_to_result, b.bytes_read_from_result, b.rows_produced, b.rows_inserted, b.rows_updated,
  b.rows_deleted, b.rows_unloaded, b.bytes_deleted, b.partitions_scanned, b.partitions_total,
  b.bytes_spilled_to_local_storage, b.bytes_spilled_to_remote_storage, b.bytes_sent_over_the_network,
  b.outbound_data_transfer_cloud, b.outbound_data_transfer_region, b.outbound_data_transfer_bytes,
  b.inbound_data_transfer_cloud, b.inbound_data_transfer_region, b.inbound_data_transfer_bytes,
  b.credits_used_cloud_services, b.release_version, b.external_function_total_invocations,
  b.external_function_total_sent_rows, b.external_function_total_received_rows,
  b.external_function_total_sent_bytes, b.external_function_total_received_bytes, b.query_load_percent,
  b.is_client_generated_statement, b.query_acceleration_bytes_scanned, b.query_acceleration_partitions_scanned,
  b.query_acceleration_upper_limit_scale_factor, {_UNIT_COLUMNS},
  c.currency
FROM batch b JOIN costs c ON c.account_locator = b.account_locator AND c.query_id = b.query_id)
SELECT * FROM enriched"""

# Runs of consecutive overage days over the balance calendar (gaps take the newest state).
OVERAGE_PERIODS_SQL = _RATES + """,
days AS (
  SELECT CAST(unnest(generate_series((SELECT min(date) FROM remaining_balance_daily),
                                     (SELECT max(date) FROM remaining_balance_daily), INTERVAL 1 DAY)) AS DATE) AS date),
states AS (
  SELECT d.date,
    coalesce(b.is_account_in_overage, (SELECT is_account_in_overage FROM bstate WHERE is_latest), false) AS in_overage,
    b.is_account_in_overage IS NOT NULL AS stated
  FROM days d LEFT JOIN bstate b ON b.date = d.date),
marked AS (
  SELECT *, sum(CASE WHEN in_overage THEN 0 ELSE 1 END) OVER (ORDER BY date) AS grp FROM states)
SELECT min(date) AS start_date, max(date) AS end_date, count(*) AS days, count(*) FILTER (WHERE stated) AS stated_days
FROM marked WHERE in_overage GROUP BY grp"""

# Hours missing between each warehouse's first and last metered hour, with the statements running then.
METERING_GAP_HOURS_SQL = _with(CLEAN_INPUTS_CTES) + """,
bounds AS (SELECT account_locator, warehouse_id, min(start_time) AS first_h, max(start_time) AS last_h
           FROM m GROUP BY ALL),
expected AS (SELECT account_locator, warehouse_id, unnest(generate_series(first_h, last_h, INTERVAL 1 HOUR)) AS hour_start
             FROM bounds),
missing AS (SELECT e.* FROM expected e WHERE NOT EXISTS (
  SELECT 1 FROM m WHERE m.account_locator = e.account_locator AND m.warehouse_id = e.warehouse_id
    AND m.start_time = e.hour_start)),
q AS (SELECT account_locator, query_id, warehouse_id, end_time,
        start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                                     + queued_repair_time + list_external_files_time) AS x
      FROM h WHERE warehouse_size IS NOT NULL)
SELECT g.account_locator, g.warehouse_id, g.hour_start,
  (SELECT count(DISTINCT q.query_id) FROM q WHERE q.account_locator = g.account_locator
     AND q.warehouse_id = g.warehouse_id AND q.x IS NOT NULL AND q.end_time IS NOT NULL
     AND date_trunc('hour', q.x) <= g.hour_start AND g.hour_start < q.end_time) AS queries_in_hour
FROM missing g"""
