"""Final results of the streaming jobs restated as DuckDB SQL over the whole tables."""

from __future__ import annotations

from creditshare.plans.sql_equivalents import CLEAN_INPUTS_CTES, ENRICH_QUERY_HISTORY_SQL, _with

# Slices of every delivered warehouse statement (no load window, no hour range), per warehouse-hour.
STREAM_WAREHOUSE_HOUR_USAGE_SQL = _with(CLEAN_INPUTS_CTES) + """,
q AS (
  SELECT account_locator, query_id, warehouse_id, end_time,
    start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                                 + queued_repair_time + list_external_files_time) AS x
  FROM h WHERE warehouse_size IS NOT NULL),
spine AS (
  SELECT unnest(generate_series((SELECT min(date_trunc('hour', x)) FROM q),
                                (SELECT max(end_time) FROM q), INTERVAL 1 HOUR)) AS hour_start)
SELECT q.account_locator, q.warehouse_id, s.hour_start, count(*) AS queries,
  sum(date_diff('millisecond', greatest(q.x, s.hour_start), least(q.end_time, s.hour_start + INTERVAL 1 HOUR)))
    AS total_slice_ms
FROM q JOIN spine s ON s.hour_start >= date_trunc('hour', q.x) AND s.hour_start < q.end_time
WHERE q.x IS NOT NULL AND q.end_time IS NOT NULL
GROUP BY q.account_locator, q.warehouse_id, s.hour_start"""

# Costs of every statement once the whole feed is read: those of a load over the whole history.
STREAM_QUERY_COST_SQL = ENRICH_QUERY_HISTORY_SQL.rsplit("SELECT * FROM enriched", 1)[0] + """
SELECT account_locator, query_id, compute_cost, compute_credits, cloud_services_cost, cloud_services_credits,
  query_cost, query_credits, currency
FROM enriched"""

# Usage and credits of each warehouse-hour, counting what arrived within a day of its end.
STREAM_CLOSED_WAREHOUSE_HOURS_SQL = _with(CLEAN_INPUTS_CTES) + """,
q AS (
  SELECT h.*, CAST(a.arrived_at AS TIMESTAMP) AS arrived_at,
    start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                                 + queued_repair_time + list_external_files_time) AS x
  FROM h JOIN (SELECT query_id, min(timezone('UTC', arrived_at)) AS arrived_at FROM history_arrivals GROUP BY query_id) a USING (query_id)
  WHERE warehouse_size IS NOT NULL),
spine AS (
  SELECT unnest(generate_series((SELECT min(date_trunc('hour', x)) FROM q), (SELECT max(end_time) FROM q), INTERVAL 1 HOUR)) AS hour_start),
used AS (
  SELECT q.account_locator, q.warehouse_id, s.hour_start, count(*) AS queries,
    sum(date_diff('millisecond', greatest(q.x, s.hour_start), least(q.end_time, s.hour_start + INTERVAL 1 HOUR))) AS ms
  FROM q JOIN spine s ON s.hour_start >= date_trunc('hour', q.x) AND s.hour_start < q.end_time
  WHERE q.arrived_at < s.hour_start + INTERVAL 25 HOUR GROUP BY ALL),
metered AS (SELECT account_locator, warehouse_id, start_time AS hour_start, credits_used_compute AS credits FROM m)
SELECT account_locator, warehouse_id, hour_start, hour_start + INTERVAL 25 HOUR AS closed_at, coalesce(queries, 0) AS queries,
  CAST(coalesce(ms, 0) AS BIGINT) AS total_slice_ms, credits AS metered_credits
FROM used FULL JOIN metered USING (account_locator, warehouse_id, hour_start)
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(end_time) FROM m WHERE m.account_locator = coalesce(used.account_locator, metered.account_locator))"""
