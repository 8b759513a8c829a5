"""The report jobs restated as DuckDB SQL over the input tables.

Each statement extends the priced-history formulation of
:mod:`creditshare.plans.sql_equivalents` (inequality join for the hour
slices, ``lag``/``lead`` for rate gaps) with the report's own grouping, so a
test can run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from creditshare.plans.sql_equivalents import AS_OF, ENRICH_QUERY_HISTORY_SQL, _ALL, _with, CLEAN_INPUTS_CTES

# WITH-clause up to and including the priced history (named ``enriched``).
_ENRICHED = ENRICH_QUERY_HISTORY_SQL.rsplit("SELECT * FROM enriched", 1)[0]
_DAY = "CAST(start_time AS DATE)"
_MONTH = "CAST(date_trunc('month', start_time) AS DATE)"
_COST_SUMS = """count(*) AS queries, sum(compute_credits) AS compute_credits, sum(compute_cost) AS compute_cost,
  sum(cloud_services_credits) AS cloud_services_credits, sum(cloud_services_cost) AS cloud_services_cost,
  sum(query_credits) AS query_credits, sum(query_cost) AS query_cost"""
# Statement text without case and white-space differences (Unicode white space included).
_STATEMENT = r"lower(trim(regexp_replace(query_text, '[\s\x{85}\p{Z}]+', ' ', 'g')))"

DAILY_ACCOUNT_COST_SQL = _ENRICHED + f"""
SELECT account_locator, {_DAY} AS date, currency, {_COST_SUMS} FROM enriched GROUP BY ALL"""

MONTHLY_ACCOUNT_INVOICE_SQL = _ENRICHED + f"""
SELECT account_locator, {_MONTH} AS month, currency, {_COST_SUMS} FROM enriched GROUP BY ALL"""

COST_BY_USER_DAILY_SQL = _ENRICHED + f"""
SELECT account_locator, user_name, {_DAY} AS date, currency, count(*) AS queries,
  sum(query_credits) AS query_credits, sum(query_cost) AS query_cost FROM enriched GROUP BY ALL"""

COST_BY_ROLE_MONTHLY_SQL = _ENRICHED + f"""
SELECT account_locator, role_name, {_MONTH} AS month, currency, count(*) AS queries,
  sum(query_credits) AS query_credits, sum(query_cost) AS query_cost FROM enriched GROUP BY ALL"""

COST_BY_QUERY_TAG_SQL = _ENRICHED + f"""
SELECT account_locator, query_tag, {_MONTH} AS month, currency, count(*) AS queries,
  sum(query_credits) AS query_credits, sum(query_cost) AS query_cost FROM enriched GROUP BY ALL"""

COST_BY_DATABASE_SQL = _ENRICHED + f"""
SELECT account_locator, database_name, {_MONTH} AS month, currency, count(*) AS queries,
  sum(compute_cost) AS compute_cost, sum(cloud_services_cost) AS cloud_services_cost, sum(query_cost) AS query_cost
FROM enriched GROUP BY ALL"""

QUERY_TYPE_COST_MIX_SQL = _ENRICHED + f"""
SELECT account_locator, query_type, {_MONTH} AS month, currency, count(*) AS queries,
  sum(compute_cost) AS compute_cost, sum(cloud_services_cost) AS cloud_services_cost, sum(query_cost) AS query_cost
FROM enriched GROUP BY ALL"""

COST_BY_WAREHOUSE_DAILY_SQL = _ENRICHED + f"""
SELECT account_locator, warehouse_id, warehouse_name, {_DAY} AS date, currency, count(*) AS queries,
  sum(compute_credits) AS compute_credits, sum(compute_cost) AS compute_cost, sum(query_cost) AS query_cost
FROM enriched WHERE ran_on_warehouse GROUP BY ALL"""

FAILED_QUERY_COST_SQL = _ENRICHED + f"""
SELECT account_locator, {_DAY} AS date, error_code, currency, count(*) AS failed_queries,
  sum(query_credits) AS query_credits, sum(query_cost) AS query_cost
FROM enriched WHERE execution_status IN ('FAIL', 'INCIDENT') GROUP BY ALL"""

SESSION_COST_SQL = _ENRICHED + """
SELECT account_locator, session_id, currency, count(*) AS queries, min(start_time) AS first_start,
  max(end_time) AS last_end, sum(query_credits) AS query_credits, sum(query_cost) AS query_cost
FROM enriched GROUP BY ALL"""

WAREHOUSE_SIZE_COST_MIX_SQL = _ENRICHED + f"""
SELECT *, CASE WHEN sum(compute_cost) OVER w = 0 THEN NULL ELSE compute_cost / sum(compute_cost) OVER w END AS share
FROM (SELECT account_locator, {_MONTH} AS month, currency, warehouse_size,
        sum(compute_credits) AS compute_credits, sum(compute_cost) AS compute_cost
      FROM enriched WHERE ran_on_warehouse GROUP BY ALL)
WINDOW w AS (PARTITION BY account_locator, month, currency)"""

COST_PER_SCANNED_GB_SQL = _ENRICHED + f"""
SELECT *, CASE WHEN scanned_gb = 0 THEN NULL ELSE compute_cost / scanned_gb END AS cost_per_gb
FROM (SELECT account_locator, warehouse_id, {_MONTH} AS month, currency, sum(compute_cost) AS compute_cost,
        sum(data_scanned_gb) AS scanned_gb
      FROM enriched WHERE ran_on_warehouse GROUP BY ALL)"""

SPILL_HEAVY_QUERIES_SQL = _ENRICHED + """
SELECT account_locator, query_id, warehouse_name, warehouse_size, data_spilled_to_local_storage_gb,
  data_spilled_to_remote_storage_gb, execution_time_s, query_cost, currency
FROM enriched WHERE bytes_spilled_to_remote_storage > 0"""

TOP_EXPENSIVE_QUERIES_SQL = _ENRICHED + f"""
SELECT account_locator, date, rank, query_id, user_name, warehouse_name, query_cost, query_credits, currency
FROM (SELECT *, {_DAY} AS date,
        row_number() OVER (PARTITION BY account_locator, {_DAY} ORDER BY query_cost DESC, query_id) AS rank
      FROM enriched WHERE query_cost IS NOT NULL)
WHERE rank <= 10"""

CUMULATIVE_MONTHLY_SPEND_SQL = _ENRICHED + f"""
SELECT account_locator, currency, date, day_cost,
  sum(day_cost) OVER (PARTITION BY account_locator, currency, date_trunc('month', date) ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date_cost
FROM (SELECT account_locator, currency, {_DAY} AS date, sum(query_cost) AS day_cost FROM enriched GROUP BY ALL)"""

USER_COST_RANK_MONTHLY_SQL = _ENRICHED + f"""
SELECT *, dense_rank() OVER (PARTITION BY account_locator, month, currency ORDER BY query_cost DESC) AS rank
FROM (SELECT account_locator, {_MONTH} AS month, currency, user_name, sum(query_cost) AS query_cost
      FROM enriched GROUP BY ALL HAVING sum(query_cost) IS NOT NULL)"""

REPEATED_STATEMENT_COST_SQL = _ENRICHED + f"""
SELECT account_locator, {_STATEMENT} AS statement, currency, count(*) AS executions,
  sum(query_cost) AS total_cost, avg(query_cost) AS mean_cost, max(query_cost) AS max_cost
FROM enriched GROUP BY ALL HAVING count(*) >= 2"""

WAREHOUSE_HOUR_USAGE_SQL = _ALL + """
SELECT s.account_locator, s.warehouse_id, s.hour_start, count(*) AS queries, sum(s.slice_ms) AS total_slice_ms,
  max(s.share) AS max_share, any_value(mm.credits_used_compute) AS metered_credits
FROM shares s LEFT JOIN m mm
  ON mm.account_locator = s.account_locator AND mm.warehouse_id = s.warehouse_id AND mm.start_time = s.hour_start
GROUP BY s.account_locator, s.warehouse_id, s.hour_start"""

HOURLY_COMPUTE_COST_SQL = _ALL + """
SELECT account_locator, hour_start, count(DISTINCT warehouse_id) AS warehouses,
  sum(allocated_credits) AS allocated_credits, sum(allocated_cost) AS allocated_cost
FROM priced GROUP BY ALL"""

# Metered hours before the cutoff that no slice with query time touches.
_IDLE = _ALL + f""",
idle AS (
  SELECT mm.account_locator, mm.warehouse_id, mm.start_time AS hour_start, mm.credits_used_compute AS credits,
    r.effective_rate AS compute_rate, mm.credits_used_compute * r.effective_rate AS cost
  FROM m mm
  LEFT JOIN compute_rate r ON r.account_locator = mm.account_locator AND r.date = CAST(mm.start_time AS DATE)
  WHERE mm.start_time < TIMESTAMP '{AS_OF}'
    AND NOT EXISTS (SELECT 1 FROM shares s WHERE s.account_locator = mm.account_locator
                    AND s.warehouse_id = mm.warehouse_id AND s.hour_start = mm.start_time AND s.hour_total_ms <> 0))
"""

UNALLOCATED_WAREHOUSE_CREDITS_SQL = _IDLE + """
SELECT account_locator, warehouse_id, hour_start, credits, compute_rate, cost FROM idle"""

IDLE_COST_BY_WAREHOUSE_MONTHLY_SQL = _IDLE + """
SELECT account_locator, warehouse_id, CAST(date_trunc('month', hour_start) AS DATE) AS month, count(*) AS idle_hours,
  sum(credits) AS idle_credits, sum(cost) AS idle_cost
FROM idle GROUP BY ALL"""

WAREHOUSE_QUEUE_WAITS_DAILY_SQL = _with(CLEAN_INPUTS_CTES) + f"""
SELECT account_locator, warehouse_id, {_DAY} AS date, count(*) AS queries,
  count(*) FILTER (WHERE coalesce(queued_overload_time, 0) + coalesce(queued_provisioning_time, 0)
                         + coalesce(queued_repair_time, 0) > 0) AS queued_queries,
  sum(queued_overload_time) / 1000.0 AS overload_s, sum(queued_provisioning_time) / 1000.0 AS provisioning_s,
  sum(queued_repair_time) / 1000.0 AS repair_s
FROM h WHERE warehouse_size IS NOT NULL GROUP BY ALL"""

ALLOCATION_RECONCILIATION_SQL = _ALL + f"""
SELECT t.account_locator, t.warehouse_id, t.date, t.metered_credits, coalesce(a.allocated, 0.0) AS allocated_credits,
  t.metered_credits - coalesce(a.allocated, 0.0) AS unallocated_credits
FROM (SELECT account_locator, warehouse_id, CAST(start_time AS DATE) AS date, sum(credits_used_compute) AS metered_credits
      FROM m WHERE start_time < TIMESTAMP '{AS_OF}' GROUP BY ALL) t
LEFT JOIN (SELECT account_locator, warehouse_id, CAST(hour_start AS DATE) AS date, sum(allocated_credits) AS allocated
           FROM priced GROUP BY ALL) a
  ON a.account_locator = t.account_locator AND a.warehouse_id = t.warehouse_id AND a.date = t.date"""

CLOUD_SERVICES_RECONCILIATION_SQL = _ALL + f"""
SELECT d.account_locator, d.date, d.day_cloud_credits, d.day_billable_credits,
  CASE WHEN a.n IS NULL THEN 0.0 ELSE a.allocated END AS allocated_cloud_credits,
  CASE WHEN d.day_billable_credits = 0 THEN NULL
       ELSE (CASE WHEN a.n IS NULL THEN 0.0 ELSE a.allocated END) / d.day_billable_credits END AS coverage
FROM daily_credits d
LEFT JOIN (SELECT account_locator, CAST(start_time AS DATE) AS date, sum(cloud_services_credits) AS allocated,
             count(*) AS n FROM costs GROUP BY ALL) a
  ON a.account_locator = d.account_locator AND a.date = d.date
WHERE d.date < DATE '{AS_OF}'"""

OVERAGE_COST_IMPACT_SQL = _ALL + f"""
SELECT c.account_locator, c.date, c.compute_credits, c.charged_compute_cost, g.effective_rate AS normal_rate,
  c.compute_credits * g.effective_rate AS normal_compute_cost,
  c.charged_compute_cost - c.compute_credits * g.effective_rate AS extra_cost
FROM (SELECT account_locator, CAST(start_time AS DATE) AS date, sum(compute_credits) AS compute_credits,
        sum(compute_cost) AS charged_compute_cost FROM costs GROUP BY ALL) c
JOIN daily_rates r ON r.account_locator = c.account_locator AND r.date = c.date
  AND r.service_type = 'WAREHOUSE_METERING' AND r.usage_type = 'compute' AND r.is_overage_rate
LEFT JOIN grid g ON g.account_locator = c.account_locator AND g.date = c.date
  AND g.service_type = 'WAREHOUSE_METERING' AND g.usage_type = 'compute'"""

DROPPED_QUERY_REPORT_SQL = _ALL + """
SELECT q.account_locator, q.query_id, q.ran_on_warehouse,
  CASE
    WHEN q.ran_on_warehouse AND q.execution_start_time IS NULL THEN 'no_execution_start'
    WHEN q.ran_on_warehouse AND NOT EXISTS (SELECT 1 FROM slices s WHERE s.account_locator = q.account_locator
                                            AND s.query_id = q.query_id) THEN 'no_hour_in_range'
    WHEN q.ran_on_warehouse AND NOT EXISTS (
      SELECT 1 FROM slices s JOIN m mm ON mm.account_locator = s.account_locator
        AND mm.warehouse_id = s.warehouse_id AND mm.start_time = s.hour_start
      WHERE s.account_locator = q.account_locator AND s.query_id = q.query_id) THEN 'no_metered_hour'
    WHEN q.ran_on_warehouse AND NOT EXISTS (SELECT 1 FROM compute_rate r WHERE r.account_locator = q.account_locator
                                            AND r.date = CAST(q.start_time AS DATE)) THEN 'no_compute_rate'
    WHEN NOT EXISTS (SELECT 1 FROM daily_credits d WHERE d.account_locator = q.account_locator
                     AND d.date = CAST(q.start_time AS DATE)) THEN 'no_daily_metering'
    WHEN NOT EXISTS (SELECT 1 FROM cloud_rate c WHERE c.account_locator = q.account_locator AND c.is_latest_rate)
      THEN 'no_cloud_rate'
  END AS reason
FROM q WHERE NOT EXISTS (SELECT 1 FROM costs c WHERE c.account_locator = q.account_locator
                         AND c.query_id = q.query_id)"""

# Executions of statements on a warehouse, as naive UTC times.
_RUNS = _with(CLEAN_INPUTS_CTES) + """,
runs AS (
  SELECT account_locator, warehouse_id, end_time AS e,
    start_time + to_milliseconds(queued_overload_time + compilation_time + queued_provisioning_time
                                 + queued_repair_time + list_external_files_time) AS x
  FROM h WHERE warehouse_size IS NOT NULL AND warehouse_id IS NOT NULL),
ran AS (SELECT * FROM runs WHERE x < e)"""

# Counts the executions that cover each moment at which one starts or ends.
WAREHOUSE_PEAK_CONCURRENCY_SQL = _RUNS + """,
days AS (SELECT unnest(generate_series((SELECT date_trunc('day', min(x)) FROM ran), (SELECT max(e) FROM ran), INTERVAL 1 DAY)) AS d),
parts AS (SELECT account_locator, warehouse_id, d, greatest(x, d) AS x, least(e, d + INTERVAL 1 DAY) AS e
          FROM ran JOIN days ON x < d + INTERVAL 1 DAY AND e > d),
moments AS (SELECT account_locator, warehouse_id, d, x AS t FROM parts UNION SELECT account_locator, warehouse_id, d, e FROM parts),
counted AS (
  SELECT m.*, (SELECT count(*) FROM parts p WHERE p.account_locator = m.account_locator AND p.warehouse_id = m.warehouse_id
                 AND p.d = m.d AND p.x <= m.t AND m.t < p.e) AS n,
    lead(t) OVER (PARTITION BY account_locator, warehouse_id, d ORDER BY t) AS following
  FROM moments m)
SELECT account_locator, warehouse_id, CAST(d AS DATE) AS date, n AS peak_queries, min(t) AS peak_start,
  sum(date_diff('microsecond', t, following)) / 1000000.0 AS peak_s
FROM counted GROUP BY account_locator, warehouse_id, d, n
QUALIFY n = max(n) OVER (PARTITION BY account_locator, warehouse_id, d)"""

# Merges the executions anew for each idle timeout, over the warehouse's whole time.
AUTO_SUSPEND_WHAT_IF_SQL = _RUNS + """,
tried AS (SELECT ran.*, t FROM ran, (VALUES (0), (60), (300), (600), (1800)) v(t)),
marked AS (SELECT *, max(e) OVER (PARTITION BY account_locator, warehouse_id, t ORDER BY x, e
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM tried),
numbered AS (SELECT *, count(*) FILTER (WHERE until IS NULL OR x > until + to_seconds(t))
               OVER (PARTITION BY account_locator, warehouse_id, t ORDER BY x, e ROWS UNBOUNDED PRECEDING) AS island FROM marked),
islands AS (SELECT account_locator, warehouse_id, t, date_diff('microsecond', min(x), max(e)) / 1000000.0 AS s
            FROM numbered GROUP BY account_locator, warehouse_id, t, island),
totals AS (SELECT account_locator, warehouse_id, t, count(*) AS resumes, sum(s + t) AS running_s FROM islands GROUP BY ALL)
SELECT a.account_locator, a.warehouse_id, a.t AS idle_timeout_s, a.resumes, a.running_s, b.running_s AS executing_s,
  a.running_s - b.running_s AS idle_s
FROM totals a JOIN totals b ON b.account_locator = a.account_locator AND b.warehouse_id = a.warehouse_id AND b.t = 0
WHERE a.t > 0"""

# What is left over is worked out hour by hour.
FULL_CHARGEBACK_BY_USER_MONTHLY_SQL = _ALL + f""",
by_hour AS (
  SELECT m.account_locator, m.warehouse_id, m.start_time AS hour_start, any_value(m.credits_used_compute) AS credits,
    any_value(m.credits_used_compute) - coalesce(sum(p.allocated_credits), 0) AS unused
  FROM m LEFT JOIN priced p ON p.account_locator = m.account_locator AND p.warehouse_id = m.warehouse_id AND p.hour_start = m.start_time
  WHERE m.start_time < TIMESTAMP '{AS_OF}' GROUP BY ALL),
grp AS (
  SELECT b.account_locator, b.warehouse_id, CAST(date_trunc('month', hour_start) AS DATE) AS month,
    sum(unused) AS unused, sum(unused * coalesce(r.effective_rate, 0)) AS unused_cost
  FROM by_hour b LEFT JOIN compute_rate r ON r.account_locator = b.account_locator AND r.date = CAST(hour_start AS DATE)
  GROUP BY ALL),
usr AS (
  SELECT s.account_locator, s.warehouse_id, CAST(date_trunc('month', s.hour_start) AS DATE) AS month, h.user_name,
    sum(greatest(s.slice_ms, 0)) AS executed_ms, coalesce(sum(p.allocated_credits), 0) AS own_credits,
    coalesce(sum(p.allocated_cost), 0) AS own_cost
  FROM slices s JOIN h ON h.query_id = s.query_id AND h.account_locator = s.account_locator
  LEFT JOIN priced p ON p.account_locator = s.account_locator AND p.query_id = s.query_id AND p.hour_start = s.hour_start
  GROUP BY ALL),
shared AS (
  SELECT usr.*, unused, unused_cost, sum(executed_ms) OVER (PARTITION BY usr.account_locator, usr.warehouse_id, usr.month) AS total_ms
  FROM usr JOIN grp USING (account_locator, warehouse_id, month)),
borne AS (
  SELECT account_locator, warehouse_id, month, user_name, executed_ms, own_credits, own_cost,
    CASE WHEN total_ms > 0 THEN unused * executed_ms / total_ms ELSE 0 END AS idle_credits,
    CASE WHEN total_ms > 0 THEN unused_cost * executed_ms / total_ms ELSE 0 END AS idle_cost
  FROM shared
  UNION ALL
  SELECT account_locator, warehouse_id, month, NULL, 0, 0, 0, unused, unused_cost FROM grp
  WHERE NOT EXISTS (SELECT 1 FROM shared s WHERE s.account_locator = grp.account_locator
                      AND s.warehouse_id = grp.warehouse_id AND s.month = grp.month AND s.total_ms > 0))
SELECT account_locator, warehouse_id, month, user_name, CAST(executed_ms AS BIGINT) AS executed_ms, own_credits, own_cost, idle_credits,
  idle_cost, own_credits + idle_credits AS total_credits, own_cost + idle_cost AS total_cost
FROM borne"""

DAILY_SPEND_ANOMALIES_SQL = _ALL + f""",
spent AS (SELECT account_locator, currency, {_DAY} AS date, sum(coalesce(query_cost, 0)) AS cost FROM costs GROUP BY ALL),
calendar AS (SELECT account_locator, currency, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
             FROM spent GROUP BY account_locator, currency),
filled AS (SELECT c.*, coalesce(s.cost, 0) AS day_cost FROM calendar c LEFT JOIN spent s
           ON s.account_locator = c.account_locator AND s.currency IS NOT DISTINCT FROM c.currency AND s.date = c.date),
based AS (SELECT a.account_locator, a.currency, a.date, a.day_cost, count(*) AS days, avg(b.day_cost) AS baseline_mean,
            stddev_samp(b.day_cost) AS baseline_stddev
          FROM filled a JOIN filled b ON b.account_locator = a.account_locator AND b.currency IS NOT DISTINCT FROM a.currency
            AND b.date BETWEEN a.date - 28 AND a.date - 1
          GROUP BY ALL)
SELECT account_locator, currency, date, day_cost, baseline_mean, baseline_stddev,
  abs(day_cost - baseline_mean) > 3 * baseline_stddev + 1e-9 * greatest(abs(day_cost), abs(baseline_mean)) AS is_anomaly
FROM based WHERE days = 28"""

BALANCE_RUN_OUT_FORECAST_SQL = """
WITH b AS (
  SELECT organization_name, contract_number, date,
    free_usage_balance + capacity_balance + on_demand_consumption_balance + rollover_balance AS balance
  FROM remaining_balance_daily WHERE contract_number IS NOT NULL),
known AS (SELECT DISTINCT * FROM b WHERE balance IS NOT NULL),
pairs AS (
  SELECT a.organization_name, a.contract_number, a.date, a.balance, p.date - a.date AS x, p.balance AS y
  FROM known a JOIN known p ON p.organization_name = a.organization_name AND p.contract_number = a.contract_number
    AND p.date BETWEEN a.date - 27 AND a.date),
fit AS (
  SELECT organization_name, contract_number, date, balance, count(*) AS points, avg(x) AS mx, avg(y) AS my,
    regr_slope(y, x) AS slope, regr_sxx(y, x) AS sxx
  FROM pairs GROUP BY ALL),
off_line AS (
  SELECT organization_name, contract_number, date, sum((y - my - slope * (x - mx)) ^ 2) AS squares
  FROM fit JOIN pairs USING (organization_name, contract_number, date) GROUP BY ALL),
ranged AS (
  SELECT *, CASE WHEN points > 1 THEN slope END AS daily_change,
    CASE WHEN points > 2 THEN 1.96 * sqrt(squares / (points - 2) / sxx) END AS off
  FROM fit JOIN off_line USING (organization_name, contract_number, date)),
forecast AS (
  SELECT *, daily_change - off AS change_low, daily_change + off AS change_high FROM ranged)
SELECT organization_name, contract_number, date, balance, points, daily_change, change_low, change_high,
  CASE WHEN daily_change < 0 AND balance >= 0 THEN balance / -daily_change END AS days_left,
  CASE WHEN change_low < 0 AND balance >= 0 THEN balance / -change_low END AS days_left_min,
  CASE WHEN change_high < 0 AND balance >= 0 THEN balance / -change_high END AS days_left_max,
  CASE WHEN daily_change < 0 AND balance >= 0 THEN date + CAST(ceil(balance / -daily_change * (1 - 1e-12)) AS INTEGER) END AS run_out_date
FROM forecast"""

RELEASE_SLOWDOWNS_SQL = _with(CLEAN_INPUTS_CTES) + f""",
runs AS (
  SELECT account_locator, warehouse_size, release_version, execution_time, start_time,
    regexp_replace(regexp_replace({_STATEMENT}, '[0-9]+', '?', 'g'), '\\?([, ]*\\?)+', '?', 'g') AS statement
  FROM h WHERE execution_status = 'SUCCESS' AND warehouse_size IS NOT NULL AND release_version IS NOT NULL AND execution_time IS NOT NULL),
releases AS (
  SELECT account_locator, list(release_version ORDER BY since DESC, release_version DESC) AS r
  FROM (SELECT account_locator, release_version, min(start_time) AS since FROM runs GROUP BY ALL) GROUP BY account_locator)
SELECT account_locator, warehouse_size, statement, r[2] AS old_release, r[1] AS new_release,
  count(*) FILTER (WHERE release_version = r[2]) AS old_runs, count(*) FILTER (WHERE release_version = r[1]) AS new_runs,
  quantile_cont(execution_time, 0.5) FILTER (WHERE release_version = r[2]) AS old_median_ms,
  quantile_cont(execution_time, 0.5) FILTER (WHERE release_version = r[1]) AS new_median_ms,
  CASE WHEN old_median_ms <> 0 THEN new_median_ms / old_median_ms END AS slowdown
FROM runs JOIN releases USING (account_locator)
GROUP BY account_locator, warehouse_size, statement, r HAVING old_runs > 0 AND new_runs > 0"""
