"""The validation jobs restated as DuckDB SQL over the input tables."""

from __future__ import annotations

# Per statement and failed check: stored rows failing it (copies beyond the first for repeats).
QUARANTINE_HISTORY_ROWS_SQL = """
WITH g AS (
  SELECT account_locator, query_id,
    count(*) - 1 AS repeated_row,
    count(*) FILTER (WHERE end_time IS NULL) AS no_end_time,
    count(*) FILTER (WHERE queued_overload_time IS NULL OR compilation_time IS NULL
                     OR queued_provisioning_time IS NULL OR queued_repair_time IS NULL
                     OR list_external_files_time IS NULL) AS null_wait,
    count(*) FILTER (WHERE start_time + to_milliseconds(queued_overload_time + compilation_time
                     + queued_provisioning_time + queued_repair_time + list_external_files_time) > end_time)
      AS waits_after_end,
    count(*) FILTER (WHERE warehouse_size IS NOT NULL AND warehouse_id IS NULL) AS warehouse_without_id
  FROM query_history GROUP BY account_locator, query_id)
SELECT account_locator, query_id, check_name, rows_affected FROM (
  UNPIVOT g ON repeated_row, no_end_time, null_wait, waits_after_end, warehouse_without_id
  INTO NAME check_name VALUE rows_affected)
WHERE rows_affected > 0"""

# Per metered hour and failed check: stored rows failing it.
QUARANTINE_METERING_ROWS_SQL = """
WITH g AS (
  SELECT account_locator, warehouse_id, CAST(timezone('UTC', start_time) AS TIMESTAMP) AS start_time,
    count(*) - 1 AS repeated_row,
    count(*) FILTER (WHERE credits_used_cloud_services IS NULL) AS null_cloud_credits,
    count(*) FILTER (WHERE epoch_us(start_time) % 3600000000 <> 0) AS not_on_the_hour,
    count(*) FILTER (WHERE end_time IS NULL OR epoch_us(end_time) - epoch_us(start_time) <> 3600000000) AS not_one_hour,
    count(*) FILTER (WHERE credits_used < 0 OR credits_used_compute < 0 OR credits_used_cloud_services < 0)
      AS negative_credits
  FROM warehouse_metering GROUP BY account_locator, warehouse_id, start_time)
SELECT account_locator, warehouse_id, start_time, check_name, rows_affected FROM (
  UNPIVOT g ON repeated_row, null_cloud_credits, not_on_the_hour, not_one_hour, negative_credits
  INTO NAME check_name VALUE rows_affected)
WHERE rows_affected > 0"""
