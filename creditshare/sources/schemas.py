"""Declared schemas of the input tables, as a metering service delivers them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, T, B, DT = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType(), DateType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Query history: one row per logged statement.
QUERY_HISTORY = _struct(
    ("query_id", S), ("account_locator", S), ("query_text", S), ("database_id", L),
    ("database_name", S), ("schema_id", L), ("schema_name", S), ("query_type", S),
    ("session_id", L), ("user_name", S), ("role_name", S), ("warehouse_id", L),
    ("warehouse_name", S), ("warehouse_size", S), ("warehouse_type", S),
    ("cluster_number", L), ("query_tag", S), ("execution_status", S), ("error_code", S),
    ("error_message", S), ("start_time", T), ("end_time", T), ("total_elapsed_time", L),
    ("bytes_scanned", L), ("percentage_scanned_from_cache", D), ("bytes_written", L),
    ("bytes_written_to_result", L), ("bytes_read_from_result", L), ("rows_produced", L),
    ("rows_inserted", L), ("rows_updated", L), ("rows_deleted", L), ("rows_unloaded", L),
    ("bytes_deleted", L), ("partitions_scanned", L), ("partitions_total", L),
    ("bytes_spilled_to_local_storage", L), ("bytes_spilled_to_remote_storage", L),
    ("bytes_sent_over_the_network", L), ("compilation_time", L), ("execution_time", L),
    ("queued_provisioning_time", L), ("queued_repair_time", L), ("queued_overload_time", L),
    ("transaction_blocked_time", L), ("outbound_data_transfer_cloud", S),
    ("outbound_data_transfer_region", S), ("outbound_data_transfer_bytes", L),
    ("inbound_data_transfer_cloud", S), ("inbound_data_transfer_region", S),
    ("inbound_data_transfer_bytes", L), ("list_external_files_time", L),
    ("credits_used_cloud_services", D), ("release_version", S),
    ("external_function_total_invocations", L), ("external_function_total_sent_rows", L),
    ("external_function_total_received_rows", L), ("external_function_total_sent_bytes", L),
    ("external_function_total_received_bytes", L), ("query_load_percent", D),
    ("is_client_generated_statement", B), ("query_acceleration_bytes_scanned", L),
    ("query_acceleration_partitions_scanned", L),
    ("query_acceleration_upper_limit_scale_factor", L),
)

# Hourly warehouse metering: one row per account, warehouse and clock hour.
WAREHOUSE_METERING = _struct(
    ("account_locator", S), ("account_name", S), ("region", S), ("warehouse_id", L),
    ("warehouse_name", S), ("start_time", T), ("end_time", T), ("credits_used", D),
    ("credits_used_compute", D), ("credits_used_cloud_services", D),
)

# Daily price per credit of each account and usage type.
RATE_SHEET_DAILY = _struct(
    ("account_locator", S), ("date", DT), ("organization_name", S), ("contract_number", L),
    ("account_name", S), ("usage_type", S), ("service_type", S), ("currency", S),
    ("effective_rate", D),
)

# Organisation-wide contract balances, one row per day and contract.
REMAINING_BALANCE_DAILY = _struct(
    ("organization_name", S), ("contract_number", L), ("date", DT), ("currency", S),
    ("free_usage_balance", D), ("capacity_balance", D),
    ("on_demand_consumption_balance", D), ("rollover_balance", D),
)

# Databases visible to the loader.
DATABASE_CATALOG = _struct(
    ("database_name", S), ("database_owner", S), ("created", T), ("is_transient", B),
    ("comment", S),
)

# Scheduled and manual cost loads.
LOAD_REQUESTS = _struct(
    ("request_id", L), ("requested_at", T), ("accounts_arg", S), ("as_of", DT),
    ("requested_by", S),
)

# When each delivery of a statement reached the loader.
HISTORY_ARRIVALS = _struct(("query_id", S), ("arrived_at", T))

SCHEMAS = {
    "query_history": QUERY_HISTORY,
    "warehouse_metering": WAREHOUSE_METERING,
    "rate_sheet_daily": RATE_SHEET_DAILY,
    "remaining_balance_daily": REMAINING_BALANCE_DAILY,
    "database_catalog": DATABASE_CATALOG,
    "load_requests": LOAD_REQUESTS,
    "history_arrivals": HISTORY_ARRIVALS,
}
