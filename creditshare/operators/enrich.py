"""The priced, unit-converted query history (the load's output rows)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from creditshare.sources.schemas import QUERY_HISTORY

# History columns passed through unchanged, in output order.
PASS_THROUGH = [
    "query_text", "database_id", "database_name", "schema_id", "schema_name", "query_type",
    "session_id", "user_name", "role_name", "warehouse_id", "warehouse_name", "warehouse_size",
    "warehouse_type", "cluster_number", "query_tag", "execution_status", "error_code",
    "error_message", "start_time", "end_time", "total_elapsed_time", "bytes_scanned",
    "percentage_scanned_from_cache", "bytes_written", "bytes_written_to_result",
    "bytes_read_from_result", "rows_produced", "rows_inserted", "rows_updated", "rows_deleted",
    "rows_unloaded", "bytes_deleted", "partitions_scanned", "partitions_total",
    "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage",
    "bytes_sent_over_the_network", "outbound_data_transfer_cloud",
    "outbound_data_transfer_region", "outbound_data_transfer_bytes",
    "inbound_data_transfer_cloud", "inbound_data_transfer_region", "inbound_data_transfer_bytes",
    "credits_used_cloud_services", "release_version", "external_function_total_invocations",
    "external_function_total_sent_rows", "external_function_total_received_rows",
    "external_function_total_sent_bytes", "external_function_total_received_bytes",
    "query_load_percent", "is_client_generated_statement", "query_acceleration_bytes_scanned",
    "query_acceleration_partitions_scanned", "query_acceleration_upper_limit_scale_factor",
]

# Durations in milliseconds, copied as <name>_ms and converted to <name>_s.
DURATIONS = [
    "total_elapsed_time", "compilation_time", "queued_provisioning_time", "queued_repair_time",
    "queued_overload_time", "transaction_blocked_time", "list_external_files_time", "execution_time",
]

# Byte counts converted to gigabytes, as (source column, output column).
GIGABYTES = [
    ("bytes_scanned", "data_scanned_gb"),
    ("bytes_spilled_to_local_storage", "data_spilled_to_local_storage_gb"),
    ("bytes_spilled_to_remote_storage", "data_spilled_to_remote_storage_gb"),
    ("bytes_sent_over_the_network", "data_sent_over_the_network_gb"),
]

GIB = float(1024**3)

COST_HEAD = [
    "account_locator", "query_id", "compute_cost", "compute_credits", "cloud_services_cost",
    "cloud_services_credits", "query_cost", "query_credits", "execution_start_time",
]

#: Output columns whose values hardly repeat, so that a dictionary of them costs time and saves no space.
DISTINCT_COLUMNS = [*COST_HEAD[1:], "start_time", "end_time", "credits_used_cloud_services"]


def unit_columns() -> dict[str, F.Column]:
    """The derived columns, in output order: ``*_ms``, warehouse flag, ``*_gb``, ``*_s``."""
    cols: dict[str, F.Column] = {}
    for d in DURATIONS:
        cols[f"{d}_ms"] = F.col(d)
    cols["ran_on_warehouse"] = F.col("warehouse_size").isNotNull()
    scanned_gb = F.col("bytes_scanned") / F.lit(GIB)
    cols["data_scanned_gb"] = scanned_gb
    cols["data_scanned_from_cache_gb"] = scanned_gb * F.col("percentage_scanned_from_cache")
    for src, out in GIGABYTES[1:]:
        cols[out] = F.col(src) / F.lit(GIB)
    for d in DURATIONS:
        cols[f"{d}_s"] = F.col(d) / F.lit(1000.0)
    return cols


UNIT_METRIC_COLUMNS = [
    "account_locator", "query_id",
    *[f"{d}_ms" for d in DURATIONS[1:]],
    "ran_on_warehouse", "data_scanned_gb", "data_scanned_from_cache_gb",
    "data_spilled_to_local_storage_gb", "data_spilled_to_remote_storage_gb",
    "data_sent_over_the_network_gb",
    *[f"{d}_s" for d in DURATIONS],
]


def query_unit_metrics(history_clean: DataFrame) -> DataFrame:
    """Gigabyte and second versions of the size and duration columns of every statement."""
    units = unit_columns()
    return history_clean.select(
        *[units[c].alias(c) if c in units else F.col(c) for c in UNIT_METRIC_COLUMNS]
    )


def enrich_history(
    history_batch: DataFrame, costs: DataFrame, carry: Sequence[str] = (), row_key: Sequence[str] = ()
) -> DataFrame:
    """Joins the wide history rows of a batch to their costs: the 87 output columns.

    The costs are computed on a narrow projection; the wide row (with the
    statement text) joins back only here, once, on the query key.  ``carry`` names
    further columns of the costs to keep.  Where the batch still has the copies of a
    statement, ``row_key`` names the columns by which the costs choose one of them;
    then no wide row is sorted or grouped to find its copies.
    """
    units = unit_columns()
    cost_side = costs.select(
        "account_locator", "query_id", "compute_cost", "compute_credits", "cloud_services_cost",
        "cloud_services_credits", "query_cost", "query_credits",
        F.col("execution_start_time").alias("_execution_start_time"), "currency", *carry, *row_key,
    )
    joined = history_batch.join(cost_side, ["account_locator", "query_id", *row_key])
    return joined.select(
        *[F.col("_execution_start_time").alias(c) if c == "execution_start_time" else F.col(c) for c in COST_HEAD],
        *PASS_THROUGH,
        *[e.alias(name) for name, e in units.items()],
        "currency",
        *carry,
    )


ENRICHED_COLUMNS = [
    *COST_HEAD, *PASS_THROUGH, *[f"{d}_ms" for d in DURATIONS], "ran_on_warehouse",
    "data_scanned_gb", "data_scanned_from_cache_gb", *[o for _, o in GIGABYTES[1:]],
    *[f"{d}_s" for d in DURATIONS], "currency",
]


def enriched_schema() -> StructType:
    """Declared schema of the priced history, in output column order."""
    history_types = {f.name: f.dataType for f in QUERY_HISTORY.fields}
    types = {
        "account_locator": StringType(),
        "query_id": StringType(),
        "execution_start_time": TimestampType(),
        "ran_on_warehouse": BooleanType(),
        "currency": StringType(),
    }
    for c in COST_HEAD[2:-1]:
        types[c] = DoubleType()
    for d in DURATIONS:
        types[f"{d}_ms"] = LongType()
        types[f"{d}_s"] = DoubleType()
    for name in ENRICHED_COLUMNS:
        if name.endswith("_gb"):
            types[name] = DoubleType()
    return StructType([StructField(c, types.get(c, history_types.get(c)), True) for c in ENRICHED_COLUMNS])
