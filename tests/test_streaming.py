"""Streaming jobs over a history delivered in several files, with repeats and a restart."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditshare.operators import history
from creditshare.plans import pricing_jobs, sql_equivalents, stream_jobs, stream_sql
from tests import worked_example
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


def _feed_folder(src: str, dst: str, parts: int) -> list[pa.Table]:
    """A tables folder whose history and metering are folders of files, plus the file contents."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name not in ("query_history.parquet", "warehouse_metering.parquet"):
            os.symlink(f"{src}/{name}", f"{dst}/{name}")
    chunks = {}
    for name in ("query_history", "warehouse_metering"):
        table = pq.read_table(f"{src}/{name}.parquet")
        n = table.num_rows
        # Every part also repeats a few rows of the previous part: deliveries seen twice.
        chunks[name] = [
            table.slice(max(0, i * n // parts - 5), (i + 1) * n // parts - max(0, i * n // parts - 5))
            for i in range(parts)
        ]
        os.makedirs(f"{dst}/{name}.parquet")
    return chunks


def _deliver(dst: str, chunks: dict, which: range) -> None:
    for i in which:
        for name, parts in chunks.items():
            pq.write_table(parts[i], f"{dst}/{name}.parquet/part-{i:03d}.parquet")
        time.sleep(1.05)  # file streams order files by modification time


@pytest.fixture(scope="module")
def feed(data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    dst = str(tmp_path_factory.mktemp("feed"))
    chunks = _feed_folder(src, dst, 4)
    return src, dst, chunks


def test_costs_restated_across_micro_batches_and_a_restart(spark, feed, tmp_path):
    src, dst, chunks = feed
    _deliver(dst, chunks, range(0, 2))
    target = str(tmp_path / "costs")
    partial = stream_jobs.stream_query_cost(spark, dst, target=target, max_files_per_trigger=1).count()
    assert partial > 0
    _deliver(dst, chunks, range(2, 4))
    result = stream_jobs.stream_query_cost(spark, dst, target=target, max_files_per_trigger=1)
    assert_same_rows(spark_rows(result), duckdb_rows(src, stream_sql.STREAM_QUERY_COST_SQL))


def test_hour_usage_and_daily_credits_over_micro_batches(spark, feed, tmp_path):
    src, dst, chunks = feed
    _deliver(dst, chunks, range(0, 4))
    usage = stream_jobs.stream_warehouse_hour_usage(spark, dst, target=str(tmp_path / "u"), max_files_per_trigger=1)
    assert_same_rows(spark_rows(usage), duckdb_rows(src, stream_sql.STREAM_WAREHOUSE_HOUR_USAGE_SQL))
    daily = stream_jobs.stream_daily_metered_credits(spark, dst, target=str(tmp_path / "d"), max_files_per_trigger=1)
    assert_same_rows(spark_rows(daily), duckdb_rows(src, sql_equivalents.DAILY_BILLABLE_CREDITS_SQL))


def test_incremental_load_on_micro_batches_prices_each_statement_once(spark, feed, tmp_path):
    src, dst, chunks = feed
    _deliver(dst, chunks, range(0, 4))
    loaded = stream_jobs.stream_incremental_cost_load(spark, dst, target=str(tmp_path / "l"), max_files_per_trigger=1)
    keys = loaded.select("account_locator", "query_id")
    assert keys.count() == keys.distinct().count() > 0
    assert loaded.select("load_request_id").distinct().count() > 1


def test_hours_close_once_over_micro_batches_and_a_restart(spark, feed, tmp_path):
    """Statements are delivered in order of arrival; the feed ends with the last files."""
    src, dst, chunks = feed
    arrived = pq.read_table(f"{src}/history_arrivals.parquet").group_by("query_id").aggregate([("arrived_at", "min")])
    history = pq.read_table(f"{src}/query_history.parquet").join(arrived, "query_id").sort_by("arrived_at_min").drop(["arrived_at_min"])
    folder, n = str(tmp_path / "tables"), history.num_rows
    _feed_folder(src, folder, 1)
    parts = {"query_history": [history.slice(i * n // 3, (i + 1) * n // 3 - i * n // 3) for i in range(3)],
             "warehouse_metering": [pq.read_table(f"{src}/warehouse_metering.parquet")] * 3}
    target = str(tmp_path / "hours")
    read = lambda ended: spark_rows(stream_jobs.stream_closed_warehouse_hours(spark, folder, target, 1, feed_ended=ended))
    _deliver(folder, parts, range(0, 2))
    _, before = read(False)
    assert before
    _deliver(folder, parts, range(2, 3))
    columns, after = read(True)
    assert set(before) < set(after)
    assert_same_rows((columns, after), duckdb_rows(src, stream_sql.STREAM_CLOSED_WAREHOUSE_HOURS_SQL))
    late = spark.read.parquet(f"{target}/late")
    assert late.where("arrived_at < closed_at").count() == 0 < late.count()


def test_cost_stream_keeps_only_what_costs_depend_on(spark, tmp_path):
    """The statement text and other wide columns are neither shuffled nor stored."""
    tables_dir, target = worked_example.write_tables(spark, str(tmp_path / "tables")), str(tmp_path / "costs")
    costs = stream_jobs.stream_query_cost(spark, tables_dir, target=target, as_of=worked_example.AS_OF)
    due = pricing_jobs.cost_per_query(spark, tables_dir, worked_example.AS_OF).select(*costs.columns)
    assert_same_rows(spark_rows(costs), spark_rows(due))
    assert costs.count() > 5
    assert set(spark.read.parquet(f"{target}/statements").columns) == {*history.COST_COLUMNS, "batch_id", "end_date"}
