"""Requests loaded together give what they give one after another, in one write however many there are."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from creditshare.plans import load_jobs
from creditshare.sources import table_path
from tests import worked_example as ex

# Load days that repeat, go back and name nobody; made up for the test.
DAYS = [2, 2, 3, 2, 3, 4, 4, 3, 4]
ARGUMENTS = [ex.ACCOUNT, "nobody", "all", ex.ACCOUNT, None, f"{ex.ACCOUNT},nobody", "ALL", ex.ACCOUNT, "all"]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    # q6 has no execution start, so no load can price it, and the loads of its day end before it.
    tables = ex.rows_with({"q6": {"compilation_time": None}})
    tables["load_requests"] = [(i, ex.ts(5, i), arg, ex.d(day), "tester") for i, (day, arg) in enumerate(zip(DAYS, ARGUMENTS))]
    return ex.write_tables(spark, str(tmp_path_factory.mktemp("many")), tables)


def _both_ways(spark, tables_dir, folder, monkeypatch, job, *left_out):
    """Rows of a job that loads together, which must write priced rows once, and of one that loads request by request."""
    found = []
    for name in ("together", "singly"):
        rows = job(spark, tables_dir, f"{folder}/{name}").drop(*left_out).collect()
        found.append(sorted(map(repr, rows)))
        writes = len([f for f in os.listdir(f"{folder}/{name}/priced_history") if not f.startswith((".", "_"))])
        assert (writes == 1) == (name == "together")

        def fail(*_):
            raise ValueError("not together")

        monkeypatch.setattr(load_jobs, "_run_together", fail)
    return found


def test_watermarks(spark, tables_dir, scratch_dir, monkeypatch):
    together, singly = _both_ways(spark, tables_dir, scratch_dir, monkeypatch, load_jobs.account_watermarks)
    assert together == singly and len(together) == 1


def test_priced_rows(spark, tables_dir, scratch_dir, monkeypatch):
    together, singly = _both_ways(spark, tables_dir, scratch_dir, monkeypatch, load_jobs.incremental_cost_load)
    assert together == singly and len(together) > 5


def test_audit_rows(spark, tables_dir, scratch_dir, monkeypatch):
    together, singly = _both_ways(spark, tables_dir, scratch_dir, monkeypatch, load_jobs.load_audit, "logged_at")
    assert together == singly and len(together) == 9


def test_run_summary(spark, tables_dir, scratch_dir, monkeypatch):
    together, singly = _both_ways(spark, tables_dir, scratch_dir, monkeypatch, load_jobs.load_run_summary)
    assert together == singly and len(together) == len(DAYS)


def test_stored_times_are_numbers_and_distinct_values_have_no_dictionary(spark, tables_dir, scratch_dir):
    load_jobs.load_run_summary(spark, tables_dir, scratch_dir)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch_dir}/priced_history/*/*.parquet")]
    group = next(f for f in files if f.num_row_groups).row_group(0)
    columns = {c.path_in_schema: c for c in map(group.column, range(group.num_columns))}
    assert columns["start_time"].physical_type == "INT64" and columns["start_time"].statistics.has_min_max
    assert columns["query_type"].has_dictionary_page and not columns["query_id"].has_dictionary_page


@pytest.mark.parametrize("job", [
    load_jobs.incremental_cost_load, lambda spark, folder, target: load_jobs.load_accounts(spark, folder, as_of=ex.AS_OF, target=target),
], ids=["together", "directly"])
def test_copies_of_a_statement_are_left_out_without_grouping_wide_rows(spark, tables_dir, scratch_dir, monkeypatch, job):
    """The history holds every statement twice in one file and once more in another."""
    for name in os.listdir(tables_dir):
        if name != "query_history.parquet":
            os.symlink(f"{tables_dir}/{name}", f"{scratch_dir}/{name}")
    history = spark.read.parquet(table_path(tables_dir, "query_history")).coalesce(1)
    history.unionByName(history).coalesce(1).write.parquet(table_path(scratch_dir, "query_history"))
    history.write.mode("append").parquet(table_path(scratch_dir, "query_history"))
    plans, write = [], load_jobs._write_priced

    def noted(priced, tables):
        plans.append(priced._sc._jvm.PythonSQLUtils.explainString(priced._jdf.queryExecution(), "simple"))
        return write(priced, tables)

    once = sorted(map(repr, job(spark, tables_dir, f"{scratch_dir}/once").collect()))
    monkeypatch.setattr(load_jobs, "_write_priced", noted)
    assert sorted(map(repr, job(spark, scratch_dir, f"{scratch_dir}/copies").collect())) == once and len(once) > 5
    assert plans and not [line for plan in plans for line in plan.splitlines() if "Aggregate(" in line and "query_text" in line]
