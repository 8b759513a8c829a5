"""History in buckets of the statement key: the same prices, without shuffling the wide rows."""

from __future__ import annotations

import uuid

import pytest

from creditshare.operators import history
from creditshare.plans import pricing_jobs
from creditshare.sources import Tables
from creditshare.sources.buckets import append_to_buckets, open_buckets
from tests import worked_example as ex


@pytest.fixture()
def table():
    return f"history_{uuid.uuid4().hex}"


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: row[:2])


def test_wide_rows_stay_in_their_buckets(spark, tmp_path, table):
    folder = ex.write_tables(spark, str(tmp_path / "tables"))
    open_buckets(spark, table, str(tmp_path / "buckets"), 5)
    append_to_buckets(Tables(spark, folder).query_history, table, 5)
    priced = pricing_jobs.enrich_bucketed_history(spark, folder, ex.AS_OF, table)
    before_the_scan, scan = priced._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")[:2]
    assert "Join" in before_the_scan and "Exchange" not in before_the_scan
    assert "Bucketed: true" in scan and "PartitionFilters: [isnotnull(end_date" in scan
    assert _sorted_rows(priced) == _sorted_rows(pricing_jobs.enrich_query_history(spark, folder, ex.AS_OF))


def test_later_deliveries_are_appended_and_found_by_another_session(spark, tmp_path, table):
    """Each of two deliveries lacks one statement and repeats the others; q6 is still running."""
    tables = ex.rows_with({"q6": {"end_time": None}})
    rows = Tables(spark, ex.write_tables(spark, str(tmp_path / "tables"), tables)).query_history
    location = str(tmp_path / "buckets")
    open_buckets(spark, table, location, 3)
    append_to_buckets(rows.where("query_id <> 'q1'"), table, 3)
    append_to_buckets(rows.where("query_id <> 'q9'"), table, 3)
    reopened = open_buckets(spark, f"{table}_again", location, 3, filled=True)
    assert reopened.count() == 2 * (len(ex.QUERIES) - 1)
    once = history.dedupe_queries(reopened)
    assert "Exchange" not in once._jdf.queryExecution().executedPlan().toString()
    assert _sorted_rows(once.select(*rows.columns)) == _sorted_rows(rows)


def test_an_empty_history_gives_no_rows(spark, tmp_path):
    folder = ex.write_tables(spark, str(tmp_path), ex.rows() | {"query_history": []})
    assert pricing_jobs.enrich_bucketed_history(spark, folder, ex.AS_OF, buckets=2).count() == 0
