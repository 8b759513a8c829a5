"""The request-driven load over real tables, checked against a brute-force replay in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from creditshare.plans import load_jobs


@pytest.fixture(scope="module")
def run(spark, data_root, tmp_path_factory):
    tables_dir = f"{data_root}/sf0.001"
    tables = load_jobs.run_cost_loads(spark, tables_dir, str(tmp_path_factory.mktemp("load")))
    priced = load_jobs.read_priced_history(spark, tables).select(
        "account_locator", "query_id", "end_time", "load_request_id").toPandas()
    audit = load_jobs.read_audit(spark, tables).toPandas()
    history = pd.read_parquet(f"{tables_dir}/query_history.parquet").drop_duplicates("query_id")
    meter = pd.read_parquet(f"{tables_dir}/warehouse_metering.parquet")
    requests = pd.read_parquet(f"{tables_dir}/load_requests.parquet")
    return tables_dir, tables, priced, audit, history, meter, requests


def _naive(ts):
    ts = pd.Timestamp(ts)
    return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts


def test_each_statement_is_loaded_once(run):
    _, _, priced, audit, *_ = run
    assert not priced.duplicated(["account_locator", "query_id"]).any()
    assert audit["rows_loaded"].fillna(0).sum() == len(priced)


def test_bounds_and_batch_sizes_replay(run):
    _, _, priced, audit, history, meter, requests = run
    horizon = meter.groupby("account_locator")["end_time"].max().map(_naive)
    history = history.assign(end=history["end_time"].map(lambda v: _naive(v) if pd.notna(v) else pd.NaT))
    priced = priced.assign(end=priced["end_time"].map(_naive))
    order = requests.sort_values(["requested_at", "request_id"])["request_id"].tolist()
    loaded = audit[audit["status"] == "loaded"]
    assert len(loaded) > 0
    for _, row in loaded.iterrows():
        account, request = row["account_locator"], row["request_id"]
        earlier = order[: order.index(request)]
        before = priced[(priced["account_locator"] == account) & priced["load_request_id"].isin(earlier)]
        expected_bound = before["end"].max() if len(before) else pd.Timestamp("1970-01-01")
        assert _naive(row["lower_bound"]) == expected_bound, (request, account)
        rows = history[(history["account_locator"] == account)
                       & (history["end"] > expected_bound) & (history["end"] < _naive(row["upper_bound"]))]
        if account in horizon.index:
            rows = rows[rows["end"] <= horizon[account]]
        else:
            rows = rows.iloc[0:0]
        assert row["rows_loaded"] + row["rows_dropped"] == len(rows), (request, account)


def test_summary_and_watermarks_agree_with_the_audit(spark, run):
    tables_dir, tables, priced, audit, *_ = run
    from creditshare.operators import loads
    from creditshare.sources import Tables

    t = Tables(spark, tables_dir)
    summary = loads.load_run_summary(t.load_requests, load_jobs.read_audit(spark, tables)).toPandas()
    assert len(summary) == t.load_requests.count()
    for _, row in summary.iterrows():
        mine = audit[audit["request_id"] == row["request_id"]]
        assert row["accounts_loaded"] == (mine["status"] == "loaded").sum()
        assert row["accounts_failed"] == (mine["status"] == "failed").sum()
        assert row["rows_loaded"] == mine["rows_loaded"].fillna(0).sum()
    marks = loads.watermarks(load_jobs.read_priced_history(spark, tables),
                             loads.history_account_codes(t.database_catalog)).toPandas()
    latest = priced.groupby("account_locator")["end_time"].max()
    for _, row in marks.iterrows():
        if row["account_locator"] in latest.index:
            assert _naive(row["watermark"]) == _naive(latest[row["account_locator"]])
        else:
            assert _naive(row["watermark"]) == pd.Timestamp("1970-01-01")
