"""Sketch results against exact brute-force answers computed with pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from creditshare.plans import pricing_jobs, report_jobs


def _within_rank(values: list, got, q: float) -> bool:
    """``got`` is a value of the group whose ascending rank is within 1% of ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    # Costs are sums of doubles, whose last digits can differ between two runs.
    ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, got, rel_tol=1e-12)]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/odd"


def test_cost_percentiles(spark, tables_dir):
    enriched = pricing_jobs.enrich_query_history(spark, tables_dir).toPandas()
    enriched = enriched[enriched["ran_on_warehouse"] & enriched["query_cost"].notna()]
    got = report_jobs.approx_query_cost_percentiles(spark, tables_dir).toPandas()
    assert len(got) == enriched.groupby(["account_locator", "warehouse_id"], dropna=False).ngroups
    for _, row in got.iterrows():
        wid = row["warehouse_id"]
        group = enriched[(enriched["account_locator"] == row["account_locator"])
                         & ((enriched["warehouse_id"] == wid) if pd.notna(wid) else enriched["warehouse_id"].isna())]
        values = group["query_cost"].tolist()
        assert row["n"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within_rank(values, row[col], q), (row["account_locator"], wid, col)


def test_duration_percentiles(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/query_history.parquet").dropDuplicates(["query_id"]).toPandas()
    raw = raw[raw["warehouse_size"].notna() & raw["execution_time"].notna()]
    raw["date"] = pd.to_datetime(raw["start_time"], utc=True).dt.date
    got = report_jobs.approx_duration_percentiles(spark, tables_dir).toPandas()
    groups = raw.groupby(["account_locator", "warehouse_id", "date"], dropna=False)
    assert len(got) == groups.ngroups
    exact = {k: g["execution_time"].tolist() for k, g in groups}
    for _, row in got.iterrows():
        key = (row["account_locator"], row["warehouse_id"] if pd.notna(row["warehouse_id"]) else float("nan"),
               row["date"])
        values = next(v for k, v in exact.items()
                      if k[0] == key[0] and k[2] == key[2] and (k[1] == key[1] or (pd.isna(k[1]) and pd.isna(key[1]))))
        assert row["n"] == len(values)
        assert _within_rank(values, row["p50_ms"], 0.5) and _within_rank(values, row["p95_ms"], 0.95)


def _close_count(got: int, exact: int) -> bool:
    return abs(got - exact) <= max(1, 0.05 * exact)


def test_distinct_users(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/query_history.parquet").toPandas()
    raw["date"] = pd.to_datetime(raw["start_time"], utc=True).dt.date
    exact = raw.groupby(["account_locator", "date"])["user_name"].nunique().to_dict()
    got = report_jobs.approx_distinct_users_daily(spark, tables_dir).collect()
    assert len(got) == len(exact)
    assert all(_close_count(r["distinct_users"], exact[(r["account_locator"], r["date"])]) for r in got)


def test_distinct_statements(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/query_history.parquet").toPandas()
    raw["month"] = pd.to_datetime(raw["start_time"], utc=True).dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    # Python's str.split() also splits on a few separators Unicode does not call white space;
    # the statement texts do not contain them.
    raw["statement"] = raw["query_text"].map(lambda t: " ".join(t.split()).lower())
    exact = raw.groupby(["account_locator", "month"])["statement"].nunique().to_dict()
    got = report_jobs.approx_distinct_statements(spark, tables_dir).collect()
    assert len(got) == len(exact)
    assert all(_close_count(r["distinct_statements"], exact[(r["account_locator"], r["month"])]) for r in got)


def test_trailing_profile_from_daily_summaries(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(f"{tables_dir}/query_history.parquet").dropDuplicates(["query_id"]).toPandas()
    raw["date"] = pd.to_datetime(raw["start_time"], utc=True).dt.date
    raw["statement"] = [" ".join(text.split()).lower() for text in raw["query_text"]]
    got = report_jobs.trailing_usage_profile(spark, tables_dir, target=str(tmp_path / "summaries")).toPandas()
    assert len(got) == raw.groupby(["account_locator", "date"]).ngroups
    for r in got.itertuples():
        covered = raw[(raw["account_locator"] == r.account_locator) & (raw["date"] <= r.date) & (raw["date"] > r.date - pd.Timedelta(days=28))]
        assert r.queries == len(covered)
        for estimate, exact in ((r.distinct_users, covered["user_name"].nunique()), (r.distinct_statements, covered["statement"].nunique())):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
        runs = covered.loc[covered["warehouse_size"].notna(), "execution_time"].tolist()
        for found, q in ((r.p50_ms, 0.5), (r.p95_ms, 0.95)):
            assert _within_rank(runs, found, q) if runs else pd.isna(found)
