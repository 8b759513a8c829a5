"""The running load, what it lost and what it charged wrongly, add up to the costs of the whole history."""

from __future__ import annotations

import os

import pytest

from creditshare.plans import load_jobs, pricing_jobs, stream_jobs
from creditshare.plans.settlement_jobs import late_query_catch_up, load_charge_corrections

KEY = ["account_locator", "query_id"]


@pytest.fixture(scope="module")
def settled(spark, data_root, tmp_path_factory):
    tables_dir, target = f"{data_root}/odd", str(tmp_path_factory.mktemp("settled"))
    corrections = load_charge_corrections(spark, tables_dir, target=target).toPandas()
    late = late_query_catch_up(spark, tables_dir, target=target).toPandas()
    accounts = load_jobs.history_accounts_from_catalog(spark, tables_dir)
    costs = pricing_jobs.cost_per_query(spark, tables_dir).join(accounts, "account_locator", "left_semi").toPandas()
    return tables_dir, target, corrections, late, costs


def test_every_priced_statement_is_charged_or_caught_up_once(settled):
    _, _, corrections, late, costs = settled
    charged, caught, due = (set(map(tuple, df[KEY].values)) for df in (corrections, late, costs))
    assert len(corrections) == len(charged) and len(late) == len(caught) and not charged & caught
    assert caught and due <= charged | caught
    assert corrections.load_as_of.nunique() > 1


def test_charges_corrections_and_late_costs_add_up(settled):
    _, _, corrections, late, costs = settled
    whole = costs.groupby("account_locator").query_cost.sum()
    sound = corrections[corrections.correction.notna()]
    settled_cost = (sound.charged_cost + sound.correction).groupby(sound.account_locator).sum()
    total = settled_cost.add(late.groupby("account_locator").query_cost.sum(), fill_value=0)
    for account, cost in whole.items():
        assert total[account] == pytest.approx(cost)
    assert (sound.correction.abs() > 1e-6).any() and (sound.correction.abs() < 1e-9).any()


def test_reasons_follow_the_arrivals(spark, settled):
    tables_dir, _, _, late, _ = settled
    arrivals = spark.read.parquet(f"{tables_dir}/history_arrivals.parquet").toPandas().groupby("query_id").arrived_at.min()
    assert (late.arrived_at.isna() == ~late.query_id.isin(arrivals.index)).all()
    assert (late.arrived_at.isna() == (late.reason == "not_arrived")).all()
    assert set(late.reason) >= {"late"}


def test_catching_up_again_appends_nothing(spark, settled):
    tables_dir, target, _, late, _ = settled
    tables = load_jobs.LoadTables.under(target)
    before = load_jobs.read_priced_history(spark, tables).count()
    assert late_query_catch_up(spark, tables_dir, target=target).count() == 0
    assert load_jobs.read_priced_history(spark, tables).count() == before


def test_a_micro_batch_is_computed_once(spark, data_root, tmp_path, monkeypatch):
    """Once landed, a micro-batch is read from where it landed."""
    landing = stream_jobs.land

    def land(new, *where):
        landing(new, *where)
        for action in ("agg", "select", "where", "count", "collect"):
            monkeypatch.setattr(new, action, None)

    monkeypatch.setattr(stream_jobs, "land", land)
    loaded = stream_jobs.stream_incremental_cost_load(spark, f"{data_root}/sf0.001", str(tmp_path), load_every_days=60)
    assert loaded.count() > 0


def test_a_micro_batch_holds_only_the_columns_that_costs_need(spark, data_root, tmp_path, monkeypatch):
    """The others are read where the history lies, once the costs are known."""
    landing, columns = stream_jobs.land, []
    monkeypatch.setattr(stream_jobs, "land", lambda new, *where: (columns.extend(new.columns), landing(new, *where)))
    loaded = stream_jobs.stream_incremental_cost_load(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert "end_time" in columns and "query_text" not in columns
    assert loaded.count() == loaded.where("query_text IS NOT NULL").count() > 0


def test_all_days_of_a_running_load_are_appended_at_once(spark, data_root, tmp_path, monkeypatch):
    """With the rows and the audit that they have when loaded one after another."""
    found = []
    for name in ("together", "singly"):
        root = f"{tmp_path}/{name}"
        loaded = stream_jobs.stream_incremental_cost_load(spark, f"{data_root}/sf0.001", root, load_every_days=28)
        audit = load_jobs.read_audit_table(spark, load_jobs.LoadTables.under(root)).drop("logged_at", "load_run_id", "load_attempt")
        # Sums of an hour's milliseconds don't depend on their order, but sums of credits may in their last digits.
        costs = {tuple(r[:3]): r[3] for r in loaded.select(*KEY, "load_request_id", "query_cost").collect()}
        found.append((costs, sorted(map(repr, audit.collect()))))
        writes = len([f for f in os.listdir(f"{root}/priced_history") if not f.startswith((".", "_"))])
        assert (writes == 1) == (name == "together")

        def fail(*_):
            raise ValueError("not together")

        monkeypatch.setattr(load_jobs, "_load_days", fail, raising=False)
    (together, audit), (singly, audit_singly) = found
    assert together == pytest.approx(singly) and len({request for *_, request in together}) > 1
    assert audit == audit_singly
