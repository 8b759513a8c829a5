"""Readers of a versioned table see the same rows before, during and after a compaction."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from creditshare.streaming.sinks import VersionedTable, latest_versions

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType())])


@pytest.fixture()
def table(spark, tmp_path):
    made = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"])
    for batch, rows in enumerate([[("a", 1), ("b", 1), (None, 1)], [("b", 2)], [("c", 3), ("a", 3)]]):
        made.write(spark.createDataFrame(rows, SCHEMA), batch)
    return made


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _versions(table):
    return {name for name in os.listdir(table.target) if name.startswith("batch_id=")}


ROWS = [("a", 3), ("b", 2), ("c", 3), (None, 1)]


def test_compacted_table_has_one_row_per_key(spark, table):
    before = table.read()
    assert table.compact()
    assert _rows(before) == _rows(table.read()) == ROWS  # a reader that started before still finds its files
    assert table.remove_replaced() == 3 and not _versions(table)
    assert _rows(latest_versions(spark, table.target, SCHEMA, ["k"])) == ROWS
    assert not table.compact() and _rows(table.read()) == ROWS
    table.write(spark.createDataFrame([("b", 9)], SCHEMA), 3)
    assert _rows(table.read()) == [("a", 3), ("b", 9), ("c", 3), (None, 1)]
    assert table.compact() and dict(_rows(table.read()))["b"] == 9


def test_compaction_that_stops_halfway_changes_nothing(spark, table, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert _rows(table.read()) == ROWS and table.remove_replaced() == 0
    assert table.compact() and _rows(table.read()) == ROWS


def test_versions_written_meanwhile_are_kept(spark, table, monkeypatch):
    publish = VersionedTable._publish

    def write_first(self, *entry):
        self.write(spark.createDataFrame([("c", 4)], SCHEMA), 3)
        publish(self, *entry)

    monkeypatch.setattr(VersionedTable, "_publish", write_first)
    table.compact()
    assert table.remove_replaced() == 3 and _versions(table) == {"batch_id=3"}
    assert dict(_rows(table.read()))["c"] == 4


def test_versions_of_earlier_runs_are_left_alone(spark, table):
    later = VersionedTable(spark, table.target, SCHEMA, ["k"])
    assert later.compact() and later.remove_replaced() == 0
    assert len(_versions(table)) == 3 and _rows(later.read()) == ROWS
