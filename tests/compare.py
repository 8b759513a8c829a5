"""Comparison of a Spark result with DuckDB rows: same columns, same multiset of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame

TABLE_NAMES = (
    "query_history",
    "warehouse_metering",
    "rate_sheet_daily",
    "remaining_balance_daily",
    "database_catalog",
    "load_requests",
    "history_arrivals",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("n", "nan")
        return ("n", float(v))
    if v is None:
        return ("0", None)
    return ("s", v) if isinstance(v, str) else ("o", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else v) if v is not None else ("", "") for k, v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]]) -> None:
    acols, arows = actual
    ecols, erows = expected
    assert acols == ecols, f"columns differ:\n{acols}\n{ecols}"
    assert len(arows) == len(erows), f"row counts differ: {len(arows)} vs {len(erows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in arows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in erows), key=_sort_key)
    for ra, re_ in zip(a, e):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"rows differ:\n spark  {ra}\n duckdb {re_}")
