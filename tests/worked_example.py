"""A one-account example small enough to price by hand.

All rows are made up for the tests.  ``as_of`` is 2024-01-04; one warehouse
(id 7) of account ``ACC``.  The expected values in the tests were worked out
by hand from the cost formulas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from creditshare.sources import SCHEMAS, table_path

ACCOUNT = "ACC"
WAREHOUSE = 7
AS_OF = dt.date(2024, 1, 4)
UTC = dt.timezone.utc


def ts(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, minute, second, tzinfo=UTC)


def d(day: int) -> dt.date:
    return dt.date(2024, 1, day)


RATES = [
    (d(1), "compute", "WAREHOUSE_METERING", 2.0),
    (d(3), "compute", "WAREHOUSE_METERING", 2.5),
    (d(2), "overage-compute", "WAREHOUSE_METERING", 3.0),
    (d(1), "cloud services", "CLOUD_SERVICES", 2.0),
    (d(3), "overage-cloud services", "CLOUD_SERVICES", 4.0),
]

BALANCES = [(d(1), 1, -5.0), (d(1), 2, 100.0), (d(2), 2, -10.0), (d(4), 2, 50.0)]

METERING = [
    (ts(1, 10), 4.0, 0.9),
    (ts(1, 11), 2.0, 0.3),
    (ts(1, 12), 1.0, 0.0),
    (ts(1, 23), 3.0, 0.8),
    (ts(2, 0), 6.0, 0.2),
    (ts(3, 9), 1.0, 0.0),
]

# query id, start, compilation ms, end, ran on a warehouse, cloud credits
QUERIES = [
    ("q1", ts(1, 9, 59), 60000, ts(1, 10, 30), True, 0.4),
    ("q2", ts(1, 10, 50), 0, ts(1, 11, 20), True, 0.6),
    ("q3", ts(1, 10, 5), 0, ts(1, 10, 6), False, 0.2),
    ("q4", ts(1, 23, 0), 0, ts(1, 23, 30), True, 0.3),
    ("q5", ts(1, 23, 30), 0, ts(2, 0, 20), True, 0.5),
    ("q6", ts(2, 0, 10), 0, ts(2, 0, 50), True, 0.2),
    ("q7", ts(3, 9, 15), 0, ts(3, 9, 15), True, 0.0),
    ("q8", ts(2, 5, 0), 0, ts(2, 5, 10), True, 0.0),
    ("q9", ts(3, 9, 50), 0, ts(3, 10, 30), True, 0.0),
]

# Load requests of the two-batch run, and a rerun of the second.
REQUESTS = [
    (1, ts(2, 1), ACCOUNT, d(2), "tester"),
    (2, ts(4, 1), f" {ACCOUNT} ,, {ACCOUNT}", d(4), "tester"),
    (3, ts(4, 2), "all", d(4), "tester"),
]


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def history_row(query_id, start, compilation, end, on_warehouse, cloud, account=ACCOUNT):
    s = SCHEMAS["query_history"]
    return _row(
        s,
        query_id=query_id, account_locator=account, query_text=f"select '{query_id}'", query_type="SELECT",
        session_id=1, user_name="U", role_name="R", warehouse_id=WAREHOUSE if on_warehouse else None,
        warehouse_name="WH" if on_warehouse else None, warehouse_size="XSMALL" if on_warehouse else None,
        execution_status="SUCCESS", start_time=start, end_time=end,
        total_elapsed_time=int((end - start).total_seconds() * 1000), execution_time=0,
        compilation_time=compilation, queued_provisioning_time=0, queued_repair_time=0,
        queued_overload_time=0, transaction_blocked_time=0, list_external_files_time=0,
        credits_used_cloud_services=cloud, bytes_scanned=2 * 1024**3, percentage_scanned_from_cache=0.5,
    )


def rows(account: str = ACCOUNT) -> dict[str, list[tuple]]:
    rs, bal, wm = SCHEMAS["rate_sheet_daily"], SCHEMAS["remaining_balance_daily"], SCHEMAS["warehouse_metering"]
    return {
        "rate_sheet_daily": [
            _row(rs, account_locator=account, date=day, organization_name="ORG", contract_number=2,
                 account_name=account, usage_type=u, service_type=s, currency="USD", effective_rate=r)
            for day, u, s, r in RATES
        ],
        "remaining_balance_daily": [
            _row(bal, organization_name="ORG", contract_number=c, date=day, currency="USD",
                 free_usage_balance=0.0, capacity_balance=cap, on_demand_consumption_balance=0.0,
                 rollover_balance=0.0)
            for day, c, cap in BALANCES
        ],
        "warehouse_metering": [
            _row(wm, account_locator=account, account_name=account, region="R", warehouse_id=WAREHOUSE,
                 warehouse_name="WH", start_time=h, end_time=h + dt.timedelta(hours=1),
                 credits_used=c + cl, credits_used_compute=c, credits_used_cloud_services=cl)
            for h, c, cl in METERING
        ],
        "query_history": [history_row(*q, account=account) for q in QUERIES],
        "database_catalog": [(f"{account.lower()}_qhist", "OWNER", ts(1, 0), False, None),
                             (f"{account}_QHIST_BAK", "OWNER", ts(1, 0), False, "backup")],
        "load_requests": [(r[0], r[1], r[2].replace(ACCOUNT, account), r[3], r[4]) for r in REQUESTS],
    }


def rows_with(changes: dict[str, dict]) -> dict[str, list[tuple]]:
    """The example with some columns of some statements, named by query id, changed."""
    names, tables = SCHEMAS["query_history"].fieldNames(), rows()
    statements = [dict(zip(names, row)) for row in tables["query_history"]]
    tables["query_history"] = [tuple((row | changes.get(row["query_id"], {})).values()) for row in statements]
    return tables


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]] | None = None) -> str:
    """Writes the example (or ``tables``) as a tables folder and returns it."""
    for name, data in (tables or rows()).items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name)
        )
    return folder
