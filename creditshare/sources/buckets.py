"""The query history in buckets of the statement key.

Every copy of a statement lies in one bucket.  Jobs that take statements once and
join them to their costs therefore leave the wide rows where they are and shuffle
only the narrow costs.  Inside the table, folders by end date let a load window
skip the days it doesn't need.

The buckets are a table of the session's catalog.  A catalog that doesn't outlive
the session can open the same folder again with :func:`open_buckets`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditshare import config
from creditshare.functions import utc_date
from creditshare.sources.schemas import QUERY_HISTORY

BUCKET_KEY = ("account_locator", "query_id")


def open_buckets(spark: SparkSession, table: str, folder: str, buckets: int, filled: bool = False) -> DataFrame:
    """The bucketed history in ``folder``, as catalog table ``table``.

    ``filled`` says that the folder holds history of an earlier session, which had
    the same number of ``buckets``.  The history that one load reads, divided by
    that number, should fit one task.
    """
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    day = config.HISTORY_END_DATE_COLUMN
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({QUERY_HISTORY.toDDL()}, {day} DATE) USING parquet PARTITIONED BY ({day}) "
        f"CLUSTERED BY ({', '.join(BUCKET_KEY)}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    if filled:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)


def append_to_buckets(rows: DataFrame, table: str, buckets: int) -> None:
    """Appends history rows to an open table: one file for each bucket and end date among them.

    Rows may repeat statements that the table holds; readers take each once.
    Statements still running lie in a folder of their own.
    """
    dated = rows.select(*QUERY_HISTORY.fieldNames(), utc_date("end_time").alias(config.HISTORY_END_DATE_COLUMN))
    dated.repartition(buckets, *[F.col(c) for c in BUCKET_KEY]).write.insertInto(table)
