"""Lazy readers of the chargeback tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditshare.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


#: Tells the stored copies of one statement apart.
STORED_ROW = "_stored_row"


def with_stored_row(rows: DataFrame) -> DataFrame:
    """Adds a number that follows from the file a row is read from and its place there.

    ``rows`` come straight from a Parquet reader.  Together with the statement key
    the number names one stored row.
    """
    return rows.withColumn(STORED_ROW, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


@dataclass(frozen=True)
class Tables:
    """The input tables of one tables folder, read lazily."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def query_history(self) -> DataFrame:
        return self._read("query_history")

    @property
    def stored_history(self) -> DataFrame:
        """The query history with the number of each stored row."""
        return with_stored_row(self.query_history)

    @property
    def full_history(self) -> DataFrame:
        """All columns of the rows whose numbers :attr:`stored_history` gives."""
        return self.stored_history

    @property
    def warehouse_metering(self) -> DataFrame:
        return self._read("warehouse_metering")

    @property
    def rate_sheet_daily(self) -> DataFrame:
        return self._read("rate_sheet_daily")

    @property
    def remaining_balance_daily(self) -> DataFrame:
        return self._read("remaining_balance_daily")

    @property
    def database_catalog(self) -> DataFrame:
        return self._read("database_catalog")

    @property
    def load_requests(self) -> DataFrame:
        return self._read("load_requests")

    @property
    def history_arrivals(self) -> DataFrame:
        return self._read("history_arrivals")
