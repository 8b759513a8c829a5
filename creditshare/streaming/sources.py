"""Input tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditshare.sources import SCHEMAS, table_path

# State store that keeps operator state in RocksDB on local disk and
# checkpoints its changes, so state far larger than memory is fine.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session chose a provider already."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of ``tables_dir`` as a stream of its files, in the order they were written.

    A table stored as a folder of files streams file by file (at most
    ``max_files_per_trigger`` per micro-batch); a table stored as one file
    is streamed from its folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(tables_dir)
