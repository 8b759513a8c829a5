"""From raw documents to packed training sequences.

Each stage takes the session, the documents left by the stage before, and the
tables folder, and works on all of them.  The result of every stage is written
as Parquet and read again, so a stage that fails can be repeated from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditshare.llm import exact_dedup, mixing, packing, quality, simhash
from creditshare.plans.session import prepare_session, run_folder


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a weighted mix of the sources takes, repeated ones once for each pass."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each result goes to a folder of its own for this run."""
    folder = run_folder(prepare_session(spark), "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
