"""The text and embedding operators applied to the tables of a folder.

Each job takes the session and the folder.  Jobs on ``documents`` (id, text,
language, source) return one row per document or packed piece, those on
``embeddings`` one per neighbour or component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditshare.llm import exact_dedup, line_dedup, mixing, neighbours, packing, quality, secrets, simhash, substring_dedup, toxicity, whitening
from creditshare.plans.session import prepare_session, run_folder


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_session(spark).read.parquet(f"{tables_dir}/documents.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_sources(read_documents(spark, tables_dir))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each group of texts that are equal but for white space."""
    return exact_dedup.find_copies(read_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each text and whether it passes the adaptive quality rules."""
    return quality.judge(read_documents(spark, tables_dir))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_copies(read_documents(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    return packing.pack_documents(read_documents(spark, tables_dir))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to lines that many documents share, and a digest of what stays."""
    return line_dedup.drop_common_lines(read_documents(spark, tables_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def secret_findings(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in each document: counts and a digest for the basic kinds, and all spans as ``kind:start:end``.

    ``ledger`` is the folder that remembers earlier scans; without one, everything is scanned.
    """
    found = secrets.find_secrets(read_documents(spark, tables_dir), ledger or run_folder(spark, "secret-ledger"))
    basic = [rule.kind for rule in secrets.BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(basic))
    return found.select(
        "doc_id", *[count(kind) for kind in basic], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages found elsewhere, and a digest of what stays."""
    return substring_dedup.remove_repeated_passages(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the ids is held out from learning, for evaluation."""
    documents = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    return toxicity.score_toxicity(documents, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, tables_dir: str, steps: int = 64, zero: int = 1_000_000) -> DataFrame:
    """Each embedding's values on the first components, one row per value.

    Entries are rounded down to whole steps, ``steps`` to a unit, counted from
    ``zero``.  Rows with a missing or infinite entry are left out, as are entries
    of more than 2^40.
    """
    table = prepare_session(spark).read.parquet(f"{tables_dir}/embeddings.parquet")
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < F.lit(2.0**40), F.lit(False)))
    stepped = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + F.lit(zero))
    whitened = whitening.whiten(table.filter(usable).select("vec_id", stepped.alias("steps")), "vec_id", "steps")
    return whitened.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))
    ).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The nearest other embeddings of every ``every``-th one."""
    table = prepare_session(spark).read.parquet(f"{tables_dir}/embeddings.parquet")
    found = neighbours.find_neighbours(table, "vec_id", "embedding", lambda vec_id: vec_id % every == 0)
    return found.withColumnRenamed("id", "vec_id")
