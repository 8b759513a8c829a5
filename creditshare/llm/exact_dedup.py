"""Exact deduplication: documents whose texts are equal but for white space.

Texts are grouped by a 128-bit hash of their characters other than white
space; inside each group of several rows the texts themselves are compared, so
two texts that merely share a hash stay apart.  Only hashes, lengths and ids
are shuffled for the grouping.  Texts move once, to meet the ids of rows that
share a hash, and each task then sends at most two texts of a group on, so a
group may hold any share of the corpus.

Missing texts count as empty, and all empty texts are equal.  Of equal texts
the longest original stays, then the smallest id.  Rows that repeat an id and
its text all carry that id's decision; ``deduplicate`` leaves one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditshare.llm.text import rows_with_ids, whole_text, without_white_space
from creditshare.plans.session import materialize


def md5_hash(text: Column) -> Column:
    """A 128-bit hash of the text."""
    return F.unhex(F.md5(text))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    """Per group the id that stays and the number of rows."""
    best = F.min(F.struct((-F.col("_length")).alias("rank"), F.col("_id").alias("id")))
    return rows.groupBy(*keys).agg(best["id"].alias("keep_id"), F.count("*").alias("group_size"))


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_text: Callable[[Column], Column] = md5_hash,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space)."""
    original = whole_text(F.col(text_col))
    body = without_white_space(original)
    marks = materialize(
        docs.select(F.col(id_col).alias("_id"), original.alias("_original"), body.alias("_body")).select(
            "_id",
            hash_text(F.col("_body")).alias("_hash"),
            F.length("_original").alias("_length"),
            F.sha2("_body", 256).alias("text_sha256"),
        )
    )
    groups = materialize(_groups(marks, "_hash").filter("group_size > 1"))
    repeated = marks.select("_id", "_hash").distinct().join(groups.select("_hash"), "_hash", "left_semi")
    texts = docs.select(F.col(id_col).alias("_doc"), original.alias("_original"))
    members = (
        texts.join(repeated, texts["_doc"].eqNullSafe(repeated["_id"]))
        .select("_id", "_hash", F.length("_original").alias("_length"), body_of("_original").alias("_body"))
        .filter(hash_text(F.col("_body")) == F.col("_hash"))
    )
    mixed = materialize(
        members.groupBy("_hash").agg((F.min("_body") != F.max("_body")).alias("_differ")).filter("_differ").select("_hash")
    )
    decided = marks.join(groups, "_hash", "left")
    if not mixed.isEmpty():
        decided = _split_by_text(marks, groups, members, mixed)
    keep = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return decided.select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("_id")).alias("kept"),
        "text_sha256",
    )


def body_of(column: str) -> Column:
    return without_white_space(F.col(column))


def _split_by_text(marks: DataFrame, groups: DataFrame, members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Decisions where some hashes stand for several texts: their rows are grouped by the text itself."""
    clashing = members.join(mixed, "_hash", "left_semi").withColumn("text_sha256", F.sha2("_body", 256))
    classes = materialize(_groups(clashing, "_hash", "text_sha256", "_body").drop("_body"))
    return (
        marks.join(mixed, "_hash", "left_anti").join(groups, "_hash", "left")
        .unionByName(marks.join(mixed, "_hash", "left_semi").join(classes, ["_hash", "text_sha256"], "left"))
    )


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    kept = find_copies(docs, id_col, text_col).filter("kept")
    return rows_with_ids(docs, kept, id_col).dropDuplicates([id_col, text_col])
