"""Removing lines that many documents share, such as licences, menus and footers.

Lines are compared without the white space around them and with A to Z in
lower case.  A line of some length that occurs in several documents is removed
from all but the one with the largest id.  Every line is hashed (128 bits),
distinct documents are counted per hash, and the positions to drop come back
to each document as a list; texts are shuffled once, to meet that list.

Counts are combined before they are shuffled, and positions join the list of
frequent lines, which adaptive execution splits where one line is very common.

A missing or empty text is one empty line.  Rows that repeat an id count as
one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditshare.llm.text import WHITE_SPACE, whole_text
from creditshare.plans.session import materialize

SHORTEST_KEY = 20
FEWEST_DOCUMENTS = 3


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, other letters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _without_positions(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped positions (ascending), one slice after the other."""
    cuts = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda k: F.slice(lines, F.element_at(cuts, k) + 2, F.element_at(cuts, k + 1) - F.element_at(cuts, k) - 1),
        )
    )


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = SHORTEST_KEY,
    fewest_documents: int = FEWEST_DOCUMENTS,
) -> DataFrame:
    """One row per document: id, ``n_lines`` before, ``n_dropped``, and the ``kept`` text.

    Different texts should have different ids; of those that share one, each loses
    the line numbers found in any of them.
    """
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(F.col(text_col)).alias("_text"))
    lines = texts.select("_id", F.posexplode(F.split("_text", "\n")).alias("_position", "_line"))
    keys = lines.select("_id", "_position", F.btrim("_line", F.lit(WHITE_SPACE)).alias("_key")).filter(
        F.char_length("_key") >= shortest
    )
    marks = materialize(keys.select("_id", "_position", F.unhex(F.md5(ascii_lower(F.col("_key")))).alias("_hash")))
    common = materialize(
        marks.select("_hash", "_id").distinct()
        .groupBy("_hash").agg(F.count("*").alias("_documents"), F.max("_id").alias("_keeper"))
        .filter(F.col("_documents") >= fewest_documents)
        .select("_hash", "_keeper")
    )
    dropped = (
        marks.join(common, "_hash").filter(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy(F.col("_id").alias("_of")).agg(F.array_sort(F.collect_set("_position")).alias("_dropped"))
    )
    split = F.split("_text", "\n")
    here = F.array_intersect("_dropped", F.sequence(F.lit(0), F.size(split) - 1))
    kept = F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(F.array_join(_without_positions(split, here), "\n"))
    return texts.join(dropped, texts["_id"].eqNullSafe(dropped["_of"]), "left").select(
        F.col("_id").alias(id_col),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size(here), F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept"),
    )
