"""Mixing sources to target weights.

Sources share a word budget by weight.  A source whose target exceeds its size
is repeated: complete passes over all its documents come first, and the rest
of the target is a weighted sample without replacement (Efraimidis and
Spirakis): every document draws an exponential key divided by its quality
weight, and the documents with the smallest keys are taken until their sizes
add up to the rest.

The sample needs running totals in key order within a source that may hold
most of the corpus.  Rows are therefore range-partitioned by source and key;
totals per partition give each partition its starting point, and running sums
stay inside partitions.  Keys depend only on the id and the seed, so reruns
agree.

Missing texts have size 0, a missing source is a source of its own, and rows
that repeat an id are documents of their own with the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.text import count_words
from creditshare.plans.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_PASSES = 2
SEED = 20261


def prose_weight(n_chars: Column, n_words: Column) -> Column:
    """A quality weight from 0.1 to 1: lower the further the mean word length is from that of prose."""
    distance = F.abs(n_chars / F.greatest(n_words, F.lit(1)) - F.lit(6.5))
    return F.greatest(F.lit(0.1), F.lit(1.0) / (F.lit(1.0) + F.pow(distance / 3, 2)))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    most_passes: int = MOST_PASSES,
) -> DataFrame:
    """Adds ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources in code-point order, a missing one last, take the weights in turn.
    A target stops at ``most_passes`` times the source's size and its excess is
    shared among the others by weight.  With sources ordered by how soon they
    reach that limit, the words per unit of weight follow from running sums.
    The table holds one row per source, so one task orders it.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (position % len(weights)) + 1))
        .withColumn("_limit", F.col("source_size") * float(most_passes))
    )
    everyone = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sooner = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    rated = weighted.withColumn(
        "_rate",
        (F.sum("source_size").over(everyone) * budget_share - sooner("_limit"))
        / (F.sum("_weight").over(everyone) - sooner("_weight")),
    ).withColumn("_free", F.col("_rate") * F.col("_weight") <= F.col("_limit"))
    first_free = F.first(F.when(F.col("_free"), F.col("_rate")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.when(F.col("_free"), first_free * F.col("_weight")).otherwise(F.col("_limit"))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    most_passes: int = MOST_PASSES,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: id, ``source``, ``size`` in words, its source's ``source_size`` and ``target``, ``copies`` and ``taken`` words."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("_id"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("source"),
            count_words(F.col(text_col)).alias("size"),
            F.coalesce(F.length(text_col), F.lit(0)).alias("_chars"),
        ).select("_id", "source", "size", (-F.log(uniform) / prose_weight(F.col("_chars"), F.col("size"))).alias("_key"))
    )
    targets = materialize(
        source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share, most_passes)
    )
    ranged = materialize(
        rows.repartitionByRange("source", "_key", "_id").withColumn("_part", F.spark_partition_id())
    )
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("source", "_part").agg(F.sum("size").alias("_part_size"))
        .select(F.col("source").alias("_source"), F.col("_part").alias("_of"), F.coalesce(F.sum("_part_size").over(before), F.lit(0)).alias("_start"))
    )
    starts = parts.join(targets, parts["_source"].eqNullSafe(targets["source"])).drop("source")
    inside = Window.partitionBy("source", "_part").orderBy("_key", "_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.withColumn("_end", F.sum("size").over(inside)).join(
        starts, ranged["source"].eqNullSafe(starts["_source"]) & (F.col("_part") == F.col("_of"))
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    middle = F.col("_start") + F.col("_end") - F.col("size") / 2
    copies = (passes + F.when(middle <= rest, 1).otherwise(0)).cast("int")
    return placed.select(
        F.col("_id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        (F.least(copies, F.lit(most_passes)) * F.col("size")).cast("long").alias("taken"),
        F.least(copies, F.lit(most_passes)).alias("copies"),
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: documents left out are gone, repeated ones have a row for each pass.

    Rows that agree in id, source and number of words are taken equally often.
    """
    key = ["_id", "_source", "_size"]
    shares = mix_sources(docs, id_col, text_col, source_col).filter("copies > 0")
    taken = shares.groupBy(F.col(id_col).alias("_taken_id"), F.col("source").alias("_taken_source"), F.col("size").alias("_taken_size"))
    copies = taken.agg(F.max("copies").alias("_copies"))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("_doc"),
        *[c.alias(name) for name, c in zip(key, (docs[id_col], docs[source_col], count_words(docs[text_col])))],
    )
    same = [F.col(k).eqNullSafe(F.col(f"_taken{k}")) for k in key]
    return (
        rows.join(copies, same[0] & same[1] & same[2])
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_doc.*")
    )
