"""Quality rules whose thresholds follow the corpus.

Each text is measured (length, mean word length, symbols, capitals, repeated
lines, repeated passages).  Fixed cut-offs would misjudge languages and sources
that differ in style, so every measure's limit comes from its own distribution in
the document's language and source: ``median + spread``.

The spread is the larger of two.  One follows the distance from the median to the
nearer quartile, as common junk moves the quartile on its own side.  The other
follows the length of a typical text there: shares of short texts scatter more, by
the square root of their length, even where most texts have no symbol at all.

Quantiles are read from sketches: counts of values in steps of equal ratio (Masson
et al., "DDSketch").  Their size is bounded, and they merge by adding counts, so the
limits depend on the rows alone and not on how these were spread over tasks.  Merged
sketches give limits for the whole language too.  They stand in for those of a
source with few documents, and fade out smoothly as it grows, so that no number of
rows tips a verdict.

Texts that are too short, or mostly repeat three-word passages, fail in any
case.  Missing texts count as empty and fail; a missing language or source is
a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditshare.llm.text import rows_with_ids, whole_text
from creditshare.plans.session import materialize

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: With each so many rows of a language and source, the whole language's limits count e times less there.
FADING_ROWS = 20
#: Per measure: how many quartile distances from the median it may lie, how far texts of length one may scatter,
#: and the count that is their length.  A quartile distance is twice the way from the median to the nearer quartile.
SPREADS = {
    "symbol_share": (6.0, 1.8, "word_chars"),
    "shout_share": (6.0, 4.0, "word_chars"),
    "dup_line_share": (6.0, 1.6, "n_lines"),
    "repeat_share": (6.0, 5.0, "n_words"),
    "word_length": (6.0, 30.0, "n_words"),
}
LENGTHS = ("word_chars", "n_lines", "n_words")
#: Values of one step of a sketch differ by this ratio at most.
STEP = 1.02

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - width + 1]
    for k in range(1, width):
        windows = np.unique(windows * len(numbers) + ids[k : k + len(windows)], return_inverse=True)[1]
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text."""
    words = text.split()
    characters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(characters.decode("utf-8", "replace")),
        len(characters) - len(characters.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        len(characters) - len(characters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(text.as_py()) for text in batch.column("_text")]
        counts = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(COUNTS)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *counts], names=["_id", "_lang", "_source", *COUNTS])


def measure_texts(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """Id, language, source and ``COUNTS`` of every whole text."""
    rows = docs.select(
        F.col(id_col).alias("_id"),
        F.col(lang_col).cast("string").alias("_lang"),
        F.col(source_col).cast("string").alias("_source"),
        whole_text(F.col(text_col)).cast("binary").alias("_text"),
    )
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(
        _measure_batches, f"_id {id_type}, _lang string, _source string, " + ", ".join(f"{c} long" for c in COUNTS)
    )


def _with_shares(counts: DataFrame) -> DataFrame:
    """The measures of ``SPREADS``."""
    part = lambda count, whole: F.col(count) / F.greatest(F.col(whole), F.lit(1))
    return counts.withColumns({
        "symbol_share": part("n_symbols", "word_chars"),
        "shout_share": part("n_upper", "word_chars"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
        "repeat_share": part("n_repeat_words", "n_words"),
        "word_length": part("word_chars", "n_words"),
    })


def sketch_measures(measures: DataFrame) -> DataFrame:
    """Quantile sketches per language and source: how many ``rows`` have a ``measure`` in each ``step``.

    Step 0 holds the values up to 1e-9.  Sketches of several runs merge by adding up their rows.
    """
    step = lambda value: F.when(value > 1e-9, F.ceil(F.log(value * 1e9) / math.log(STEP))).otherwise(0).cast("int")
    steps = [F.struct(F.lit(m).alias("measure"), step(F.col(m)).alias("step")) for m in (*SPREADS, *LENGTHS)]
    return (
        measures.filter(F.col("n_words") > 0)
        .select("_lang", "_source", F.explode(F.array(*steps)).alias("_s"))
        .groupBy("_lang", "_source", "_s.measure", "_s.step").agg(F.count("*").alias("rows"))
    )


def quartiles(sketches: DataFrame, *group: str) -> DataFrame:
    """One row per group: its number of documents, and each measure's quartiles as ``<measure>_1`` to ``<measure>_3``."""
    merged = sketches.groupBy(*group, "measure", "step").agg(F.sum("rows").alias("rows"))
    whole = Window.partitionBy(*group, "measure")
    placed = merged.withColumns({"_upto": F.sum("rows").over(whole.orderBy("step")), "_all": F.sum("rows").over(whole)})
    value = F.when(F.col("step") > 0, F.pow(F.lit(STEP), F.col("step") - 0.5) * 1e-9).otherwise(0.0)
    at = lambda m, k: F.min(F.when((F.col("measure") == m) & (F.col("_upto") * 4 >= F.col("_all") * k), value))
    found = [at(m, k).alias(f"{m}_{k}") for m in (*SPREADS, *LENGTHS) for k in (1, 2, 3)]
    return placed.groupBy(*group).agg(F.max("_all").alias("_rows"), *found)


def _limit(measure: str) -> Column:
    """The largest accepted value by the group's quartiles."""
    distances, scatter, length = SPREADS[measure]
    low, middle, high = (F.col(f"{measure}_{k}") for k in (1, 2, 3))
    return middle + F.greatest(2 * distances * F.least(middle - low, high - middle), scatter / F.sqrt(f"{length}_2"))


def limits(sketches: DataFrame) -> DataFrame:
    """Per language and source the largest accepted value of each measure."""
    languages = quartiles(sketches, "_lang").select(F.col("_lang").alias("_of"), *[_limit(m).alias(f"{m}_all") for m in SPREADS])
    own = quartiles(sketches, "_lang", "_source")
    shared = F.exp(-F.col("_rows") / FADING_ROWS)
    return own.join(languages, own["_lang"].eqNullSafe(languages["_of"])).select(
        F.col("_lang").alias("_for_lang"),
        F.col("_source").alias("_for_source"),
        *[(shared * F.col(f"{m}_all") + (1 - shared) * _limit(m)).alias(f"most_{m}") for m in SPREADS],
    )


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per document: id, counts, ``base_failed``, the measures with their limits, and ``kept``."""
    measures = _with_shares(materialize(measure_texts(docs, id_col, text_col, lang_col, source_col)))
    most = materialize(limits(materialize(sketch_measures(measures))))
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    )
    within = F.lit(True)
    for measure_name in SPREADS:
        within &= F.coalesce(F.col(measure_name) <= F.col(f"most_{measure_name}"), F.lit(True))
    return measures.join(
        most, measures["_lang"].eqNullSafe(most["_for_lang"]) & measures["_source"].eqNullSafe(most["_for_source"]), "left"
    ).select(
        F.col("_id").alias(id_col), *COUNTS[:5], base_failed.alias("base_failed"), (~base_failed & within).alias("kept"),
        *SPREADS, *[f"most_{m}" for m in SPREADS],
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``docs`` without the documents that the rules reject."""
    rejected = judge(docs, id_col, text_col, lang_col, source_col).filter(~F.col("kept"))
    return rows_with_ids(docs, rejected, id_col, "left_anti")
