"""Column helpers shared by the text operators.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a longest run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, a missing one read as empty."""
    return F.coalesce(text, F.lit(""))


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rows_with_ids(docs: DataFrame, ids: DataFrame, id_col: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose id is (or with ``left_anti`` is not) in ``ids``; a missing id matches a missing id."""
    wanted = ids.select(F.col(id_col).alias("_wanted_id")).distinct()
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["_wanted_id"]), how)
