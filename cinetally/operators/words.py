"""Token counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.text import tokens


def explode_tokens(rows: DataFrame, text_col: str, keep: tuple = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), with the ``keep`` columns."""
    return rows.select(*keep, F.explode(tokens(F.col(text_col))).alias("word"))


def word_count(rows: DataFrame, text_col: str) -> DataFrame:
    """Occurrences per distinct token (64-bit), case and punctuation kept."""
    return (explode_tokens(rows, text_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("word_count")))
