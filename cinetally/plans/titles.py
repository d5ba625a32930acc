"""Catalog title jobs: search index and likely duplicate titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.functions.text import title_words
from cinetally.plans import inputs


@F.pandas_udf(T.StringType())
def _nfc_casefold(titles: pd.Series) -> pd.Series:
    """Unicode NFC then full case folding (Spark has no built-in for either)."""
    return titles.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).casefold())


# Unicode White_Space characters, as a regex class: tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
_WHITE_SPACE = ("[\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
                "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+")


def normal_title(title) -> F.Column:
    """NFC, case folded, white space runs as one space, trimmed."""
    folded = _nfc_casefold(title)
    single = F.regexp_replace(folded, _WHITE_SPACE, " ")
    return F.regexp_replace(single, "^ | $", "")


def normalized_title_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of catalog movies whose titles differ only in case, spacing or Unicode form."""
    cat = inputs.catalog(spark, folder).select("movie_id", "title",
                                               normal_title(F.col("title")).alias("norm_title"))
    per = cat.groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        F.array_sort(F.collect_set("title")).alias("titles"))
    return per.where(F.col("n_movies") >= 2)


def title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased title words to the sorted ids of movies whose title holds them."""
    words = inputs.catalog(spark, folder).select(
        "movie_id", F.explode(F.array_distinct(title_words(F.col("title")))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n_movies"),
                                     F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
