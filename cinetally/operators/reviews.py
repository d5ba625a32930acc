"""Per-movie review statistics: popularity, top rated and plain id counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import csv_quote, plain_fields, present, strip_bom
from cinetally.functions.text import number_text, zero_pad
from cinetally.operators.keyed import (
    attach_titles,
    count_and_mean,
    count_by_key,
    having_thresholds,
)
from cinetally.sources.reports import key_value_line

POPULARITY_ORDER = ["review_count", "movie_id"]
TOP_RATED_ORDER = ["avg_rating", "movie_id"]


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie, what both reports below need of its ratings, from one pass over them."""
    return count_and_mean(ratings, rows_name="n_rows")


def popularity(ratings: DataFrame, catalog: DataFrame, keep_unmatched: bool = True,
               summed: bool = False) -> DataFrame:
    """Every rated movie with its number of rating rows and its catalog title.

    Rows with a null rating count; movies without ratings do not appear; an id
    missing from the catalog keeps a null title unless ``keep_unmatched`` is off. With
    ``summed``, ``ratings`` come from ``movie_totals``.
    """
    if summed:
        counts = ratings.select("movie_id", F.col("n_rows").alias("review_count"))
    else:
        counts = count_by_key(ratings, "movie_id", "review_count")
    return (attach_titles(counts, catalog, keep_unmatched)
            .select("movie_id", "title", "review_count"))


def popularity_line(rows: DataFrame) -> Column:
    """Zero-padded count (at least five digits), a tab and the title."""
    return key_value_line(zero_pad(F.col("review_count")), F.col("title"))


def top_rated(ratings: DataFrame, catalog: DataFrame, count_above: int = 10,
              rating_above: float = 4.0, keep_unmatched: bool = True, summed: bool = False) -> DataFrame:
    """Movies with more than ``count_above`` non-null ratings and a mean above ``rating_above``.

    With ``summed``, ``ratings`` come from ``movie_totals``.
    """
    stats = having_thresholds(ratings if summed else count_and_mean(ratings), count_above=count_above,
                              mean_above=rating_above)
    return (attach_titles(stats, catalog, keep_unmatched)
            .select("movie_id", "title", "avg_rating", "review_count"))


def top_rated_line(rows: DataFrame) -> Column:
    """Quoted title, a tab, then `` mean count``; no title and tab when it is null."""
    numbers = F.concat(F.lit(" "), number_text(F.col("avg_rating")), F.lit(" "),
                       F.col("review_count").cast("string"))
    return F.concat_ws("\t", csv_quote(F.col("title")), numbers)


def plain_review_counts(rating_lines: DataFrame) -> DataFrame:
    """Count rating lines per second-field text, splitting at every comma.

    Quotes are ordinary characters; a header (second field ``movieId``) is dropped
    and a line without a second field is skipped. No catalog join.
    """
    movie = present(F.get(plain_fields(strip_bom(F.col("line"))), 1))
    keyed = rating_lines.select(movie.alias("movie_id")).where(
        F.col("movie_id").isNotNull() & (F.col("movie_id") != "movieId"))
    return count_by_key(keyed, "movie_id", "review_count")


def count_line(key: str, count: str) -> Column:
    return key_value_line(F.col(key), F.col(count).cast("string"))
