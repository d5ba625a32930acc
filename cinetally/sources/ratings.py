"""Parsing rating lines ``userId,movieId,rating,timestamp`` into typed rows.

Rules: one leading byte-order mark is dropped; fields split at commas outside quoted
fields and are decoded but not trimmed; an empty field is missing. A line whose
second field is ``movieId`` is a header. A line without a movie id is rejected; every
other line is a valid rating row, repeats kept. The rating is a finite decimal number
read after trimming spaces, else null; the timestamp is Unix seconds when the field
holds only digits, else null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import csv_fields, strip_bom, with_fields
from cinetally.functions.text import decimal_number, only_digits, unix_seconds

HEADER = "header"
REJECTED = "rejected"
VALID = "valid"

RATING_COLUMNS = ["path", "line_no", "user_id", "movie_id", "rating", "ts"]

# Reasons for a line, the first that applies; only the first rejects the line.
MISSING_MOVIE_ID = "missing_movie_id"
MISSING_RATING = "missing_rating"
BAD_RATING = "bad_rating"
BAD_TIMESTAMP = "bad_timestamp"


class Ingested(NamedTuple):
    """Accepted rows and quarantined lines of one parse."""

    rows: DataFrame
    rejected: DataFrame


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields, ``kind`` and first ``reason`` (or null).

    Columns: path, line_no, line, kind, reason, user_id, movie_id, rating, ts,
    rating_text, ts_text.
    """
    parsed = with_fields(lines.select("path", "line_no", "line"),
                         csv_fields(strip_bom(F.col("line"))),
                         ["user_id", "movie_id", "rating_text", "ts_text"])
    # Typed values in their own projection so the reasons below reuse them.
    typed = parsed.select(
        "*",
        decimal_number(F.col("rating_text")).alias("rating"),
        unix_seconds(F.col("ts_text")).alias("ts"),
    )
    movie = F.col("movie_id")
    kind = (F.when(movie == "movieId", F.lit(HEADER))
            .when(movie.isNull(), F.lit(REJECTED))
            .otherwise(F.lit(VALID)))
    reason = (F.when(movie == "movieId", F.lit(None))
              .when(movie.isNull(), F.lit(MISSING_MOVIE_ID))
              .when(F.col("rating_text").isNull(), F.lit(MISSING_RATING))
              .when(F.col("rating").isNull(), F.lit(BAD_RATING))
              .when(~only_digits(F.col("ts_text")), F.lit(BAD_TIMESTAMP)))
    return typed.select(
        "path", "line_no", "line", kind.alias("kind"), reason.alias("reason"),
        "user_id", "movie_id", "rating", "ts", "rating_text", "ts_text",
    )


def parse_ratings(lines: DataFrame) -> Ingested:
    """Split rating lines into valid typed rows and quarantined lines."""
    classified = classify_rating_lines(lines)
    rows = classified.where(F.col("kind") == VALID).select(*RATING_COLUMNS)
    rejected = (classified.where(F.col("kind") == REJECTED)
                .select("path", "line_no", "line", "reason"))
    return Ingested(rows, rejected)


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Valid rating rows: path, line_no, user_id, movie_id, rating, ts."""
    return parse_ratings(lines).rows
