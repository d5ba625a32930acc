"""Parsing catalog lines ``movieId,title,genres`` into one row per movie id.

Quoted titles are decoded; a line whose first field is ``movieId`` is a header; a
line without id or title is rejected. Among several accepted lines of one id the
greatest title (code-point order) wins, and the greatest genres among its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.functions.fields import csv_fields, strip_bom, with_fields
from cinetally.sources.ratings import HEADER, REJECTED, VALID, Ingested

MISSING_MOVIE_ID = "missing_movie_id"
MISSING_TITLE = "missing_title"

CATALOG_COLUMNS = ["movie_id", "title", "genres"]


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Every line with kind, reason, movie_id, title and genres."""
    parsed = with_fields(lines.select("path", "line_no", "line"),
                         csv_fields(strip_bom(F.col("line"))),
                         ["movie_id", "title", "genres"])
    movie, title = F.col("movie_id"), F.col("title")
    kind = (F.when(movie == "movieId", F.lit(HEADER))
            .when(movie.isNull() | title.isNull(), F.lit(REJECTED))
            .otherwise(F.lit(VALID)))
    reason = (F.when(movie == "movieId", F.lit(None))
              .when(movie.isNull(), F.lit(MISSING_MOVIE_ID))
              .when(title.isNull(), F.lit(MISSING_TITLE)))
    return parsed.select("path", "line_no", "line", kind.alias("kind"),
                         reason.alias("reason"), "movie_id", "title", "genres")


def parse_movie_lines(lines: DataFrame) -> Ingested:
    """Accepted catalog lines (path, line_no, movie_id, title, genres) and rejects."""
    classified = classify_movie_lines(lines)
    rows = (classified.where(F.col("kind") == VALID)
            .select("path", "line_no", "movie_id", "title", "genres"))
    rejected = (classified.where(F.col("kind") == REJECTED)
                .select("path", "line_no", "line", "reason"))
    return Ingested(rows, rejected)


def accepted_movie_lines(lines: DataFrame) -> DataFrame:
    return parse_movie_lines(lines).rows


def catalog_from_lines(accepted: DataFrame) -> DataFrame:
    """One row per movie id: the greatest title wins, then the greatest genres."""
    best = F.max(F.struct("title", "genres")).alias("best")
    return (accepted.groupBy("movie_id").agg(best)
            .select("movie_id", "best.title", "best.genres"))


def catalog(lines: DataFrame) -> DataFrame:
    """The catalog (movie_id, title, genres) from raw catalog lines."""
    return catalog_from_lines(accepted_movie_lines(lines))
