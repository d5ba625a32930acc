"""The inputs every job starts from, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources import catalog as catalog_source
from cinetally.sources import ratings as ratings_source
from cinetally.sources.tables import (
    MOVIE_LINES,
    RATING_LINES,
    TEXT_LINES,
    read_line_table,
    read_table,
)


def rating_lines(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    return read_line_table(spark, folder, RATING_LINES, numbered)


def movie_lines(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    return read_line_table(spark, folder, MOVIE_LINES, numbered)


def text_lines(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    return read_line_table(spark, folder, TEXT_LINES, numbered)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def ratings(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """Valid rating rows (path, line_no, user_id, movie_id, rating, ts)."""
    return ratings_source.valid_ratings(rating_lines(spark, folder, numbered))


def accepted_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted catalog lines before choosing one per id."""
    return catalog_source.accepted_movie_lines(movie_lines(spark, folder))


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per movie id (movie_id, title, genres)."""
    return catalog_source.catalog(movie_lines(spark, folder, numbered=False))
