"""Jobs that follow the delivered rating files one by one: what each file changes, and which files to trust."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.operators.keyed import attach_titles
from cinetally.operators.movies import rated
from cinetally.plans import inputs
from cinetally.session import fresh_dir
from cinetally.sources import ratings as ratings_source
from cinetally.sources.reports import stage, write_table


def top_rated_changes(spark: SparkSession, folder: str, count_above: int = 10,
                      rating_above: float = 4.0) -> DataFrame:
    """After each delivered rating file, the movies that entered or left the top-rated report.

    Ratings are first totalled per movie and file, so that a movie has at most one row for
    each file; running totals over the files in path order then tell its status after each.
    """
    per_file = rated(inputs.ratings(spark, folder)).groupBy("movie_id", "path").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"))
    files = Window.partitionBy("movie_id").orderBy("path")
    so_far = files.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_file.select("movie_id", "path", F.sum("n").over(so_far).alias("review_count"),
                              F.sum("total").over(so_far).alias("total"))
    running = running.withColumn("avg_rating", F.col("total") / F.col("review_count"))
    top = (F.col("review_count") > count_above) & (F.col("avg_rating") > rating_above)
    before = F.lag("top", 1, False).over(files)
    changes = running.withColumn("top", top).withColumn("before", before).where("top <> before")
    change = F.when(F.col("top"), "entered").otherwise("left")
    return attach_titles(changes, inputs.catalog(spark, folder)).select(
        "path", "movie_id", change.alias("change"), "title", "review_count", "avg_rating")


def gated_ratings_load(spark: SparkSession, folder: str, table_dir: str | None = None,
                       rejected_per_thousand: int = 1) -> DataFrame:
    """Load the rating files, but hold back whole files in which too many lines are rejected.

    A file is held back if more than ``rejected_per_thousand`` of a thousand data lines are
    rejected. Lines are parsed once and staged; the counts come from the staged rows. Below
    ``table_dir``, ``ratings`` holds the rows of the loaded files and ``files`` one row per
    file with its status and counts.
    """
    table = table_dir or fresh_dir(spark, "gated_ratings")
    parsed = ratings_source.classify_rating_lines(inputs.rating_lines(spark, folder))
    staged = stage(parsed.select(*ratings_source.RATING_COLUMNS, "kind"), os.path.join(table, "staged"))
    n_data = F.count_if(F.col("kind") != ratings_source.HEADER)
    n_rejected = F.count_if(F.col("kind") == ratings_source.REJECTED)
    counts = staged.groupBy("path").agg(n_data.alias("n_data"), n_rejected.alias("n_rejected"))
    too_many = F.col("n_rejected") * 1000 > F.col("n_data") * rejected_per_thousand
    status = F.when(too_many, "held back").otherwise("loaded")
    files = stage(counts.select("path", status.alias("status"), "n_data", "n_rejected"), os.path.join(table, "files"))
    loaded = staged.where(F.col("kind") == ratings_source.VALID).join(
        files.where("status = 'loaded'"), "path", "left_semi")
    write_table(loaded.select(*ratings_source.RATING_COLUMNS), os.path.join(table, "ratings"))
    return spark.read.parquet(os.path.join(table, "ratings"))
