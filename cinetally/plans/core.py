"""The four report jobs and the two ingestion jobs.

* popularity_ranking: every rated movie with its rating count, least rated first.
* top_rated: movies with more than 10 ratings and a mean above 4, lowest mean first.
* review_counts: rating lines per movie id text, without a catalog join.
* word_count: occurrences of every whitespace-separated token.
* ingest_ratings / ingest_movies: typed ratings table and catalog, with quarantine.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import reviews as review_ops
from cinetally.operators.words import word_count as count_words
from cinetally.plans import inputs
from cinetally.session import fresh_dir
from cinetally.sources import catalog as catalog_source
from cinetally.sources import ratings as ratings_source
from cinetally.sources.reports import read_key_value, stage, write_report, write_table
from cinetally.sources.tables import TextFolder, read_text_files

REPORTS = ("popularity_ranking", "top_rated", "review_counts", "word_count")


def popularity_ranking(spark: SparkSession, folder: str, out_dir: str | None = None,
                       single_file: bool = False, keep_unmatched: bool = True,
                       totals: DataFrame | None = None) -> DataFrame:
    """Stage per-movie counts with titles, write the ordered report, return the rows.

    The report goes to ``out_dir`` (which must not exist): one line per movie,
    ``00011<TAB>Title``, least rated first, ties by movie id. Movies that the catalog lacks
    have no title, or are left out if ``keep_unmatched`` is off. The folder's ratings are not
    read if their ``movie_totals`` are given.
    """
    out = out_dir or fresh_dir(spark, "popularity_ranking")
    ratings = inputs.ratings(spark, folder, numbered=False) if totals is None else totals
    per_movie = review_ops.popularity(ratings, inputs.catalog(spark, folder), keep_unmatched,
                                      summed=totals is not None)
    staged = stage(per_movie, fresh_dir(spark, "popularity_ranking-staged"))
    write_report(staged, review_ops.popularity_line(staged), review_ops.POPULARITY_ORDER,
                 out, single_file)
    return staged.orderBy(*review_ops.POPULARITY_ORDER)


def top_rated(spark: SparkSession, folder: str, out_dir: str | None = None,
              count_above: int = 10, rating_above: float = 4.0,
              single_file: bool = False, keep_unmatched: bool = True,
              totals: DataFrame | None = None) -> DataFrame:
    """Stage the filtered per-movie aggregate, write the ordered report, return the rows.

    The folder's ratings are not read if their ``movie_totals`` are given.
    """
    out = out_dir or fresh_dir(spark, "top_rated")
    ratings = inputs.ratings(spark, folder, numbered=False) if totals is None else totals
    rows = review_ops.top_rated(ratings, inputs.catalog(spark, folder), count_above, rating_above,
                                keep_unmatched, summed=totals is not None)
    staged = stage(rows, fresh_dir(spark, "top_rated-staged"))
    write_report(staged, review_ops.top_rated_line(staged), review_ops.TOP_RATED_ORDER,
                 out, single_file)
    return staged.orderBy(*review_ops.TOP_RATED_ORDER)


def review_counts(spark: SparkSession, folder: str, out_dir: str | None = None,
                  single_file: bool = False) -> DataFrame:
    """Count rating lines per raw movie id text and write ``id<TAB>count`` lines by id."""
    out = out_dir or fresh_dir(spark, "review_counts")
    counts = stage(review_ops.plain_review_counts(inputs.rating_lines(spark, folder, numbered=False)),
                   fresh_dir(spark, "review_counts-staged"))
    write_report(counts, review_ops.count_line("movie_id", "review_count"), ["movie_id"],
                 out, single_file)
    return counts.orderBy("movie_id")


def word_count(spark: SparkSession, folder: str, out_dir: str | None = None,
               single_file: bool = False) -> DataFrame:
    """Count tokens of every text line and write ``word<TAB>count`` lines by word."""
    out = out_dir or fresh_dir(spark, "word_count")
    counts = stage(count_words(inputs.text_lines(spark, folder, numbered=False), "line"),
                   fresh_dir(spark, "word_count-staged"))
    write_report(counts, review_ops.count_line("word", "word_count"), ["word"], out, single_file)
    return counts.orderBy("word")


def reports_from_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the four reports from folders of text files; return the lines of all, numbered in order.

    ``folder`` holds the files below ``movie_lines``, ``rating_lines`` and ``text_lines``. Each report goes to a
    folder of its own name below ``out_dir``. Ratings of movies that the catalog lacks are
    left out of the two reports with titles.
    """
    files, out = TextFolder(folder), out_dir or fresh_dir(spark, "reports")
    # Both reports with titles share one reading of the rating files.
    totals = stage(review_ops.movie_totals(inputs.ratings(spark, files, numbered=False)),
                   fresh_dir(spark, "movie_totals"))
    popularity_ranking(spark, files, os.path.join(out, "popularity_ranking"), keep_unmatched=False, totals=totals)
    top_rated(spark, files, os.path.join(out, "top_rated"), keep_unmatched=False, totals=totals)
    review_counts(spark, files, os.path.join(out, "review_counts"))
    word_count(spark, files, os.path.join(out, "word_count"))
    written = [read_text_files(spark, os.path.join(out, name), across_files=True).select(
        F.lit(name).alias("report"), "line_no", "line") for name in REPORTS]
    return reduce(DataFrame.unionByName, written)


def ingest_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ratings table and the quarantine in one pass; return the ratings.

    One scan and one parse feed a single write partitioned by line kind:
    ``out_dir/kind=valid`` is the typed ratings table and ``out_dir/kind=rejected``
    holds lines without a movie id with path, line_no, line and reason. Headers are
    dropped.
    """
    out = out_dir or fresh_dir(spark, "ingest_ratings")
    parsed = ratings_source.classify_rating_lines(inputs.rating_lines(spark, folder))
    rejected = F.col("kind") == ratings_source.REJECTED
    (parsed.where(F.col("kind") != ratings_source.HEADER)
     .select(*ratings_source.RATING_COLUMNS,
             F.when(rejected, F.col("line")).alias("line"),
             F.when(rejected, F.col("reason")).alias("reason"), "kind")
     .write.mode("errorifexists").partitionBy("kind").parquet(out))
    return _ingested(spark, out, ratings_source.VALID).select(*ratings_source.RATING_COLUMNS)


def _ingested(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Lines of one kind; none if that kind's folder was never written."""
    schema = ("path string, line_no bigint, user_id string, movie_id string, rating double, "
              "ts timestamp, line string, reason string, kind string")
    return spark.read.schema(schema).parquet(out_dir).where(F.col("kind") == kind)


def rejected_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine written by ``ingest_ratings`` into ``out_dir``."""
    return _ingested(spark, out_dir, ratings_source.REJECTED).select(
        "path", "line_no", "line", "reason")


def ingest_movies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog table and the quarantine of rejected lines; return the catalog."""
    out = out_dir or fresh_dir(spark, "ingest_movies")
    parsed = catalog_source.parse_movie_lines(inputs.movie_lines(spark, folder))
    write_table(parsed.rejected, os.path.join(out, "rejected"))
    write_table(catalog_source.catalog_from_lines(parsed.rows), os.path.join(out, "catalog"))
    return spark.read.parquet(os.path.join(out, "catalog"))


def movie_id_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rating movie ids that the catalog lacks, with the one catalog id that they may stand for.

    Ids are taken as the same if they differ only in outer spaces and leading zeros. The
    ratings, with ids repaired where exactly one catalog id fits, are written to ``out_dir``;
    ``original_movie_id`` keeps the id as delivered.
    """
    out = out_dir or fresh_dir(spark, "repaired_ratings")
    core_id = F.regexp_replace(F.trim("movie_id"), r"(?s)^0+(?=.)", "")
    ratings = inputs.ratings(spark, folder)
    known = inputs.catalog(spark, folder).select("movie_id")
    candidates = known.groupBy(core_id.alias("core")).agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("movie_id").alias("catalog_id"))
    missing = (ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
               .join(known, "movie_id", "left_anti").withColumn("core", core_id))
    report = stage(missing.join(candidates, "core", "left").select(
        "movie_id", "n_rows", F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("n_candidates") == 1, F.col("catalog_id")).alias("catalog_id")),
        fresh_dir(spark, "movie_id_repair"))
    repaired = ratings.join(report.select("movie_id", "catalog_id"), "movie_id", "left")
    repaired = repaired.withColumn("original_movie_id", F.col("movie_id")).withColumn(
        "movie_id", F.coalesce("catalog_id", "movie_id"))
    write_table(repaired.select(*ratings_source.RATING_COLUMNS, "original_movie_id"), out)
    return report


def staged_report_reload(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the popularity report, then read it back as key, value and count rows."""
    out = out_dir or fresh_dir(spark, "staged_report")
    popularity_ranking(spark, folder, out_dir=out)
    pairs = read_key_value(spark, out)
    return pairs.select("key", "value", F.col("key").try_cast("bigint").alias("count"))
