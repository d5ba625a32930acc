"""Upserts, deduplication, incremental loads and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import upserts
from cinetally.operators.ranking import max_before
from cinetally.plans import inputs
from cinetally.session import fresh_dir
from cinetally.sources import catalog as catalog_source
from cinetally.sources import loads
from cinetally.sources import ratings as ratings_source
from cinetally.sources.reports import write_table


def _upsertable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull()
                      & F.col("ts").isNotNull())


def upserted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rating per (user, movie) computed in one pass (no table written)."""
    return upserts.latest_per_pair(_upsertable(inputs.ratings(spark, folder)))


def latest_rating_upsert(spark: SparkSession, folder: str, table_dir: str | None = None,
                         files_per_run: int | None = None) -> DataFrame:
    """Merge rating files into the latest-rating table, run by run, and return it.

    Each run merges the files the table has not applied yet (at most
    ``files_per_run``); applied files are logged, so running again changes nothing.
    """
    table = table_dir or fresh_dir(spark, "latest_ratings")
    lines = inputs.rating_lines(spark, folder)

    def parse(chosen):
        return _upsertable(ratings_source.valid_ratings(chosen))

    while loads.merge_run(spark, table, lines, parse, upserts.merge_latest,
                          upserts.LATEST_KEYS, files_per_run):
        pass
    state = loads.current_state(spark, table)
    return state.select("user_id", "movie_id", "rating", "ts", "n_versions")


def dedupe_rating_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rating events with their copy count and first (path, line_no)."""
    out = out_dir or fresh_dir(spark, "deduped_ratings")
    events = inputs.ratings(spark, folder).groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("path", "line_no")).alias("first"))
    write_table(events.select("user_id", "movie_id", "rating", "ts", "copies",
                              F.col("first.path").alias("first_path"),
                              F.col("first.line_no").alias("first_line_no")), out)
    return spark.read.parquet(out)


def mean_centered_ratings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upserted ratings centered on each user's mean rating."""
    out = out_dir or fresh_dir(spark, "centered_ratings")
    latest = upserted_ratings(spark, folder)
    means = latest.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    centered = latest.join(means, "user_id").select(
        "user_id", "movie_id", "rating", "user_mean",
        (F.col("rating") - F.col("user_mean")).alias("centered"))
    write_table(centered, out)
    return spark.read.parquet(out)


def user_rating_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user's ratings sit from the movies' mean ratings."""
    latest = upserted_ratings(spark, folder)
    movie_means = latest.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    joined = latest.join(movie_means, "movie_id")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.avg(F.col("rating") - F.col("movie_mean")).alias("mean_offset"))


def catalog_upsert(spark: SparkSession, folder: str, table_dir: str | None = None,
                   files_per_run: int | None = None) -> DataFrame:
    """Merge catalog files into the movie table; the last accepted line per id wins."""
    table = table_dir or fresh_dir(spark, "catalog_table")
    lines = inputs.movie_lines(spark, folder)

    def parse(chosen):
        parsed = catalog_source.parse_movie_lines(chosen)
        return parsed.rows, {"rejected": parsed.rejected}

    while loads.merge_run(spark, table, lines, parse, upserts.merge_catalog, ["movie_id"], files_per_run):
        pass
    return loads.current_state(spark, table)


def catalog_history(spark: SparkSession, folder: str, table_dir: str | None = None,
                    files_per_run: int | None = None) -> DataFrame:
    """Merge catalog files into a history table: one row per title/genres version.

    Each run applies the catalog files not yet in the table's log, in path order, and
    appends the versions they start; a rerun with no new file changes nothing.
    """
    table = table_dir or fresh_dir(spark, "catalog_history")
    lines = inputs.movie_lines(spark, folder)

    def parse(chosen):
        parsed = catalog_source.parse_movie_lines(chosen)
        return parsed.rows, {"rejected": parsed.rejected}

    while loads.merge_run(spark, table, lines, parse, upserts.merge_history, ["movie_id"], files_per_run):
        pass
    return loads.current_state(spark, table).select(*upserts.HISTORY_COLUMNS)


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating file: lines, headers, rejects, valid rows, null ratings and time range."""
    c = ratings_source.classify_rating_lines(inputs.rating_lines(spark, folder))
    valid = F.col("kind") == ratings_source.VALID
    return c.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == ratings_source.HEADER).alias("n_headers"),
        F.count_if(F.col("kind") == ratings_source.REJECTED).alias("n_rejected"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(valid & F.col("rating").isNull()).alias("n_null_rating"),
        F.min(F.when(valid, F.col("ts"))).alias("min_ts"),
        F.max(F.when(valid, F.col("ts"))).alias("max_ts"))


def rejected_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined and suspect lines per file and first reason, for both CSV inputs."""
    r = ratings_source.classify_rating_lines(inputs.rating_lines(spark, folder))
    m = catalog_source.classify_movie_lines(inputs.movie_lines(spark, folder))
    reasons = r.select("path", "reason").unionByName(m.select("path", "reason"))
    return (reasons.where(F.col("reason").isNotNull()).groupBy("path", "reason")
            .agg(F.count(F.lit(1)).alias("line_count")))


def late_ratings_report(spark: SparkSession, folder: str, slack_seconds: int = 86400) -> DataFrame:
    """Rows older, by more than ``slack_seconds``, than the newest row of earlier files."""
    rows = inputs.ratings(spark, folder).where(F.col("ts").isNotNull())
    per_file = rows.groupBy("path").agg(F.max("ts").alias("file_max"))
    # One row per delivered file; the running maximum over earlier files is itself
    # computed range by range.
    marks = max_before(per_file, "path", "file_max", "w").select("path", "w")
    joined = rows.join(marks, "path")
    lateness = F.unix_seconds("w") - F.unix_seconds("ts")
    return joined.where(F.col("w").isNotNull() & (lateness > slack_seconds)).select(
        "path", "line_no", "user_id", "movie_id", "ts", lateness.alias("lateness_seconds"))


def incremental_ratings_load(spark: SparkSession, folder: str, table_dir: str | None = None,
                             files_per_run: int | None = None) -> DataFrame:
    """Load rating files not loaded before, run by run, and return the loaded table.

    Each run parses the pending files (at most ``files_per_run``; all by default),
    appends their rows and quarantined lines, then logs the files. Rerunning after a
    stop resumes where the log ends; a file already logged is never loaded again.
    """
    table = table_dir or fresh_dir(spark, "ratings_table")
    lines = inputs.rating_lines(spark, folder)
    while True:
        files = loads.pending_files(spark, lines, table, files_per_run)
        if files.limit(1).count() == 0:
            break
        parsed = ratings_source.parse_ratings(loads.lines_of(lines, files))
        loads.append_batch(spark, table, parsed.rows, files, {"rejected": parsed.rejected})
    return loads.read_loaded(spark, table).select(*ratings_source.RATING_COLUMNS)


def conflicting_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids whose accepted catalog lines carry two or more distinct titles."""
    lines = inputs.accepted_movies(spark, folder)
    per = lines.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.array_sort(F.collect_set("title")).alias("titles"))
    return per.where(F.size("titles") >= 2)


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by two or more catalog movie ids."""
    per = inputs.catalog(spark, folder).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
    return per.where(F.col("n_movies") >= 2)


def file_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating file, how many of its timed ratings are older than its delivery window, and by how much.

    The window starts at midnight (UTC) of the date in the file's path.
    """
    c = ratings_source.classify_rating_lines(inputs.rating_lines(spark, folder))
    day = F.get(F.split("path", "/"), 1)
    day = F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), day.try_cast("date"))
    start = F.unix_date(day).cast("long") * 86400
    timed = (F.col("kind") == ratings_source.VALID) & F.col("ts").isNotNull()
    lag = F.when(timed, start - F.unix_seconds("ts"))
    files = c.groupBy("path", start.alias("start")).agg(
        F.count_if(timed).alias("n_timed"), F.count_if(lag > 0).alias("n_older"), F.max(F.when(lag > 0, lag)).alias("lag"))
    known = F.col("start").isNotNull()
    return files.select(
        "path", F.timestamp_seconds("start").alias("window_start"), "n_timed", F.when(known, F.col("n_older")).alias("n_older"),
        F.when(known & (F.col("n_timed") > 0), F.col("n_older") / F.col("n_timed")).alias("older_share"),
        F.col("lag").alias("max_lag_seconds"))
