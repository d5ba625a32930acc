"""Rater and calendar jobs: activity profiles, daily and monthly trends, cohorts, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.functions.calendar import utc_day, utc_month, utc_week_start, utc_year
from cinetally.functions.text import genre_list
from cinetally.operators.keyed import attach_titles
from cinetally.operators.movies import rated
from cinetally.operators.ranking import sums_before, top_per_group
from cinetally.operators.sessions import sessionize
from cinetally.plans import inputs


def _timed(spark, folder) -> DataFrame:
    return inputs.ratings(spark, folder).where(F.col("ts").isNotNull())


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: rows, rated rows, mean rating, distinct movies and active period."""
    rows = inputs.ratings(spark, folder).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"), F.count_distinct("movie_id").alias("n_movies"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def daily_active_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters, rows and distinct movies per UTC day."""
    rows = _timed(spark, folder).where(F.col("user_id").isNotNull())
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"))


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, mean, distinct raters and distinct movies per calendar month."""
    rows = rated(_timed(spark, folder))
    return rows.groupBy(utc_month(F.col("ts")).alias("month")).agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


def yearly_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (event year, rating value) and their share of the year."""
    rows = rated(_timed(spark, folder))
    counts = rows.groupBy(utc_year(F.col("ts")).alias("year"), "rating").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("year")))


def weekly_top_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-rated movies of every ISO week (weeks start on Monday, UTC)."""
    rows = _timed(spark, folder)
    counts = rows.groupBy(utc_week_start(F.col("ts")).alias("week_start"),
                          "movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = top_per_group(counts, ["week_start"], [F.col("n_rows").desc(), "movie_id"], k)
    return attach_titles(ranked, inputs.catalog(spark, folder)).select(
        "week_start", F.col("rank").cast("int"), "movie_id", "title", "n_rows")


def cumulative_ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's rows per month and its running total to date."""
    rows = _timed(spark, folder)
    monthly = rows.groupBy("movie_id", utc_month(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_month"))
    w = Window.partitionBy("movie_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.withColumn("n_to_date", F.sum("n_month").over(w))


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active raters per (first-rating month, months since then)."""
    rows = _timed(spark, folder).where(F.col("user_id").isNotNull())
    months = rows.select("user_id", utc_month(F.col("ts")).alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    joined = months.join(cohorts, "user_id")
    since = (F.months_between("month", "cohort")).cast("int")
    return joined.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_users"))


def user_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each rater: a gap of more than ``gap_seconds`` starts a new one."""
    rows = _timed(spark, folder).where(F.col("user_id").isNotNull())
    return sessionize(rows, "user_id", "ts", gap_seconds)


def repeat_raters(spark: SparkSession, folder: str) -> DataFrame:
    """User and movie pairs rated more than once, with how the ratings differ."""
    rows = rated(inputs.ratings(spark, folder)).where(F.col("user_id").isNotNull())
    return rows.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rating").alias("n_values"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).where(F.col("n_rows") >= 2)


def user_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater and genre: ratings, mean rating and share of the rater's catalog ratings.

    Ratings are first reduced to one row per (user, movie), so a bulk rater's repeats
    shrink before the one join with the catalog. Nothing else needs the rows by movie, so
    adaptive execution can split a popular movie's rows. A rater's total is summed up beside the genres.
    """
    rows = rated(inputs.ratings(spark, folder)).where(F.col("user_id").isNotNull())
    listed = inputs.catalog(spark, folder).select("movie_id", F.transform(
        genre_list(F.col("genres")), lambda g: F.struct(g.alias("genre"), F.lit(False).alias("is_total"))).alias("groups"))
    total = F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(True).alias("is_total")))
    per = rows.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                  F.sum("rating").alias("s"))
    sums = (per.join(listed, "movie_id").select("user_id", "n", "s", F.inline(F.concat(total, "groups")))
            .groupBy("user_id", "genre", "is_total").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    of_user = F.max(F.when(F.col("is_total"), F.col("n"))).over(Window.partitionBy("user_id"))
    return sums.withColumn("total", of_user).where(~F.col("is_total")).select(
        "user_id", "genre", F.col("n").cast("long").alias("n_ratings"), (F.col("s") / F.col("n")).alias("mean_rating"),
        (F.col("n") / F.col("total")).alias("share"))


def rating_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that a user rated again later with a different value: first and last rating.

    Ties in time go by path and line number. A value changed and later changed back stays in,
    with change 0.
    """
    rows = inputs.ratings(spark, folder).where("user_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL")
    row = F.struct("ts", "path", "line_no", "rating")
    pair = ["user_id", "movie_id"]
    ends = rows.groupBy(*pair).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    later = rows.join(ends, pair).where("ts > first.ts AND rating <> first.rating").select(*pair).distinct()
    return ends.join(later, pair).select(
        "user_id", "movie_id", F.col("first.rating").alias("first_rating"), F.col("last.rating").alias("last_rating"),
        (F.col("last.rating") - F.col("first.rating")).alias("change"),
        F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"))


def genre_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean rating per genre and event year; a rating counts for each genre of its movie."""
    rows = inputs.ratings(spark, folder).where("rating IS NOT NULL AND ts IS NOT NULL")
    per_year = rows.groupBy("movie_id", utc_year(F.col("ts")).alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    genres = inputs.catalog(spark, folder).select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))
    return per_year.join(genres, "movie_id").groupBy("genre", "year").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))


def user_coverage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the busiest users it takes to cover each percentage of all ratings.

    Users with equally many ratings are taken together, so only one row for each number of
    ratings is put in order.
    """
    users = inputs.ratings(spark, folder).where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    steps = users.groupBy("n").agg(F.count(F.lit(1)).alias("users"))
    order = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumns({
        "users_before": F.coalesce(F.sum("users").over(order), F.lit(0)),
        "rows_before": F.coalesce(F.sum(F.col("users") * F.col("n")).over(order), F.lit(0)),
    })
    totals = steps.agg(F.sum(F.col("users") * F.col("n")).alias("all_rows"), F.sum("users").alias("all_users"))
    percent = totals.where("all_rows > 0").select("*", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("percent"))
    needed = F.expr("(percent * all_rows + 99) div 100")
    wanted = percent.withColumn("needed", needed)
    within = (F.col("rows_before") < F.col("needed")) & (F.col("needed") <= F.col("rows_before") + F.col("users") * F.col("n"))
    some = F.expr("(needed - rows_before + n - 1) div n")
    found = steps.join(F.broadcast(wanted), within).withColumn("some", some)
    n_users = F.col("users_before") + F.col("some")
    return found.select("percent", n_users.alias("n_users"), (F.col("rows_before") + F.col("some") * F.col("n")).alias("n_rows"),
                        (n_users / F.col("all_users")).alias("user_share"))


def next_rated_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each movie, the k movies that most users rated directly after it.

    A user's history holds each movie once, at its first rating; equal times go by movie id.
    """
    first = (_timed(spark, folder).where(F.col("user_id").isNotNull())
             .groupBy("user_id", "movie_id").agg(F.min("ts").alias("ts")))
    history = Window.partitionBy("user_id").orderBy("ts", "movie_id")
    steps = (first.withColumn("next_movie_id", F.lead("movie_id").over(history))
             .where(F.col("next_movie_id").isNotNull())
             .groupBy("movie_id", "next_movie_id").agg(F.count(F.lit(1)).alias("n_users")))
    leaving = steps.groupBy("movie_id").agg(F.sum("n_users").alias("n_leaving"))
    top = top_per_group(steps, ["movie_id"], [F.col("n_users").desc(), "next_movie_id"], k)
    return top.join(leaving, "movie_id").select(
        "movie_id", F.col("rank").cast("int"), "next_movie_id", "n_users",
        (F.col("n_users") / F.col("n_leaving")).alias("share"))


def ratings_versus_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating beside the number and mean of earlier ones of its movie and of its user.

    Only event time decides what is earlier; ratings of the same moment don't count for each other.
    """
    events = inputs.ratings(spark, folder).select("user_id", "movie_id", "rating", "ts")
    events = events.dropna().distinct().withColumn("at", F.unix_micros("ts"))
    for key in ("movie", "user"):
        events = sums_before(events, f"{key}_id", "at", "rating", f"{key}_n_before", f"{key}_sum")
    means = {f"{key}_mean_before": F.col(f"{key}_sum") / F.col(f"{key}_n_before") for key in ("movie", "user")}
    return events.withColumns(means).select(
        "user_id", "movie_id", "rating", "ts", "movie_n_before", "movie_mean_before",
        "user_n_before", "user_mean_before")
