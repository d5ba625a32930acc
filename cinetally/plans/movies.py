"""Per-movie jobs: titles, tagged counts, statistics, rankings and orphans."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.text import genre_list
from cinetally.operators import movies as movie_ops
from cinetally.operators.keyed import attach_titles, count_by_key, count_tagged, tagged_union
from cinetally.operators.ranking import (
    dense_rank_desc,
    ranks_within,
    row_numbers,
    scalar,
    top_k,
    top_per_group,
)
from cinetally.operators.reviews import popularity
from cinetally.plans import inputs


def join_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rating counts of catalog movies with title and genres; unknown ids dropped."""
    counts = count_by_key(inputs.ratings(spark, folder), "movie_id", "review_count")
    return attach_titles(counts, inputs.catalog(spark, folder), keep_unmatched=False,
                         columns=("title", "genres")).select(
        "movie_id", "title", "genres", "review_count")


def tagged_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie id, accepted catalog lines and valid rating rows, from one tagged union."""
    tagged = tagged_union(inputs.accepted_movies(spark, folder), inputs.ratings(spark, folder))
    return count_tagged(tagged, {"movie_lines_n": "movie", "rating_lines_n": "rating"})


def rating_stats_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, max and sample standard deviation of each movie's ratings."""
    stats = movie_ops.rating_stats(inputs.ratings(spark, folder))
    return attach_titles(stats, inputs.catalog(spark, folder)).select(
        "movie_id", "title", "n_ratings", "mean_rating", "min_rating", "max_rating",
        "stddev_rating")


def rating_histogram_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """How often each rating value was given to each movie."""
    return movie_ops.rating_histogram(inputs.ratings(spark, folder))


def exact_median_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median rating of every rated movie."""
    return movie_ops.exact_median(inputs.ratings(spark, folder))


def top_k_most_rated(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k movies with the most rating rows, ties by movie id."""
    counts = popularity(inputs.ratings(spark, folder), inputs.catalog(spark, folder))
    return top_k(counts, [F.col("review_count").desc(), "movie_id"], k).select(
        F.col("rank").cast("int"), "movie_id", "title", "review_count")


def rank_by_count_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every rated movie by rating count, highest first."""
    counts = count_by_key(inputs.ratings(spark, folder), "movie_id", "review_count")
    return dense_rank_desc(counts, "review_count", "count_rank").select(
        "movie_id", "review_count", F.col("count_rank").cast("long"))


def damped_mean_ranking(spark: SparkSession, folder: str, prior_weight: int = 10) -> DataFrame:
    """Mean rating shrunk toward the global mean by ``prior_weight`` pseudo-ratings."""
    rated = movie_ops.rated(inputs.ratings(spark, folder))
    g = scalar(rated, F.avg("rating"))
    per = rated.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"),
                                        F.sum("rating").alias("s"))
    damped = per.select("movie_id", "n_ratings", ((F.col("s") + F.lit(prior_weight) * F.lit(g))
                                                  / (F.col("n_ratings") + prior_weight))
                        .alias("damped_mean"))
    ranked = row_numbers(damped, [F.col("damped_mean").desc(), "movie_id"], "rank")
    return attach_titles(ranked, inputs.catalog(spark, folder)).select(
        "movie_id", "title", "n_ratings", "damped_mean", F.col("rank").cast("long"))


def long_tail_share(spark: SparkSession, folder: str, top_percent: float = 1.0) -> DataFrame:
    """Share of all rating rows held by the most-rated ``top_percent`` of movies."""
    counts = count_by_key(inputs.ratings(spark, folder), "movie_id", "review_count")
    ranked = row_numbers(counts, [F.col("review_count").desc(), "movie_id"], "rank")
    m = scalar(ranked, F.max("rank")) or 0
    k = math.ceil(m * top_percent / 100)
    out = ranked.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("review_count").alias("n_rows"),
        F.sum(F.when(F.col("rank") <= k, F.col("review_count")).otherwise(0)).alias("top_rows"),
        F.max(F.when(F.col("rank") == 1, F.col("movie_id"))).alias("top_movie"),
        F.max(F.when(F.col("rank") == 1, F.col("review_count"))).alias("top_movie_rows"),
    )
    return out.select(
        "n_movies", F.lit(k).cast("long").alias("n_top"), F.col("n_rows").cast("long"),
        (F.col("top_rows") / F.col("n_rows")).alias("top_share"), "top_movie",
        (F.col("top_movie_rows") / F.col("n_rows")).alias("top_movie_share"))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that no valid rating row refers to (exact id text)."""
    rated_ids = inputs.ratings(spark, folder).select("movie_id").distinct()
    return inputs.catalog(spark, folder).join(rated_ids, "movie_id", "left_anti")


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating ids missing from the catalog: rows, distinct users, first file."""
    per = inputs.ratings(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("path").alias("first_path"))
    ids = inputs.catalog(spark, folder).select("movie_id")
    return per.join(ids, "movie_id", "left_anti")


def controversial_movies(spark: SparkSession, folder: str, k: int = 50,
                         count_above: int = 10) -> DataFrame:
    """The k movies with the widest rating spread among those with enough ratings."""
    rated = movie_ops.rated(inputs.ratings(spark, folder))
    # Sums of half steps are exact, so movies that disagree equally get equal spreads.
    n, total, squares = F.col("n_ratings"), F.sum("rating"), F.sum(F.col("rating") * F.col("rating"))
    stats = rated.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("mean_rating"),
        total.alias("total"), squares.alias("squares")).where(n > count_above)
    above = F.greatest(n * F.col("squares") - F.col("total") * F.col("total"), F.lit(0.0))
    stats = stats.withColumn("spread", F.sqrt(above / (n * n)))
    ranked = top_k(stats, [F.col("spread").desc(), "movie_id"], k)
    return attach_titles(ranked, inputs.catalog(spark, folder)).select(
        F.col("rank").cast("int"), "movie_id", "title", "n_ratings", "mean_rating", "spread")


def first_last_rating(spark: SparkSession, folder: str) -> DataFrame:
    """First and last rating time of each movie, and the least user at the first time."""
    rows = inputs.ratings(spark, folder).where(F.col("ts").isNotNull())
    # Smallest (ts, user missing, user) picks the least non-null user at the first ts.
    first = F.min(F.struct("ts", F.col("user_id").isNull().alias("no_user"), "user_id"))
    return rows.groupBy("movie_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"), first.alias("f")).select(
        "movie_id", "first_ts", "last_ts", "n_rows", F.col("f.user_id").alias("first_user"))


def _catalog_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog movie with non-null ratings: n_ratings, sum and mean."""
    stats = movie_ops.rated(inputs.ratings(spark, folder)).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("sum_rating"),
        F.avg("rating").alias("mean_rating"))
    return stats.join(inputs.catalog(spark, folder), "movie_id")


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean per genre, a rating counting once per genre of its movie."""
    per_movie = _catalog_movie_stats(spark, folder)
    exploded = movie_ops.movie_genres(per_movie.select("movie_id", "genres")).join(
        per_movie.select("movie_id", "n_ratings", "sum_rating"), "movie_id")
    return exploded.groupBy("genre").agg(
        F.sum("n_ratings").cast("long").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("mean_rating"))


def genre_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile of each rated movie's mean within each of its genres."""
    per_movie = _catalog_movie_stats(spark, folder)
    exploded = movie_ops.movie_genres(per_movie.select("movie_id", "genres")).join(
        per_movie.select("movie_id", "mean_rating"), "movie_id")
    ranked = ranks_within(exploded, "genre", "mean_rating", "rank")
    pct = F.when(F.col("group_size") > 1, (F.col("rank") - 1) / (F.col("group_size") - 1)
                 ).otherwise(F.lit(0.0))
    return ranked.select("genre", "movie_id", "mean_rating", pct.alias("pct"))


def top_movies_per_genre(spark: SparkSession, folder: str, k: int = 10,
                         count_above: int = 10) -> DataFrame:
    """Per genre, the k best-rated movies among those with more than ``count_above`` ratings."""
    per_movie = _catalog_movie_stats(spark, folder).where(F.col("n_ratings") > count_above)
    exploded = movie_ops.movie_genres(per_movie.select("movie_id", "genres")).join(
        per_movie.select("movie_id", "title", "mean_rating", "n_ratings"), "movie_id")
    ranked = top_per_group(exploded, ["genre"], [F.col("mean_rating").desc(),
                                                 F.col("n_ratings").desc(), "movie_id"], k)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title",
                         "mean_rating", "n_ratings")


def movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies per genre; movies without genres count under a null genre."""
    cat = inputs.catalog(spark, folder)
    g = genre_list(F.col("genres"))
    exploded = cat.select("movie_id", F.explode_outer(
        F.when(F.size(g) > 0, g)).alias("genre"))
    return exploded.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies listing each unordered pair of genres together."""
    pairs = movie_ops.genre_pairs(inputs.catalog(spark, folder))
    return pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def release_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Movies and ratings per release year read from the title (null year included)."""
    cat = movie_ops.with_release_year(inputs.catalog(spark, folder))
    stats = movie_ops.rated(inputs.ratings(spark, folder)).groupBy("movie_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("s"))
    joined = cat.join(stats, "movie_id", "left")
    return joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"))


def top_rated_per_decade(spark: SparkSession, folder: str, k: int = 5, count_above: int = 10,
                         rating_above: float = 4.0) -> DataFrame:
    """Per release decade, the k best movies passing the top-rated thresholds."""
    per_movie = movie_ops.with_release_year(_catalog_movie_stats(spark, folder)).where(
        (F.col("n_ratings") > count_above) & (F.col("mean_rating") > rating_above)
        & F.col("release_year").isNotNull())
    decades = per_movie.select(
        (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"), "movie_id",
        "title", F.col("mean_rating").alias("avg_rating"), F.col("n_ratings").alias("review_count"))
    ranked = top_per_group(decades, ["decade"], [F.col("avg_rating").desc(),
                                                 F.col("review_count").desc(), "movie_id"], k)
    return ranked.select("decade", F.col("rank").cast("int"), "movie_id", "title",
                         "avg_rating", "review_count")
