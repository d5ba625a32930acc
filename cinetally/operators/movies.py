"""Per-movie statistics over valid ratings, joined to the catalog after aggregating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.text import genre_list, release_year


def rated(ratings: DataFrame) -> DataFrame:
    """Valid ratings whose rating is not null."""
    return ratings.where(F.col("rating").isNotNull())


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: n_ratings, mean, min, max and sample standard deviation."""
    return rated(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movie_id, rating value)."""
    return rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def exact_median(ratings: DataFrame) -> DataFrame:
    """Exact median per movie from its value histogram.

    The rows of a movie never meet in one task: they are first counted per distinct
    value (partial aggregation absorbs a hot movie), and the middle value is found by
    running sums over the movie's distinct values.
    """
    hist = rating_histogram(ratings)
    w = Window.partitionBy("movie_id").orderBy("rating")
    cum = (hist.withColumn("upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("n").over(Window.partitionBy("movie_id"))))
    # Positions (1-based) of the lower and upper middle values.
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    starts = F.col("upto") - F.col("n") + 1
    marked = cum.select(
        "movie_id", "total", "rating",
        ((starts <= lo) & (F.col("upto") >= lo)).alias("has_lo"),
        ((starts <= hi) & (F.col("upto") >= hi)).alias("has_hi"),
    )
    return marked.groupBy("movie_id").agg(
        F.first("total").alias("n_ratings"),
        ((F.max(F.when(F.col("has_lo"), F.col("rating")))
          + F.max(F.when(F.col("has_hi"), F.col("rating")))) / 2).alias("median_rating"),
    )


def movie_genres(catalog: DataFrame) -> DataFrame:
    """One row per (movie_id, genre) for catalog movies that list genres."""
    return catalog.select("movie_id", F.explode(genre_list(F.col("genres"))).alias("genre"))


def with_release_year(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("release_year", release_year(F.col("title")))


def genre_pairs(catalog: DataFrame) -> DataFrame:
    """Unordered pairs of different genres listed by each movie (from its own short list)."""
    g = F.array_sort(genre_list(F.col("genres")))
    pairs = F.flatten(F.transform(
        g, lambda a, i: F.transform(F.slice(g, i + 2, F.size(g)),
                                    lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return catalog.select("movie_id", F.explode(pairs).alias("p")).select(
        "movie_id", "p.genre_a", "p.genre_b")
