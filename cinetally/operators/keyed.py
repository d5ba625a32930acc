"""Keyed counts, statistics, group filters and title lookups.

Aggregates are computed before any join: partial aggregation on the map side absorbs
hot keys (one movie may hold a large share of all ratings), and the join then sees
one row per key. Joins are left to Catalyst and adaptive execution, which broadcast a
side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and otherwise shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(rows: DataFrame, key: str | list, name: str = "count") -> DataFrame:
    """Rows per key, duplicates included, as a 64-bit count."""
    keys = [key] if isinstance(key, str) else key
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_counts(partials: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Add partial counts per key (counts of several corpora or runs)."""
    return partials.groupBy(key).agg(F.sum(count).cast("long").alias(count))


def count_and_mean(ratings: DataFrame, key: str = "movie_id", count_name: str = "review_count",
                   mean_name: str = "avg_rating", rows_name: str | None = None) -> DataFrame:
    """Per key: number of non-null ratings and their unrounded mean.

    With ``rows_name``, rows with a null rating are counted too, under that name; a key
    that has only such rows then stays, with a null mean.
    """
    aggregates = [F.count("rating").alias(count_name), F.avg("rating").alias(mean_name)]
    if rows_name:
        return ratings.groupBy(key).agg(*aggregates, F.count(F.lit(1)).alias(rows_name))
    return ratings.where(F.col("rating").isNotNull()).groupBy(key).agg(*aggregates)


def having_thresholds(stats: DataFrame, count_col: str = "review_count",
                      mean_col: str = "avg_rating", count_above: int = 10,
                      mean_above: float = 4.0) -> DataFrame:
    """Keep groups with count and mean strictly above the thresholds."""
    return stats.where((F.col(count_col) > count_above) & (F.col(mean_col) > mean_above))


def attach_titles(per_movie: DataFrame, catalog: DataFrame, keep_unmatched: bool = True,
                  columns: tuple = ("title",)) -> DataFrame:
    """Attach catalog columns by exact movie id text.

    ``keep_unmatched`` keeps ids missing from the catalog with null columns (a left
    join); otherwise they are dropped (an inner join).
    """
    side = catalog.select("movie_id", *columns)
    return per_movie.join(side, "movie_id", "left" if keep_unmatched else "inner")


def tagged_union(movies: DataFrame, ratings: DataFrame, movie_tag: str = "movie",
                 rating_tag: str = "rating") -> DataFrame:
    """Union two differently shaped inputs keyed by movie_id, tagging each row's origin."""
    left = movies.select("movie_id", F.lit(movie_tag).alias("source"))
    right = ratings.select("movie_id", F.lit(rating_tag).alias("source"))
    return left.unionByName(right)


def count_tagged(tagged: DataFrame, tags: dict) -> DataFrame:
    """Per movie_id, how many rows carry each tag (zero when absent)."""
    aggs = [F.count_if(F.col("source") == tag).alias(name) for name, tag in tags.items()]
    return tagged.groupBy("movie_id").agg(*aggs)
