"""Sketch-based estimates and stratified samples of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinetally.operators.movies import rated, rating_histogram
from cinetally.operators.ranking import top_per_group
from cinetally.plans import inputs
from cinetally.sources.ratings import RATING_COLUMNS


def approx_distinct_raters(spark: SparkSession, folder: str, log_size: int = 14) -> DataFrame:
    """Distinct raters per movie, estimated by one HyperLogLog sketch of 2^``log_size`` bytes.

    Sketches are merged map-side, so a hot movie costs no more than any other. They hold
    small sets exactly.
    """
    rows = inputs.ratings(spark, folder).where(F.col("user_id").isNotNull())
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size))
    return rows.groupBy("movie_id").agg(sketch.cast("double").alias("est_users"))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and median of each movie's ratings.

    Computed from each movie's value histogram: the value at position ceil(p * n)
    of the sorted ratings, which is within one position of the requested rank. The
    histogram has one row per distinct value, so a hot movie never sits in one task.
    """
    hist = rating_histogram(inputs.ratings(spark, folder))
    w = Window.partitionBy("movie_id").orderBy("rating")
    cum = (hist.withColumn("upto", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("n").over(Window.partitionBy("movie_id"))))

    def at(p: float):
        pos = F.greatest(F.ceil(F.col("total") * F.lit(p)), F.lit(1))
        return F.min(F.when(F.col("upto") >= pos, F.col("rating")))

    return cum.groupBy("movie_id").agg(
        F.first("total").alias("n_ratings"), at(0.25).alias("q25"), at(0.5).alias("q50"),
        at(0.75).alias("q75"))


def sample_ratings_per_movie(spark: SparkSession, folder: str, per_movie: int = 100,
                             seed: int = 42) -> DataFrame:
    """A uniform sample of up to ``per_movie`` rated rows of each movie.

    Each row gets a pseudo-random key hashed from the seed and its (path, line_no),
    so the sample is repeatable and does not depend on partitioning; the rows with
    the smallest keys of each movie form the sample. Spark limits each partition to
    its own first ``per_movie`` rows per movie before shuffling, so a hot movie sends
    at most ``per_movie`` rows per input partition.
    """
    rows = rated(inputs.ratings(spark, folder))
    keyed = rows.withColumn("__key", F.xxhash64(F.lit(seed), "path", "line_no"))
    chosen = top_per_group(keyed, ["movie_id"], ["__key", "path", "line_no"], per_movie, "__rank")
    return chosen.select(*RATING_COLUMNS)
