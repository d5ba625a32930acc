"""Gap-based sessions computed without holding one key's rows in one task.

Rows are cut into fixed time chunks per key, and each (key, chunk) into parts at its gaps.
Most parts are whole sessions, counted where they lie. Only chunks with a row near their
border can share a session with a neighbour: their parts are chained per key, as one row
each, and their rows are counted per session afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(rows: DataFrame, key: str, ts: str, gap_seconds: int,
               chunk_seconds: int = 86400) -> DataFrame:
    """One row per session: key, session_start, session_end, n_rows, n_movies.

    Rows without a key or a time form sessions too, but their movies are not counted.
    """
    secs = F.unix_seconds(F.col(ts))
    movie = F.when(F.col(key).isNotNull() & secs.isNotNull(), F.col("movie_id"))
    base = rows.select(key, movie.alias("movie_id"), secs.alias("__s"),
                       F.floor(secs / chunk_seconds).alias("__chunk"))
    # Ordered by movie too, so every use below needs the same columns and shares one shuffle.
    in_chunk = Window.partitionBy(key, "__chunk").orderBy("__s", "movie_id")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    all_rows = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    border = F.col("__chunk") * chunk_seconds
    near_border = ((F.min("__s").over(all_rows) - border < gap_seconds)
                   | (border + chunk_seconds - F.max("__s").over(all_rows) <= gap_seconds))
    follows = F.col("__s") - F.lag("__s").over(in_chunk) <= gap_seconds
    parts = base.withColumns({
        "__near": F.coalesce(near_border, F.lit(False)),
        "__first": F.when(follows, None).otherwise(F.col("__s")),
    }).withColumn("__start", F.max("__first").over(so_far))

    # A part's rows lie in one task, sorted by movie: its last row then holds its counts.
    # That takes less memory than grouping by movie first.
    in_part = Window.partitionBy(key, "__chunk", "__start").orderBy("movie_id")
    all_of_part = in_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    no_movie = F.max(F.col("movie_id").isNull().cast("long")).over(all_of_part)
    inside = parts.where(~F.col("__near")).select(
        key, "__start", F.max("__s").over(all_of_part).alias("__end"),
        F.count(F.lit(1)).over(all_of_part).alias("n_rows"),
        (F.dense_rank().over(in_part) - no_movie).alias("n_movies"),
        F.row_number().over(in_part).alias("__row"),
    ).where(F.col("__row") == F.col("n_rows")).drop("__row")

    near = parts.where("__near")
    chain = Window.partitionBy(key).orderBy("__start")
    ends = near.groupBy(key, "__chunk", "__start").agg(F.max("__s").alias("__end"))
    continues = F.col("__start") - F.lag("__end").over(chain) <= gap_seconds
    sessions = ends.withColumn("__first", F.when(continues, None).otherwise(F.col("__start"))).select(
        F.col(key).alias("__key"), F.col("__start").alias("__part"),
        F.max("__first").over(chain.rowsBetween(Window.unboundedPreceding, 0)).alias("__session"))
    same_part = F.col(key).eqNullSafe(F.col("__key")) & (F.col("__start") == F.col("__part"))
    across = near.join(sessions, same_part).groupBy(key, F.col("__session").alias("__start")).agg(
        F.max("__s").alias("__end"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"))
    return inside.unionByName(across).select(
        key, F.timestamp_seconds("__start").alias("session_start"),
        F.timestamp_seconds("__end").alias("session_end"), "n_rows", "n_movies")
