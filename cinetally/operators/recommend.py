"""Rating-model building blocks: held-out splits, biases, integer ids and top-n lists.

Nothing here enumerates user x movie pairs. Ranked lists skip a user's seen movies
by expanding each user only to as many global ranks as the user has seen movies
plus the list length, so the work is linear in users and rating rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.operators.ranking import row_numbers, top_per_group
from cinetally.session import checkpointed


def leave_last_out(latest: DataFrame) -> DataFrame:
    """Mark each user's most recent row ``test`` (ties: greater movie_id); others ``train``.

    Users with a single row keep it in ``train``. The latest row per user comes from
    a grouped maximum (merged map-side), then a join marks it.
    """
    last = latest.groupBy("user_id").agg(F.max(F.struct("ts", "movie_id")).alias("__last"),
                                         F.count(F.lit(1)).alias("__n"))
    last = last.where(F.col("__n") >= 2).select(
        "user_id", F.col("__last.movie_id").alias("__test_movie"))
    joined = latest.join(last, "user_id", "left")
    split = F.when(F.col("movie_id") == F.col("__test_movie"), F.lit("test")).otherwise(F.lit("train"))
    return joined.select("user_id", "movie_id", "rating", "ts", split.alias("split"))


def dense_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """Map each distinct value of ``column`` to an integer 0..n-1 (distributed numbering)."""
    distinct = values.select(column).distinct()
    return row_numbers(distinct, [column], "__n").select(
        column, (F.col("__n") - 1).cast("int").alias(name))


#: Ratings of one cell, about; a cell is one row, held in memory.
CELL_RATINGS = 2_000_000


def _rated_in_blocks(rows: DataFrame, key: str, mu: float, n_blocks: int) -> DataFrame:
    """Each id of ``key`` with its ratings' number and sum around ``mu``, and its place ``at`` in a block."""
    stats = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("s"))
    number = F.col("number") - 1
    return row_numbers(stats, [key], "number").select(
        key, "n", F.coalesce("s", F.lit(0.0)).alias("s"), (number % n_blocks).cast("int").alias("block"),
        F.floor(number / n_blocks).cast("int").alias("at"))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _movie_sums(pairs: pd.Series, user_biases: pd.Series) -> pd.Series:
    """Per movie of a cell, the sum of its raters' biases."""
    return pd.Series([np.bincount(p & 0xFFFFFFFF, weights=b[p >> 32]) for p, b in zip(pairs, user_biases)])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _user_sums(pairs: pd.Series, movie_biases: pd.Series) -> pd.Series:
    """Per user of a cell, the sum of the rated movies' biases."""
    return pd.Series([np.bincount(p >> 32, weights=b[p & 0xFFFFFFFF]) for p, b in zip(pairs, movie_biases)])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _damped(n: pd.Series, s: pd.Series, sums: pd.Series, reg: pd.Series) -> pd.Series:
    """Biases of a block from its ratings' sums, less the other side's biases added up in each cell."""
    out = []
    for count, total, parts, damping in zip(n, s, sums, reg):
        left = np.array(total)
        for part in parts:
            left[:len(part)] -= part
        out.append(left / (damping + count))
    return pd.Series(out)


def biases(ratings: DataFrame, rounds: int = 10, reg: float = 10.0, mu: float | None = None):
    """Alternating regularized user and movie biases around the global mean.

    Returns (mu, movie_bias[movie_id, n, bias], user_bias[user_id, n, bias]). Users and movies
    are dealt into blocks, and the ratings of each pair of blocks form one cell. Cells stay
    where they are in all rounds: only blocks of biases and their sums are shuffled.
    """
    rows = checkpointed(ratings.select("user_id", "movie_id", "rating").where(
        "user_id IS NOT NULL AND movie_id IS NOT NULL"))
    n_rows, mean = rows.agg(F.count(F.lit(1)), F.avg("rating")).first()
    mu = mean if mu is None else mu
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(math.sqrt(max(parallel, n_rows / CELL_RATINGS)))
    users, movies = (_rated_in_blocks(rows, key, mu, n_blocks) for key in ("user_id", "movie_id"))
    pair = F.shiftleft(F.col("u.at").cast("long"), 32) + F.col("m.at")
    cells = (rows.where(F.col("rating").isNotNull()).join(users.alias("u"), "user_id").join(movies.alias("m"), "movie_id")
             .select((F.col("u.block") * n_blocks + F.col("m.block")).alias("cell"), pair.alias("pair"))
             .repartition(n_blocks ** 2, "cell").groupBy("cell").agg(F.collect_list("pair").alias("pairs")).persist())
    each = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def blocks(side):
        ids = F.sort_array(F.collect_list(F.struct("at", "n", "s")))
        return checkpointed(side.groupBy("block").agg(ids.alias("ids")).select("block", "ids.n", "ids.s").coalesce(n_blocks))

    def updated(side, given, cell, add):
        sent = given.select(F.col("block").alias("from"), "bias", each.alias("block"))
        sent = sent.select(cell.alias("cell"), "block", "bias").hint("shuffle_hash")
        sums = cells.join(sent, "cell").select("block", add("pairs", "bias").alias("part"))
        sums = sums.groupBy("block").agg(F.collect_list("part").alias("parts"))
        parts = F.coalesce("parts", F.array().cast("array<array<double>>"))
        return side.join(sums, "block", "left").select(
            "block", _damped("n", "s", parts, F.lit(float(reg))).alias("bias")).coalesce(n_blocks)

    def named(side, key, found):
        found = found.select("block", F.posexplode("bias").alias("at", "bias"))
        return checkpointed(side.join(found, ["block", "at"]).select(key, "n", "bias"))

    user_blocks, movie_blocks = blocks(users), blocks(movies)
    of_users = user_blocks.select("block", F.transform("n", lambda _: F.lit(0.0)).alias("bias"))
    of_movies = None
    try:
        for _ in range(rounds):
            of_movies = updated(movie_blocks, of_users, F.col("from") * n_blocks + F.col("block"), _movie_sums)
            of_users = checkpointed(updated(
                user_blocks, of_movies, F.col("block") * n_blocks + F.col("from"), _user_sums))
        return mu, named(movies, "movie_id", of_movies), named(users, "user_id", of_users)
    finally:
        cells.unpersist()


def top_unseen(ranked_items: DataFrame, seen: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """For each user, the first k items of one global ranking that the user has not seen.

    ``ranked_items``: movie_id, item_rank (1..M, no gaps), score. ``seen``: user_id,
    movie_id. ``users``: user_id of the users to serve. A user who has seen s ranked
    items needs at most the first k + s ranks, so each user expands to that many
    candidate ranks, joined to the ranking by rank (an equi-join) and anti-joined
    with the user's seen items.
    """
    seen_ranked = seen.join(ranked_items.select("movie_id"), "movie_id", "left_semi")
    n_seen = seen_ranked.groupBy("user_id").agg(F.count(F.lit(1)).alias("__s"))
    m = ranked_items.agg(F.max("item_rank")).first()[0] or 0
    span = users.join(n_seen, "user_id", "left").select(
        "user_id", F.least(F.lit(m), F.lit(k) + F.coalesce(F.col("__s"), F.lit(0))).alias("__span"))
    candidates = span.where(F.col("__span") > 0).select(
        "user_id", F.explode(F.sequence(F.lit(1), F.col("__span").cast("long"))).alias("item_rank"))
    named = candidates.join(ranked_items, "item_rank")
    unseen = named.join(seen, ["user_id", "movie_id"], "left_anti")
    return top_per_group(unseen, ["user_id"], ["item_rank"], k, "rank").select(
        "user_id", F.col("rank").cast("int"), "movie_id", "score")
