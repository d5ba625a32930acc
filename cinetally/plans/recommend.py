"""Recommendation jobs: held-out split, popularity baseline, biases, ALS and clusters."""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import recommend as rec
from cinetally.operators.ranking import row_numbers, top_per_group
from cinetally.plans import inputs
from cinetally.plans.loads import upserted_ratings
from cinetally.session import fresh_dir


def leave_last_out_split(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hold out each user's most recent upserted rating; write train and test tables."""
    out = out_dir or fresh_dir(spark, "leave_last_out")
    split = rec.leave_last_out(upserted_ratings(spark, folder))
    split.write.partitionBy("split").parquet(out)
    return spark.read.parquet(out).select("user_id", "movie_id", "rating", "ts", "split")


def _split(spark, folder):
    split = leave_last_out_split(spark, folder)
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def _popularity_ranks(train: DataFrame) -> DataFrame:
    pop = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("popularity"))
    return row_numbers(pop, [F.col("popularity").desc(), "movie_id"], "item_rank")


def popularity_baseline_hits(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Hit rate of recommending the k most popular unseen movies to each test user.

    A test movie at popularity rank r is among the user's suggestions exactly when
    r minus the number of the user's train movies ranked above it is at most k.
    """
    train, test = _split(spark, folder)
    ranks = _popularity_ranks(train).select("movie_id", "item_rank")
    test_ranked = test.join(ranks, "movie_id", "left").select(
        "user_id", F.col("item_rank").alias("test_rank"))
    above = (train.join(ranks, "movie_id").join(test_ranked, "user_id")
             .where(F.col("item_rank") < F.col("test_rank"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("above")))
    scored = test_ranked.join(above, "user_id", "left").select(
        "user_id", (F.col("test_rank").isNotNull()
                    & ((F.col("test_rank") - F.coalesce(F.col("above"), F.lit(0))) <= k))
        .alias("hit"))
    return scored.agg(F.count(F.lit(1)).alias("n_users"), F.count_if("hit").alias("n_hits")
                      ).select("n_users", "n_hits",
                               F.try_divide("n_hits", "n_users").alias("hit_rate"))


def baseline_bias_estimates(spark: SparkSession, folder: str, rounds: int = 10,
                            reg: float = 10.0) -> DataFrame:
    """Per-movie and per-user biases around the global mean after ``rounds`` updates."""
    latest = upserted_ratings(spark, folder)
    mu, movies, users = rec.biases(latest, rounds, reg)
    return (movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n", "bias")
            .unionByName(users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"),
                                      "n", "bias"))
            .withColumn("mu", F.lit(mu)))


def _with_ids(spark, rows, users, movies):
    return rows.join(users, "user_id", "left").join(movies, "movie_id", "left")


def _fit_residuals(rows, base, rank=10, max_iter=10, reg=0.1):
    """ALS factors of what the baseline leaves unexplained in each rating."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="uid", itemCol="iid",
              ratingCol="residual", coldStartStrategy="nan", seed=7)
    return als.fit(rows.select("uid", "iid", (F.col("rating") - base).alias("residual")))


def als_rating_model(spark: SparkSession, folder: str, model_dir: str | None = None,
                     rank: int = 10, max_iter: int = 10, reg: float = 0.1) -> DataFrame:
    """Predict every held-out rating: baseline biases plus ALS factors of the residuals.

    The model is trained on ``train`` rows only and saved (ALS factors and biases)
    under ``model_dir``. Users or movies unseen in training fall back to the parts of
    the baseline that are known.
    """
    out = model_dir or fresh_dir(spark, "rating_model")
    train, test = _split(spark, folder)
    mu, movies, users = rec.biases(train, rounds=10, reg=10.0)
    uid = rec.dense_ids(train, "user_id", "uid")
    iid = rec.dense_ids(train, "movie_id", "iid")
    base = F.lit(mu) + F.coalesce(F.col("bu"), F.lit(0.0)) + F.coalesce(F.col("bi"), F.lit(0.0))
    ub = users.select("user_id", F.col("bias").alias("bu"))
    mb = movies.select("movie_id", F.col("bias").alias("bi"))
    model = _fit_residuals(_with_ids(spark, train, uid, iid).join(ub, "user_id", "left")
                           .join(mb, "movie_id", "left"), base, rank, max_iter, reg)
    model.write().overwrite().save(os.path.join(out, "als"))
    ub.write.mode("overwrite").parquet(os.path.join(out, "user_bias"))
    mb.write.mode("overwrite").parquet(os.path.join(out, "movie_bias"))
    # The factors are keyed by these integer ids, and biases stand around the mean.
    uid.write.mode("overwrite").parquet(os.path.join(out, "user_ids"))
    iid.write.mode("overwrite").parquet(os.path.join(out, "movie_ids"))
    spark.createDataFrame([(float(mu),)], "mean double").write.mode("overwrite").parquet(os.path.join(out, "mean"))
    # Ids unseen in training map to an id no factor has; ALS then predicts NaN.
    unknown = F.lit(2147483647)
    test_ids = (_with_ids(spark, test, uid, iid)
                .withColumn("uid", F.coalesce("uid", unknown))
                .withColumn("iid", F.coalesce("iid", unknown)))
    scored = model.transform(test_ids.join(ub, "user_id", "left").join(mb, "movie_id", "left"))
    residual = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(
        F.col("prediction"))
    return scored.select("user_id", "movie_id", "rating", (base + residual).alias("prediction"))


def als_top_recommendations(spark: SparkSession, folder: str, k: int = 10,
                            bias_weight: float = 0.5, taste_weight: float = 1.0,
                            shortlist: int = 40) -> DataFrame:
    """Ten unseen movies per user, chosen by the user's learned taste.

    Each user's ``shortlist`` holds the first unseen movies of a ranking by log-frequency plus
    ``bias_weight`` times the rating bias. It is put in order anew after adding
    ``taste_weight`` times the rating that the user's and the movie's ALS factors predict
    beyond the biases. All is learned from the train rows.
    """
    train, _ = _split(spark, folder)
    mu, movies, users = rec.biases(train, rounds=10, reg=10.0)
    scored = movies.select("movie_id", (F.log1p(F.col("n")) + F.lit(bias_weight) * F.col("bias"))
                           .alias("score"))
    ranked = row_numbers(scored, [F.col("score").desc(), "movie_id"], "item_rank")
    served = train.select("user_id").distinct()
    listed = rec.top_unseen(ranked, train.select("user_id", "movie_id"), served, shortlist)

    uid = rec.dense_ids(train, "user_id", "uid")
    iid = rec.dense_ids(train, "movie_id", "iid")
    rows = (_with_ids(spark, train, uid, iid)
            .join(users.select("user_id", F.col("bias").alias("bu")), "user_id")
            .join(movies.select("movie_id", F.col("bias").alias("bi")), "movie_id"))
    model = _fit_residuals(rows, F.lit(mu) + F.col("bu") + F.col("bi"))
    tastes = model.userFactors.toDF("uid", "taste").join(uid, "uid").drop("uid")
    traits = model.itemFactors.toDF("iid", "trait").join(iid, "iid").drop("iid")
    fit = F.aggregate(F.zip_with("taste", "trait", lambda a, b: (a * b).cast("double")),
                      F.lit(0.0), lambda total, one: total + one)
    personal = (listed.drop("rank").join(tastes, "user_id", "left").join(traits, "movie_id", "left")
                .select("user_id", "movie_id",
                        (F.col("score") + taste_weight * F.coalesce(fit, F.lit(0.0))).alias("score")))
    return top_per_group(personal, ["user_id"], [F.col("score").desc(), "movie_id"], k).select(
        "user_id", F.col("rank").cast("int"), "movie_id", "score")


def movie_clusters(spark: SparkSession, folder: str, n_clusters: int = 20, rank: int = 8) -> DataFrame:
    """Cluster rated movies by their ALS factors (who rated them and how) with k-means."""
    latest = upserted_ratings(spark, folder)
    uid = rec.dense_ids(latest, "user_id", "uid")
    iid = rec.dense_ids(latest, "movie_id", "iid")
    rows = _with_ids(spark, latest, uid, iid)
    model = ALS(rank=rank, maxIter=8, regParam=0.1, userCol="uid", itemCol="iid",
                ratingCol="rating", seed=11).fit(rows)
    factors = model.itemFactors.select(F.col("id").alias("iid"),
                                       array_to_vector("features").alias("features"))
    km = KMeans(k=n_clusters, seed=13, featuresCol="features").fit(factors)
    clustered = km.transform(factors).select("iid", F.col("prediction").alias("cluster"))
    counts = latest.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                            F.avg("rating").alias("mean_rating"))
    cat = inputs.catalog(spark, folder).select("movie_id", "title")
    return (clustered.join(iid, "iid").join(counts, "movie_id").join(cat, "movie_id", "left")
            .select("movie_id", "title", "cluster", "n_ratings", "mean_rating"))
