"""Jobs without an SQL statement, checked against brute-force pandas versions."""

import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinetally.operators import recommend as rec
from cinetally.operators.ranking import row_numbers
from cinetally.plans import activity, loads, recommend, sampling
from cinetally.plans import inputs
from cinetally.session import checkpointed


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_row_numbers_match_sorting(spark):
    # Made-up values with many ties on the first key.
    rows = [(i % 7, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string")
    got = {r.k: r.rank for r in row_numbers(df, [F.col("v").desc(), "k"], "rank", 5).collect()}
    want = sorted(rows, key=lambda t: (-t[0], t[1]))
    assert got == {k: i + 1 for i, (_, k) in enumerate(want)}


def test_popularity_hits_brute_force(spark, folder):
    split = recommend.leave_last_out_split(spark, folder).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    pop = train.groupby("movie_id").size().reset_index(name="p")
    order = list(pop.sort_values(["p", "movie_id"], ascending=[False, True]).movie_id)
    seen = train.groupby("user_id").movie_id.apply(set).to_dict()
    hits = 0
    for row in test.itertuples():
        mine = seen.get(row.user_id, set())
        sugg = [m for m in order if m not in mine][:10]
        hits += row.movie_id in sugg
    got = recommend.popularity_baseline_hits(spark, folder).first()
    assert (got.n_users, got.n_hits) == (len(test), hits)


def test_biases_brute_force(spark, folder):
    up = loads.upserted_ratings(spark, folder).select("user_id", "movie_id", "rating").toPandas()
    mu = up.rating.mean()
    bu = {u: 0.0 for u in up.user_id.unique()}
    ni, nu = up.groupby("movie_id").size(), up.groupby("user_id").size()
    for _ in range(10):
        r = up.rating - mu - up.user_id.map(bu)
        bi = (r.groupby(up.movie_id).sum() / (10 + ni)).to_dict()
        r = up.rating - mu - up.movie_id.map(bi)
        bu = (r.groupby(up.user_id).sum() / (10 + nu)).to_dict()
    got = recommend.baseline_bias_estimates(spark, folder).toPandas()
    for row in got.itertuples():
        want = bi[row.id] if row.kind == "movie" else bu[row.id]
        assert math.isclose(row.bias, want, abs_tol=1e-9)
        assert math.isclose(row.mu, mu, abs_tol=1e-12)


def test_recommendations_are_unseen_and_ordered(spark, folder):
    split = recommend.leave_last_out_split(spark, folder).toPandas()
    train = split[split.split == "train"]
    recs = recommend.als_top_recommendations(spark, folder).toPandas()
    seen = set(zip(train.user_id, train.movie_id))
    assert not any((u, m) in seen for u, m in zip(recs.user_id, recs.movie_id))
    assert set(recs.movie_id) <= set(train.movie_id)
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert g.movie_id.is_unique and g.score.is_monotonic_decreasing
    n_movies = train.movie_id.nunique()
    per_user = train.groupby("user_id").movie_id.nunique()
    sizes = recs.groupby("user_id").size()
    for user, n in per_user.items():
        assert sizes.get(user, 0) == min(10, n_movies - n)


def test_sample_laws(spark, folder):
    rated = inputs.ratings(spark, folder).where(F.col("rating").isNotNull()).toPandas()
    sample = sampling.sample_ratings_per_movie(spark, folder, per_movie=5).toPandas()
    assert not sample.duplicated(["path", "line_no"]).any()
    key = set(zip(rated.path, rated.line_no))
    assert all(k in key for k in zip(sample.path, sample.line_no))
    want = rated.groupby("movie_id").size().clip(upper=5)
    assert sample.groupby("movie_id").size().sort_index().equals(want.sort_index())
    again = sampling.sample_ratings_per_movie(spark, folder, per_movie=5).toPandas()
    assert set(zip(again.path, again.line_no)) == set(zip(sample.path, sample.line_no))


def test_quantile_ranks(spark, folder):
    rated = inputs.ratings(spark, folder).where(F.col("rating").isNotNull()).toPandas()
    got = sampling.approx_rating_quantiles(spark, folder).toPandas().set_index("movie_id")
    for movie, g in rated.groupby("movie_id"):
        values = sorted(g.rating)
        n = len(values)
        assert got.loc[movie, "n_ratings"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got.loc[movie, col]
            lo = values.index(q) + 1
            hi = n - values[::-1].index(q)
            slack = max(1, 0.01 * n)
            assert lo - slack <= p * n <= hi + slack


def test_als_predictions_are_finite(spark, folder):
    pred = recommend.als_rating_model(spark, folder).toPandas()
    split = recommend.leave_last_out_split(spark, folder).toPandas()
    assert len(pred) == (split.split == "test").sum()
    assert pd.Series(pred.prediction).notna().all()


def test_ranks_within_groups_with_ties(spark):
    from cinetally.operators.ranking import ranks_within

    # Made-up values: one large group and a few small ones, with many ties.
    rows = [("big", float(i % 13), f"r{i}") for i in range(400)]
    rows += [("one", 1.0, "s0"), ("two", 2.0, "s1"), ("two", 2.0, "s2")]
    df = spark.createDataFrame(rows, "g string, v double, id string")
    got = {r.id: (r.rank, r.group_size) for r in ranks_within(df, "g", "v", "rank", 7).collect()}
    for g, v, i in rows:
        same = [w for gg, w, _ in rows if gg == g]
        assert got[i] == (1 + sum(w < v for w in same), len(same))


def test_max_before_matches_running_maximum(spark):
    from cinetally.operators.ranking import max_before

    # Made-up keys and values, out of order, with a null value.
    rows = [(f"p{i:03d}", None if i == 5 else (i * 37) % 101) for i in range(60)]
    df = spark.createDataFrame(rows, "path string, v int")
    got = {r.path: r.w for r in max_before(df, "path", "v", "w", 4).collect()}
    running = None
    for path, v in sorted(rows):
        assert got[path] == running
        if v is not None:
            running = v if running is None else max(running, v)


def test_movie_clusters_cover_rated_movies(spark, folder):
    got = recommend.movie_clusters(spark, folder, n_clusters=5).toPandas()
    rated_ids = set(loads.upserted_ratings(spark, folder).toPandas().movie_id)
    assert set(got.movie_id) == rated_ids and got.movie_id.is_unique
    assert got.cluster.between(0, 4).all()


def test_bias_rounds_leave_the_ratings_in_place(spark, monkeypatch):
    ratings = [(f"u{u}", f"m{m}", 1.0 + (3 * u + 5 * m) % 9 / 2) for u in range(12) for m in range(9) if (u + m) % 4]
    joins = []

    def recorded(rows):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        joins.append(len(re.findall(r"Join Inner, .*(?:user|movie)_id", plan)))
        return checkpointed(rows)

    monkeypatch.setattr(rec, "checkpointed", recorded)
    monkeypatch.setattr(rec, "CELL_RATINGS", 3)
    rows = spark.createDataFrame(ratings, "user_id string, movie_id string, rating double")
    counted = []
    for rounds in (1, 3):
        joins.clear()
        mu, movies, users = rec.biases(rows, rounds, reg=2.0)
        counted.append(sum(joins))
    assert counted[0] == counted[1]

    bu, bi = {u: 0.0 for u, _, _ in ratings}, {}
    for _ in range(3):
        for own, other, at in ((bi, bu, 1), (bu, bi, 0)):
            left = {}
            for row in ratings:
                left.setdefault(row[at], []).append(row[2] - mu - other[row[1 - at]])
            own.update({key: sum(rest) / (2 + len(rest)) for key, rest in left.items()})
    assert {r.movie_id: r.bias for r in movies.collect()} == pytest.approx(bi)
    assert {r.user_id: r.bias for r in users.collect()} == pytest.approx(bu)


def test_genre_profile_joins_ratings_once(spark, folder):
    # A join whose rows are needed by movie once more cannot split a popular movie's rows.
    plan = activity.user_genre_profile(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\bJoin (?:Inner|LeftSemi)", plan)) == 1
