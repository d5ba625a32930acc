"""Next-rated movies, repaired movie ids, file keywords and personal lists on small made-up lines."""

from math import log

import pytest

from cinetally.plans import activity, core, recommend, text


@pytest.fixture()
def folder(make_tables):
    return make_tables({
        "movie_lines": {"m": ["movieId,title,genres", "1,One,A", "2,Two,A", "07,Seven,A", "7,Other seven,A", "0,Zero,A"]},
        "rating_lines": {"r": [
            "u,1,4,100", "u,2,,200", "u,1,5,300", "u,001,3,400", "v,1,4,100", "v,2,4,100", "w,1,4,5", "w,007,4,6", ",2,1,7", "x,000,2,", "x,9,2,1",
        ]},
        "text_lines": {"a": ["one one two all"], "b": ["two all"], "c": ["", "all"], "d": ["all"]},
    })


def test_next_rated(spark, folder):
    got = sorted(map(tuple, activity.next_rated_movies(spark, folder).collect()))
    assert got == [("1", 1, "2", 2, 2 / 3), ("1", 2, "007", 1, 1 / 3), ("2", 1, "001", 1, 1.0)]


def test_movie_id_repair(spark, folder, tmp_path):
    out = str(tmp_path / "repaired")
    got = sorted(map(tuple, core.movie_id_repair(spark, folder, out).collect()))
    assert got == [("000", 1, 1, "0"), ("001", 1, 1, "1"), ("007", 1, 2, None), ("9", 1, 0, None)]
    changed = spark.read.parquet(out).where("movie_id <> original_movie_id").select("original_movie_id", "movie_id")
    assert sorted(map(tuple, changed.collect())) == [("000", "0"), ("001", "1")]
    assert spark.read.parquet(out).count() == 11


def test_file_keywords(spark, folder):
    got = sorted(map(tuple, text.file_keywords(spark, folder).collect()))
    assert got == [("a", 1, "one", 2, 1, round(2 * log(4), 6)), ("a", 2, "two", 1, 2, round(log(2), 6)), ("b", 1, "two", 1, 2, round(log(2), 6))]


def test_reports_without_unknown_movies(spark, folder):
    got = core.popularity_ranking(spark, folder, keep_unmatched=False)
    assert [tuple(r) for r in got.collect()] == [("2", "Two", 3), ("1", "One", 4)]


def test_recommendations_are_personal(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lists = recommend.als_top_recommendations(spark, folder).toPandas()
    best = lists.sort_values(["user_id", "rank"]).groupby("user_id")
    assert best.score.apply(lambda s: s.is_monotonic_decreasing).all()
    assert lists[lists["rank"] == 1].movie_id.nunique() > 3
    test = recommend.leave_last_out_split(spark, folder).where("split = 'test'").toPandas()
    hits = len(test.merge(lists, on=["user_id", "movie_id"]))
    assert hits >= 0.8 * recommend.popularity_baseline_hits(spark, folder).first().n_hits
