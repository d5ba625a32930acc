"""Dirty-input decisions, one small made-up input per case."""

import os
import tempfile

import pytest

from cinetally.operators.keyed import merge_counts
from cinetally.operators.reviews import popularity, top_rated
from cinetally.plans import core
from cinetally.sources.catalog import catalog
from cinetally.sources.ratings import valid_ratings
from tests.conftest import read_report


def lines(spark, *files):
    rows = [(path, i + 1, s) for path, content in files for i, s in enumerate(content)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def reviews(spark, pairs, path="r.csv"):
    return lines(spark, (path, [f"{i},{m},{r},0" for i, (m, r) in enumerate(pairs)]))


def pop(spark, movie_lines, rating_lines, keep=True):
    rows = popularity(valid_ratings(rating_lines), catalog(movie_lines), keep)
    return {r.movie_id: (r.title, r.review_count) for r in rows.collect()}


def test_quoted_title_decoded(spark):
    got = pop(spark, lines(spark, ("m", ['7,"Plain",X'])), reviews(spark, [("7", 4.0)]))
    assert got == {"7": ("Plain", 1)}


def test_headers_anywhere_and_movie_id_in_title(spark):
    movies = lines(spark, ("m1", ["7,My movieId Story,X", "movieId,title,genres", "8,B,X"]),
                   ("m2", ["9,C,X"]))
    ratings = lines(spark, ("r1", ["1,7,4.0,0", "userId,movieId,rating,timestamp", "1,8,4.0,0"]),
                    ("r2", ["1,9,4.0,0"]))
    got = pop(spark, movies, ratings)
    assert got == {"7": ("My movieId Story", 1), "8": ("B", 1), "9": ("C", 1)}


def test_short_long_and_empty_fields(spark):
    ratings = lines(spark, ("r", ["9", "", "9,,4.0,0", "9,1", "9,1,4.0,0,extra"]))
    movies = lines(spark, ("m", ["1,One,X"]))
    assert pop(spark, movies, ratings) == {"1": ("One", 2)}
    rated = top_rated(valid_ratings(ratings), catalog(movies), count_above=0, rating_above=0)
    assert [(r.movie_id, r.review_count) for r in rated.collect()] == [("1", 1)]


def test_bad_ratings_count_but_do_not_rate(spark):
    good = [("1", 4.5)] * 11
    bad = ["90,1,abc,0", "91,1,,0", "92,1,NaN,0", "93,1,Infinity,0"]
    ratings = lines(spark, ("r", [f"{i},{m},{r},0" for i, (m, r) in enumerate(good)] + bad))
    movies = lines(spark, ("m", ["1,One,X"]))
    assert pop(spark, movies, ratings) == {"1": ("One", 15)}
    rows = top_rated(valid_ratings(ratings), catalog(movies)).collect()
    assert [(r.avg_rating, r.review_count) for r in rows] == [(4.5, 11)]


def test_unknown_movie_kept_or_dropped(spark):
    ratings = reviews(spark, [("99", 4.5)] * 11)
    movies = lines(spark, ("m", ["1,One,X"]))
    assert pop(spark, movies, ratings) == {"99": (None, 11)}
    assert pop(spark, movies, ratings, keep=False) == {}


def test_unknown_movie_report_lines(spark):
    folder = tempfile.mkdtemp(prefix="cinetally-test-")
    lines(spark, ("m", ["1,One,X"])).write.parquet(os.path.join(folder, "movie_lines.parquet"))
    reviews(spark, [("99", 4.5)] * 11).write.parquet(os.path.join(folder, "rating_lines.parquet"))
    out1, out2 = (os.path.join(tempfile.mkdtemp(), "r") for _ in range(2))
    core.popularity_ranking(spark, folder, out_dir=out1)
    core.top_rated(spark, folder, out_dir=out2)
    assert read_report(spark, out1) == ["00011"]
    assert read_report(spark, out2) == [" 4.5 11"]


def test_duplicate_movie_greatest_title(spark):
    movies = lines(spark, ("m", ["7,Alpha,X", "7,Beta,X"]))
    assert pop(spark, movies, reviews(spark, [("7", 4.0)] * 2)) == {"7": ("Beta", 2)}


def test_numeric_order_and_wide_counts(spark):
    folder = tempfile.mkdtemp(prefix="cinetally-test-")
    lines(spark, ("m", ["1,A,X", "2,B,X", "10,C,X"])).write.parquet(
        os.path.join(folder, "movie_lines.parquet"))
    pairs = [("1", 4.0)] * 100000 + [("2", 4.0)] * 10001 + [("10", 4.0)] * 10001
    reviews(spark, pairs).write.parquet(os.path.join(folder, "rating_lines.parquet"))
    out = os.path.join(tempfile.mkdtemp(), "r")
    core.popularity_ranking(spark, folder, out_dir=out)
    assert read_report(spark, out) == ["10001\tC", "10001\tB", "100000\tA"]


def test_markers_inside_titles(spark):
    movies = lines(spark, ("m", ["1,Monument Hill,X", '2,"a,rating,b",X', "3,Tab\there,X"]))
    ratings = reviews(spark, [("1", 4.0), ("2", 4.0), ("3", 4.0)])
    got = pop(spark, movies, ratings)
    assert got == {"1": ("Monument Hill", 1), "2": ("a,rating,b", 1), "3": ("Tab\there", 1)}


def test_empty_title_rejected(spark):
    got = pop(spark, lines(spark, ("m", ["7,,Drama"])), reviews(spark, [("7", 4.0)]))
    assert got == {"7": (None, 1)}


def test_unbalanced_quote(spark):
    got = pop(spark, lines(spark, ("m", ['8,12" Single,X'])), reviews(spark, [("8", 4.0)]))
    assert got == {"8": ('12" Single', 1)}


def test_missing_input_fails(spark):
    with pytest.raises(Exception):
        core.popularity_ranking(spark, tempfile.mkdtemp(prefix="cinetally-empty-")).collect()


def test_merge_counts_are_64_bit(spark):
    partials = spark.createDataFrame([("w", 2147483647), ("w", 1)], "word string, count int")
    assert merge_counts(partials, "word").first()["count"] == 2147483648
