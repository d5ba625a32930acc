"""Rating sessions, checked against sessions built row by row in Python."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cinetally.operators.sessions import sessionize

GAP = 1800
DAY = 86400


def rating_rows(spark, rows):
    table = spark.createDataFrame(rows, "user_id string, movie_id string, secs long")
    return table.select("user_id", "movie_id", F.timestamp_seconds("secs").alias("ts"))


def found(spark, rows, **options):
    got = sessionize(rating_rows(spark, rows), "user_id", "ts", GAP, **options).select(
        "user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_rows", "n_movies")
    return sorted(map(tuple, got.collect()), key=str)


def expected(rows):
    sessions = []
    for user, movie, secs in sorted(rows, key=lambda row: (row[0], row[2])):
        if not sessions or sessions[-1][0] != user or secs - sessions[-1][2] > GAP:
            sessions.append([user, secs, secs, 0, set()])
        sessions[-1][2] = secs
        sessions[-1][3] += 1
        sessions[-1][4].add(movie)
    return sorted(((*s[:4], len(s[4])) for s in sessions), key=str)


@pytest.mark.parametrize("chunk_seconds", [1000, 7200, DAY])
def test_sessions_within_and_across_chunks(spark, chunk_seconds):
    # Made-up raters: "all day" never pauses for long, the others rate in bursts; rows and movies repeat.
    draw = random.Random(5)
    rows = [("all day", f"m{draw.randrange(40)}", secs) for secs in range(-DAY, 3 * DAY, 900)]
    for user in ("a", "b", "c"):
        for _ in range(40):
            start = draw.randrange(4 * DAY)
            rows += [(user, f"m{draw.randrange(6)}", start + draw.choice((0, 60, GAP, GAP + 1)) * i) for i in range(5)]
    rows += rows[::7]
    assert found(spark, rows, chunk_seconds=chunk_seconds) == expected(rows)


@pytest.mark.parametrize("pause, n_sessions", [(GAP, 1), (GAP + 1, 2)])
@pytest.mark.parametrize("first", [DAY - GAP - 1, DAY - GAP, DAY - 1])
def test_pause_over_midnight(spark, pause, n_sessions, first):
    rows = [("a", "m", first), ("a", "m", first + pause)]
    assert found(spark, rows) == expected(rows)
    assert len(expected(rows)) == n_sessions


def test_rows_without_user_time_or_movie(spark):
    rows = [(None, "m1", DAY - 10), (None, "m2", DAY + 10), (None, "m1", 5 * GAP), ("a", "m1", None), ("a", "m2", None),
            ("a", "m1", 5 * GAP), ("a", None, 5 * GAP), ("b", None, DAY), (None, None, None)]
    assert found(spark, rows) == sorted([
        (None, DAY - 10, DAY + 10, 2, 0), (None, 5 * GAP, 5 * GAP, 1, 0), (None, None, None, 1, 0),
        ("a", None, None, 2, 0), ("a", 5 * GAP, 5 * GAP, 2, 1), ("b", DAY, DAY, 1, 0)], key=str)


def test_no_rows(spark):
    assert found(spark, []) == []


def test_rows_are_read_and_shuffled_once(spark):
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")  # Else shared shuffles show only once the query has run.
    try:
        at = datetime(2020, 1, 1, tzinfo=UTC)
        rows = spark.createDataFrame([("a", "m", at)], "user_id string, movie_id string, ts timestamp")
        sessions = sessionize(rows.where("user_id IS NOT NULL AND ts IS NOT NULL"), "user_id", "ts", GAP)
        plan = sessions._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(adaptive, before)
    assert plan.count("Scan ExistingRDD") == 1
