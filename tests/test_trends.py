"""Revisions, genre trends, arrival lags and rater coverage on small hand-made lines."""

import pytest

from cinetally.plans import activity, core, loads


@pytest.fixture()
def folder(make_tables):
    # Made-up deliveries. 1420070400 is 2015-01-01 00:00 UTC, 1451606400 is 2016-01-01.
    return make_tables({
        "movie_lines": {"m": ["movieId,title,genres", "1,One,A|B|A", "2,Two,(no genres listed)"]},
        "rating_lines": {
            "ratings/2016-01-01/a.csv": ["u,1,4.0,1420070400", "u,1,4,1420070500", "v,1,2.0,1451606399", "v,2,1.0,1451606400"],
            "ratings/2016-01-02/b.csv": ["u,1,3.0,1451606400", "u,1,4.0,1451606401", "w,1,5.0,", "x"],
            "odd/c.csv": ["v,1,3.5,1451606500", "w,2,abc,99999999999999999999"],
        },
    })


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_revisions_keep_values_changed_back(spark, folder):
    got = rows(activity.rating_revisions(spark, folder), "user_id", "movie_id", "first_rating", "last_rating", "change")
    assert got == [("u", "1", 4.0, 4.0, 0.0), ("v", "1", 2.0, 3.5, 1.5)]


def test_genre_trend_counts_each_genre_once(spark, folder):
    got = rows(activity.genre_yearly_trend(spark, folder), "genre", "year", "n_ratings", "mean_rating")
    assert got == [(g, y, n, m) for g in "AB" for y, n, m in ((2015, 3, 10 / 3), (2016, 3, 3.5))]


def test_arrival_lag(spark, folder):
    got = {r.path: tuple(r)[1:] for r in loads.file_arrival_lag(spark, folder).withColumn("window_start", activity.F.col("window_start").cast("string")).collect()}
    assert got == {
        "ratings/2016-01-01/a.csv": ("2016-01-01 00:00:00", 4, 3, 0.75, 1451606400 - 1420070400),
        "ratings/2016-01-02/b.csv": ("2016-01-02 00:00:00", 2, 2, 1.0, 86400),
        "odd/c.csv": (None, 1, None, None, None),
    }


def test_coverage_curve_against_counting(spark, folder):
    got = rows(activity.user_coverage_curve(spark, folder), "percent", "n_users", "n_rows", "user_share")
    counts = [4, 3, 2]
    want = []
    for percent in range(1, 101):
        n = next(n for n in range(1, 4) if 100 * sum(counts[:n]) >= percent * 9)
        want.append((percent, n, sum(counts[:n]), n / 3))
    assert got == want


def test_quoted_fields(spark, make_tables):
    long = "x" * 90_000
    folder = make_tables({
        "rating_lines": {"r": [',17,"4.5",123', '"1","2","3.0","253402300800"']},
        "movie_lines": {"m": [f'5,"{long}, y",A']},
    })
    parsed = core.ingest_ratings(spark, folder).selectExpr("user_id", "movie_id", "rating", "unix_seconds(ts) AS s")
    assert sorted(map(tuple, parsed.collect()), key=str) == [("1", "2", 3.0, 253402300800), (None, "17", 4.5, 123)]
    assert core.ingest_movies(spark, folder).first().title == f"{long}, y"


def test_no_valid_line(spark, make_tables):
    folder = make_tables({"rating_lines": {"r": ["x", ""]}})
    assert core.ingest_ratings(spark, folder).count() == 0
