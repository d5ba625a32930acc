"""Calendar buckets follow UTC whatever the session time zone is."""

import os

import pytest

from cinetally.plans import activity
from cinetally.plans.duckdb_sql import statements
from tests.compare import assert_same

JOBS = ["daily_active_raters", "monthly_rating_trend", "yearly_rating_distribution",
        "weekly_top_movies", "cumulative_ratings_per_movie", "user_cohorts"]


@pytest.fixture()
def tokyo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", JOBS)
def test_utc_buckets_in_another_session_zone(tokyo, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(getattr(activity, name)(tokyo, folder), folder, statements()[name])
