"""The four report jobs on small hand-made inputs, from lines to report bytes."""

import os
import tempfile

import pytest

from cinetally.plans import core
from tests import fixture_data as fx
from tests.conftest import read_report


@pytest.fixture()
def movie_folder(make_tables):
    return make_tables({
        "movie_lines": {"movies/movies-000-000.csv": fx.MOVIES},
        "rating_lines": {"ratings/2015-01-01/ratings-000.csv": fx.rating_lines()},
        "text_lines": {"text/000/doc-00000.txt": fx.TEXT.split("\n")},
    })


def out_path():
    return os.path.join(tempfile.mkdtemp(prefix="cinetally-out-"), "report")


def test_popularity_report(spark, movie_folder):
    out = out_path()
    rows = core.popularity_ranking(spark, movie_folder, out_dir=out).collect()
    assert read_report(spark, out) == fx.POPULARITY_REPORT
    assert [r.movie_id for r in rows] == ["10", "4", "1", "2", "3", "5"]


def test_top_rated_report(spark, movie_folder):
    out = out_path()
    rows = core.top_rated(spark, movie_folder, out_dir=out).collect()
    assert read_report(spark, out) == fx.TOP_RATED_REPORT
    assert [(r.movie_id, r.review_count) for r in rows] == [("2", 12), ("1", 11), ("3", 13)]


def test_review_counts_report(spark, movie_folder):
    out = out_path()
    core.review_counts(spark, movie_folder, out_dir=out).collect()
    assert read_report(spark, out) == fx.REVIEW_COUNTS_REPORT


def test_word_count_report(spark, movie_folder):
    out = out_path()
    core.word_count(spark, movie_folder, out_dir=out).collect()
    assert read_report(spark, out) == fx.WORD_COUNT_REPORT


def test_existing_output_folder_fails(spark, movie_folder):
    out = out_path()
    core.review_counts(spark, movie_folder, out_dir=out)
    with pytest.raises(Exception):
        core.review_counts(spark, movie_folder, out_dir=out)


def test_single_file_report(spark, movie_folder):
    out = out_path()
    core.popularity_ranking(spark, movie_folder, out_dir=out, single_file=True)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    assert read_report(spark, out) == fx.POPULARITY_REPORT


def test_staged_report_reload(spark, movie_folder):
    rows = core.staged_report_reload(spark, movie_folder).collect()
    got = sorted((r["count"], r.value) for r in rows)
    assert got == sorted([(1, "Été à Nice (1972)"), (10, "Ten Votes (2010)"),
                          (11, "Harbor Lights (1995)"), (12, "Long Road, The (2001)"),
                          (13, 'Say "Hello" (1988)'), (14, "Exactly Four (1999)")])


def test_ingest_ratings_writes_table_and_quarantine(spark, make_tables):
    # Made-up rating lines: a header, a valid row and two rejects.
    folder = make_tables({"rating_lines": {"r.csv": [
        "userId,movieId,rating,timestamp", "1,2,3.5,10", "3", "4,,5.0,1"]}})
    out = out_path()
    rows = core.ingest_ratings(spark, folder, out_dir=out).collect()
    assert [(r.user_id, r.movie_id, r.rating) for r in rows] == [("1", "2", 3.5)]
    rejected = sorted((r.line_no, r.line, r.reason)
                      for r in core.rejected_ratings(spark, out).collect())
    assert rejected == [(3, "3", "missing_movie_id"), (4, "4,,5.0,1", "missing_movie_id")]
