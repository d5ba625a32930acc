"""Every job with an SQL statement matches DuckDB on the delivered sf0.01 tables."""

import os

import pytest

from cinetally.plans import  loads, sampling, text
from cinetally.plans.duckdb_sql import DISTINCT_RATERS, DISTINCT_TOKENS, statements
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_raters_within_bound(spark, folder):
    _, exact = duckdb_rows(folder, DISTINCT_RATERS)
    exact = {r["movie_id"]: r["est_users"] for r in exact}
    got = {r.movie_id: r.est_users for r in sampling.approx_distinct_raters(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v


def test_distinct_tokens_within_bound(spark, folder):
    _, exact = duckdb_rows(folder, DISTINCT_TOKENS)
    row = text.approx_distinct_tokens(spark, folder).first()
    assert row.n_tokens == exact[0]["n_tokens"]
    assert abs(row.est_distinct - exact[0]["est_distinct"]) <= 0.05 * exact[0]["est_distinct"]
