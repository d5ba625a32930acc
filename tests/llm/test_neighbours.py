import numpy as np
import pytest

from cinetally.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, size string"


def exact(rows, queries, k):
    """For each query its k nearest others by cosine, equals by id."""
    found = {}
    for query_id, query in queries:
        scored = [(-float(np.dot(query, v) / np.linalg.norm(query) / np.linalg.norm(v)), i) for i, v in rows if i != query_id and len(v) == len(query)]
        found[query_id] = sorted(scored)[:k]
    return found


@pytest.mark.parametrize("size", [2, 16, 64, 100])
def test_nearly_all_neighbours_are_found(spark, monkeypatch, size):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    random = np.random.default_rng(3)
    spread = random.normal(size=(1_500, size))
    tight = random.normal(size=size) + 0.02 * random.normal(size=(200, size))
    data = [(n, v.astype(np.float32).astype(float).tolist()) for n, v in enumerate(np.vstack([spread, tight]))]
    queries = data[::40]
    table = spark.createDataFrame([(i, v, "x") for i, v in data], SCHEMA)
    found = neighbours.nearest(table, table.where("vec_id % 40 = 0")).orderBy("query_id", "rank").collect()
    want = exact(data, queries, 5)
    assert [(r.query_id, r["rank"]) for r in found] == [(q, n) for q, _ in queries for n in range(1, 6)]
    pairs = {(r.query_id, r.vec_id): r.score for r in found}
    hits = [(q, i) in pairs for q, best in want.items() for _, i in best]
    assert np.mean(hits) >= 0.97
    vectors = dict(data)
    for (q, i), score in pairs.items():
        assert score == pytest.approx(np.dot(vectors[q], vectors[i]) / np.linalg.norm(vectors[q]) / np.linalg.norm(vectors[i]))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (10, []), (None, [1.0, 0.0]), (11, [-1.0, 0.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = neighbours.nearest(table, table, k=3).collect()
    got = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert got[1] == [(2, 1.0), (3, 1.0), (3, 0.0)]
    assert got[11] == [(3, 0.0), (1, -1.0), (2, -1.0)]
    assert set(got) == {1, 2, 3, 11}
    assert neighbours.nearest(table.where("vec_id > 99"), table).collect() == []
