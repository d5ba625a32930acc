"""Nearest neighbours by cosine with collision-counting hashing.

Each hash is one random projection, held as a sorted array of the vectors' values. A query opens a window
around its own value in every array and widens all windows together. A vector that lies in many of the
windows is likely near: once its collisions reach a threshold, its cosine is computed. The search ends
when the windows are wide enough for everything as near as the k-th best found so far.

Vectors are split into blocks of bounded size, each with arrays of its own; every query visits every
block, and the best of all blocks are merged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block and queries that search it in one task.
BLOCK = 40_000
QUERIES = 10_000
PROJECTIONS = 64
#: Half-width of the last windows, in typical differences between a query and its k-th neighbour in one projection.
REACH = 1.2
#: Share of vectors at the distance of the k-th neighbour that may fall short of the threshold.
MISSED = 0.01
#: Cosine distance that the first windows look for, and how fast they grow.
FIRST = 0.1
GROWTH = 1.5


@lru_cache(maxsize=8)
def hashing(size: int) -> tuple[np.ndarray, int]:
    """Projections for vectors of a size, and how many windows a vector must lie in to be verified.

    Projections come in random orthogonal sets, which spread a vector's length evenly. The threshold is read off
    random directions, so it holds for any size.
    """
    random = np.random.default_rng(size)
    sets = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    axes = np.hstack(sets)[:, :PROJECTIONS] * np.sqrt(size)
    tried = random.normal(size=(4_000, size))
    tried /= np.linalg.norm(tried, axis=1, keepdims=True)
    return axes, max(1, int(np.quantile((np.abs(tried @ axes) <= REACH).sum(axis=1), MISSED)))


class SortedProjections:
    """The vectors of a block with one sorted array for each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes, self.threshold = hashing(vectors.shape[1])
        values = ((vectors / self.lengths[:, None]) @ self.axes).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest vectors found with other ids, nearest first, equals by id."""
        length = np.sqrt((query * query).sum())
        centres = (query / length) @ self.axes
        low = np.array([np.searchsorted(own, c) for own, c in zip(self.values, centres, strict=True)])
        high = low.copy()
        collisions = np.zeros(len(self.ids), np.int64)
        open_ = self.ids != query_id
        k = min(k, int(open_.sum()))
        ids, cosines = np.empty(0, self.ids.dtype), np.empty(0)
        widest = 2 * np.abs(self.axes).sum(axis=0).max()
        reach = FIRST * REACH
        while k:
            left = [np.searchsorted(own, c - reach) for own, c in zip(self.values, centres, strict=True)]
            right = [np.searchsorted(own, c + reach, "right") for own, c in zip(self.values, centres, strict=True)]
            new = [own[a:b] for own, a, b in zip(self.order, left, low, strict=True)]
            new += [own[a:b] for own, a, b in zip(self.order, high, right, strict=True)]
            low, high = left, right
            collisions += np.bincount(np.concatenate(new), minlength=len(collisions))
            found = np.flatnonzero((collisions >= self.threshold) & open_)
            open_[found] = False
            # Summed row by row, so that equal vectors get equal cosines.
            cosine = (self.vectors[found] * query).sum(axis=1) / (self.lengths[found] * length)
            ids, cosines = np.append(ids, self.ids[found]), np.append(cosines, cosine)
            best = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[best], cosines[best]
            needed = widest if len(ids) < k else REACH * np.sqrt(max(0.0, 2 - 2 * cosines[-1]))
            if reach >= needed:
                break
            reach = min(reach * GROWTH, max(needed, FIRST * REACH))
        return ids, cosines


def valid(vector: str) -> Column:
    """True for vectors with a direction: no null, infinite or undefined components and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score (the cosine).

    Both tables hold vec_id and embedding; a row with the query's own id is no neighbour of it. Only vectors of
    equal size are compared. Rows without an id or with a vector that has no direction take no part. Repeated rows
    count each; equal scores are ranked by id. Nearly all true neighbours are found: see `MISSED`.
    """
    data = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", data.alias("embedding")).where(F.col("vec_id").isNotNull() & valid("embedding"))
    asked = queries.select("vec_id", data.alias("embedding")).where(F.col("vec_id").isNotNull() & valid("embedding"))
    size = F.size("embedding").alias("size")
    blocks, groups = -(-vectors.count() // BLOCK) or 1, -(-queries.count() // QUERIES) or 1

    def spread(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # A set of queries meets all vectors block by block; both sides of a task are bounded.
    rows = rows.select("vec_id", "embedding", size, spread(blocks, 1).alias("block"), every(groups).alias("asking"))
    asked = asked.select("vec_id", "embedding", size, every(blocks).alias("block"), spread(groups, 2).alias("asking"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["vec_id"].to_numpy()
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return ids, flat.reshape(len(ids), -1)

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if own.num_rows and asking.num_rows:
            index = SortedProjections(*matrix(own))
            for query_id, query in zip(*matrix(asking), strict=True):
                ids, cosines = index.nearest(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, cosines))
        parts = [np.concatenate(part) for part in zip(*found, strict=True)] or [[], [], []]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(part, kind) for part, kind in zip(parts, types, strict=True)], ["query_id", "vec_id", "score"])

    key = ["size", "block", "asking"]
    met = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
