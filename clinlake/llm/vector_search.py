"""Nearest vectors by collision counting over single-projection sorted arrays.

Vectors are rotated at random, and every coordinate of the rotated vectors becomes one sorted
array. A query opens a window around its own value in each array; a vector *collides* in the
arrays whose window holds it. Windows widen by the factor ``WIDEN`` from round to round (virtual
rehashing: nothing is hashed again), until they are wide enough for the nearest vectors seen so
far. Vectors whose collisions, weighted by the width at which they began, exceed a threshold are
verified by their exact inner product.

The threshold is what a vector as near as the last of the nearest seen would show, less
``DEVIATIONS`` standard deviations of chance. As the rotation is random, this holds for any data, and
nearer vectors pass more easily. With the defaults about one neighbour in 200 is missed at most; tests
compare with all inner products. Longest inner products become shortest distances by one more
coordinate that brings all vectors to one length.

Vectors are spread over blocks of bounded size by a hash of their id, and queries over groups of
bounded size. Each pair of the two is one unit of work, so neither is ever held whole. The work
grows with queries times vectors.

Rows with a null id or vector, or whose vector is zero or has null or non-finite components, take no
part. A vector is compared with those of its own length only, and never with rows of its own id.
Other rows that repeat an id count each. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
# Every n-th vector id is a query of the stored table.
QUERY_STEP = 20
# Components in a block of vectors, and queries in a group.
BLOCK_VALUES = 1 << 20
QUERY_ROWS = 512
# Sorted arrays at most; coordinates that vectors are padded to at least, so that chance evens out.
PROJECTIONS = 128
LEAST_COORDINATES = 32
# First half width of windows against the spread of unrelated vectors, and its growth.
FIRST_WIDTH = 0.35
WIDEN = 1.7
# Half width, against the spread of the nearest vectors seen, at which windows stop widening.
WIDE_ENOUGH = 1.5
DEVIATIONS = 2.5


@functools.lru_cache(maxsize=4)
def _rotation(coordinates: int, projections: int) -> np.ndarray:
    """The first ``projections`` rows of a fixed random rotation."""
    square = np.random.default_rng(13).standard_normal((coordinates, projections))
    return np.linalg.qr(square)[0].T


@functools.lru_cache(maxsize=4096)
def _farthest(widths: tuple[float, ...], coordinates: int, projections: int, deviations: float) -> float:
    """Largest missed width, as ``_search`` sums it, that a vector at distance sqrt(coordinates) shows but by chance."""
    z = np.linspace(-6, 6, 1201)
    weight = np.exp(-z * z / 2)
    weight /= weight.sum()
    steps = np.diff(np.square([0.0, *widths]))
    missed = (steps[:, None] * (np.abs(z) > np.array(widths)[:, None])).sum(axis=0)
    mean = weight @ missed
    # All squared coordinates add up to the squared distance, which takes out part of the variance.
    shared = (weight @ ((missed - mean) * (z * z - 1))) ** 2 / 2 * projections / coordinates
    return projections * mean + deviations * math.sqrt(projections * max(weight @ (missed - mean) ** 2 - shared, 0.0))


class _Block:
    """A block of vectors with one sorted array per projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.scale = np.abs(vectors).max()
        scaled = vectors / self.scale
        squares = (scaled * scaled).sum(axis=1)
        self.length = math.sqrt(squares.max())
        self.coordinates = max(vectors.shape[1] + 1, LEAST_COORDINATES)
        self.rotation = _rotation(self.coordinates, min(self.coordinates, PROJECTIONS))[:, : vectors.shape[1] + 1]
        last = np.sqrt(np.maximum(self.length**2 - squares, 0))
        projected = self.rotation @ np.column_stack([scaled, last]).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def _windows(self, centres: np.ndarray, half: float) -> tuple[list[int], list[int]]:
        rows = list(zip(self.sorted, centres))
        return [a.searchsorted(c - half) for a, c in rows], [a.searchsorted(c + half, "right") for a, c in rows]

    def search(self, query_id: int, query: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the nearest vectors found, nearest first."""
        missed = np.where(self.ids == query_id, np.inf, 0.0)
        found = np.flatnonzero(missed == 0)
        if len(found) > neighbours:
            direction = query / np.abs(query).max()
            direction *= self.length / math.sqrt(direction @ direction)
            found = self._colliding(self.rotation[:, :-1] @ direction, direction, missed, neighbours)
        scores = (self.vectors[found] * query).sum(axis=1)
        first = np.lexsort((self.ids[found], -scores))[:neighbours]
        return self.ids[found[first]], scores[first]

    def _colliding(self, centres: np.ndarray, direction: np.ndarray, missed: np.ndarray, neighbours: int) -> np.ndarray:
        """Places of the vectors that collide often enough; ``missed`` is infinite for those that take no part."""
        n, projections = len(self.ids), len(centres)
        collisions = np.zeros(n, np.int64)
        half, before, widths = FIRST_WIDTH * self.length * math.sqrt(2 / self.coordinates), 0.0, []
        low, high = self._windows(centres, 0.0)
        while True:
            lower, higher = self._windows(centres, half)
            sides = zip(self.order, lower, low, high, higher)
            collisions += np.bincount(np.concatenate([x for o, a, b, c, d in sides for x in (o[a:b], o[c:d])]), minlength=n)
            low, high = lower, higher
            missed += (projections - collisions) * (half**2 - before**2)
            widths.append(half)
            nearest = np.argpartition(missed, neighbours - 1)[:neighbours]
            product = (self.vectors[nearest] / self.scale @ direction).min()
            distance = math.sqrt(max(2 * self.length**2 - 2 * product, 1e-9 * self.length**2))
            spread = distance / math.sqrt(self.coordinates)
            if half >= WIDE_ENOUGH * spread:
                break
            half, before = half * WIDEN, half
        # Rounded up to whole per cents of the spread, so that thresholds repeat and are remembered.
        spread = 1.01 ** math.ceil(math.log(spread, 1.01))
        relative = tuple(round(w / spread, 9) for w in widths)
        return np.flatnonzero(missed <= _farthest(relative, self.coordinates, projections, DEVIATIONS) * spread**2)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``neighbours`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Ties go to the smaller id.
    """
    tables = [t.select(F.col("vec_id").cast("bigint"), "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))) for t in (vectors, queries)]
    size = F.size("embedding")
    values = tables[0].agg(F.sum(size.cast("bigint"))).first()[0] or 0
    blocks = max(1, math.ceil(values / BLOCK_VALUES))
    groups = max(1, math.ceil(tables[1].count() / QUERY_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = tables[0].select("vec_id", "embedding", size.alias("length"), part(blocks).alias("block"), every(groups).alias("group"))
    right = tables[1].select("vec_id", "embedding", size.alias("length"), every(blocks).alias("block"), part(groups).alias("group"))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            block = _Block(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]))
            for query_id, query in zip(asked["vec_id"].to_pylist(), _matrix(asked["embedding"])):
                ids, scores = block.search(query_id, query, neighbours)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    key = ["length", "block", "group"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def stored_vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest stored vectors of every stored vector whose id is a multiple of ``QUERY_STEP``."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
