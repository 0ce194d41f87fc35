"""Nearest neighbours by counting collisions over single projections.

Every vector is projected on a number of random directions, and each block of
vectors keeps one sorted array for each direction. A query looks at windows
around its own projections, all as wide as the current search radius asks; the
radius grows step by step, and each step only reads what its windows gain. A
vector that lies in enough of the windows is verified by its true distance.
The search of a block ends when the radius has passed the last of the wanted
distances: any nearer vector would have been counted often enough by then,
except for the chosen share of misses.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.vectors import to_matrix, usable
from loglens.plans.workspace import materialize

WIDTH = 1.0  # half a window, in search radii
GROWTH = 1.15


class SortedProjections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: int = 160, misses: float = 0.02):
        self.ids, self.vectors = ids, vectors
        self.longest = float(np.sqrt((vectors**2).sum(axis=1)).max())
        self.axes = np.random.default_rng(4).standard_normal((vectors.shape[1], directions))
        projected = (vectors @ self.axes).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        # a vector at the search radius lies in a window with this probability
        inside = math.erf(WIDTH / math.sqrt(2))
        spread = math.sqrt(directions * inside * (1 - inside))
        self.threshold = int(directions * inside - _normal_quantile(1 - misses) * spread)

    def _distances(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        apart = self.vectors[at]
        apart -= query
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def nearest(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``count`` nearest vectors found, ties to the smaller id."""
        size = float(np.linalg.norm(query))
        steps = 1 + max(0, math.ceil(math.log(16 * (1 + self.longest / size), GROWTH)))
        radii = size / 16 * GROWTH ** np.arange(steps)
        edges = np.concatenate([-radii[::-1], [0.0], radii]) * WIDTH
        # for each direction, where the windows of all radii begin and end in its sorted array
        at = [np.searchsorted(row, x + edges).tolist() for row, x in zip(self.sorted, query @ self.axes)]
        hits = np.zeros(len(self.ids), np.int64)
        distance = np.full(len(self.ids), np.inf)
        seen = self.ids == query_id
        wanted = min(count, int((~seen).sum()))
        for step, radius in enumerate(radii if wanted else ()):
            low, high = steps - step, steps + step
            gained = [row[w[low - 1] : w[low]] for row, w in zip(self.order, at)]
            gained += [row[w[high] : w[high + 1]] for row, w in zip(self.order, at)]
            hits += np.bincount(np.concatenate(gained), minlength=len(hits))
            new = np.flatnonzero((hits >= self.threshold) & ~seen)
            seen[new] = True
            distance[new] = self._distances(new, query)
            if np.count_nonzero(distance <= radius) >= wanted:
                break
        else:
            # windows of the last radius hold every vector that the count has not passed yet
            rest = np.flatnonzero(~seen)
            distance[rest] = self._distances(rest, query)
        found = np.flatnonzero(np.isfinite(distance))
        best = found[np.lexsort((self.ids[found], distance[found]))][:wanted]
        return self.ids[best], distance[best]


def _normal_quantile(p: float) -> float:
    low, high = -10.0, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 0.5 * (1 + math.erf(middle / math.sqrt(2))) < p else (low, middle)
    return low


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 20_000,
    query_rows: int = 5000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest of ``vectors`` for each row of ``queries``.

    ``score`` is the Euclidean distance; all usable vectors but the query's own
    take part. Both tables are cut into blocks by a hash of their ids, and each
    block of queries searches each block of vectors, so no task grows with the
    tables. Vectors that are null, zero or not finite take no part, nor do rows
    without an id. Rows that share an id count once, with the smallest vector.
    """

    def distinct(rows: DataFrame, name: str) -> DataFrame:
        kept = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        kept = kept.where(F.col("id").isNotNull() & usable(F.col("vector")))
        return materialize(kept.groupBy("id").agg(F.min("vector").alias("vector")), name)

    rows, asked = distinct(vectors, "vectors"), distinct(queries, "queries")
    blocks = max(1, -(-rows.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // query_rows))

    def block(parts: int):
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = rows.withColumn("of", block(blocks)).withColumn("by", every(query_blocks))
    sought = asked.withColumn("by", block(query_blocks)).withColumn("of", every(blocks))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(block):
            index = SortedProjections(block["id"].to_numpy(), to_matrix(block["vector"]))
            for query_id, query in zip(queries["id"].to_pylist(), to_matrix(queries["vector"])):
                found += [(query_id, i, d) for i, d in zip(*index.nearest(query_id, query, count))]
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        sought.groupBy("of", "by")
        .cogroup(held.groupBy("of", "by"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
