"""Whitening of embeddings from an exact covariance.

Components are rounded to whole steps, so every sum over the corpus is a sum of
integers. The cross-products come from bit planes: bit ``p`` of one dimension,
taken over 64 rows, is one machine word, and the ones in the AND of two such
words count the rows in which both bits are set. Weighted by the bits' places,
these counts add up to the exact scatter matrix, whatever the order of rows or
the division into tasks. It is centred as integers, so nothing is lost where
the mean is large against the spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

STEPS, SHIFT = 64, 1_000_000


def whole_steps(vector: Column) -> Column:
    """A vector in whole steps of 1/64, moved up by a million; null if it or a component is null or not finite."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    return F.when(~broken & (F.size(vector) > 0), steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension_sums(steps: DataFrame) -> DataFrame:
    """``place, low, high, total, n`` for each dimension of ``steps (steps array<long>)``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                columns = (np.arange(x.shape[1]), x.min(axis=0), x.max(axis=0), x.sum(axis=0), np.full(x.shape[1], len(x)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["place", "low", "high", "total", "n"])

    parts = steps.mapInArrow(measure, "place long, low long, high long, total long, n long")
    return parts.groupBy("place").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"), F.sum("n").alias("n"))


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words of 64 rows for each bit and column of ``values``, all of them at least 0."""
    rows, columns = values.shape
    planes = np.zeros((bits, columns, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        planes[bit, :, : -(-rows // 8)] = np.packbits(((values >> bit) & 1).astype(bool), axis=0).T
    return planes.view(np.uint64)


def common_ones(steps: DataFrame, low: np.ndarray, bits: int) -> DataFrame:
    """``a, b, weight, ones``: how many pairs of set bits of dimensions ``a`` and ``b`` weigh ``2 ** weight`` together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones = np.zeros((2 * bits, len(low), len(low)), np.int64)
        for batch in batches:
            planes = bit_planes(_matrix(batch.column(0)) - low, bits)
            for bit, a in np.argwhere(planes.any(axis=2)):
                ones[bit : bit + bits, a] += np.bitwise_count(planes & planes[bit, a]).sum(axis=2, dtype=np.int64)
        weight, a, b = np.nonzero(ones)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "weight": weight, "ones": ones[weight, a, b]})

    parts = steps.mapInArrow(count, "a long, b long, weight long, ones long")
    return parts.groupBy("a", "b", "weight").agg(F.sum("ones").alias("ones"))


@dataclass
class Whitening:
    """A fitted transform: ``(x - total / n) @ axes / sqrt(spread)`` for vectors in whole steps above ``low``."""

    n: int
    low: np.ndarray
    total: np.ndarray
    bits: int
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(steps: DataFrame, components: int = 16) -> Whitening | None:
    """The leading axes of ``steps (steps array<long>)``, largest spread first; none for an empty table.

    Only numbers for each pair of dimensions come to the driver. Axes without
    spread, up to the rounding of the decomposition, are left out.
    """
    sums = dimension_sums(steps).orderBy("place").collect()
    if not sums:
        return None
    n, low = sums[0]["n"], np.array([row["low"] for row in sums])
    bits = max(1, max(row["high"] - row["low"] for row in sums).bit_length())
    total = [row["total"] - n * row["low"] for row in sums]
    scatter = [[-n_a * n_b for n_b in total] for n_a in total]
    for row in common_ones(steps, low, bits).toLocalIterator():
        scatter[row["a"]][row["b"]] += n * row["ones"] << row["weight"]
    covariance = np.array([[value / n**2 for value in line] for line in scatter])
    trace = sum(scatter[i][i] for i in range(len(low))) / n**2
    spread, axes = np.linalg.eigh(covariance)
    kept = np.flatnonzero(spread > trace * len(low) * np.finfo(float).eps)[::-1][:components]
    spread, axes = spread[kept], axes[:, kept]
    scaled = axes / np.sqrt(spread)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, low, np.array(total), bits, axes, spread, spread / trace if trace else spread, float(error))


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every vector and leading component.

    The transform is fitted on the different vectors, ``n`` of them, each taken
    once; all vectors are transformed. ``deviation`` is ``n ** 2`` times a
    vector's squared distance from their mean, as an exact integer, or null
    where a long can't hold it. ``explained`` is the component's share of the
    whole variance, and ``identity_error`` the largest error in the covariance
    of the whitened vectors.

    Vectors that are null or empty or hold null, NaN or infinite components are
    left out; the others must have the same length. Components without any
    variance have no rows, so equal vectors alone give an empty table. Repeated
    rows and null ids are kept, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_steps(F.col(vector_col)).alias("steps")).where("steps is not null")
    fitted = fit_whitening(materialize(rows.select("steps").distinct(), "distinct-vectors"), components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], columns)
    model = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        count = len(m.spread)
        fits = len(m.low) * (m.n << m.bits) ** 2 < 1 << 63
        for batch in batches:
            if not len(batch):
                continue
            centred = (_matrix(batch.column(1)) - m.low).astype(int if fits else object) * m.n - m.total
            deviation = [d if d < 1 << 63 else None for d in (centred**2).sum(axis=1).tolist()]
            whitened = (centred / m.n).astype(float) @ m.axes / np.sqrt(m.spread)
            every = np.repeat(np.arange(len(batch)), count)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column(0).take(pa.array(every)),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(batch)), pa.int32()),
                    "n": np.full(len(every), m.n),
                    "deviation": pa.array(deviation, pa.int64()).take(pa.array(every)),
                    "whitened": whitened.ravel(),
                    "explained": np.tile(m.explained, len(batch)),
                    "identity_error": np.full(len(every), m.identity_error),
                }
            )

    return rows.mapInArrow(run, columns)
