"""Whitening of embeddings: uncorrelated components of equal spread.

Entries are first rounded down to multiples of a small step, so every sum over the
vectors is a sum of whole numbers: exact, and the same whichever tasks run first or
again.  Spark adds up means and centred products; what reaches the driver grows with the
square of the dimension only.  There the scatter is split by a pivoted Cholesky
factorisation, and rotations that make the factor's columns orthogonal turn them into
the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

_EXACT = 2**53  # whole numbers below it are exact in floating point
_WHOLE = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """What `fit_whitening` learns.  The axes are columns, by falling eigenvalue."""

    steps: float
    count: int
    center: np.ndarray  #: Rounded means, in steps.
    rest: np.ndarray  #: Sums over all vectors of entry - center, each below `count`.
    eigenvalues: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.center)

    def offsets(self, steps: np.ndarray) -> np.ndarray:
        """Distances from the mean, in steps."""
        return (steps - self.center) - self.rest / max(self.count, 1)

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.offsets(steps) @ (self.axes / np.sqrt(self.eigenvalues))

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Exact sums over the entries of (count * entry - total) squared."""
        away = steps - self.center
        rest = self.rest.astype(object)
        reach = int(np.abs(away).max(initial=0))
        if self.dimension * max(reach, 1) * max(reach, self.count) >= 2**63:
            away = away.astype(object)
        squares, products = (away * away).sum(axis=1).tolist(), (away @ self.rest.astype(away.dtype)).tolist()
        last = int((rest * rest).sum())
        return [self.count**2 * int(a) - 2 * self.count * int(b) + last for a, b in zip(squares, products, strict=True)]


def _usable(column: pa.Array, steps: float, dimension: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector (or only `dimension`): rows without gaps, and their entries in steps."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]) if dimension is None else [dimension]:
        rows = np.flatnonzero(lengths == length)
        if not len(rows) or not length:
            continue
        entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        whole = np.floor(entries * steps)
        good = (np.abs(whole) < _EXACT).all(axis=1)  # also false for NaN
        yield rows[good], whole[good].astype(np.int64)


def _products(away: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two entries, as Python integers."""
    if int(np.abs(away).max(initial=0)) ** 2 * len(away) < _EXACT:
        wide = away.astype(np.float64)
        return (wide.T @ wide).astype(np.int64).astype(object)
    wide = away.astype(object)
    return wide.T @ wide


def _totals(vectors: DataFrame, column: str, steps: float) -> tuple[int, np.ndarray]:
    """How many usable vectors the most frequent length has (on a tie the longer), and their sums."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, whole in _usable(batch.column(0), steps):
                count, total = found.get(whole.shape[1], (0, 0))
                found[whole.shape[1]] = count + len(whole), total + whole.astype(object).sum(axis=0)
        for length, (count, total) in found.items():
            if count:
                columns = [pa.array(np.full(length, length)), pa.array(np.arange(length)), pa.array(np.full(length, count)), pa.array(list(map(Decimal, total)), _WHOLE)]
                yield pa.RecordBatch.from_arrays(columns, ["length", "place", "n", "total"])

    parts = vectors.select(column).mapInArrow(add, "length long, place long, n long, total decimal(38,0)")
    sums = parts.groupBy("length", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if not sums:
        return 0, np.zeros(0, object)
    count, length = max((row.n, row.length) for row in sums)
    return count, np.array([int(row.total) for row in sorted(sums, key=lambda row: row.place) if row.length == length], object)


def _scatter(vectors: DataFrame, column: str, steps: float, center: np.ndarray) -> np.ndarray:
    """Exact sums over the usable vectors of the products of every two centred entries."""
    size = len(center)
    one, other = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, whole in _usable(batch.column(0), steps, size):
                total = total + _products(whole - center)
        if isinstance(total, np.ndarray):
            values = pa.array(list(map(Decimal, total[one, other])), _WHOLE)
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), values], ["one", "other", "total"])

    parts = vectors.select(column).mapInArrow(add, "one long, other long, total decimal(38,0)")
    scatter = np.zeros((size, size), object)
    for row in parts.groupBy("one", "other").agg(F.sum("total").alias("total")).collect():
        scatter[row.one, row.other] = scatter[row.other, row.one] = int(row.total)
    return scatter


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T = matrix (symmetric, no negative eigenvalue) and as many columns as its rank.

    The largest remaining diagonal entry goes first.  With the rows in that order L is
    triangular; they are returned in the order of `matrix`.
    """
    left = np.diag(matrix).astype(float)
    factor = np.zeros_like(matrix, dtype=float)
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    for step in range(len(left)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :step]
        column = (matrix[:, pivot] - factor[:, :step] @ factor[pivot, :step]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0  # earlier pivots
        factor[:, step] = column
        left -= column * column
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns of `factor` until all are orthogonal, longest first (one-sided Jacobi).

    A sweep meets every pair of columns once, in rounds of pairs that do not overlap.
    """
    count = factor.shape[1]
    rows = np.vstack([factor.T, np.zeros((count % 2, len(factor)))])  # an even number, each contiguous
    ring = np.arange(len(rows))
    for _ in range(sweeps if count > 1 else 0):
        largest = 0.0
        for _ in range(len(rows) - 1):
            one, other = ring[: len(ring) // 2], ring[: len(ring) // 2 - 1 : -1]
            a, b = rows[one], rows[other]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            scale = np.sqrt(aa * bb)
            open_pairs = np.abs(ab) > np.finfo(float).eps * scale
            if open_pairs.any():
                largest = max(largest, float((np.abs(ab[open_pairs]) / scale[open_pairs]).max()))
                half = (bb - aa) / (2 * np.where(open_pairs, ab, 1))
                tangent = np.where(open_pairs, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                rows[one], rows[other] = cosine[:, None] * a - sine[:, None] * b, sine[:, None] * a + cosine[:, None] * b
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if largest < 1e-15 * len(rows):
            break
    rows = rows[np.argsort(-(rows * rows).sum(axis=1), kind="stable")[:count]]
    return rows.T


def fit_whitening(vectors: DataFrame, column: str = "embedding", steps: float = 64, components: int = 32) -> Whitening:
    """Learn mean and components from all usable vectors, with their entries in units of 1 / `steps`."""
    count, totals = _totals(vectors, column, steps)
    center = np.array([int(total) // count for total in totals], np.int64)
    rest = totals - center.astype(object) * count
    if not count:
        return Whitening(steps, 0, center, center, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    # Products around the rounded mean, then moved to the mean itself: still whole numbers.
    exact = _scatter(vectors, column, steps, center) * count - np.outer(rest, rest)
    covariance = np.array([[int(entry) / count**2 for entry in row] for row in exact])
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns * columns).sum(axis=0)
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    kept = slice(min(components, len(values)))
    return Whitening(steps, count, center, rest.astype(np.int64), values[kept], (columns / np.sqrt(values))[:, kept], explained[kept])


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest difference between the covariance of all whitened vectors and the identity."""
    size = len(model.eigenvalues)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, whole in _usable(batch.column(0), model.steps, model.dimension):
                white = model.project(whole)
                total += white.T @ white
        one, other = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (one, other, total)], ["one", "other", "total"])

    if not size:
        return 0.0
    parts = vectors.select(column).mapInArrow(add, "one long, other long, total double")
    covariance = F.sum("total") / F.lit(model.count)
    entries = parts.groupBy("one", "other").agg(covariance.alias("value"))
    return entries.agg(F.max(F.abs(F.col("value") - F.when(F.col("one") == F.col("other"), 1.0).otherwise(0.0)))).first()[0]


def apply_whitening(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add `whitened` (one number per component) and `deviation`, replacing such columns.

    `deviation` is the exact sum of (n * entry - total) squared over a vector's entries in
    steps.  Rows whose vector is NULL, has NULL or non-finite entries, entries of 2**53
    steps or more, or another length than most have no result and are left out.  Repeated
    rows all stay.
    """
    vectors = vectors.drop("whitened", "deviation")
    schema = StructType([*vectors.schema.fields, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])
    place = vectors.columns.index(column)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, whole in _usable(batch.column(place), model.steps, model.dimension):
                white = model.project(whole)
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                added = [pa.ListArray.from_arrays(ends, white.ravel()), pa.array(list(map(Decimal, model.deviations(whole))), _WHOLE)]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *added], names=schema.names)

    return vectors.mapInArrow(whiten, schema)
