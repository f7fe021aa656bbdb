"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Spark sums the covariance matrix over all vectors; the driver only sees that
matrix, whose size depends on the vectors' length alone.  Its leading
eigenvalues are found by slicing the spectrum: the signs in an LDLᵀ
factorisation of the shifted matrix say how many eigenvalues lie above the
shift, so halving intervals separates each one from its neighbours.  Rayleigh
quotient iteration then converges to its eigenvector, and a last count proves
that no eigenvalue was skipped or taken twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Rounding of double precision, relative to the matrix's size.
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = np.array(matrix, dtype=float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of LDLᵀ."""
    tiny = EPS * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) ** 2 * EPS + np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = d - shifts - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get any orthonormal vectors of their common space.
    """
    n = len(matrix)
    count = min(count, n)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not count or scale == 0:
        return np.zeros(count), np.eye(count, n)
    diagonal, beside = tridiagonal(matrix)
    above = lambda shifts: count_above(diagonal, beside, shifts)
    rank = np.arange(count)
    low, high = np.full(count, -1.01 * scale), np.full(count, 1.01 * scale)
    finest = 8 * n * EPS * scale

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        more = above(middle) > rank[which]
        low[which], high[which] = np.where(more, middle, low[which]), np.where(more, high[which], middle)

    while len(open_ := rank[(above(low) - above(high) > 1) & (high - low > finest)]):
        halve(open_)
    values, vectors = np.zeros(count), np.zeros((count, n))
    rng = np.random.default_rng(7)
    for k in rank:
        found = vectors[:k]
        while True:
            value, vector, left = (low[k] + high[k]) / 2, rng.normal(size=n), np.inf
            for step in range(20):
                shift = value
                while True:
                    try:
                        vector = np.linalg.solve(matrix - shift * np.eye(n), vector)
                        break
                    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                        shift += EPS * scale
                for _ in range(2):
                    vector -= found.T @ (found @ vector)
                vector /= np.linalg.norm(vector)
                image = matrix @ vector
                before, left = left, np.linalg.norm(image - (vector @ image) * vector)
                if step > 1 and left <= finest and left > before / 2:
                    break
                if step:  # the first solve only turns the random start towards the slice
                    value = vector @ image
            value = vector @ image
            # Certify the number: k eigenvalues are greater, and this one is the next.
            over = above(np.array([value - finest, value + finest]))
            if over[0] > k >= over[1] or high[k] - low[k] <= finest:
                break
            halve(rank[k : k + 1])
        values[k], vectors[k] = value, vector
    return values, vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    count: int  # vectors that it was fitted on
    mean: np.ndarray
    axes: np.ndarray  # unit eigenvectors as rows, strongest first
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Share of all variance that each component has."""
        return self.variances / self.total_variance

    def components(self, vector: Column) -> Column:
        """The whitened components of a vector of the fitted length, as an array."""
        mean, turn = self.mean, (self.axes / np.sqrt(self.variances)[:, None]).T

        @F.arrow_udf(ArrayType(DoubleType()))
        def whiten(vectors: pa.Array) -> pa.Array:
            out = (_matrix(vectors) - mean) @ turn if len(vectors) else np.zeros((0, turn.shape[1]))
            ends = np.arange(len(out) + 1, dtype=np.int32) * turn.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

        return whiten(vector)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(False))


def covariance(vectors: DataFrame, column: str, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance matrix (divisor ``count``) of an array column, centred on ``mean`` before multiplying."""
    upper = np.triu_indices(len(mean))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.record_batch([pa.array([total[upper]], pa.list_(pa.float64()))], ["products"])

    # Each partition sends one sum per pair of dimensions, whatever its number of vectors.
    parts = vectors.select(F.col(column).cast("array<double>")).mapInArrow(products, "products array<double>")
    sums = parts.select(F.posexplode("products").alias("at", "part")).groupBy("at").agg(F.sum("part").alias("total")).toArrow()
    out = np.zeros((len(mean), len(mean)))
    at = sums["at"].to_numpy()
    out[upper[0][at], upper[1][at]] = sums["total"].to_numpy() / count
    return np.triu(out) + np.triu(out, 1).T


def fit(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit on all usable vectors of the column's most common length (of equally common ones the greatest).

    Components without variance, beyond rounding, are left out: fewer than
    ``components`` remain if the vectors are short or lie in fewer dimensions.
    Without a usable vector there is no model.
    """
    good = vectors.where(usable(F.col(column))).select(F.col(column).cast("array<double>").alias("v"))
    sums = good.select(F.size("v").alias("length"), F.posexplode("v").alias("at", "x")) \
        .groupBy("length", "at").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    # One row for each dimension of the most common length.
    best = sums.groupBy("length").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("length")).limit(1)
    rows = sums.join(F.broadcast(best.select("length")), "length").orderBy("at").toArrow()
    if not len(rows):
        return None
    count = int(rows["n"][0].as_py())
    mean = rows["total"].to_numpy() / count
    matrix = covariance(good.where(F.size("v") == len(mean)), "v", mean, count)
    values, axes = leading_eigenpairs(matrix, components)
    kept = values > len(mean) * EPS * max(np.trace(matrix), 0)
    return Whitening(count, mean, axes[kept], values[kept], float(np.trace(matrix)))


def identity_error(model: Whitening, vectors: DataFrame, column: str) -> float:
    """Largest absolute difference of the whitened vectors' covariance from the identity matrix, measured on all of them."""
    size = len(model.variances)
    if not size:
        return 0.0
    good = vectors.where(usable(F.col(column)) & (F.size(column) == len(model.mean)))
    white = good.select(model.components(F.col(column).cast("array<double>")).alias("w"))
    return float(np.abs(covariance(white, "w", np.zeros(size), model.count) - np.eye(size)).max())
