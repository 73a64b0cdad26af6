"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Two passes over the vectors sum the mean and then the covariance, centred before it is
multiplied, so that a large common offset costs no digits.  The covariance has the
vectors' width on both sides, whatever their number, and is decomposed on the driver:
Householder reflections make it tridiagonal, Sturm counts bisect its leading eigenvalues,
and inverse iteration finds their vectors, kept orthogonal where eigenvalues lie close
together.  The components then travel to every task, which projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER_GAP = 1e-3
#: Directions with less than this share of the largest variance hold no data.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """``axes`` has one unit vector a row, ``variances`` the data's variance along each."""

    n: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ (self.axes.T / np.sqrt(self.variances))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is there, has finite entries only and the most frequent length.

    Of equally frequent lengths the greatest counts.  ``column`` becomes an array of doubles.
    """
    vector = F.col(column).cast("array<double>")
    sound = vectors.withColumn(column, vector).where(
        F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    lengths = sound.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.where(F.size(column) == (lengths["width"] if lengths else 0))


def _rows(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column of lists of equal length."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, partial, width: int) -> np.ndarray:
    """Sum over all rows of ``partial(matrix)``, an array of ``width`` numbers for each batch of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += partial(_rows(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int64()), pa.array(total)], names=["place", "value"])

    sums = vectors.select(column).mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(width)
    for place, value in sums.collect():
        out[place] = value
    return out


def covariance(vectors: DataFrame, column: str = "embedding") -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and population covariance of the vectors, which all have one length."""
    first = vectors.select(F.size(column)).first()
    width = first[0] if first else 0
    sums = _summed(vectors, column, lambda m: np.append(m.sum(0), len(m)), width + 1)
    n = int(sums[-1])
    mean = sums[:-1] / max(n, 1)

    def products(m: np.ndarray) -> np.ndarray:
        centred = m - mean
        return (centred.T @ centred).ravel()

    return n, mean, _summed(vectors, column, products, width * width).reshape(width, width) / max(n, 1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and basis ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    t, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        t[k + 1 :] -= 2 * np.outer(v, v @ t[k + 1 :])
        t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(t).copy(), np.diag(t, 1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative pivots of a Sturm sequence."""
    least = np.finfo(float).tiny * max(1.0, float((side**2).max(initial=0)))
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(int)
    for a, b in zip(diagonal[1:], side**2, strict=True):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = a - x - b / pivot
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection."""
    d = len(diagonal)
    radius = np.append(np.abs(side), 0) + np.append(0, np.abs(side))
    low, high = np.full(k, (diagonal - radius).min()), np.full(k, (diagonal + radius).max())
    high += np.abs(high) * 1e-12 + np.finfo(float).tiny
    below = d - 1 - np.arange(k)  # eigenvalues smaller than the wanted one
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        right = count_below(diagonal, side, middle) <= below
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    return (low + high) / 2


def _solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(t - shift) z = right`` for a tridiagonal ``t`` by elimination with row exchanges."""
    d = len(diagonal)
    main, upper, second, z = diagonal - shift, np.append(side, 0.0), np.zeros(d), right.copy()
    for i in range(d - 1):
        below, after, beyond = side[i], main[i + 1], upper[i + 1]
        if abs(below) > abs(main[i]):  # exchange rows i and i + 1
            main[i], below = below, main[i]
            upper[i], after = after, upper[i]
            second[i], beyond = beyond, 0.0
            z[i], z[i + 1] = z[i + 1], z[i]
        factor = below / main[i] if main[i] else 0.0
        main[i + 1], upper[i + 1] = after - factor * upper[i], beyond - factor * second[i]
        z[i + 1] -= factor * z[i]
    for i in range(d - 1, -1, -1):
        known = (upper[i] * z[i + 1] if i + 1 < d else 0.0) + (second[i] * z[i + 2] if i + 2 < d else 0.0)
        z[i] = (z[i] - known) / (main[i] if abs(main[i]) > least else least)
    return z


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (rows) of the falling eigenvalues ``values``, by inverse iteration."""
    scale = float(np.abs(values).max(initial=0)) or 1.0
    random = np.random.default_rng(0)
    found, cluster = np.zeros((len(values), len(diagonal))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * scale:
            cluster = k
        z = random.normal(size=len(diagonal))
        for _ in range(5):
            for _ in range(2):  # the second time removes what rounding left of the first
                z -= found[cluster:k].T @ (found[cluster:k] @ z)
            z = _solve_shifted(diagonal, side, value, z / np.linalg.norm(z), scale * 1e-16)
            z /= np.abs(z).max()
        for _ in range(2):
            z -= found[cluster:k].T @ (found[cluster:k] @ z)
        found[k] = z / np.linalg.norm(z)
    return found


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """The leading ``components`` of the vectors (see :func:`usable`), fewer if their data have fewer."""
    n, mean, matrix = covariance(vectors, column)
    k = min(components, len(mean))
    if not k or not matrix.any():
        return Whitening(n, mean, np.zeros((0, len(mean))), np.zeros(0), 0.0)
    diagonal, side, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, side, k)
    values = values[values > LEAST_VARIANCE * values[0]]
    return Whitening(n, mean, eigenvectors(diagonal, side, values) @ basis.T, values, float(np.trace(matrix)))


def whitened(vectors: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """``vectors`` with their components as the array ``name``, strongest first."""

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        return pd.Series(list(model.project(np.stack(batch.to_numpy())))) if len(batch) else pd.Series([], dtype=object)

    return vectors.withColumn(name, project(F.col(column)))


def identity_error(whitened_vectors: DataFrame, name: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, in its worst entry."""
    _, _, matrix = covariance(whitened_vectors, name)
    return float(np.abs(matrix - np.eye(len(matrix))).max(initial=0))
