"""Whitening of vectors: projection on their leading principal components, each scaled to variance 1.

Sums and the covariance are aggregated on the executors. What reaches the driver is a square
matrix as wide as a vector, whose eigenvectors are found there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the first eigenvalue below which a component is rounding error.
NO_VARIANCE = 1e-11
#: Share of the spectrum within which neighbouring eigenvalues form a cluster.
CLUSTER = 1e-3


def usable(vector: Column) -> Column:
    """True for a vector that isn't null and has no null or non-finite entry."""
    bad = F.exists(vector.cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis of a symmetric matrix, by Householder reflections."""
    a, size = np.array(matrix, float), len(matrix)
    basis = np.eye(size)
    for k in range(size - 2):
        column = a[k + 1:, k].copy()
        length = np.linalg.norm(column)
        if length == 0:
            continue
        mirror = column.copy()
        mirror[0] += math.copysign(length, column[0])
        mirror /= np.linalg.norm(mirror)
        image = a[k + 1:, k + 1:] @ mirror
        image -= (mirror @ image) * mirror
        a[k + 1:, k + 1:] -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = -math.copysign(length, column[0])
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvalues of a tridiagonal matrix below each value: the sign changes of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - values
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = d - values - e * e / np.where(np.abs(pivot) < tiny, tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, all bisected at once until no double lies between the bounds."""
    radius = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(k, (diagonal - radius).min() - 1e-300)
    high = np.full(k, (diagonal + radius).max() * (1 + 1e-15) + 1e-300)
    place = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low < 1e-17 * np.abs(high).max())):
            return middle
        above = count_below(diagonal, off, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; zero pivots become ``tiny``."""
    size = len(diagonal)
    main, upper, far = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * size
    x = right.tolist()
    for i in range(size - 1):
        below, next_main, next_upper = float(off[i]), main[i + 1], upper[i + 1]
        if abs(below) > abs(main[i]):
            main[i], below = below, main[i]
            upper[i], next_main = next_main, upper[i]
            far[i], next_upper = next_upper, 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = below / (main[i] or tiny)
        main[i + 1], upper[i + 1] = next_main - factor * upper[i], next_upper - factor * far[i]
        x[i + 1] -= factor * x[i]
    for i in reversed(range(size)):
        rest = (upper[i] * x[i + 1] if i + 1 < size else 0.0) + (far[i] * x[i + 2] if i + 2 < size else 0.0)
        x[i] = (x[i] - rest) / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(x)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one in each row, by inverse iteration. Those of a
    cluster of close eigenvalues are made orthogonal to each other in every round."""
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0), 1e-300)
    tiny, draw = np.finfo(float).eps * scale, np.random.default_rng(1)
    found = np.zeros((len(values), len(diagonal)))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * scale:
            first = j
        vector = draw.normal(size=len(diagonal))
        for _ in range(rounds):
            vector = _solve(diagonal - value, off, vector / np.linalg.norm(vector), tiny)
            vector /= np.abs(vector).max()
            for _ in range(2):  # The second pass removes what rounding left of the first.
                vector -= found[first:j].T @ (found[first:j] @ vector)
        found[j] = vector / np.linalg.norm(vector)
    return found


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors, one in
    each row. Components without variance are left out, so there may be fewer than ``k``."""
    if not len(matrix) or not np.any(matrix):
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, off, basis = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(k, len(matrix)))
    values = values[values > NO_VARIANCE * values[0]]
    return values, eigenvectors(diagonal, off, values) @ basis.T


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _centred(table: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean. For integers the difference is exact before it is divided."""
    return (count * table - sums) / count if sums.dtype.kind == "i" else table - sums / count


def covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``count``, of a column of vectors of one length whose sums are known.
    Each task multiplies its centred rows and hands on one row for each dimension."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if len(batch):
                rows = _centred(_matrix(batch.column(0)), count, sums)
                total += rows.T @ rows
        if total.any():
            yield pa.record_batch({"i": pa.array(range(len(sums)), pa.int32()), "row": pa.array(total.tolist(), pa.list_(pa.float64()))})

    rows = (vectors.mapInArrow(products, "i int, row array<double>").groupBy("i")
            .agg(Summarizer.sum(array_to_vector("row")).alias("row")).collect())
    matrix = np.zeros((len(sums), len(sums)))
    for row in rows:
        matrix[row["i"]] = row["row"].toArray() / count
    return (matrix + matrix.T) / 2


@dataclass
class Whitening:
    """``count`` and ``sums`` of the fitted vectors, and their components by falling eigenvalue."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def fits(self, vector: Column) -> Column:
        """True for a usable vector of the fitted length."""
        return usable(vector) & (F.size(vector) == len(self.sums))

    def column(self, vector: Column) -> Column:
        """Each vector's whitened coordinates, as an array of doubles; null where ``fits`` is false."""
        count, sums = self.count, self.sums
        # The projection is as large as the vectors are wide, whatever their number.
        projection = (self.components / np.sqrt(self.values)[:, None]).T
        kept = F.when(self.fits(vector), vector)

        def run(column: pa.Array) -> pa.Array:
            known = column.drop_null()
            out = _centred(_matrix(known), count, sums) @ projection if len(known) else np.zeros((0, projection.shape[1]))
            sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), projection.shape[1], 0)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out.ravel()), mask=column.is_null())
        return F.arrow_udf(run, "array<double>")(kept)

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """Largest absolute entry of the whitened vectors' covariance minus the identity, measured on all rows."""
        if not len(self.values):
            return 0.0
        whitened = vectors.where(self.fits(F.col(column))).select(self.column(F.col(column)).alias("w"))
        found = covariance(whitened, self.count, np.zeros(len(self.values)))
        return float(np.abs(found - np.eye(len(found))).max())


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit on every usable vector of ``column``, an array of numbers.

    Vectors that are null, empty, or hold a null or non-finite entry are left out, and so are
    those of another length than most (of equally frequent lengths, the longest counts). Repeated
    rows count each time; other columns are ignored. Sums of integers are exact. With no usable vector, or with
    equal ones only, there is no component.
    """
    known = vectors.where(usable(F.col(column))).select(F.col(column).alias("v")).where(F.size("v") > 0)
    common = known.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    known = known.where(F.size("v") == common["size"])
    sums = np.array([r["s"] for r in known.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).orderBy("i").collect()])
    matrix = covariance(known, common["count"], sums)
    values, found = leading_components(matrix, components)
    return Whitening(common["count"], sums, values, found, float(np.trace(matrix)))
