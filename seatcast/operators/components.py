"""Principal components of tables with thousands of mostly empty columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Directions multiplied at a time beyond those wanted, and share of the first eigenvalue by which a component may be off.
EXTRA, TOLERANCE = 10, 1e-10


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and value of every entry of an array of ``(place, value)`` structs."""
    flat = column.flatten()
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), sizes), flat.field(0).to_numpy().astype(np.int64), flat.field(1).to_numpy()


def _times(row: np.ndarray, place: np.ndarray, value: np.ndarray, directions: np.ndarray, rows: int) -> np.ndarray:
    """Sparse rows times a dense matrix."""
    return np.stack([np.bincount(row, value * d[place], rows) for d in directions.T], axis=1)


def covariance_times(rows: DataFrame, mean: np.ndarray, count: int, directions: np.ndarray) -> np.ndarray:
    """The covariance matrix times some directions, without the matrix: every task adds up its rows'
    parts, and only columns that occur in them are handed on."""
    width = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape)
        for batch in batches:
            row, place, value = _entries(batch.column(0))
            image = _times(row, place, value, directions, len(batch))
            total += np.stack([np.bincount(place, value * x[row], width) for x in image.T], axis=1)
        held = np.flatnonzero(total.any(1))
        if len(held):
            yield pa.record_batch({"i": pa.array(held, pa.int32()), "row": pa.array(total[held].tolist(), pa.list_(pa.float64()))})

    found = rows.mapInArrow(run, "i int, row array<double>").groupBy("i").agg(Summarizer.sum(array_to_vector("row")).alias("row"))
    product = np.zeros(directions.shape)
    for r in found.collect():  # One row per column of the table.
        product[r["i"]] = r["row"].toArray() / count
    return product - np.outer(mean, mean @ directions)


@dataclass
class Components:
    """Column means, and unit loadings with one component in each column, by falling variance."""

    mean: np.ndarray
    loadings: np.ndarray

    def column(self, entries: Column) -> Column:
        """Each row's components as an array of doubles."""
        loadings, offset = self.loadings, self.mean @ self.loadings

        def run(column: pa.Array) -> pa.Array:
            found = _times(*_entries(column), loadings, len(column)) - offset if loadings.shape[1] else np.zeros((len(column), 0))
            return pa.array(found.tolist(), pa.list_(pa.float64()))
        return F.arrow_udf(run, "array<double>")(entries)


def fit_components(rows: DataFrame, entries: str, width: int, k: int, seed: int = 1) -> Components:
    """The ``k`` leading principal components of a table of ``width`` columns.

    ``entries`` is an array of structs of a column's number and its value; absent columns are 0. Directions are multiplied
    by the covariance again and again, each block made orthogonal to all before it, and the best components
    within their span are taken. This ends when those stop changing or nothing is left to span, at the latest
    after ``width`` directions. The driver holds a few hundred numbers per column, never a square matrix. Each component's
    largest loading is positive. There are fewer than ``k`` if the rows vary in fewer directions.
    """
    rows = rows.select(F.coalesce(entries, F.array()).cast("array<struct<place: int, value: double>>").alias("x"))
    count = rows.count()
    sums = rows.select(F.inline("x")).groupBy("place").agg(F.sum("value").alias("s")).collect()
    mean = np.zeros(width)
    for r in sums:
        mean[r["place"]] = r["s"] / count
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, min(width, k + EXTRA))))[0]
    span, images = np.zeros((width, 0)), np.zeros((width, 0))
    values, loadings = np.zeros(0), np.zeros((width, 0))
    while block.shape[1] and count:
        span, images = np.hstack([span, block]), np.hstack([images, covariance_times(rows, mean, count, block)])
        inner = span.T @ images
        values, within = np.linalg.eigh((inner + inner.T) / 2)
        values, within = values[::-1][:k], within[:, ::-1][:, :k]
        loadings = span @ within
        off = np.linalg.norm(images @ within - loadings * values, axis=0)
        if len(values) == k and off.max() <= TOLERANCE * max(values[0], 1e-300):
            break
        block, scale = images[:, -block.shape[1]:], np.abs(images).max(initial=0)
        for _ in range(2):  # The second pass removes what rounding left of the first.
            block = block - span @ (span.T @ block)
        block, size, _ = np.linalg.svd(block, full_matrices=False)
        block = block[:, size > 1e-13 * scale][:, :width - span.shape[1]]
        block -= span @ (span.T @ block)
        block = np.linalg.qr(block)[0] if block.shape[1] else block
    kept = loadings[:, values > 1e-14 * max(values.max(initial=0), 1e-300)]
    largest = np.abs(kept).argmax(0)
    return Components(mean, kept * np.where(kept[largest, np.arange(kept.shape[1])] < 0, -1, 1))
