"""Boosted trees on planted data, the settings search's ranges, and strict number texts."""

from __future__ import annotations

import dataclasses
import random
import time

import numpy as np
import pytest

from seatcast.functions.scalar import age_number, decimal_or_null
from seatcast.models import search


def _seats(n: int = 120) -> search.SmallTable:
    """Made-up rows whose target rises in steps with two of six features."""
    draw = np.random.default_rng(6)
    x = draw.random((n, 6))
    x[draw.random(n) < 0.1, 5] = np.nan
    y = (x[:, 0] > 0.5) + 0.5 * (x[:, 1] > 0.3) + draw.normal(0, 0.05, n)
    return search.SmallTable(search.binned(x), y, np.ones(n), np.arange(n) % 4)


def test_first_split_is_the_best_of_all():
    table = _seats()
    rows, residual = np.arange(0, 120, 2), table.target - table.target.mean()
    leaf = search.leaves(table.bins, residual, table.weight, rows, 1)

    def error(side: np.ndarray) -> float:
        return sum(((residual[rows][part] - residual[rows][part].mean()) ** 2).sum() for part in (side, ~side) if part.any())

    options = [error(table.bins[rows, f] > cut) for f in range(6) for cut in range(search.BINS)]
    assert error(leaf[rows] == 1) == pytest.approx(min(options))


def test_a_fit_that_went_on_equals_one_that_never_stopped():
    table = _seats()
    settings = {"trial": 3, "learning_rate": 0.2, "max_depth": 3, "subsample": 0.7, "colsample": 0.8}
    whole = table.grow(1, settings, table.start(1), range(60), 5)
    part = table.grow(1, settings, table.grow(1, settings, table.start(1), range(25), 5), range(25, 60), 5)
    assert np.array_equal(whole, part)
    assert table.error(1, whole) < 0.5 * table.error(1, table.start(1))
    changed = dataclasses.replace(table, target=np.where(table.fold == 1, 99.0, table.target))
    assert np.array_equal(changed.grow(1, settings, changed.start(1), range(10), 5), table.grow(1, settings, table.start(1), range(10), 5))


def test_numbers_followed_by_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("45\n",), ("45",)], "v string")
    found = df.select(age_number("v").alias("a"), decimal_or_null("v").alias("d")).collect()
    assert [tuple(r) for r in found] == [(None, None), (45.0, 45.0)]
