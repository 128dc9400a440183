"""Multilevel logistic regression from cell counts.

Respondents with the same levels of all factors are one cell, so only the cells reach the
driver, however many respondents there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.functions.scalar import map_values

ROUNDS, NEWTON_STEPS = 200, 25


@dataclass
class MultilevelFit:
    """The log-odds are ``intercept`` plus one effect per factor. Null and unseen levels have
    no effect: they count as average."""

    intercept: float
    effects: dict[str, dict[str, float]]

    def probability(self) -> Column:
        total = F.lit(self.intercept)
        for factor, effects in self.effects.items():
            if effects:
                total = total + map_values(factor, effects, 0.0)
        return 1 / (1 + F.exp(-total))


def fit_multilevel(cells: pd.DataFrame, factors: Sequence[str]) -> MultilevelFit:
    """Fit ``cells``: the factors' levels, ``n`` respondents and ``sy`` of them with label 1.

    A factor's effects come from a normal distribution around 0 whose variance is estimated
    with them: levels with few respondents are drawn towards the average, and a factor
    that tells nothing loses its effects. Each round finds the likeliest effects for the present variances by
    Newton steps, then sets each variance to the mean square of its effects plus their uncertainty.
    Without respondents, every probability is a half.
    """
    names = [(f, level) for f in factors for level in sorted(cells[f].dropna().unique())]
    design = np.column_stack([np.ones(len(cells)), *[(cells[f] == level).to_numpy(float) for f, level in names]])
    n, hits = cells["n"].to_numpy(float), cells["sy"].to_numpy(float)
    owner = np.array([factors.index(f) for f, _ in names], int)
    variance, effects = np.ones(len(factors)), np.zeros(len(names) + 1)
    for _ in range(ROUNDS):
        # The intercept has a wide distribution of its own, which keeps it finite if all labels agree.
        penalty = np.concatenate([[1e-2], 1 / variance[owner]])
        for _ in range(NEWTON_STEPS):
            p = 1 / (1 + np.exp(-np.clip(design @ effects, -30, 30)))
            curve = (design.T * (n * p * (1 - p))) @ design + np.diag(penalty)
            step = np.linalg.solve(curve, design.T @ (hits - n * p) - penalty * effects)
            effects = effects + np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-8:
                break
        square = effects[1:] ** 2 + np.diag(np.linalg.inv(curve))[1:]
        found = np.array([square[owner == k].mean() if (owner == k).any() else 1.0 for k in range(len(factors))])
        done, variance = np.abs(found - variance).max() < 1e-6, np.maximum(found, 1e-6)
        if done:
            break
    by_factor: dict[str, dict[str, float]] = {f: {} for f in factors}
    for (f, level), effect in zip(names, effects[1:].tolist(), strict=True):
        by_factor[f][level] = effect
    return MultilevelFit(float(effects[0]), by_factor)
