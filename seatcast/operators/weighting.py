"""Survey weights that make a sample match known population shares."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_factors(counts: np.ndarray, levels: Sequence[np.ndarray], targets: Sequence[np.ndarray],
                  tol: float, max_sweeps: int) -> np.ndarray | None:
    """Weight of each cell of a sample: the product of one positive factor per level.

    ``levels`` has each cell's level number in every dimension, ``targets`` the share wanted of every
    level. A sweep scales the levels of one dimension after the other to their targets. None if
    the shares are still off by more than ``tol`` after the last sweep, as happens when no factors can meet them.
    """
    share = counts / counts.sum()
    weight = np.ones(len(counts))
    for _ in range(max_sweeps):
        for level, target in zip(levels, targets, strict=True):
            held = np.bincount(level, share * weight, len(target))
            if not held.all():
                return None  # A factor has run down to zero.
            weight = weight * (target / held)[level]
        off = max(np.abs(np.bincount(level, share * weight, len(target)) - target).max()
                  for level, target in zip(levels, targets, strict=True))
        if off < tol:
            return weight if (weight > 0).all() else None
    return None


def rake_weights(rows: DataFrame, group: Sequence[str], targets: Mapping[str, Mapping[str, float]], out: str = "weight",
                 tol: float = 1e-10, max_sweeps: int = 20_000) -> DataFrame:
    """Weight the rows of every group so that they average 1 and meet the target shares.

    ``targets`` names the share of each level, by dimension column. Levels that a group lacks are left out
    of its targets, and the others scaled to add up to 1. Rows with a null in the group or a
    dimension, or with a level that has no target above 0, are left out. Where no factors exist that meet the
    shares, the group's weights are null.

    Rows stay where they are: only their counts by combination of levels are brought together, which
    the levels bound whatever the number of rows, and each row looks its combination up.
    """
    group, dims = list(group), list(targets)
    known = rows
    for dim in dims:
        known = known.filter(F.col(dim).isin([level for level, share in targets[dim].items() if share > 0]))
    cells = known.dropna(subset=group).groupBy(*group, *dims).agg(F.count(F.lit(1)).alias("n"))

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        levels, wanted = [], []
        for dim in dims:
            code, names = pd.factorize(frame[dim])
            share = np.array([targets[dim][name] for name in names], dtype=float)
            levels.append(code)
            wanted.append(share / share.sum())
        weight = level_factors(frame["n"].to_numpy(dtype=float), levels, wanted, tol, max_sweeps)
        return frame[[*group, *dims]].assign(**{out: np.nan if weight is None else weight})

    kept = ", ".join(f"`{c}` {cells.schema[c].dataType.simpleString()}" for c in [*group, *dims])
    weights = cells.groupBy(*group).applyInPandas(solve, f"{kept}, `{out}` double")
    weights = weights.withColumn(out, F.when(~F.isnan(out), F.col(out)))
    return known.drop(out).join(weights, [*group, *dims])
