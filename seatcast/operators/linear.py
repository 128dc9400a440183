"""Least squares on categorical designs from cell-level sufficient statistics.

A design built from dummy columns has one distinct row per cell (combination of
levels). Spark reduces the fit rows to (cell, n, sum y, sum y^2) with a partial
aggregation; only those cells reach the driver, however many rows there are. The fit is
then exact: with X_c = sqrt(n) x and y_c = sum(y)/sqrt(n), the cell system has the
same X'X, X'y and singular values as the full design, so the minimum-norm solution,
rank and standard errors match a fit on every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    n: int
    rank: int
    rss: float
    tss: float
    df_resid: int
    cells: pd.DataFrame = field(repr=False, default=None)

    @property
    def r_squared(self) -> float | None:
        return None if not self.tss else 1.0 - self.rss / self.tss

    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.terms, self.coef.tolist()))


def cell_statistics(df: DataFrame, factors: Sequence[str], label: str) -> pd.DataFrame:
    """(factor levels..., n, sy, syy) per cell, computed on the executors."""
    y = F.col(label).cast("double")
    return (df.groupBy(*factors)
              .agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
              .toPandas())


def fit_cells(cells: pd.DataFrame, terms: Sequence[str], design: Callable[[pd.Series], Sequence[float]],
              rcond: float = 1e-10, centered_tss: bool = True) -> OlsFit:
    """Minimum-norm least squares from cell statistics.

    ``design(row)`` gives the design row of a cell. Singular values below ``rcond``
    times the largest count as zero; the residual variance divides by n - rank.
    """
    cells = cells.reset_index(drop=True)
    n_c = cells["n"].to_numpy(dtype=float)
    sy = cells["sy"].to_numpy(dtype=float)
    syy = cells["syy"].to_numpy(dtype=float)
    x = np.array([list(design(row)) for _, row in cells.iterrows()], dtype=float).reshape(len(cells), len(terms))
    root = np.sqrt(n_c)
    xw = x * root[:, None]
    yw = np.divide(sy, root, out=np.zeros_like(sy), where=root > 0)
    u, s, vt = np.linalg.svd(xw, full_matrices=False)
    keep = s > rcond * (s.max() if s.size else 0.0)
    rank = int(keep.sum())
    s_inv = np.zeros_like(s)
    s_inv[keep] = 1.0 / s[keep]
    coef = vt.T @ (s_inv * (u.T @ yw))
    fitted = x @ coef
    rss = float(np.sum(syy - 2.0 * fitted * sy + n_c * fitted ** 2))
    rss = max(rss, 0.0)
    n = int(n_c.sum())
    df_resid = n - rank
    s2 = rss / df_resid if df_resid > 0 else float("nan")
    cov = (vt.T * (s_inv ** 2)) @ vt
    std_err = np.sqrt(np.maximum(np.diag(cov) * s2, 0.0))
    mean = sy.sum() / n if n else 0.0
    tss = float(syy.sum() - n * mean ** 2) if centered_tss else float(syy.sum())
    out_cells = cells.copy()
    out_cells["fitted"] = fitted
    return OlsFit(list(terms), coef, std_err, n, rank, rss, tss, df_resid, out_cells)


def dummy_design(columns: Sequence[tuple[str, str]], intercept: bool = False) -> Callable[[pd.Series], list[float]]:
    """Design row from (factor, level) pairs: 1.0 where the cell's factor has that level."""
    def row(cell: pd.Series) -> list[float]:
        out = [1.0] if intercept else []
        out.extend(1.0 if cell[f] == lv else 0.0 for f, lv in columns)
        return out
    return row


def fit_metrics(fit: OlsFit) -> dict[str, float]:
    """MSE, RMSE and the root of the summed squared errors of a fit on its own rows."""
    mse = fit.rss / fit.n if fit.n else float("nan")
    return {"n": fit.n, "mse": mse, "rmse": float(np.sqrt(mse)), "root_sum_sq": float(np.sqrt(fit.rss))}
