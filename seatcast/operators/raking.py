"""Raking (iterative proportional fitting) of many small tables at once.

Each group (a poll date, a seat) holds a small table of cells, one per combination of
dimension levels. Groups are independent, so they are raked in parallel with a grouped
pandas function: Spark shuffles cells by group, and each task rakes its groups with
NumPy. A group is bounded by the number of cells, never by the data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ipf(seed: np.ndarray, targets: Sequence[np.ndarray], tol: float, max_iter: int) -> tuple[np.ndarray, int, bool]:
    """Scale ``seed`` so its one-dimensional margins match ``targets``, dimension by
    dimension in order, sweep after sweep.

    Stops after the first sweep whose largest absolute margin error is below ``tol``.
    If a sweep leaves the table exactly unchanged the remaining sweeps cannot change it
    either, so the loop ends early and reports ``max_iter`` sweeps, not converged.
    A slice whose current total is zero stays zero.
    """
    table = seed.astype(float).copy()
    axes = list(range(table.ndim))
    error = np.inf
    for sweep in range(1, max_iter + 1):
        before = table.copy()
        for d, target in enumerate(targets):
            other = tuple(a for a in axes if a != d)
            current = table.sum(axis=other)
            factor = np.divide(target, current, out=np.zeros_like(current), where=current > 0)
            shape = [1] * table.ndim
            shape[d] = -1
            table = table * factor.reshape(shape)
        error = max(float(np.max(np.abs(table.sum(axis=tuple(a for a in axes if a != d)) - t)))
                    for d, t in enumerate(targets))
        if error < tol:
            return table, sweep, True
        if np.array_equal(table, before):
            return table, max_iter, False
    return table, max_iter, bool(error < tol)


def rake(cells: DataFrame, group: Sequence[str], dims: Mapping[str, Sequence[str]], seed: str,
         targets: DataFrame | None = None, fixed_targets: Mapping[str, Mapping[str, float]] | None = None,
         tol: float = 1e-6, max_iter: int = 2000) -> DataFrame:
    """Rake every group's cells to its margins.

    ``cells``: group columns, one column per dimension (its level) and the ``seed``.
    Margins come either from ``targets`` (group columns, ``dimension``, ``level``,
    ``target``), cogrouped with the cells, or from ``fixed_targets`` shared by all groups.
    Returns group, dimension columns, ``p``, ``iterations`` and ``converged`` per cell.
    """
    dim_names = list(dims)
    levels = {d: list(v) for d, v in dims.items()}
    group = list(group)
    group_fields = [cells.schema[g] for g in group]
    out_schema = T.StructType(group_fields + [T.StructField(d, T.StringType()) for d in dim_names] + [
        T.StructField("p", T.DoubleType()), T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType())])

    def solve(cell_pdf: pd.DataFrame, margin_map: Mapping[str, Mapping[str, float]]) -> pd.DataFrame:
        shape = [len(levels[d]) for d in dim_names]
        seed_arr = np.zeros(shape)
        present = np.zeros(shape, dtype=bool)
        index = {d: {lv: i for i, lv in enumerate(levels[d])} for d in dim_names}
        rows = cell_pdf[dim_names + [seed]].itertuples(index=False)
        for *labels, value in rows:
            pos = tuple(index[d][lab] for d, lab in zip(dim_names, labels))
            seed_arr[pos] += 0.0 if value is None or pd.isna(value) else float(value)
            present[pos] = True
        tgt = [np.array([float(margin_map.get(d, {}).get(lv, 0.0)) for lv in levels[d]]) for d in dim_names]
        table, iterations, converged = ipf(seed_arr, tgt, tol, max_iter)
        first = cell_pdf.iloc[0]
        out = []
        for pos in zip(*np.nonzero(present)):
            labels = [levels[d][i] for d, i in zip(dim_names, pos)]
            out.append([first[g] for g in group] + labels + [float(table[pos]), int(iterations), bool(converged)])
        return pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    keep = cells.select(*group, *dim_names, seed).filter(_all_in(dim_names, levels))
    if fixed_targets is not None:
        fixed = {d: dict(v) for d, v in fixed_targets.items()}
        return keep.groupBy(*group).applyInPandas(lambda pdf: solve(pdf, fixed), out_schema)

    def solve_cogroup(cell_pdf: pd.DataFrame, target_pdf: pd.DataFrame) -> pd.DataFrame:
        if cell_pdf.empty:
            return pd.DataFrame(columns=[f.name for f in out_schema.fields])
        margin_map: dict[str, dict[str, float]] = {}
        for d, lv, t in target_pdf[["dimension", "level", "target"]].itertuples(index=False):
            margin_map.setdefault(d, {})[lv] = 0.0 if t is None or pd.isna(t) else float(t)
        return solve(cell_pdf, margin_map)

    tg = targets.select(*group, "dimension", "level", "target")
    return keep.groupBy(*group).cogroup(tg.groupBy(*group)).applyInPandas(solve_cogroup, out_schema)


def _all_in(dim_names, levels):
    cond = F.lit(True)
    for d in dim_names:
        cond = cond & F.col(d).isin(levels[d])
    return cond


def ipf_batch(seeds: np.ndarray, targets: Sequence[np.ndarray], tol: float,
              max_iter: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``ipf`` for a stack of tables at once: ``seeds`` has shape (B, *dims) and each
    ``targets[d]`` shape (B, len(dim d)). Every table follows exactly the stopping rule
    of ``ipf``; a table that has stopped is no longer touched. Returns the tables, the
    sweeps of each and whether each converged."""
    table = seeds.astype(float).copy()
    n = table.shape[0]
    ndim = table.ndim - 1
    iterations = np.full(n, max_iter, dtype=np.int64)
    converged = np.zeros(n, dtype=bool)
    active = np.ones(n, dtype=bool)
    for sweep in range(1, max_iter + 1):
        idx = np.nonzero(active)[0]
        if idx.size == 0:
            break
        t = table[idx]
        before = t.copy()
        for d, target in enumerate(targets):
            other = tuple(a + 1 for a in range(ndim) if a != d)
            current = t.sum(axis=other)
            tg = target[idx]
            factor = np.divide(tg, current, out=np.zeros_like(current), where=current > 0)
            shape = [idx.size] + [1] * ndim
            shape[d + 1] = -1
            t = t * factor.reshape(shape)
        error = np.zeros(idx.size)
        for d, target in enumerate(targets):
            other = tuple(a + 1 for a in range(ndim) if a != d)
            error = np.maximum(error, np.max(np.abs(t.sum(axis=other) - target[idx]), axis=1))
        table[idx] = t
        done = error < tol
        stuck = ~done & np.all((t == before).reshape(idx.size, -1), axis=1)
        iterations[idx[done]] = sweep
        converged[idx[done]] = True
        active[idx[done | stuck]] = False
    return table, iterations, converged


def rake_rows(df: DataFrame, keys: Sequence[str], dims: Mapping[str, Sequence[str]], seed: str,
              margins: str, tol: float = 1e-6, max_iter: int = 2000) -> DataFrame:
    """Rake one small table per row, many rows per task.

    Each row carries its own table: ``seed`` is an array of the cells in row-major order
    over ``dims`` and ``margins`` the targets of every dimension, concatenated in the
    order of ``dims``. Rows are raked where they lie (no shuffle), a whole Arrow batch at
    a time with ``ipf_batch``. Returns ``keys``, one column per dimension, ``p``,
    ``iterations`` and ``converged``, one row per cell.
    """
    keys = list(keys)
    dim_names = list(dims)
    sizes = [len(dims[d]) for d in dim_names]
    n_cells = int(np.prod(sizes))
    key_fields = [df.schema[k] for k in keys]
    packed = T.StructType(key_fields + [T.StructField("_p", T.ArrayType(T.DoubleType())),
                                        T.StructField("iterations", T.IntegerType()),
                                        T.StructField("converged", T.BooleanType())])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            seeds = np.stack([np.asarray(s, dtype=float) for s in pdf[seed]]).reshape([len(pdf), *sizes])
            flat = np.stack([np.asarray(m, dtype=float) for m in pdf[margins]])
            bounds = np.cumsum([0, *sizes])
            targets = [flat[:, bounds[i]:bounds[i + 1]] for i in range(len(sizes))]
            table, iterations, converged = ipf_batch(seeds, targets, tol, max_iter)
            out = pdf[keys].copy()
            out["_p"] = list(table.reshape(len(pdf), n_cells))
            out["iterations"] = iterations.astype("int32")
            out["converged"] = converged
            yield out

    raked = df.select(*keys, seed, margins).mapInPandas(solve, packed)
    cells = raked.select(*keys, "iterations", "converged", F.posexplode("_p").alias("_cell", "p"))
    labelled = []
    stride = n_cells
    for d, size in zip(dim_names, sizes):
        stride //= size
        position = (F.floor(F.col("_cell") / F.lit(stride)) % F.lit(size)).cast("int")
        labelled.append(F.element_at(F.array(*[F.lit(v) for v in dims[d]]), position + 1).alias(d))
    return cells.select(*keys, *labelled, "p", "iterations", "converged")
