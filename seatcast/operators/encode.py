"""Categorical encodings: one-hot columns and first-appearance factor codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.scalar import col_of


def discover_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted non-null levels of several columns in one distinct job. They become columns,
    so this is for closed questions, not for free text."""
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v"))
                                          for c in cols])).alias("p")).select("p.c", "p.v")
    rows = pairs.filter(F.col("v").isNotNull()).distinct().collect()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for c, v in rows:
        levels[c].append(v)
    for c in cols:
        levels[c].sort()
    return levels


def one_hot(df: DataFrame, cols: Sequence[str], levels: Mapping[str, Sequence[str]] | None = None,
            drop_first: bool = False, keep_source: bool = False, sep: str = "_") -> DataFrame:
    """One 0/1 column ``<col>_<level>`` per sorted level. A null answer is 0 everywhere,
    so non-response stays in the denominator of a later mean."""
    levels = dict(levels) if levels is not None else discover_levels(df, cols)
    new_cols: list[Column] = []
    for c in cols:
        lv = list(levels[c])[1:] if drop_first else list(levels[c])
        for v in lv:
            new_cols.append(F.col(f"`{c}`").cast("string").eqNullSafe(F.lit(v)).cast("int").alias(f"{c}{sep}{v}"))
    base = [F.col(f"`{c}`") for c in df.columns if keep_source or c not in cols]
    return df.select(*base, *new_cols)


def first_appearance_codes(df: DataFrame, value: str, order: Sequence[str | Column]) -> DataFrame:
    """Codes 0, 1, 2 ... for distinct non-null values in order of first appearance; -1
    for null. One row per distinct value with its code and row count.

    The number of distinct values is the size of the result, so ranking them uses one
    global ordering of the (small) per-value table.
    """
    from seatcast.operators.rank import global_rank
    first = (df.groupBy(value)
               .agg(F.min(F.struct(*[col_of(c) for c in order])).alias("_first"),
                    F.count(F.lit(1)).alias("n_rows")))
    nonnull = first.filter(F.col(value).isNotNull())
    ranked = global_rank(nonnull.select(value, "_first", "n_rows"), ["_first", value], "_code")
    coded = ranked.select(value, (F.col("_code") - 1).cast("int").alias("code"), "n_rows")
    nulls = first.filter(F.col(value).isNull()).select(value, F.lit(-1).alias("code"), "n_rows")
    return coded.unionByName(nulls)
