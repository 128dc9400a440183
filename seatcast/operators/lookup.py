"""Lookups and joins with survey-data semantics.

* "Last row wins": where a key repeats in a lookup table, the row stored later wins,
  its nulls included. Storage order is an explicit column, never the order in which
  Spark happens to return rows.
* "Latest first appearance wins": among the distinct values a key takes, the one whose
  first appearance comes latest wins (A, B, A gives B).

No join here carries a broadcast hint: lookup tables are small in practice, but only
Spark knows their size at run time. With adaptive execution on, a side that turns out
small is broadcast, and a large one keeps the sort-merge plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.scalar import col_of


def last_by(df: DataFrame, key: Sequence[str], order: str | Column,
            values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that is last in ``order``."""
    order_name = order if isinstance(order, str) else None
    order = col_of(order)
    value_cols = [c for c in (values or df.columns) if c not in key and c != order_name]
    packed = F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_last")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def latest_first_appearance(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str | Column],
                            out: str | None = None) -> DataFrame:
    """Per key, the non-null ``value`` whose first appearance in ``order`` is latest;
    ties on that appearance go to the greater value.

    Two aggregations: the first position of each (key, value) pair, then the pair with
    the greatest first position per key. Both run with map-side partial aggregation.
    """
    out = out or value
    first = (df.filter(F.col(value).isNotNull())
               .groupBy(*key, value)
               .agg(F.min(F.struct(*[col_of(c) for c in order])).alias("_first")))
    return first.groupBy(*key).agg(F.max_by(F.col(value), F.struct("_first", value)).alias(out))


def lookup_join(probe: DataFrame, lookup: DataFrame, probe_key: Sequence[str], lookup_key: Sequence[str],
                null_safe: bool = False) -> DataFrame:
    """Left join that keeps every probe row exactly once (the lookup must be unique on
    its key). ``null_safe`` matches null keys to each other."""
    if null_safe:
        cond = [probe[p].eqNullSafe(lookup[k]) for p, k in zip(probe_key, lookup_key)]
    else:
        cond = [probe[p] == lookup[k] for p, k in zip(probe_key, lookup_key)]
    joined = probe.join(lookup, cond, "left")
    drop = [lookup[k] for p, k in zip(probe_key, lookup_key)]
    for c in drop:
        joined = joined.drop(c)
    return joined


def rename_clashes(left: DataFrame, right: DataFrame, on: Sequence[str],
                   suffixes: tuple[str, str] = ("_x", "_y")) -> tuple[DataFrame, DataFrame]:
    """Give clashing non-key columns of two join inputs distinct suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    for c in clash:
        left = left.withColumnRenamed(c, c + suffixes[0])
        right = right.withColumnRenamed(c, c + suffixes[1])
    return left, right
