"""Exact order statistics by counting, without sorting the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares at which a range of values is cut, and the accuracy of the cuts. They set the number of passes, never the result.
CUTS, ACCURACY = [i / 32 for i in range(1, 32)], 1000


def _range_number(value: Column, edges: Sequence[float]) -> Column:
    """How many of the sorted edges lie below the value, found by halving."""
    if not edges:
        return F.lit(0)

    def search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(value <= F.lit(edges[middle]), search(first, middle)).otherwise(search(middle + 1, last))
    return search(0, len(edges))


def order_statistics(df: DataFrame, value: str, places: Iterable[int]) -> dict[int, float]:
    """The values at some places, from 0, of a column in rising order, as doubles; nulls are left out and
    NaN comes last. Places beyond the last value are missing from the result.

    Every pass counts the values in some ranges and finds cuts inside each. A range that holds a wanted place
    is cut further in the next pass, until the place falls on a range's least or greatest value. Each pass leaves
    about a thirtieth of the candidates, so a trillion rows take eight, and no row is shuffled.
    """
    values = df.select(F.col(value).cast("double").alias("v")).filter("v is not null")
    found: dict[int, float] = {}
    wanted, edges = sorted(set(places)), []
    while wanted:
        ranges = values.groupBy(_range_number(F.col("v"), edges).alias("range")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
            F.percentile_approx("v", CUTS, ACCURACY).alias("cuts")).orderBy("range").collect()
        before, new = 0, set()
        for r in ranges:
            for place in [p for p in wanted if before <= p < before + r["n"]]:
                if r["least"] == r["most"] or place == before or math.isnan(r["least"]):
                    found[place] = r["least"]
                elif place == before + r["n"] - 1:
                    found[place] = r["most"]
                else:
                    new.update([r["least"], *r["cuts"], r["most"]])
                    if before:
                        new.add(last)
            before, last = before + r["n"], r["most"]
        wanted = [p for p in wanted if p < before and p not in found]
        edges = sorted(x for x in new if not math.isnan(x))
    return found


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> dict[float, float | None]:
    """Quantiles by linear interpolation between order statistics at p * (n - 1), from 0; None without values."""
    n = df.filter(F.col(value).isNotNull()).count()
    if not n:
        return dict.fromkeys(probs)
    low = {p: math.floor(p * (n - 1)) for p in probs}
    at = order_statistics(df, value, [place for x in low.values() for place in (x, min(x + 1, n - 1))])
    return {p: at[x] + (p * (n - 1) - x) * (at[min(x + 1, n - 1)] - at[x]) for p, x in low.items()}
