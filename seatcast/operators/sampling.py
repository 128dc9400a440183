"""Weighted sampling with replacement, reproducible from a seed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import hash_uniform
from seatcast.operators.rank import running_total

#: Groups up to which their totals are sent to every task instead of shuffling the draws by group.
BROADCAST_GROUPS = 100_000
#: Draws of one group that a row stands for until they are spread over the tasks.
PIECE = 1000


def numbered_draws(groups: DataFrame, n: int, draw: str = "draw") -> DataFrame:
    """``n`` rows for each of the distinct ``groups``, numbered from 0 in ``draw``. They are spread over
    tasks in pieces, so that a few groups with many draws keep all of them busy."""
    tasks = groups.sparkSession.sparkContext.defaultParallelism
    pieces = groups.distinct().withColumn("_first", F.explode(F.sequence(F.lit(0), F.lit(n - 1), F.lit(PIECE))))
    last = F.least(F.col("_first") + PIECE, F.lit(n)) - 1
    return pieces.repartition(tasks).withColumn(draw, F.explode(F.sequence(F.col("_first").cast("long"), last.cast("long")))).drop("_first")


def weighted_draws(cells: DataFrame, group: Sequence[str], labels: Sequence[str], weight: str,
                   n: int, seed: int, draw: str = "draw") -> DataFrame:
    """Exactly ``n`` draws per group, each picking a cell with probability weight / total.

    Draw i of a group uses u = hash(seed, group, i), so the sample depends on nothing
    but the seed and the draw number.
    """
    group, labels = list(group), list(labels)
    positive = cells.filter(F.col(weight) > 0).select(*group, *labels, weight)
    draws = numbered_draws(positive.select(*group), n, draw)
    return draw_rows(draws, positive, group, weight, labels, hash_uniform(seed, *group, draw)).select(*group, draw, *labels)


def draw_rows(draws: DataFrame, table: DataFrame, group: Sequence[str], weight: str, order: Sequence[str],
              uniform: Column) -> DataFrame:
    """Give every draw one row of its group in ``table``, with a chance in proportion to ``weight``.

    ``uniform`` is the draw's place between 0 and 1 in the group's running total of weights, taken in
    ``order``, which must be unique. The table may be of any size and a group may hold most of it: running totals
    are summed range by range, and rows and draws meet in buckets of equal total weight, as many as
    the group has rows. Weights are counted in steps small enough for a whole number to hold their sum exactly, so neither
    rounding nor the partitioning changes a draw. Draws whose group has no positive weight are left out.
    """
    group = list(group)
    positive = table.filter(F.col(weight) > 0)
    total = positive.agg(F.sum(F.col(weight).cast("double"))).first()[0] or 1.0
    # A power of two keeps the steps the same when the sum's last digits differ between runs.
    step = 2.0 ** (math.frexp(total)[1] - 60)
    steps = F.greatest(F.round(F.col(weight).cast("double") / step).cast("long"), F.lit(1))
    rows = running_total(positive.withColumn("_steps", steps), "_steps", [*group, *order], "_end")
    groups = rows.groupBy(*group).agg(F.min(F.col("_end") - F.col("_steps")).alias("_start"), F.sum("_steps").alias("_all"),
                                      F.count(F.lit(1)).alias("_rows"))
    groups = groups.withColumn("_width", F.ceil(F.col("_all") / F.col("_rows"))).drop("_rows").checkpoint()
    if groups.count() <= BROADCAST_GROUPS:
        groups = F.broadcast(groups)

    def bucket(place: Column) -> Column:
        return F.floor(place / F.col("_width"))

    high = F.col("_end") - F.col("_start")
    rows = rows.join(groups, group).withColumns({"_low": high - F.col("_steps"), "_high": high})
    rows = rows.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_low")), bucket(F.col("_high") - 1))))
    place = F.least(F.floor(uniform * F.col("_all")), F.col("_all") - 1)
    placed = draws.join(groups, group).withColumn("_place", place).withColumn("_bucket", bucket(F.col("_place")))
    found = placed.drop("_start", "_all", "_width").join(rows, [*group, "_bucket"]).filter("_place >= _low and _place < _high")
    return found.select(*draws.columns, *[c for c in table.columns if c not in draws.columns])
