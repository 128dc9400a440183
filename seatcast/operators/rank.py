"""Global ranking without a single-task window.

``Window.orderBy`` with no partition moves every row into one task. Here rows are
range-partitioned on the sort key, numbered inside each partition, and shifted by the
row counts of the partitions before them; only one count per partition reaches the
driver, so the work spreads over the whole cluster whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import col_of, hash_uniform
from seatcast.session import ensure_checkpoint_dir

_PID, _MID = "_rank_pid", "_rank_mid"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _ordered_ranges(df: DataFrame, order: Sequence[str | Column], size: Column, offset: str,
                    partitions: int | None) -> DataFrame:
    """``df`` in sorted ranges, one per partition, with its range and place in it, and as ``offset`` the
    sum of ``size`` over all ranges before. The ranges are checkpointed, so that sums and places come from the same
    split; one sum per partition reaches the driver."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [col_of(c) for c in order]
    parts = (df.repartitionByRange(partitions or _partitions(df), *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_MID, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = sorted((r[0], r[1]) for r in parts.groupBy(_PID).agg(size).collect())
    offsets, running = [], 0
    for pid, size_ in sizes:
        offsets.append((pid, running))
        running += size_
    # One row per partition: a size bound set by the partition count, not the data.
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, {offset} long")
    return parts.join(F.broadcast(offset_df), _PID)


def global_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    The order must be total (end it with a unique key) for the rank to be reproducible.
    """
    low_bits = F.col(_MID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (_ordered_ranges(df, order, F.count(F.lit(1)), "_rank_offset", partitions)
            .withColumn(name, F.col("_rank_offset") + low_bits + F.lit(1))
            .drop(_PID, _MID, "_rank_offset"))


def running_total(df: DataFrame, value: str, order: Sequence[str | Column], name: str = "total",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of the whole numbers in ``value`` up to and including each row in ``order``,
    summed range by range, so no task sees more than one range."""
    within = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_ordered_ranges(df, order, F.sum(value), "_total_offset", partitions)
            .withColumn(name, F.col("_total_offset") + F.sum(value).over(within))
            .drop(_PID, _MID, "_total_offset"))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                name: str = "rank") -> DataFrame:
    """1-based rank inside each group, computed from one global rank.

    Each group occupies a contiguous run of the global order; subtracting the group's
    first position gives the rank inside it, with no per-group window, so a huge group
    never lands in one task.
    """
    ranked = global_rank(df, [*group, *order], name="_global_rank")
    starts = ranked.groupBy(*group).agg(F.min("_global_rank").alias("_group_start"))
    return (ranked.join(starts, list(group))
                  .withColumn(name, F.col("_global_rank") - F.col("_group_start") + F.lit(1))
                  .drop("_global_rank", "_group_start"))


def equal_width_rank_bins(df: DataFrame, value: str, tiebreak: Sequence[str], bins: int = 10,
                          rank_name: str = "rank", bin_name: str = "bin") -> DataFrame:
    """Rank rows by ``value`` (ties broken by ``tiebreak``) and cut the ranks into ``bins``
    right-closed equal-width bins: bin = max(0, ceil(bins*(r-1)/(n-1)) - 1), 0 when n = 1."""
    ranked = global_rank(df, [value, *tiebreak], name=rank_name)
    n = ranked.count()
    if n <= 1:
        return ranked.withColumn(bin_name, F.lit(0))
    b = F.greatest(F.lit(0), F.ceil(F.lit(float(bins)) * (F.col(rank_name) - 1) / F.lit(float(n - 1))) - 1)
    return ranked.withColumn(bin_name, b.cast("int"))


def winsorize_lower(df: DataFrame, value: str, tiebreak: Sequence[str], fraction: float,
                    out: str) -> DataFrame:
    """Raise the lowest floor(fraction*n) values to the (k+1)-th smallest; no upper clip."""
    n = df.count()
    k = int(fraction * n)
    if k == 0 or n == 0:
        return df.withColumn(out, F.col(value))
    ranked = global_rank(df.select(value, *tiebreak), [value, *tiebreak], name="_w_rank")
    cut = ranked.filter(F.col("_w_rank") == k + 1).select(value).first()[0]
    return df.withColumn(out, F.greatest(F.col(value), F.lit(float(cut))))


def seeded_holdout(df: DataFrame, key: Sequence[str], seed: int, fraction: float = 0.2,
                   name: str = "split") -> DataFrame:
    """Exactly ceil(fraction*n) rows marked 'test', chosen by a hash of seed and key.

    The rows with the smallest hash draws are tested; the choice depends on nothing but
    the seed and the key.
    """
    import math
    n = df.count()
    n_test = math.ceil(round(fraction * n, 9))
    ranked = global_rank(df.withColumn("_u", hash_uniform(seed, *key)), ["_u", *key], name="_h_rank")
    return (ranked.withColumn(name, F.when(F.col("_h_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")))
                  .drop("_u", "_h_rank"))


def stratified_folds(df: DataFrame, key: Sequence[str], stratum: str, k: int, seed: int,
                     name: str = "fold") -> DataFrame:
    """Shuffled folds balanced inside each stratum: rows of a stratum are ordered by a
    hash of (seed, stratum, key) and dealt round-robin, so fold sizes differ by at most
    one within every stratum."""
    shuffled = df.withColumn("_u", hash_uniform(seed, stratum, *key))
    ranked = rank_within(shuffled, [stratum], ["_u", *key], name="_s_rank")
    return ranked.withColumn(name, ((F.col("_s_rank") - 1) % k).cast("int")).drop("_u", "_s_rank")


def position_ramp(df: DataFrame, group: Sequence[str], order: str, start: float, end: float,
                  position: str = "position", weight: str = "weight") -> DataFrame:
    """Weight rising evenly from ``start`` to ``end`` with the row's position in its group.

    Groups are small (dates of one workbook), so a window per group is the right tool.
    """
    w = Window.partitionBy(*group).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*group))
    r = F.row_number().over(w)
    ramp = F.when(n == 1, F.lit(start)).otherwise(F.lit(start) + F.lit(end - start) * (r - 1) / (n - 1))
    return df.withColumn(position, r.cast("int")).withColumn(weight, ramp.cast("double"))
