"""Aggregations: shares of a group, summaries and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.operators.quantiles import exact_quantiles


def share_of_group(df: DataFrame, group: Sequence[str], value: str, total: str = "total",
                   share: str = "share") -> DataFrame:
    """Put the group total of ``value`` and the row's share of it on each row."""
    w = Window.partitionBy(*group)
    return (df.withColumn(total, F.sum(value).over(w))
              .withColumn(share, F.try_divide(F.col(value).cast("double"), F.col(total).cast("double"))))


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std (null below 2 values), min, interpolated quartiles, max."""
    spark = df.sparkSession
    vals = df.filter(F.col(value).isNotNull())
    stats = vals.agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                     F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("std"),
                     F.min(value).alias("min"), F.max(value).alias("max")).first()
    q = exact_quantiles(vals, value, [0.25, 0.5, 0.75])
    row = (int(stats["count"]), stats["mean"], stats["std"], stats["min"], q[0.25], q[0.5], q[0.75], stats["max"])
    return spark.createDataFrame([row], "count bigint, mean double, std double, min double, q25 double, "
                                        "q50 double, q75 double, max double")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin is closed.
    Empty bins are kept. A constant column uses the range min-0.5 .. max+0.5."""
    spark = df.sparkSession
    vals = df.filter(F.col(value).isNotNull())
    lo, hi = vals.agg(F.min(value), F.max(value)).first()
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = (edges.withColumn("lower", F.lit(lo) + F.col("bin") * F.lit(width))
                  .withColumn("upper", F.when(F.col("bin") == bins - 1, F.lit(hi))
                              .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))))
    return (edges.join(counts, "bin", "left")
                 .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
