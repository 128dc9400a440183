"""Where jobs write their tables, quarantines and reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seatcast.session import setting, work_path

#: Rows of a bucket at most, on average; one task works on a whole bucket.
BUCKET_ROWS = 1_000_000


def write_table(df: DataFrame, job: str, root: str, name: str,
                partition_by: Sequence[str] | None = None) -> str:
    """Overwrite the job's table ``name`` and return its path."""
    path = work_path(df.sparkSession, job, root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_bucketed(df: DataFrame, key: str, job: str, root: str, name: str) -> DataFrame:
    """Overwrite the job's table ``name``, bucketed by ``key``, and read it back. Rows with the same key can then be aggregated
    without a shuffle, which would move them twice and less compressed than in files.

    Every task writes a file for each bucket, all side by side, so rows aren't sorted first. ``df`` is counted before; it should be a stored table.
    """
    spark, rows = df.sparkSession, df.count()
    buckets = max(1 + rows // BUCKET_ROWS, min(spark.sparkContext.defaultParallelism, 1 + rows // (BUCKET_ROWS // 20)))
    table = f"seatcast_{uuid.uuid4().hex}"
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", buckets):
        df.write.mode("overwrite").bucketBy(buckets, key).option("path", work_path(spark, job, root, name)).saveAsTable(table)
    bucketed = spark.read.table(table)
    # Only the catalog's entry goes; the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {table}")
    return bucketed
