"""Partitioned tables written so that a rerun neither duplicates nor loses partitions.

* ``commit_missing_partitions`` writes only partitions that are not yet committed. Each
  run writes into a folder of its own and then publishes its partitions, one empty marker
  file each. Creating a file is atomic on object stores too, where renaming a folder is
  not. ``read_committed`` reads marked partitions only, so a stopped run leaves no trace.
* ``upsert_partitions`` merges new rows into existing partitions by key and replaces
  only the partitions it touches (Spark's dynamic partition overwrite).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seatcast.session import ensure_checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def source_version(spark: SparkSession, path: str) -> str:
    """A name for the present content of a file or folder, from its files' names, sizes and
    modification times."""
    fs, jvm = _fs(spark, path)
    listed, files = fs.listFiles(jvm.org.apache.hadoop.fs.Path(path), True), []
    while listed.hasNext():
        status = listed.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(files)).encode()).hexdigest()[:12]


def committed_folders(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """Folders of the committed partitions by value. If two runs at once have committed a
    value, the run whose name sorts first counts."""
    fs, jvm = _fs(spark, table)
    marks = jvm.org.apache.hadoop.fs.Path(f"{table}/_commits")
    if not fs.exists(marks):
        return {}
    found: dict[str, str] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(marks)):
        value, run = name.rsplit("@", 1)
        found.setdefault(value, f"{table}/run={run}/{column}={value}")
    return found


def commit_missing_partitions(df: DataFrame, table: str, column: str, values: Iterable) -> list:
    """Write the partitions of ``values`` that the table lacks; return what was written."""
    spark = df.sparkSession
    done = committed_folders(spark, table, column)
    missing = [v for v in values if str(v) not in done]
    if not missing:
        return []
    run = uuid.uuid4().hex
    df.filter(F.col(column).isin(missing)).write.partitionBy(column).parquet(f"{table}/run={run}")
    fs, jvm = _fs(spark, table)
    written = [v for v in missing if path_exists(spark, f"{table}/run={run}/{column}={v}")]
    for v in written:
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{table}/_commits/{v}@{run}")).close()
    return written


def read_committed(spark: SparkSession, table: str, column: str, schema: StructType) -> DataFrame:
    """The committed partitions as one table with the columns of ``schema``."""
    folders = list(committed_folders(spark, table, column).values())
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).option("basePath", table).parquet(*folders)
    return rows.select(*schema.names)


def upsert_partitions(df: DataFrame, table: str, key: Sequence[str], column: str) -> None:
    """Insert or replace rows by ``key`` in the partitions ``df`` touches.

    Existing rows of a touched partition whose key is absent from ``df`` stay. The
    merged rows are checkpointed before the overwrite, because a job may not read and
    overwrite the same folder.
    """
    spark = df.sparkSession
    merged = df
    if path_exists(spark, table):
        touched = [r[0] for r in df.select(column).distinct().collect()]
        old = spark.read.parquet(table).filter(F.col(column).isin(touched))
        keep = old.join(df.select(*key), list(key), "left_anti")
        merged = df.unionByName(keep.select(*df.columns))
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(column).parquet(table))
