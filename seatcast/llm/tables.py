"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.session import setting, shared_dir
from seatcast.sources.tables import table_path

#: Bytes of texts that go to Python at a time.
BATCH_BYTES = 1 << 20
#: Rows that a scan decodes at a time.
SCAN_ROWS = 256


def new_path(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, below the shared folder."""
    return f"{shared_dir(spark)}/seatcast/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage without tying the rows to one executor, and it freezes row
    numbers and random choices: a task that is run again reads what was written. Rows
    are read and handed to Python in small batches.
    """
    path = new_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is written within a ``with`` block reads ``SCAN_ROWS`` rows at a time and hands them to Python about ``BATCH_BYTES`` at a
    time. By default thousands of rows go together, which for whole texts fills tens of megabytes several times over, in Spark and in
    Python, for every task."""
    with (setting(spark, "spark.sql.parquet.columnarReaderBatchSize", SCAN_ROWS),
          setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)):
        yield


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a unique number for each row, written so that a row keeps its number when tasks run again."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
