"""Streaming ingest of poll workbook cells and of national polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.plans.national import POLL_MEASURES, conform_polls
from seatcast.plans.polls import CROSSTAB_COLUMNS, bad_value_cells, crosstab_rows
from seatcast.session import work_path
from seatcast.sources.committed import path_exists
from seatcast.sources.tables import NATIONAL_POLLS, POLL_CELLS, table_path
from seatcast.streaming.source import parquet_stream, run_available


def poll_cells_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-date group table current as cells arrive, in any order and batching.

    Each micro-batch appends its cells to a cell store partitioned by workbook, then
    rebuilds the group table of the workbooks it touched from their stored cells and
    replaces those workbook partitions. A sheet header, its measures and the all-adults
    bases may arrive in different batches: the rebuild always sees every cell stored so
    far, so late bases update the proportions. A replayed batch appends cells that are
    removed again as repeats and rewrites the same partitions, so it changes nothing.
    """
    cells_path, table, quarantine = f"{work}/cells", f"{work}/table", f"{work}/quarantine"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            batch.write.mode("append").partitionBy("workbook").parquet(cells_path)
            bad_value_cells(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(quarantine)
            # The names of the batch's workbooks, as a filter on the partition column: only
            # their folders of the store are read back.
            touched = [r[0] for r in batch.select("workbook").distinct().collect()]
            stored = spark.read.schema(POLL_CELLS).parquet(cells_path).filter(F.col("workbook").isin(touched))
            (crosstab_rows(stored).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                                  .partitionBy("workbook").parquet(table))
        batch.unpersist()

    stream = parquet_stream(spark, source, POLL_CELLS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(upsert), f"{work}/checkpoint")
    empty = crosstab_rows(spark.createDataFrame([], POLL_CELLS))
    if not path_exists(spark, table):
        return empty
    return spark.read.schema(empty.schema).parquet(table).select(*CROSSTAB_COLUMNS)


def national_polls_stream(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-period means of conformed national polls.

    A poll id counts once, at its first arrival (streaming deduplication state); the
    period aggregation is kept as streaming state and the full table is rewritten each
    micro-batch.
    """
    table = f"{work}/table"
    stream = parquet_stream(spark, source, NATIONAL_POLLS, max_files_per_trigger)
    means = conform_polls(stream.dropDuplicates(["poll_id"])).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_polls"), *[F.avg(m).alias(m) for m in POLL_MEASURES])

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    run_available(means.writeStream.outputMode("complete").foreachBatch(overwrite), f"{work}/checkpoint")
    cols = ["period", "n_polls", *POLL_MEASURES]
    if not path_exists(spark, table):
        return spark.createDataFrame([], "period int, n_polls bigint, " + ", ".join(f"{m} double" for m in POLL_MEASURES))
    return spark.read.parquet(table).select(*cols)


def poll_cells_stream_load(spark: SparkSession, root: str) -> DataFrame:
    return poll_cells_stream(spark, table_path(root, "poll_cells"), work_path(spark, "poll_cells_stream_load", root))


def national_polls_stream_means(spark: SparkSession, root: str) -> DataFrame:
    return national_polls_stream(spark, table_path(root, "national_polls"),
                                 work_path(spark, "national_polls_stream_means", root))
