"""Tables kept current in steps: after stops, repeats and late files they equal a single
run over all input."""

from __future__ import annotations

import os
import tempfile

from seatcast.plans.panel import load_panel
from seatcast.plans.polls import crosstab_rows, distinct_cells
from seatcast.sources.committed import commit_missing_partitions, read_committed, source_version
from seatcast.sources.tables import read_table
from seatcast.streaming.polls import poll_cells_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _arrivals(table):
    """Two batches of files in mixed order, the second repeating part of the first."""
    early, late = table.randomSplit([0.6, 0.4], seed=3)
    return early.repartition(3), late.union(early.sample(0.2, seed=4)).repartition(2)


def _streamed(spark, table, stream):
    source, work = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="work-")
    for part in _arrivals(table):  # the second call restarts from the first one's progress
        part.write.mode("append").parquet(source)
        result = stream(spark, source, work, max_files_per_trigger=1)
    return _rows(result)


def test_poll_stream_equals_one_run(spark, odd_dir):
    cells = read_table(spark, odd_dir, "poll_cells")
    assert _streamed(spark, cells, poll_cells_stream) == _rows(crosstab_rows(distinct_cells(cells)))


def test_committed_partitions_survive_a_stop(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="commits-"), "t")
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "period int, v string").select("v", "period")
    assert read_committed(spark, table, "period", df.schema).count() == 0
    assert commit_missing_partitions(df, table, "period", [1]) == [1]
    # A run that stopped before publishing: its rows are there, without a marker.
    df.write.partitionBy("period").parquet(f"{table}/run=stopped")
    assert _rows(read_committed(spark, table, "period", df.schema)) == [("a", 1), ("b", 1)]
    assert commit_missing_partitions(df, table, "period", [1, 2, 3]) == [2]
    assert _rows(read_committed(spark, table, "period", df.schema)) == [("a", 1), ("b", 1), ("c", 2)]


def test_changed_input_has_another_version(spark):
    folder = tempfile.mkdtemp(prefix="source-")
    spark.range(3).write.mode("append").parquet(folder)
    before = source_version(spark, folder)
    assert source_version(spark, folder) == before
    spark.range(3).write.mode("append").parquet(folder)
    assert source_version(spark, folder) != before
