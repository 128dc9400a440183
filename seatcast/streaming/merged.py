"""Changes that a stream adds up over its batches, in a bounded number of folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.sources.committed import path_exists

#: Batches whose changes are kept apart until they are merged.
SLOTS = 10


class MergedChanges:
    """Sums of a column by key over all batches of a stream.

    Each batch writes its changes to one of ``SLOTS`` folders in turn. Before the first folder is used
    again, all of them and the last snapshot are summed into a new snapshot, which goes to the place of the one
    before the last. Spark marks a folder as complete when its write ends, and readers take the latest complete
    snapshot and the batches after it. So a stop at any point loses nothing, a batch that runs again replaces its
    own changes, and there are never more than ``SLOTS`` + 2 folders.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], value: str) -> None:
        self.spark, self.path, self.keys, self.value = spark, path, list(keys), value

    def _complete(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")

    def _snapshot(self) -> tuple[int, DataFrame | None]:
        """The first batch that the latest complete snapshot lacks, and its rows."""
        found = []
        for name in ("snapshot-0", "snapshot-1"):
            if self._complete(name):
                rows = self.spark.read.parquet(f"{self.path}/{name}")
                found.append((rows.agg(F.max("batch")).first()[0], rows))
        return max(found, key=lambda x: x[0], default=(0, None))

    def read(self) -> DataFrame | None:
        """The sums over all batches so far, zeros left out; None before the first batch."""
        until, snapshot = self._snapshot()
        names = [f"{self.path}/slot-{i}" for i in range(SLOTS) if self._complete(f"slot-{i}")]
        parts = [self.spark.read.parquet(*names).filter(F.col("batch") >= until)] if names else []
        if snapshot is not None:
            parts.append(snapshot.filter(F.col(self.value).isNotNull()))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(*self.keys).agg(F.sum(self.value).alias(self.value)).filter(F.col(self.value) != 0)

    def write(self, changes: DataFrame, batch: int) -> None:
        """Add one batch's changes. Batches are numbered from 0 without gaps, as a stream numbers them."""
        if batch and batch % SLOTS == 0 and self._snapshot()[0] < batch:
            self._merge(batch)
        number = F.lit(batch).cast("long")
        changes.withColumn("batch", number).write.mode("overwrite").parquet(f"{self.path}/slot-{batch % SLOTS}")

    def _merge(self, batch: int) -> None:
        merged = self.read().withColumn("batch", F.lit(batch).cast("long"))
        # One row without a key keeps the batch's number even if all changes cancel out.
        mark = self.spark.createDataFrame([(batch,)], "batch long").select(
            *[F.lit(None).cast(merged.schema[c].dataType).alias(c) for c in (*self.keys, self.value)], "batch")
        merged.unionByName(mark).write.mode("overwrite").parquet(f"{self.path}/snapshot-{batch // SLOTS % 2}")
