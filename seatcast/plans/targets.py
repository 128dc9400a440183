"""Seat targets: the upserted target table, and the rank bins, winsorizing, hold-out
and folds that prepare them for model training.

All orderings use the distributed global rank, and every random choice is a hash of a
seed and the row key, so results do not change with partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.operators.rank import equal_width_rank_bins, seeded_holdout, stratified_folds, winsorize_lower
from seatcast.plans.panel import past_targets
from seatcast.sources.committed import upsert_partitions
from seatcast.session import work_path

KEY = ["ons_const_id", "period"]
TARGET_COLUMNS = ["ons_const_id", "period", "con_target", "lab_target"]
HOLDOUT_SEED, FOLD_SEED, N_FOLDS = 123, 0, 7
WINSOR_FRACTION = 0.008


def labelled_targets(spark: SparkSession, root: str) -> DataFrame:
    return past_targets(spark, root).filter(F.col("con_target").isNotNull())


def seat_targets_upsert(spark: SparkSession, root: str, periods=(2015, 2017, 2019)) -> DataFrame:
    """Upsert each period's targets into the table keyed by (seat, period); a rerun
    replaces the period's rows and never duplicates them."""
    table = work_path(spark, "seat_targets_upsert", root, "targets")
    targets = past_targets(spark, root)
    for p in periods:
        upsert_partitions(targets.filter(F.col("period") == p), table, KEY, "period")
    return (spark.read.parquet(table).withColumn("period", F.col("period").cast("int"))
                 .select(*TARGET_COLUMNS))


def target_rank_bins(spark: SparkSession, root: str) -> DataFrame:
    binned = equal_width_rank_bins(labelled_targets(spark, root), "con_target", KEY)
    return binned.select("ons_const_id", "period", "con_target", "rank", "bin")


def target_winsorize(spark: SparkSession, root: str) -> DataFrame:
    out = winsorize_lower(labelled_targets(spark, root), "con_target", KEY, WINSOR_FRACTION, "con_wins")
    return out.select("ons_const_id", "period", "con_target", "con_wins")


def holdout_split(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    return seeded_holdout(labelled_targets(spark, root), KEY, seed).select("ons_const_id", "period", "split")


def stratified_fold_split(spark: SparkSession, root: str, k: int = N_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    binned = equal_width_rank_bins(labelled_targets(spark, root), "con_target", KEY)
    return stratified_folds(binned, KEY, "bin", k, seed).select("ons_const_id", "period", "bin", "fold")
