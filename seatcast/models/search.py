"""Search for boosted-tree settings in which weak trials stop early and strong ones grow on.

A seat table is small, but a search fits thousands of trees to it. So each fold of each trial is a Spark row
that holds its settings and its present predictions. Growing a trial means fitting further trees to
what those predictions leave unexplained, in whatever task the row lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Rows that are sent to every task at most. Larger tables need distributed fits.
MOST_ROWS = 200_000
#: Trees of the first round; each later one multiplies them and keeps one trial in as many.
FIRST_TREES, FACTOR = 50, 3
FOLD_ROW = ("trial int, fold int, learning_rate double, max_depth int, subsample double, colsample double, "
            "n_estimators int, trees int, prediction array<double>, rmse double")


def binned(table: np.ndarray) -> np.ndarray:
    """Values as numbers of bins of about equal size, feature by feature; missing ones have bin 0."""
    out = np.zeros(table.shape, np.int64)
    for j, column in enumerate(table.T):
        missing = np.isnan(column)
        if not missing.all():
            edges = np.unique(np.quantile(column[~missing], np.linspace(0, 1, BINS - 1)[1:-1]))
            out[:, j] = np.where(missing, 0, 1 + np.searchsorted(edges, column))
    return out


def leaves(bins: np.ndarray, residual: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
    """Leaf of every row in a regression tree that is grown on some ``rows``, level by level. Each node splits
    where the squared error of its rows falls most."""
    node, width = np.zeros(len(bins), np.int64), bins.shape[1] * BINS
    place = bins[rows] + np.arange(bins.shape[1]) * BINS
    mass, pull = np.repeat(weight[rows], bins.shape[1]), np.repeat((weight * residual)[rows], bins.shape[1])
    for _ in range(depth):
        count = int(node.max()) + 1
        at = (place + node[rows, None] * width).ravel()
        left, left_pull = (np.bincount(at, x, count * width).reshape(count, -1, BINS).cumsum(2) for x in (mass, pull))
        whole, whole_pull = left[:, :1, -1:], left_pull[:, :1, -1:]
        right, right_pull = whole - left, whole_pull - left_pull
        split = (left > 1e-9) & (right > 1e-9)
        gain = np.where(split, left_pull ** 2 / np.where(split, left, 1) + right_pull ** 2 / np.where(split, right, 1), 0).reshape(count, -1)
        best = gain.argmax(1)
        alone = whole_pull.ravel() ** 2 / np.maximum(whole.ravel(), 1e-300)
        good = gain[np.arange(count), best] > alone * (1 + 1e-9) + 1e-15
        if not good.any():
            break
        feature, cut = np.divmod(best, BINS)
        right_side = good[node] & (bins[np.arange(len(bins)), feature[node]] > cut[node])
        node = np.unique(2 * node + right_side, return_inverse=True)[1]
    return node


@dataclass
class SmallTable:
    """A training table as arrays: binned features, target, row weight and fold."""

    bins: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    fold: np.ndarray

    def start(self, fold: int) -> np.ndarray:
        """The training rows' mean for every row."""
        learned = self.fold != fold
        mean = np.average(self.target[learned], weights=self.weight[learned]) if learned.any() else 0.0
        return np.full(len(self.target), mean)

    def grow(self, fold: int, settings: Mapping, prediction: np.ndarray, trees: range, seed: int) -> np.ndarray:
        """Predictions for all rows after further trees. A tree's number fixes its rows and columns, so
        a fit that stopped and went on equals one that never did."""
        known, n_features = np.flatnonzero(self.fold != fold), self.bins.shape[1]
        for tree in trees:
            draw = np.random.default_rng([seed, int(settings["trial"]), fold, tree])
            rows = known[draw.random(len(known)) < settings["subsample"]]
            columns = draw.choice(n_features, max(1, round(settings["colsample"] * n_features)), replace=False)
            if not len(rows):
                continue
            residual = self.target - prediction
            leaf = leaves(self.bins[:, np.sort(columns)], residual, self.weight, rows, int(settings["max_depth"]))
            size = int(leaf.max()) + 1
            mass = np.bincount(leaf[rows], self.weight[rows], size)
            value = np.bincount(leaf[rows], (self.weight * residual)[rows], size) / np.where(mass > 0, mass, 1)
            prediction = prediction + settings["learning_rate"] * value[leaf]
        return prediction

    def error(self, fold: int, prediction: np.ndarray) -> float:
        held = self.fold == fold
        return float(np.sqrt(np.mean((self.target - prediction)[held] ** 2))) if held.any() else float("nan")


def small_table(rows: DataFrame, features: Sequence[str], target: str, weight: str, fold: str) -> SmallTable:
    """Bring a table of numeric and vector features to the driver, after checking that it is small."""
    if (size := rows.count()) > MOST_ROWS:
        raise ValueError(f"{size} rows are too many to send to every task; the most is {MOST_ROWS}")
    kinds = {f.name: f.dataType for f in rows.schema}
    arrays = [vector_to_array(F.col(c)) if isinstance(kinds[c], VectorUDT) else F.array(F.col(f"`{c}`").cast("double")) for c in features]
    found = rows.select(F.transform(F.concat(*arrays), lambda x: F.coalesce(x, F.lit(float("nan")))).alias("x"),
                        F.col(target).cast("double").alias("y"), F.col(weight).cast("double").alias("w"), F.col(fold).alias("fold")).toArrow()
    table = np.stack(found["x"].to_numpy()) if len(found) else np.zeros((0, 1))
    return SmallTable(binned(table), found["y"].to_numpy(), found["w"].to_numpy(), found["fold"].to_numpy())


@dataclass
class Trial:
    """One trial's settings, the trees its folds have, and their errors."""

    settings: dict
    trees: int = 0
    errors: list[float] = field(default_factory=list)

    @property
    def mean(self) -> float:
        return float(np.mean(self.errors)) if self.errors else float("inf")

    @property
    def done(self) -> bool:
        return self.trees >= self.settings["n_estimators"]


class Search:
    """Trials on one table. ``store`` keeps a round's rows outside the executors' memory and reads them back;
    ``limited`` runs work that may be stopped at a deadline and then gives None."""

    def __init__(self, spark, table: SmallTable, folds: int, seed: int, store: Callable[[DataFrame, str], DataFrame],
                 limited: Callable[[Callable], object]) -> None:
        self.spark, self.folds, self.seed, self.store, self.limited = spark, folds, seed, store, limited
        self.table = spark.sparkContext.broadcast(table)  # Bounded by MOST_ROWS.
        self.trials: dict[int, Trial] = {}
        self.rows: DataFrame | None = None
        self.rounds = 0

    def _grown(self, rows: DataFrame, trees: int) -> DataFrame:
        table, seed = self.table, self.seed

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for row in frame.to_dict("records"):
                    fold, until = int(row["fold"]), min(trees, int(row["n_estimators"]))
                    before = table.value.start(fold) if row["prediction"] is None else np.asarray(row["prediction"])
                    after = table.value.grow(fold, row, before, range(int(row["trees"]), until), seed)
                    yield pd.DataFrame([{**row, "trees": until, "prediction": after, "rmse": table.value.error(fold, after)}])
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism * 4, "trial", "fold").mapInPandas(run, FOLD_ROW)

    def _round(self, rows: DataFrame, chosen: list[int], trees: int) -> bool:
        """Grow the chosen trials to ``trees``; false if the deadline came first."""
        self.rounds += 1
        name = f"round-{self.rounds}"

        def work() -> DataFrame:
            return self.store(self._grown(rows.filter(F.col("trial").isin(chosen)), trees), name)

        grown = work() if self.rounds == 1 else self.limited(work)  # Any budget yields a result.
        if grown is None:
            return False
        for row in grown.select("trial", "fold", "trees", "rmse").orderBy("trial", "fold").collect():
            trial = self.trials[row["trial"]]
            if row["fold"] == 0:
                trial.errors = []
            trial.trees = row["trees"]
            trial.errors.append(row["rmse"])
        left = rows.filter(~F.col("trial").isin(chosen))
        self.rows = left.unionByName(grown)
        return True

    def halve(self, settings: list[dict]) -> bool:
        """Run new trials against each other. All get a few trees; the best third goes on to three times
        as many, and so on. A trial that leads at the end is completed before it may win. False if the
        deadline came first."""
        new = {s["trial"]: Trial(s) for s in settings}
        start = self.spark.createDataFrame([(*s.values(), 0, None, None) for s in settings],
                                           FOLD_ROW.replace("fold int, ", "")).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(self.folds - 1))))
        self.trials.update(new)
        rows = start if self.rows is None else self.rows.unionByName(start)
        chosen, trees = list(new), FIRST_TREES
        while chosen:
            if not self._round(rows, chosen, trees):
                self.trials = {k: t for k, t in self.trials.items() if t.errors}
                return False
            rows = self.rows
            ranked = sorted(chosen, key=lambda k: (self.trials[k].mean, k))
            chosen = [k for k in ranked[:-(-len(ranked) // FACTOR)] if not self.trials[k].done]
            trees *= FACTOR
        while not self.best().done:
            leader = self.best().settings
            if not self._round(self.rows, [leader["trial"]], leader["n_estimators"]):
                return False
        return True

    def best(self) -> Trial:
        return min(self.trials.values(), key=lambda t: (t.mean, t.settings["trial"]))
