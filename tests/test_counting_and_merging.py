"""Order statistics found by counting, merged stream changes, and folders of many small files."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from seatcast.operators import quantiles
from seatcast.sources.tables import read_mixed_csv
from seatcast.streaming import merged


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).normal(size=3000), 2.0 ** -np.arange(900.0), np.repeat([1.0, 2.0], [1, 4000]),
    np.repeat([5.0, 7.0, 9.0], [2000, 1, 2000]), np.array([3.0]), np.r_[np.arange(50.0), [math.inf, -math.inf]]],
    ids=["normal", "halving", "one low", "one between", "single", "infinite"])
def test_order_statistics_equal_sorting(spark, monkeypatch, values):
    monkeypatch.setattr(quantiles, "CUTS", [0.25, 0.5, 0.75])  # Few cuts take many passes.
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(4)
    places = sorted({0, 1, len(values) // 4, len(values) // 2, len(values) - 2, len(values) - 1} & set(range(len(values))))
    ranked = np.sort(values)
    assert quantiles.order_statistics(df, "x", [*places, len(values)]) == {p: ranked[p] for p in places}


def test_quantiles_interpolate_and_nan_comes_last(spark):
    df = spark.createDataFrame([(float(x),) for x in range(10)] + [(math.nan,), (None,)], "x double")
    found = quantiles.exact_quantiles(df, "x", [0.25, 0.5, 1.0])
    assert found[0.25] == 2.5 and found[0.5] == 5.0 and math.isnan(found[1.0])
    assert quantiles.exact_quantiles(df.limit(0), "x", [0.5]) == {0.5: None}


def test_fifty_batches_leave_few_folders(spark, tmp_path, monkeypatch):
    """Batches also run twice, and one stops in the middle of a merge."""
    monkeypatch.setattr(merged, "SLOTS", 4)
    store = merged.MergedChanges(spark, str(tmp_path), ["k"], "n")
    assert store.read() is None
    total: Counter = Counter()
    for batch in range(50):
        rows = [("a", batch), (f"k{batch % 7}", 1), ("gone", 1 if batch % 2 else -1)]
        total.update(dict(rows[:2]) | {"gone": rows[2][1]})
        changes = spark.createDataFrame(rows, "k string, n long").coalesce(1)
        if batch == 24:  # A merge that stopped leaves a snapshot without its mark of completion.
            store._merge(batch)
            (tmp_path / "snapshot-0" / "_SUCCESS").unlink()
        store.write(changes, batch)
        if batch % 5 == 0:
            store.write(changes, batch)
        if batch % 6 == 1 or batch in (24, 49):
            assert {r["k"]: r["n"] for r in store.read().collect()} == {k: n for k, n in total.items() if n}
    assert len(list(tmp_path.iterdir())) <= 6


def test_many_files_are_read_without_a_job_each(spark, tmp_path):
    """Files in two layouts, and one with a line break inside a quoted column name."""
    for i in range(600):
        text = f'value,area,extra\n{i},"a{i}, b",\n' if i % 2 else f"area,value\na{i},{i}\n"
        (tmp_path / f"f{i:03}").write_text(text)
    (tmp_path / "f005").write_text('"two\nlines",area\n5,a5\n')
    spark.sparkContext.setJobGroup("many-files", "count jobs")
    found = read_mixed_csv(spark, str(tmp_path))
    rows = {r["file_name"]: r for r in found.collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-files"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 20 and len(rows) == 600
    assert set(found.columns) == {"file_name", "area", "value", "extra", "two\nlines"}
    assert rows["f002"]["area"] == "a2" and rows["f003"]["area"] == "a3, b" and rows["f003"]["extra"] is None
    assert rows["f005"]["two\nlines"] == "5" and rows["f005"]["value"] is None
