"""Multilevel estimates, answer indicators and the backtest against brute-force versions."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from seatcast.functions.scalar import period_weight
from seatcast.operators.multilevel import fit_multilevel
from seatcast.plans import demographic, panel
from seatcast.session import ensure_checkpoint_dir, work_path


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _chances(spark, fit, regions):
    df = spark.createDataFrame([(r,) for r in regions], "region string")
    return [r[0] for r in df.select(fit.probability()).collect()]


def test_small_regions_are_drawn_to_the_average(spark):
    cells = pd.DataFrame({"region": ["a", "b", "c", "d", "few"], "n": [1000, 1000, 1000, 1000, 5], "sy": [200, 300, 500, 600, 5]})
    a, d, few, unseen, missing = _chances(spark, fit_multilevel(cells, ["region"]), ["a", "d", "few", "new", None])
    assert abs(a - 0.2) < 0.01 and abs(d - 0.6) < 0.01
    assert unseen < few < 0.85 and unseen == missing and 0.3 < unseen < 0.5


@pytest.mark.parametrize("rows", [[], [("a", 10, 10)]])
def test_labels_that_agree_or_are_absent_stay_finite(spark, rows):
    chance = _chances(spark, fit_multilevel(pd.DataFrame(rows, columns=["region", "n", "sy"]), ["region"]), ["a"])[0]
    assert 0.5 <= chance < 1


def test_seat_estimates_beat_the_mean_and_lie_in_range(spark, odd_dir):
    got = demographic.mrp_seat_estimate(spark, odd_dir).toPandas().set_index("pcon_code")
    named = _table(odd_dir, "panel_waves").dropna(subset=["gor"]).groupby("pcon_code")["gor"]
    regions = named.agg(lambda g: min(Counter(g).items(), key=lambda x: (-x[1], x[0]))[0])
    assert got["estimate"].between(0, 1).all()
    assert all(regions.get(seat) == (None if pd.isna(region) else region) for seat, region in got["region"].items())
    error = spark.read.parquet(work_path(spark, "mrp_seat_estimate", odd_dir, "holdout_error")).first()
    assert error.holdout_mse < error.mean_mse


def test_indicators_spell_each_interviews_answers(spark, odd_dir):
    got = panel.panel_answer_encode(spark, odd_dir).collect()
    listed = spark.read.parquet(work_path(spark, "panel_answer_encode", odd_dir, "indicators")).collect()
    names = {r.number: r["name"] for r in listed}
    clean = {(r.id, r.wave): r for r in panel.panel_clean_load(spark, odd_dir).collect()}
    want = {f"{q}_{r[q]}" for r in clean.values() for q in panel.ENCODED_QUESTIONS if r[q] is not None}
    assert [names[i] for i in range(len(names))] == sorted(want, key=str.encode)
    assert len(got) == len(clean) and {r.n_indicators for r in got} == {len(want)}
    for r in got:
        own = clean[r.id, r.wave]
        assert [names[i] for i in r.active] == sorted(f"{q}_{own[q]}" for q in panel.ENCODED_QUESTIONS if own[q] is not None)


def _narrow_table(spark, root, job):
    """The seats' mean answers alone as features, which keeps the test short."""
    targets = panel.past_targets(spark, root).withColumnRenamed("ons_const_id", "pcon_code")
    table = panel.seat_period_means(spark, root).join(targets, ["pcon_code", "period"], "left").withColumn("weight", period_weight("period"))
    ensure_checkpoint_dir(spark)
    return table.coalesce(1).checkpoint(), ["like_con", "like_lab"]
