"""Census weights, draws from large tables and synthetic voters, against brute force and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.functions.scalar import hash_uniform
from seatcast.operators.rank import running_total
from seatcast.operators.sampling import draw_rows
from seatcast.operators.weighting import rake_weights
from seatcast.plans import electorate
from seatcast.plans.census import load_census, poststrat_frame
from seatcast.plans.demographic import poll_respondents_clean

TARGETS = {"sex": {"f": 0.52, "m": 0.48}, "age": {"young": 0.3, "mid": 0.45, "old": 0.25}}


def _interviews() -> list[tuple]:
    draw = np.random.default_rng(8)
    return [(i, int(draw.integers(3)), str(draw.choice(["f", "m", "m"])), str(draw.choice(["young", "old", "mid", "old"]))) for i in range(900)]


def test_weights_equal_raking_every_row(spark):
    rows = _interviews()
    odd = [(900, 0, None, "old"), (901, 0, "x", "old"), (902, None, "f", "old")]
    df = spark.createDataFrame(rows + odd, "id long, wave int, sex string, age string").repartition(5)
    found = {r["id"]: r["weight"] for r in rake_weights(df, ["wave"], TARGETS).collect()}
    assert found.keys() == {r[0] for r in rows}
    for wave in range(3):
        own = [r for r in rows if r[1] == wave]
        weight = np.ones(len(own))
        for _ in range(200):  # Scale the rows themselves, one dimension after the other.
            for place, levels in ((2, TARGETS["sex"]), (3, TARGETS["age"])):
                for level, share in levels.items():
                    held = np.array([r[place] == level for r in own])
                    weight[held] *= share * len(own) / weight[held].sum()
        assert np.allclose([found[r[0]] for r in own], weight, atol=1e-8)
        assert weight.mean() == pytest.approx(1)


def test_weights_without_a_solution_are_null(spark):
    """Wave 1 has only young women and old men, so both shares can't be met; wave 2 lacks the middle
    and old groups, whose targets go to the young."""
    rows = [(1, 1, "f", "young"), (2, 1, "m", "old"), (3, 2, "f", "young"), (4, 2, "m", "young"), (5, 2, "m", "young")]
    df = spark.createDataFrame(rows, "id long, wave int, sex string, age string")
    found = {r["id"]: r["weight"] for r in rake_weights(df, ["wave"], TARGETS).collect()}
    assert found[1] is None and found[2] is None
    assert [found[i] for i in (3, 4, 5)] == pytest.approx([1.56, 0.72, 0.72])
    assert rake_weights(df.limit(0), ["wave"], TARGETS).count() == 0


def test_panel_weights_meet_the_census(spark, small_dir):
    weights = electorate.panel_census_weights(spark, small_dir)
    assert weights.groupBy("id", "wave").count().where("count > 1").count() == 0
    clean = spark.read.parquet(f"{small_dir}/panel_waves.parquet").select("id", "gender").dropna().distinct()
    one = clean.groupBy("id").agg(F.min("gender").alias("gender"), F.count("*").alias("n")).where("n = 1")
    shares = electorate.census_targets(load_census(spark, small_dir))["sex_group"]
    for row in weights.groupBy("wave").agg(F.avg("weight").alias("mean")).collect():
        assert row["mean"] is None or row["mean"] == pytest.approx(1, abs=1e-9)
    found = weights.join(one, "id").groupBy("wave").agg(
        F.count("*").alias("n"), (F.sum(F.when(F.col("gender") == "Female", F.col("weight"))) / F.sum("weight")).alias("share"))
    full = {r["wave"]: r["n"] for r in weights.groupBy("wave").count().withColumnRenamed("count", "n").collect()}
    for row in found.where("share is not null").collect():
        if row["n"] == full[row["wave"]]:
            assert row["share"] == pytest.approx(shares["Female"], abs=1e-9)


def test_running_total_equals_a_plain_sum(spark):
    values = [(i, (i * 37) % 11) for i in range(1000)]
    df = spark.createDataFrame(values, "id long, n long").repartition(7)
    found = {r["id"]: r["t"] for r in running_total(df, "n", ["id"], "t", partitions=5).collect()}
    assert [found[i] for i in range(1000)] == np.cumsum([n for _, n in values]).tolist()


def test_draws_from_a_large_table(spark):
    """A million weighted rows, most of them in one group and one row as heavy as a tenth of it."""
    table = spark.range(1_000_000).select("id", F.when(F.col("id") % 10 == 0, "a").otherwise("b").alias("g"),
                                          F.when(F.col("id") == 7, F.lit(4.5e5)).otherwise(F.col("id") % 9 * 1.0).alias("w"))
    draws = spark.range(60_000).select(F.col("id").alias("draw"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").otherwise("none").alias("g"))
    found = draw_rows(draws, table, ["g"], "w", ["id"], hash_uniform(3, "draw")).checkpoint()
    assert found.columns == ["draw", "g", "id", "w"]
    assert found.count() == found.select("draw").distinct().count() == 40_000
    assert found.where("w <= 0").count() == 0
    weight = {tuple(r[:2]): r[2] for r in table.groupBy("g", (F.col("id") % 9).alias("k")).agg(F.sum("w")).collect()}
    total = {g: sum(w for (h, _), w in weight.items() if h == g) for g in "ab"}
    counts = {tuple(r[:2]): r[2] for r in found.groupBy("g", (F.col("id") % 9).alias("k")).count().collect()}
    for (g, k), w in weight.items():
        share = w / total[g]
        assert abs(counts.get((g, k), 0) - 20_000 * share) <= 5 * math.sqrt(20_000 * share * (1 - share)) + 5
    again = draw_rows(draws.repartition(3), table.repartition(11), ["g"], "w", ["id"], hash_uniform(3, "draw"))
    assert again.exceptAll(found).count() == 0


def test_synthetic_voters_follow_census_and_weights(spark, small_dir):
    found = electorate.synthetic_electorate(spark, small_dir)
    assert {r[0] for r in found.groupBy("pcon_code").agg(F.sum("n").alias("n")).select("n").distinct().collect()} == {electorate.VOTERS}
    donors = poll_respondents_clean(spark, small_dir).where("weight > 0")
    weights = donors.groupBy(*electorate.CELL, "vote_intention").agg(F.sum("weight").alias("w")).toPandas()
    frame = poststrat_frame(spark, small_dir).where("proportion > 0").drop("n").toPandas()
    own = frame.merge(weights, on=electorate.CELL)
    own["share"] = own["proportion"] * own["w"] / own.groupby(["pcon_code", *electorate.CELL])["w"].transform("sum")
    own["share"] /= own.groupby("pcon_code")["share"].transform("sum")
    key = ["pcon_code", *electorate.CELL, "vote_intention"]
    both = own.merge(found.toPandas(), on=key, how="outer")
    assert both["share"].notna().all()
    expected = electorate.VOTERS * both["share"]
    assert ((both["n"].fillna(0) - expected).abs() <= 5 * np.sqrt(expected * (1 - both["share"])) + 5).all()
