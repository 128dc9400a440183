"""Joins, reshaping and encodings on small rows with nulls and repeated keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from seatcast.functions.scalar import row_sum
from seatcast.operators.aggregate import share_of_group
from seatcast.operators.encode import one_hot
from seatcast.operators.lookup import latest_first_appearance, lookup_join, rename_clashes
from seatcast.operators.reshape import drop_repeated_columns, melt, pivot_first
from seatcast.plans import features as feature_plans
from seatcast.plans import panel as panel_plans
from seatcast.plans.panel import latest_interviews, latest_of_repeated, respondent_locations, wave_fieldwork_summary
from seatcast.sources.tables import PANEL_WAVES


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_melt_keeps_nulls_and_pivot_takes_the_first_value(spark):
    wide = spark.createDataFrame([(1, 5, "a"), (2, None, "b")], "id int, x int, `y z` string")
    assert _rows(melt(wide, ["id"], ["x", "y z"])) == _rows(spark.createDataFrame(
        [(1, "x", "5"), (1, "y z", "a"), (2, "x", None), (2, "y z", "b")], "id int, k string, v string"))
    long = spark.createDataFrame([(1, "x", None, 1), (1, "x", 7, 2), (1, "x", 8, 3), (1, "y", 9, 1), (2, "y", 4, 5)],
                                 "id int, k string, v int, t int")
    assert _rows(pivot_first(long, ["id"], "k", "v", "t")) == [(1, 7, 9), (2, None, 4)]


def test_repeated_columns_keep_the_first(spark):
    df = spark.range(1).select(F.lit(1).alias("a"), F.lit(2).alias("b"), F.lit(3).alias("a"))
    out = drop_repeated_columns(df)
    assert out.columns == ["a", "b"] and _rows(out) == [(1, 2)]


def test_one_hot_counts_no_answer_as_zero(spark):
    df = spark.createDataFrame([(1, "yes", 1), (2, None, 2), (3, "no", None)], "id int, vote string, n int")
    out = one_hot(df, ["vote", "n"])
    assert out.columns == ["id", "vote_no", "vote_yes", "n_1", "n_2"]
    assert _rows(out) == [(1, 0, 1, 1, 0), (2, 0, 0, 0, 1), (3, 1, 0, 0, 0)]
    assert one_hot(df, ["vote"], drop_first=True, keep_source=True).columns == ["id", "vote", "n", "vote_yes"]


def test_row_sum_and_group_share(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 3, 2), ("b", 0, 0)], "g string, x int, y int")
    assert _rows(df.select("x", row_sum(["x", "y"]), row_sum(["x", "y"], skip_nulls=False))) == [(0, 0, 0), (1, 1, None), (3, 5, 5)]
    assert _rows(share_of_group(df, ["g"], "x").select("g", "total", "share")) == [("a", 4, 0.25), ("a", 4, 0.75), ("b", 0, None)]


def test_latest_first_appearance_and_lookup(spark):
    seen = spark.createDataFrame([(1, "A", 1), (1, "B", 2), (1, "A", 3), (2, None, 1)], "k int, v string, t int")
    latest = latest_first_appearance(seen, ["k"], "v", ["t"])
    assert _rows(latest) == [(1, "B")]
    probe = spark.createDataFrame([(1,), (1,), (None,)], "p int")
    assert _rows(lookup_join(probe, latest, ["p"], ["k"])) == [(1, "B"), (1, "B"), (None, None)]
    nulls = spark.createDataFrame([(None, "none")], "k int, v string")
    assert _rows(lookup_join(probe, nulls, ["p"], ["k"], null_safe=True)) == [(1, None), (1, None), (None, "none")]
    left, right = rename_clashes(seen, latest, ["k"])
    assert left.join(right, "k").columns == ["k", "v_x", "t", "v_y"]


def _interviews(spark, n=400):
    """Made-up interviews in four partitions; every 20th comes three times, once with a later end, and some lack a wave."""
    given = {"id": "id", "wave": "IF(id % 7 = 0, NULL, id % 5)", "starttime": "'2020-01-01 10:00:00'", "endtime": "concat('2020-01-01 11:00:0', k)",
             "gender": "concat(k, ' answers')", "mii_text": "repeat(sha2(cast(id AS string), 512), 20)"}
    rows = spark.range(0, n, 1, 4).selectExpr("id", "explode(IF(id % 20 = 0, array(1, 2, 2), array(1))) AS k", "spark_partition_id() AS part")
    return rows.select("part", *[F.expr(given.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in PANEL_WAVES])


def test_only_repeated_interviews_are_moved(spark):
    rows = _interviews(spark)
    found = latest_of_repeated(rows, F.lit(True))
    assert _rows(found) == _rows(latest_of_repeated(rows, F.lit(True), most=3)) == _rows(latest_interviews(rows))
    first = F.col("gender") == "1 answers"
    assert _rows(latest_of_repeated(rows, first)) == _rows(latest_interviews(rows.filter(first)))
    assert found.count() == 400 and found.filter("gender = '2 answers'").count() == 20
    assert found.filter("id % 20 <> 0 AND part <> spark_partition_id()").count() == 0


def test_fieldwork_summary_shuffles_no_text(spark, tmp_path, capsys):
    _interviews(spark).drop("part").write.parquet(f"{tmp_path}/panel_waves.parquet")
    found = wave_fieldwork_summary(spark, str(tmp_path))
    assert {r["wave"]: r["n_rows"] for r in found.collect()} == Counter(i % 5 for i in range(400) if i % 7 for _ in range(1 if i % 20 else 2))
    capsys.readouterr()
    found.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("mii_text" in line for line in shuffles)


def test_feature_table_finds_locations_once(spark, small_dir, monkeypatch):
    calls = []

    def counted(rows):
        calls.append(rows)
        return respondent_locations(rows)

    for module in (panel_plans, feature_plans):
        monkeypatch.setattr(module, "respondent_locations", counted)
    table, _ = feature_plans.feature_table(spark, small_dir)
    assert len(calls) == 1 and table.filter("pcon25cd IS NOT NULL").count() > 0


def test_location_is_the_code_that_came_last(spark):
    """Made-up codes: B comes first in a later wave than A, which returns; a blank or missing one never counts."""
    rows = [(1, 1, "A", "m"), (1, 2, "B", ""), (1, 3, "A", None), (1, 4, "", "m"), (2, 1, "A", None), (2, 1, "C", None), (3, 5, None, "")]
    assert _rows(respondent_locations(spark.createDataFrame(rows, "id long, wave int, pcon_code string, msoa11 string"))) == [
        (1, "B", "m"), (2, "C", None), (3, None, None)]
