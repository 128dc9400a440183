"""The wide export, seat histories from a stream, and ranges of seat forecasts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatcast.operators.reshape import long_to_panel
from seatcast.plans.output import write_bucketed
from seatcast.plans.panel import panel_clean_load
from seatcast.plans.wide import panel_wide_export, rows_that_differ
from seatcast.sources.tables import read_by_extension, write_csv

# Texts made up to break careless CSV files.
TEXTS = ["plain", "", None, " both ends ", "a,b", 'say "x"', '"', "two\nlines", "back\\slash", 'end\\"', "return\rhere", "x\r\ny", "é 漢", "#", "\ttab"]


def test_texts_survive_in_every_format(spark, tmp_path):
    rows = [(i, w, TEXTS[(i + w) % len(TEXTS)], 0.1 * i) for i in range(len(TEXTS)) for w in (1, 3)]
    table = long_to_panel(spark.createDataFrame(rows, "id long, wave int, text string, wt double"), [1, 2, 3])
    assert table.columns == ["id", "textW1", "textW2", "textW3", "wtW1", "wtW2", "wtW3"]
    write_csv(table, f"{tmp_path}/t.csv")
    back = read_by_extension(spark, f"{tmp_path}/t.csv", table.schema, multi_line=True, keep_empty=True)
    known = {(i, w): t for i, w, t, _ in rows}
    assert {r["id"]: (r["textW1"], r["textW2"], r["textW3"]) for r in back.collect()} == {
        i: (known[i, 1], None, known[i, 3]) for i in range(len(TEXTS))}
    assert rows_that_differ(table, back) == 0
    assert rows_that_differ(table, back.withColumn("textW2", F.when(F.col("id") == 1, "").otherwise(F.col("textW2")))) == 2


def test_interviews_meet_without_a_shuffle(spark, tmp_path):
    rows = spark.range(300_000).selectExpr("id % 100000 AS id", "cast(id DIV 100000 AS int) + 1 AS wave", "cast(id AS string) AS text")
    for _ in range(2):  # A later run overwrites the table.
        table = long_to_panel(write_bucketed(rows, "id", "test_bucketed", str(tmp_path), "rows"), [1, 2, 3])
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
        assert table.filter("textW1 = id AND textW2 = id + 100000 AND textW3 = id + 200000").count() == table.count() == 100_000
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("seatcast_")]


def test_csv_files_are_compressed(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/t.csv")
    assert list((tmp_path / "t.csv").glob("part-*.csv.gz")) and not list((tmp_path / "t.csv").glob("part-*.csv"))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_wide_export_holds_every_vote(spark, folder, request):
    folder = request.getfixturevalue(folder)
    votes = {}
    for r in panel_clean_load(spark, folder).filter("wave between 1 and 25").select("id", "wave", "generalElectionVote").collect():
        votes.setdefault(r[0], {})[r[1]] = r[2]
    found = panel_wide_export(spark, folder).collect()
    assert {r["id"]: list(r)[1:] for r in found} == {i: [len(own), *[own.get(w) for w in range(1, 26)]] for i, own in votes.items()}
    assert len(found) == len(votes)
