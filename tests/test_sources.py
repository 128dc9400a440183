"""CSV folder and by-extension readers on files written by the test."""

from __future__ import annotations

import os
import tempfile

import pytest

from seatcast.sources import read_by_extension, read_csv_folder
from seatcast.plans.areas import load_area_files
from seatcast.sources.tables import read_mixed_csv


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_folder_stacks_files_and_keeps_quoted_commas(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up indicator files without extensions, as yearly downloads often are.
    _write(folder, "inactivity_2014", 'area,name,value\nX06000001,"Town, North",12.5\nX06000002,,\n')
    _write(folder, "inactivity_2015", 'area,name,value\nX06000001,"Town, North",11.0\n')
    rows = sorted(read_csv_folder(spark, folder).collect(), key=lambda r: (r.source_file, r.area))
    assert [(r.area, r.name, r.value, r.source_file) for r in rows] == [
        ("X06000001", "Town, North", 12.5, "inactivity_2014"),
        ("X06000002", None, None, "inactivity_2014"),
        ("X06000001", "Town, North", 11.0, "inactivity_2015")]


def test_read_by_extension_dispatches_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="ext-")
    _write(folder, "a.csv", "k,v\n1,x\n")
    assert read_by_extension(spark, os.path.join(folder, "a.csv")).count() == 1
    spark.createDataFrame([(1, "x")], "k int, v string").write.parquet(os.path.join(folder, "b.parquet"))
    assert read_by_extension(spark, os.path.join(folder, "b.parquet")).count() == 1
    with pytest.raises(ValueError):
        read_by_extension(spark, os.path.join(folder, "c.xlsx"))


def test_files_with_differing_headers_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    # Made-up area files: other column orders, a repeated name, and text that needs quoting.
    _write(folder, "old", 'area_code,area_name,rate,rate\nX1,"Ash, ""Upper""\nand Lower",1.5,0\nX2,  Élm  ,2e-3,0\nX2,  Élm  ,2e-3,0\n')
    _write(folder, "new", 'age,gss_code,ons_code,area_name\n40,X3,,""\n,X4,Y4,\nn/a,X5,,Oak\n')
    rows = {r.area_name: r for r in read_mixed_csv(spark, folder).filter("file_name = 'old'").collect()}
    assert rows['Ash, "Upper"\nand Lower'].rate == "1.5" and rows["  Élm  "].gss_code is None
    assert {tuple(r) for r in load_area_files(spark, [folder]).collect()} == {
        ("old", "X1", 'Ash, "Upper"\nand Lower', "rate", 1.5), ("old", "X2", "  Élm  ", "rate", 0.002), ("new", "X3", "", "age", 40.0)}
    assert load_area_files(spark, [folder]).count() == 3


def test_no_files_give_no_measures(spark):
    assert load_area_files(spark, [tempfile.mkdtemp(prefix="empty-")]).isEmpty()
