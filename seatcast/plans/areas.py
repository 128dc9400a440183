"""Area statistics that arrive as folders of CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.plans.output import read_back, write_table
from seatcast.sources.tables import read_mixed_csv

# Columns that may hold an area's code, the first known one counting.
AREA_CODES = ["area_code", "ons_code", "gss_code"]
AREA_NAME = "area_name"


def area_measures(files: DataFrame) -> DataFrame:
    """One row per area and measure from the lines of area files: every column that is no
    code or name is a measure. Repeated lines count once, and fields that hold no number give no row."""
    known = {c: F.col(c) if c in files.columns else F.lit(None).cast("string") for c in [*AREA_CODES, AREA_NAME]}
    measures = [c for c in files.columns if c not in known and c != "file_name"]
    if not measures:
        return files.sparkSession.createDataFrame([], "file_name string, area_code string, area_name string, measure string, value double")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").try_cast("double").alias("value")) for c in measures]))
    return (files.select("file_name", F.coalesce(*[known[c] for c in AREA_CODES]).alias("area_code"), known[AREA_NAME].alias(AREA_NAME), values)
            .filter(F.col("value").isNotNull()).distinct())


def load_area_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """All CSV files of the folders as one long table of area measures, written and read back."""
    long = None
    for folder in folders:
        part = area_measures(read_mixed_csv(spark, folder))
        long = part if long is None else long.union(part)
    return read_back(spark, write_table(long, "load_area_files", "|".join(folders), "measures"), long.columns)
