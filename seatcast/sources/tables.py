"""Declared schemas of the survey, poll and census tables, and a reader that applies them.

Reading with a declared schema keeps a scan from depending on whatever a file happens
to hold, lets Spark prune columns at the Parquet footer, and fails loudly when a column
changes type.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

PANEL_ANSWERS = ["gender", "country", "gor", "generalElectionVote", "partyId", "likeCon", "likeLab",
                 "likeLD", "leftRight", "turnoutUKGeneral", "p_socgrade", "p_edlevel", "euRefVote"]

PANEL_WAVES = _schema(
    ("id", L), ("wave", I), ("starttime", S), ("endtime", S), ("pcon_code", S), ("msoa11", S),
    ("age", S), ("gender", S), ("country", S), ("gor", S), ("generalElectionVote", S),
    ("partyId", S), ("likeCon", S), ("likeLab", S), ("likeLD", S), ("leftRight", S),
    ("turnoutUKGeneral", S), ("p_socgrade", S), ("p_edlevel", S), ("euRefVote", S),
    ("mii_text", S), ("wt", D))

POLL_CELLS = _schema(("workbook", S), ("sheet", S), ("row_no", I), ("col_no", I), ("value", S))

NATIONAL_POLLS = _schema(
    ("poll_id", L), ("term", S), ("pollster", S), ("fieldwork_start", S), ("fieldwork_end", S),
    ("Year", I), ("Month", I), ("sample_size", L), ("Con", S), ("Lab", D), ("LD", D),
    ("Green", D), ("UKIP", D), ("con_best_pm", D), ("lab_best_pm", D), ("ld_best_pm", S))

POLL_RESPONDENTS = _schema(
    ("respondent_id", L), ("interviewed_at", TimestampNTZType()), ("gender", S),
    ("social_grade", S), ("age_band", S), ("region", S), ("eu_ref", S), ("vote_intention", S),
    ("con_vote", D), ("weight", D))

PAST_RESULTS = _schema(
    ("ons_const_id", S), ("constituency_name", S), ("con_15", D), ("lab_15", D), ("con_17", D),
    ("lab_17", D), ("con_19", D), ("lab_19", D), ("leave_est", D), ("remain_est", D))

MSOA_CHANGES = _schema(("MSOA11CD", S), ("MSOA21CD", S), ("CHGIND", S), ("LAD22CD", S),
                       ("LAD22NM", S), ("ObjectId", L))

MSOA_SEATS = _schema(("MSOA21CD", S), ("PCON25CD", S), ("PCON25NM", S))

CENSUS_CELLS = _schema(
    ("pcon_code", S), ("pcon_name", S), ("qualification_code", I), ("qualification", S),
    ("sex_code", I), ("sex", S), ("deprivation_code", I), ("deprivation", S), ("age_code", I),
    ("age", S), ("Observation", L))

DISTRICT_INDICATOR = _schema(
    ("file_name", S), ("area_code", S), ("area_name", S), ("time_period", I), ("value_pct", D),
    ("ci_lower", D), ("ci_upper", D), ("year", I), ("value", D))

DISTRICT_REGION = _schema(("LAD22CD", S), ("LAD22NM", S), ("RGN22CD", S), ("RGN22NM", S),
                          ("ObjectId", L))

COVARIATE_MEASURES = ["pct_degree", "pct_over65", "pct_owner_occupied", "median_age", "leave_est_new",
                      "pct_managerial", "pct_routine", "pct_employed", "pct_unemployed", "pct_inactive"]

SEAT_COVARIATES = _schema(("source", S), ("ons_code", S), ("gss_code", S), ("area_name", S),
                          *[(m, D) for m in COVARIATE_MEASURES])

TABLE_SCHEMAS: dict[str, StructType] = {
    "panel_waves": PANEL_WAVES,
    "poll_cells": POLL_CELLS,
    "national_polls": NATIONAL_POLLS,
    "poll_respondents": POLL_RESPONDENTS,
    "past_results": PAST_RESULTS,
    "msoa_changes": MSOA_CHANGES,
    "msoa_seats": MSOA_SEATS,
    "census_cells": CENSUS_CELLS,
    "district_indicator": DISTRICT_INDICATOR,
    "district_region": DISTRICT_REGION,
    "seat_covariates": SEAT_COVARIATES,
}

POSITION = "_position"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, with_position: bool = False) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    ``with_position`` adds ``_position``, a struct of file path and row index inside the
    file: the order in which rows were stored. "The later row wins" lookups order by it,
    so they never depend on how Spark splits or shuffles the file.
    The wide panel has no fixed schema (its columns are the waves asked), so it is read
    with the schema stored in its Parquet footer.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if with_position:
        df = df.withColumn(POSITION, F.struct(F.col("_metadata.file_path").alias("file"),
                                              F.col("_metadata.row_index").alias("row")))
    return df


def read_csv_folder(spark: SparkSession, path: str, schema: StructType | None = None,
                    file_column: str | None = "source_file", multi_line: bool = False, keep_empty: bool = False) -> DataFrame:
    """Every CSV file under ``path`` (a file or a folder, extensions optional) as one
    table: header row, quoted fields may hold commas, empty fields are null. ``multi_line``
    lets quoted fields hold line breaks, but then no file can be split. With ``keep_empty`` a quoted empty
    field is '' and only a bare one is null. Without a ``schema`` the types are inferred, which costs an extra pass; give
    one for large inputs. ``file_column`` keeps the name of the file each row came from,
    which is how stacked yearly files keep their origin."""
    reader = (spark.read.option("header", "true").option("multiLine", multi_line)
              .option("quote", '"').option("escape", '"').option("recursiveFileLookup", "true"))
    if keep_empty:
        # No text equals this null marker, so only bare empty fields are null.
        reader = reader.options(nullValue="\0", emptyValue="")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """The first line that isn't blank of every file under ``path``, by the file's path. Lines keep their order within a
    file's first block, so one aggregation over all files finds them."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"), "value")
    found = lines.filter(F.trim("value") != "").groupBy("file").agg(F.min_by("value", F.struct("start", "place")).alias("line"))
    return {r["file"]: r["line"].lstrip("\ufeff") for r in found.collect()}


def read_mixed_csv(spark: SparkSession, path: str, file_column: str = "file_name") -> DataFrame:
    """CSV files with differing headers as one table of text columns.

    Columns are matched by name, not by place. A file without a column has null there; of a
    name that a header repeats, the first column counts. Quoted fields may hold commas, quotes and line breaks, and a
    quoted empty field is '' where a bare one is null. One scan finds the headers of all files, and files
    with the same header are then scanned together. ``file_column`` holds the file's name.
    """
    def reader(header: bool):
        # No text equals this null marker, so only bare empty fields are null.
        return spark.read.options(header=header, multiLine=True, quote='"', escape='"', nullValue="\0", emptyValue="")

    alike: dict[tuple, list[str]] = {}
    for file, line in sorted(first_lines(spark, path).items()):
        # A quoted name that goes on in the next line leaves a quote open; such a header is read by itself.
        header = tuple(name or None for name in next(csv.reader([line]))) if line.count('"') % 2 == 0 else tuple(reader(False).csv(file).head() or ())
        alike.setdefault(header, []).append(file)
    parts = []
    for header, own in alike.items():
        places = {name: i for i, name in reversed(list(enumerate(header))) if name is not None}
        rows = reader(True).schema(", ".join(f"c{i} string" for i in range(len(header)))).csv(own) if header else None
        if rows is not None:
            parts.append(rows.select(F.col("_metadata.file_name").alias(file_column),
                                     *[F.col(f"c{i}").alias(name) for name, i in sorted(places.items(), key=lambda x: x[1])]))
    if not parts:
        return spark.createDataFrame([], f"{file_column} string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with gzipped CSV files that keep every text as it is: white space at its ends, quotes and line
    breaks survive, '' is a quoted empty field and null a bare one. Files whose texts hold line breaks can't be split
    for reading anyway, so compressing them costs no parallelism."""
    df.write.mode("overwrite").options(header=True, compression="gzip", quote='"', escape='"', nullValue="", emptyValue='""',
                                       ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_by_extension(spark: SparkSession, path: str, schema: StructType | None = None, **csv_options) -> DataFrame:
    """Pick the reader from the path's suffix: ``.csv`` or ``.parquet``. Any other
    suffix raises, so a wrong file is never read as an empty table. ``csv_options`` go to ``read_csv_folder``."""
    lower = path.rstrip("/").lower()
    if lower.endswith(".csv"):
        return read_csv_folder(spark, path, schema, file_column=None, **csv_options)
    if lower.endswith(".parquet"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    raise ValueError(f"no reader for {path!r}: expected a .csv or .parquet path")
