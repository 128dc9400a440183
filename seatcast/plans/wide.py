"""Wide panel export: wave-column naming rules, stem coverage and the reshape to one
row per respondent and wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import (WAVE_COLUMN_PATTERN, first_w_stem, wave_number, wave_number_v1,
                                       wave_stem, wave_stem_v1)
from seatcast.operators.reshape import first_answers, long_to_panel, panel_to_long
from seatcast.plans.output import read_back, write_bucketed, write_table
from seatcast.plans.panel import clean_panel, row_hash
from seatcast.session import work_path
from seatcast.sources.tables import read_by_extension, read_table, write_csv

MIN_WAVES, MAX_WAVES = 16, 25


def column_names(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The table's column names as rows, in schema order, so naming rules run as Spark
    expressions."""
    return spark.createDataFrame([(i, c) for i, c in enumerate(df.columns)], "position int, column_name string")


def wave_suffix_parse(spark: SparkSession, root: str) -> DataFrame:
    names = column_names(spark, read_table(spark, root, "panel_wide"))
    waves = names.filter(F.col("column_name").rlike(WAVE_COLUMN_PATTERN))
    return waves.select("column_name", wave_stem("column_name").alias("stem"),
                        wave_number("column_name").alias("wave"),
                        wave_stem_v1("column_name").alias("stem_v1"),
                        wave_number_v1("column_name").alias("wave_v1"))


def panel_stem_coverage(spark: SparkSession, root: str, min_waves: int = MIN_WAVES,
                        max_waves: int = MAX_WAVES) -> DataFrame:
    """Wave columns per stem under the full-stem rule and the first-'W' rule, ranked by
    coverage (most columns first, then stem in binary order)."""
    names = column_names(spark, read_table(spark, root, "panel_wide"))
    waves = names.filter(F.col("column_name").rlike(WAVE_COLUMN_PATTERN)).withColumn(
        "wave", wave_number("column_name"))
    both = waves.select(F.inline(F.array(
        F.struct(F.lit("full").alias("rule"), wave_stem("column_name").alias("stem"), F.col("wave")),
        F.struct(F.lit("first_w").alias("rule"), first_w_stem("column_name").alias("stem"), F.col("wave")))))
    counts = both.groupBy("rule", "stem").agg(F.count(F.lit(1)).alias("n_columns"),
                                              F.countDistinct("wave").alias("n_waves"))
    rank = F.row_number().over(Window.partitionBy("rule").orderBy(F.desc("n_columns"), F.asc("stem")))
    return counts.select("rule", "stem", "n_columns", "n_waves",
                         F.col("n_columns").between(min_waves, max_waves).alias("kept"),
                         rank.cast("int").alias("rank"))


def panel_wide_to_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per (id, wave) with a column per well-covered stem, written as a table."""
    long = panel_to_long(read_table(spark, root, "panel_wide"), "id", MIN_WAVES, MAX_WAVES)
    cols = long.columns
    path = write_table(long, "panel_wide_to_long", root, "long_panel")
    return read_back(spark, path, cols)


def panel_entry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each respondent's first answer to every question, whichever wave it came in, and the
    wave of their first interview. One pass over the rows, without a shuffle."""
    return first_answers(read_table(spark, root, "panel_wide"))


def rows_that_differ(a: DataFrame, b: DataFrame) -> int:
    """How many distinct rows occur more often in one table than in the other. Rows are compared by a hash of
    all values, so wide ones are not shuffled."""
    def hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(row_hash(df).alias("row"), F.lit(sign).alias("n"))
    return hashes(a, 1).union(hashes(b, -1)).groupBy("row").agg(F.sum("n").alias("n")).filter("n <> 0").count()


def panel_wide_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the clean panel with one row per respondent and a column per question and wave, as statistics
    packages expect it, and return everyone's vote history.

    The table is written as Parquet and as gzipped CSV. Both are loaded again, and the job fails if they differ in any value.
    """
    job, waves = "panel_wide_export", range(1, MAX_WAVES + 1)
    clean = write_bucketed(clean_panel(spark, root, job), "id", job, root, "by_respondent")
    parquet = write_table(long_to_panel(clean, waves), job, root, "respondents.parquet")
    exported = read_by_extension(spark, parquet)
    text = work_path(spark, job, root, "respondents.csv")
    write_csv(exported, text)
    if different := rows_that_differ(exported, read_by_extension(spark, text, exported.schema, multi_line=True, keep_empty=True)):
        raise ValueError(f"{different} rows differ between the exports {parquet} and {text}")
    asked = clean.filter(F.col("wave").isin(list(waves))).groupBy(F.col("id").alias("own")).agg(F.count(F.lit(1)).cast("int").alias("n_waves"))
    return (exported.join(asked, F.col("id").eqNullSafe(F.col("own")))
            .select("id", "n_waves", *[f"generalElectionVoteW{w}" for w in waves]))
