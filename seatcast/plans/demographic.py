"""Demographic regression of Conservative vote on poll respondents, scored on census
seats and post-stratified.

The fit reduces respondents to 16 (gender, grade, age) cells on the executors; the
minimum-norm solve runs on the 16 x 8 cell system. Scoring is a column expression over
the census shares, so the model never needs the rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.scalar import hash_uniform, normalize_label
from seatcast.operators.aggregate import describe, equal_width_histogram
from seatcast.operators.linear import OlsFit, cell_statistics, dummy_design, fit_cells, fit_metrics
from seatcast.operators.multilevel import fit_multilevel
from seatcast.plans.census import load_census, poststrat_cells, seat_profile
from seatcast.plans.output import read_back, write_table
from seatcast.sources.tables import read_table

# Full dummy sets of the demographic model, in design order: (factor, level).
DEMOGRAPHIC_TERMS = [("gender", "Male"), ("gender", "Female"), ("social_grade", "ABC1"), ("social_grade", "C2DE"),
                     ("age_band", "18_24"), ("age_band", "25_49"), ("age_band", "50_64"), ("age_band", "65+")]
# Census profile column scored by each term.
PROFILE_COLUMN = {"Male": "male", "Female": "female", "ABC1": "abc1", "C2DE": "c2de", "18_24": "age_18_24",
                  "25_49": "age_25_49", "50_64": "age_50_64", "65+": "age_65_plus"}
RESPONDENT_COLUMNS = ["respondent_id", "interviewed_at", "gender", "social_grade", "age_band", "region", "eu_ref",
                      "vote_intention", "con_vote", "weight"]

# Factors of the multilevel model, and the share of respondents that its error is measured on.
MULTILEVEL_FACTORS = ["gender", "social_grade", "age_band", "region"]
HOLDOUT_SHARE, HOLDOUT_SEED = 0.2, 123


def is_usable() -> Column:
    """True for a respondent with all demographics and a 0/1 label."""
    return (F.col("gender").isNotNull() & F.col("social_grade").isNotNull()
            & F.col("age_band").isNotNull() & F.col("con_vote").isin(0.0, 1.0))


def fit_rows(respondents: DataFrame) -> DataFrame:
    """Distinct respondents with the label and all three demographics."""
    return (respondents.dropDuplicates()
            .filter(F.col("con_vote").isNotNull() & F.col("gender").isNotNull()
                    & F.col("social_grade").isNotNull() & F.col("age_band").isNotNull())
            .withColumn("age_band", normalize_label("age_band")))


def fit_demographic(spark: SparkSession, root: str) -> OlsFit:
    rows = fit_rows(read_table(spark, root, "poll_respondents"))
    cells = cell_statistics(rows, ["gender", "social_grade", "age_band"], "con_vote")
    return fit_cells(cells, [lv for _, lv in DEMOGRAPHIC_TERMS], dummy_design(DEMOGRAPHIC_TERMS), centered_tss=False)


def coefficient_frame(spark: SparkSession, fit: OlsFit) -> DataFrame:
    return spark.createDataFrame(
        [(t, float(c), float(s), fit.n, fit.rank) for t, c, s in zip(fit.terms, fit.coef, fit.std_err)],
        "term string, coef double, std_err double, n bigint, rank int")


def area_estimates(spark: SparkSession, root: str, fit: OlsFit | None = None) -> DataFrame:
    fit = fit or fit_demographic(spark, root)
    profile = seat_profile(load_census(spark, root))
    est = None
    for term, coef in fit.coefficients().items():
        part = F.lit(float(coef)) * F.col(PROFILE_COLUMN[term])
        est = part if est is None else est + part
    return profile.select("pcon_code", F.col("total").alias("population"), est.alias("estimate"))


def score_cells(cells: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Cell prediction = coefficient of its gender + grade + age band, matched by name
    (18-24 and 18_24 are one band); absent terms count 0, and a cell none of whose
    terms is in the model has no prediction."""
    def coef_of(c):
        expr = None
        for term, value in coefficients.items():
            cond = c == F.lit(term)
            expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
        return expr if expr is not None else F.lit(None).cast("double")

    terms = [F.col("gender"), F.col("social_grade"), normalize_label("age_band")]
    parts = [coef_of(t) for t in terms]
    known = parts[0].isNotNull() | parts[1].isNotNull() | parts[2].isNotNull()
    total = F.coalesce(parts[0], F.lit(0.0)) + F.coalesce(parts[1], F.lit(0.0)) + F.coalesce(parts[2], F.lit(0.0))
    return cells.withColumn("prediction", F.when(known, total))


def poststratify(scored: DataFrame, group=("pcon_code",)) -> DataFrame:
    """Sum of prediction x proportion per group, not renormalised, with the proportion
    covered by cells that have a prediction."""
    contrib = F.col("prediction") * F.col("proportion")
    return scored.groupBy(*group).agg(
        F.coalesce(F.sum(contrib), F.lit(0.0)).alias("estimate"),
        F.coalesce(F.sum(F.when(F.col("prediction").isNotNull(), F.col("proportion"))), F.lit(0.0)).alias("covered"))


# ---------------------------------------------------------------------------------------
# Jobs


def ols_demographic_fit(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_frame(spark, fit_demographic(spark, root))


def ols_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = fit_metrics(fit_demographic(spark, root))
    return spark.createDataFrame([(m["n"], m["mse"], m["rmse"], m["root_sum_sq"])],
                                 "n bigint, mse double, rmse double, root_sum_sq double")


def census_ols_area_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Seat estimates from census shares; coefficients, rank and residual degrees of
    freedom go to the job's fit report."""
    fit = fit_demographic(spark, root)
    write_table(coefficient_frame(spark, fit).withColumn("df_resid", F.lit(fit.df_resid).cast("bigint")),
                "census_ols_area_estimate", root, "fit_report")
    return area_estimates(spark, root, fit)


def estimate_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe(area_estimates(spark, root), "estimate")


def estimate_histogram(spark: SparkSession, root: str) -> DataFrame:
    return equal_width_histogram(area_estimates(spark, root), "estimate", 10)


def score_linear_cells(spark: SparkSession, root: str) -> DataFrame:
    cells = poststrat_cells(load_census(spark, root))
    scored = score_cells(cells, fit_demographic(spark, root).coefficients())
    return scored.select("pcon_code", "gender", "social_grade", "age_band", "proportion", "prediction")


def seat_poststratify(spark: SparkSession, root: str) -> DataFrame:
    cells = poststrat_cells(load_census(spark, root))
    return poststratify(score_cells(cells, fit_demographic(spark, root).coefficients()))


def poll_respondents_clean(spark: SparkSession, root: str) -> DataFrame:
    """Distinct respondents split into usable rows (written as the clean table) and a
    quarantine of rows missing a demographic or a 0/1 label."""
    rows = read_table(spark, root, "poll_respondents").dropDuplicates()
    usable = rows.filter(is_usable())
    write_table(rows.filter(~F.coalesce(is_usable(), F.lit(False))), "poll_respondents_clean", root, "quarantine")
    path = write_table(usable, "poll_respondents_clean", root, "clean")
    return read_back(spark, path, RESPONDENT_COLUMNS)


def seat_regions(panel: DataFrame) -> DataFrame:
    """The region that most interviews of each reported seat name; ties go to the smaller name."""
    counts = panel.filter(F.col("gor").isNotNull()).groupBy("pcon_code", "gor").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("pcon_code").agg(F.min_by("gor", F.struct(-F.col("n"), F.col("gor"))).alias("region"))


def mrp_seat_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Multilevel regression and post-stratification: the chance of a Conservative vote by
    demographics and region, weighted by each seat's census cells.

    Regions with few respondents are drawn towards the average, and a seat without a
    known region counts as average. The error on a seeded fifth of the respondents is reported beside that of the
    training mean; the estimates come from a fit on all of them.
    """
    people = (read_table(spark, root, "poll_respondents").dropDuplicates().filter(is_usable())
              .withColumn("held", hash_uniform(HOLDOUT_SEED, "respondent_id") < HOLDOUT_SHARE))
    cells = cell_statistics(people, [*MULTILEVEL_FACTORS, "held"], "con_vote")
    train, test = cells[~cells["held"].astype(bool)], cells[cells["held"].astype(bool)]
    tested = spark.createDataFrame(test[[*MULTILEVEL_FACTORS, "n", "sy"]].astype(object).where(test.notna(), None).values.tolist(),
                                   "gender string, social_grade string, age_band string, region string, n bigint, sy double")

    def error(p: Column) -> Column:
        """Mean squared error of a probability over 0/1 labels, from their counts."""
        return F.sum(F.col("n") * p * p - 2 * p * F.col("sy") + F.col("sy")) / F.sum("n")

    mean = F.lit(float(train["sy"].sum() / max(train["n"].sum(), 1)))
    write_table(tested.agg(error(fit_multilevel(train, MULTILEVEL_FACTORS).probability()).alias("holdout_mse"),
                           error(mean).alias("mean_mse"), F.sum("n").alias("n_holdout")),
                "mrp_seat_estimate", root, "holdout_error")

    frame = poststrat_cells(load_census(spark, root)).join(seat_regions(read_table(spark, root, "panel_waves")), "pcon_code", "left")
    chance = fit_multilevel(cells, MULTILEVEL_FACTORS).probability()
    return frame.groupBy("pcon_code").agg(F.max("region").alias("region"), F.sum(chance * F.col("proportion")).alias("estimate"))
