"""Seat-period features: panel means and answer shares, period poll means, seat
covariates and the district inactivity rate, plus the standardised and principal
component views used by the models.

Everything is keyed by (old seat, period). The per-seat tables are bounded by the
geography, so they are joined as small sides; the panel aggregation underneath is the
only step whose size grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.scalar import period_weight
from seatcast.operators.components import fit_components
from seatcast.operators.rank import global_rank
from seatcast.plans.national import POLL_MEASURES, poll_means, poll_period_conform
from seatcast.plans.output import read_back, write_table
from seatcast.plans.panel import (PERIODS, SHARE_QUESTIONS, answer_counts, load_panel, means_of, past_targets, period_means,
                                  recode_geography, respondent_locations, seat_msoa_pairs, shares_of)
from seatcast.session import ensure_checkpoint_dir
from seatcast.sources.tables import COVARIATE_MEASURES, read_table

# Measures carried by each covariate source.
COVARIATE_SOURCES = {
    "seat_demography": ["pct_degree", "pct_over65", "pct_owner_occupied", "median_age"],
    "seat_referendum": ["leave_est_new"],
    "seat_occupation": ["pct_managerial", "pct_routine"],
    "seat_employment": ["pct_employed", "pct_unemployed", "pct_inactive"],
}
# Indicator year that stands for each election period; other years are not used.
INDICATOR_YEARS = {2015: 2015, 2017: 2017, 2019: 2019, 2023: 2024}
MEAN_FEATURES = ["age_num", "like_con", "like_lab", "like_ld", "left_right", "wt"]
TRAIN_BEFORE = 2024


def share_entries(counts: DataFrame, questions: Sequence[str] = SHARE_QUESTIONS) -> tuple[DataFrame, DataFrame]:
    """Answer shares of each (seat, period) as ``found``, an array of places and shares, and the table of
    answers, ``(place, question, answer)``. Answers are numbered where they lie, so questions may have any
    number of them."""
    asked = counts.filter(F.col("question").isin(list(questions)))
    answers = global_rank(asked.filter(F.col("answer").isNotNull()).select("question", "answer").distinct(), ["question", "answer"], "place")
    answers = answers.select((F.col("place") - 1).cast("int").alias("place"), "question", "answer").checkpoint(eager=True)
    shares = shares_of(asked).join(answers, ["question", "answer"]).groupBy("pcon_code", "period").agg(
        F.sort_array(F.collect_list(F.struct("place", "share"))).alias("found"))
    rows = asked.select("pcon_code", "period").distinct().join(shares, ["pcon_code", "period"], "left")
    none = F.array().cast("array<struct<place: int, share: double>>")
    return rows.select("pcon_code", "period", F.coalesce("found", none).alias("found")), answers


def share_vectors(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same shares as one sparse vector column, ``answer_shares``, for models."""
    rows, answers = share_entries(counts)
    size = answers.count()
    # One row per seat and period, whatever the size of the panel.
    sparse = F.udf(lambda found: Vectors.sparse(size, [tuple(x) for x in found]), VectorUDT())
    return rows.select("pcon_code", "period", sparse("found").alias("answer_shares")), answers


def panel_counts(panel: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Counts of all answers and ages per seat and period, checkpointed: means and shares both
    derive from this small table, so the panel is read and shuffled once for them."""
    ensure_checkpoint_dir(panel.sparkSession)
    return answer_counts(panel, [*SHARE_QUESTIONS, "age"], locations).checkpoint(eager=True)


def covariates_by_seat(spark: SparkSession, root: str) -> DataFrame:
    """One row per new seat of the seat lookup with each source's measures.

    A source is keyed by ``ons_code`` when its rows carry one, else by ``gss_code``.
    Sources are stacked and collapsed per seat in one aggregation instead of four joins.
    """
    cov = read_table(spark, root, "seat_covariates").dropDuplicates()
    keyed = {r[0]: r[1] > 0 for r in cov.groupBy("source").agg(F.count("ons_code")).collect()}
    parts = []
    for source, measures in COVARIATE_SOURCES.items():
        key = "ons_code" if keyed.get(source, False) else "gss_code"
        parts.append(cov.filter(F.col("source") == source).select(
            F.col(key).alias("pcon25cd"),
            *[(F.col(m) if m in measures else F.lit(None).cast("double")).alias(m) for m in COVARIATE_MEASURES]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_seat = stacked.filter(F.col("pcon25cd").isNotNull()).groupBy("pcon25cd").agg(
        *[F.max(m).alias(m) for m in COVARIATE_MEASURES])
    seats = read_table(spark, root, "msoa_seats").select(F.col("PCON25CD").alias("pcon25cd")).distinct()
    return seats.join(per_seat, "pcon25cd", "left").select("pcon25cd", *COVARIATE_MEASURES)


def indicator_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Mean indicator value per district and election period; null values are skipped
    and not counted."""
    ind = read_table(spark, root, "district_indicator")
    period = None
    for year, p in INDICATOR_YEARS.items():
        cond = F.col("year") == year
        period = F.when(cond, F.lit(p)) if period is None else period.when(cond, F.lit(p))
    rows = ind.withColumn("period", period).filter(F.col("period").isNotNull())
    return rows.groupBy("area_code", "period").agg(F.avg("value").alias("inactivity"),
                                                   F.count("value").alias("n_rows"))


def indicator_for_seats(spark: SparkSession, root: str, geography: DataFrame) -> DataFrame:
    seat_periods = geography.select("pcon_code", "lad22cd", F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"))
    ind = indicator_by_period(spark, root)
    out = seat_periods.join(ind, (seat_periods["lad22cd"] == ind["area_code"]) & (seat_periods["period"] == ind["period"]),
                            "left")
    return out.select("pcon_code", seat_periods["period"], "lad22cd", "inactivity")


def feature_table(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """(pcon_code, period) rows with every feature, targets and the new seat code, and
    the ordered feature list. The answer shares are one vector column."""
    panel = load_panel(spark, root)
    ensure_checkpoint_dir(spark)
    # Both the counts and the seats' small areas need the respondents' locations, which take a shuffle of the panel.
    locations = respondent_locations(panel).checkpoint(eager=True)
    counts = panel_counts(panel, locations)
    means = means_of(counts)
    shares, _ = share_vectors(counts)
    polls = poll_means(poll_period_conform(spark, root)).select(
        "period", *[F.col(m).alias(f"poll_{m}") for m in POLL_MEASURES])
    geography = recode_geography(spark, root, seat_msoa_pairs(locations))
    covariates = covariates_by_seat(spark, root)
    indicator = indicator_for_seats(spark, root, geography).select("pcon_code", "period", "inactivity")
    targets = past_targets(spark, root).withColumnRenamed("ons_const_id", "pcon_code")
    table = (means.join(shares, ["pcon_code", "period"])
                  .join(polls, "period", "left")
                  .join(geography.select("pcon_code", "pcon25cd", "lad22cd"), "pcon_code", "left")
                  .join(covariates, "pcon25cd", "left")
                  .join(indicator, ["pcon_code", "period"], "left")
                  .join(targets, ["pcon_code", "period"], "left"))
    features = (MEAN_FEATURES + ["n_rows", "answer_shares"] + [f"poll_{m}" for m in POLL_MEASURES]
                + COVARIATE_MEASURES + ["inactivity"])
    cols = ["pcon_code", "period", "pcon25cd", "lad22cd", *features, "con_target", "lab_target"]
    return table.select(*cols), features


def standardize(df: DataFrame, features: list[str], train: "F.Column") -> DataFrame:
    """z = (x - m)/s with m and the population deviation s from the training rows;
    s = 0 becomes 1 and null stays null. Only 2 numbers per feature reach the driver."""
    stats = df.filter(train).agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                                 *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return df.withColumns({c: (F.col(c) - F.lit(float(stats[f"m_{c}"] or 0.0))) / F.lit(float(stats[f"s_{c}"] or 1.0))
                           for c in features})


def pca_rows(panel: DataFrame) -> tuple[DataFrame, int]:
    """Standardised means and answer shares of every seat and period, as ``entries`` of one wide
    table, and the number of its columns."""
    counts = panel_counts(panel)
    means = standardize(means_of(counts).select("pcon_code", "period", *MEAN_FEATURES), MEAN_FEATURES, F.col("period") < TRAIN_BEFORE)
    shares, answers = share_entries(counts)
    first = F.array(*[F.struct(F.lit(i).alias("place"), F.coalesce(c, F.lit(0.0)).alias("share")) for i, c in enumerate(MEAN_FEATURES)])
    later = F.transform("found", lambda x: F.struct((x["place"] + len(MEAN_FEATURES)).alias("place"), x["share"].alias("share")))
    return (means.join(shares, ["pcon_code", "period"]).select("pcon_code", "period", F.concat(first, later).alias("entries")),
            len(MEAN_FEATURES) + answers.count())


# ---------------------------------------------------------------------------------------
# Jobs


def seat_feature_table(spark: SparkSession, root: str) -> DataFrame:
    table, _ = feature_table(spark, root)
    cols = table.columns
    path = write_table(table, "seat_feature_table", root, "features", partition_by=["period"])
    return read_back(spark, path, cols).withColumn("period", F.col("period").cast("int")).select(*cols)


def seat_covariate_enrich(spark: SparkSession, root: str) -> DataFrame:
    return covariates_by_seat(spark, root)


def district_indicator_load(spark: SparkSession, root: str) -> DataFrame:
    return indicator_by_period(spark, root)


def district_indicator_join(spark: SparkSession, root: str) -> DataFrame:
    geography = recode_geography(spark, root, seat_msoa_pairs(respondent_locations(load_panel(spark, root))))
    return indicator_for_seats(spark, root, geography)


def period_split_weights(spark: SparkSession, root: str) -> DataFrame:
    rows = period_means(load_panel(spark, root)).select("pcon_code", "period")
    return rows.select("pcon_code", "period",
                       F.when(F.col("period") < TRAIN_BEFORE, F.lit("train")).otherwise(F.lit("score")).alias("split"),
                       period_weight("period").alias("weight"))


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    means = period_means(load_panel(spark, root)).select("pcon_code", "period", *MEAN_FEATURES)
    return standardize(means, MEAN_FEATURES, F.col("period") < TRAIN_BEFORE)


def feature_pca(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each seat and period on the principal components of the past periods' features; components beyond
    those available are 0."""
    rows, width = pca_rows(load_panel(spark, root))
    rows = rows.checkpoint(eager=True)
    found = fit_components(rows.filter(F.col("period") < TRAIN_BEFORE), "entries", width, k).column(F.col("entries"))
    return rows.select("pcon_code", "period", found.alias("pc")).select(
        "pcon_code", "period", *[F.coalesce(F.get("pc", F.lit(i)), F.lit(0.0)).alias(f"pc{i + 1}") for i in range(k)])
