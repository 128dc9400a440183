"""Census cube per seat: category shares, demographic profiles, the post-stratification
frame and raking of seat cells to national margins.

Census cells are unique per seat and category combination, so a seat's cells are
bounded by the number of combinations; per-seat totals are aggregated and joined back
rather than computed with a window over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import safe_ratio
from seatcast.operators.raking import rake_rows
from seatcast.sources.tables import read_table

DIMENSIONS = ["qualification", "sex", "deprivation", "age"]
# Qualification codes grouped for the demographic profile: level 4 and above (code 5)
# is ABC1; no qualification, levels 1-3 below apprenticeship, other and not applicable
# (codes -8, 0, 1, 2, 4, 6) are C2DE; apprenticeship (code 3) is in neither.
PROFILE_ABC1 = [5]
PROFILE_C2DE = [-8, 0, 1, 2, 4, 6]
# Census age codes to poll age bands; code 1 (15 and under) has no band.
AGE_BANDS = {2: "18-24", 3: "25-49", 4: "25-49", 5: "50-64", 6: "65+"}
# Post-stratification frame: qualification code 4 is ABC1, every other code C2DE.
FRAME_ABC1 = [4]
RAKE_LEVELS = {"gender": ["Male", "Female"], "social_grade": ["ABC1", "C2DE"],
               "age_band": ["18-24", "25-49", "50-64", "65+"]}


def load_census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_cells")


def seat_totals(census: DataFrame) -> DataFrame:
    return census.groupBy("pcon_code").agg(F.sum("Observation").alias("seat_total"))


def category_shares(census: DataFrame) -> DataFrame:
    long = census.select("pcon_code", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_code").alias("code"), F.col(d).alias("label"),
                 F.col("Observation").alias("obs")) for d in DIMENSIONS])))
    counts = long.groupBy("pcon_code", "dimension", "code").agg(F.max("label").alias("label"),
                                                                F.sum("obs").alias("n"))
    total = F.sum("n").over(Window.partitionBy("pcon_code", "dimension"))
    return counts.select("pcon_code", "dimension", "code", "label", "n", safe_ratio(F.col("n"), total).alias("share"))


def seat_profile(census: DataFrame) -> DataFrame:
    """Per seat with a positive population: shares of sex, grade and adult age bands,
    children in every denominator."""
    def n_where(cond):
        return F.sum(F.when(cond, F.col("Observation")).otherwise(F.lit(0)))

    q, a = F.col("qualification_code"), F.col("age_code")
    agg = census.groupBy("pcon_code").agg(
        F.sum("Observation").alias("total"),
        n_where(F.col("sex") == "Male").alias("m"), n_where(F.col("sex") == "Female").alias("f"),
        n_where(q.isin(PROFILE_ABC1)).alias("abc1_n"), n_where(q.isin(PROFILE_C2DE)).alias("c2de_n"),
        n_where(a == 2).alias("a1"), n_where(a.isin(3, 4)).alias("a2"), n_where(a == 5).alias("a3"),
        n_where(a == 6).alias("a4"))
    t = F.col("total")
    return agg.filter(t > 0).select(
        "pcon_code", "total", safe_ratio("m", t).alias("male"), safe_ratio("f", t).alias("female"),
        safe_ratio("abc1_n", t).alias("abc1"), safe_ratio("c2de_n", t).alias("c2de"),
        safe_ratio("a1", t).alias("age_18_24"), safe_ratio("a2", t).alias("age_25_49"),
        safe_ratio("a3", t).alias("age_50_64"), safe_ratio("a4", t).alias("age_65_plus"))


def poststrat_cells(census: DataFrame) -> DataFrame:
    """Census recoded to the poll's gender, grade and age groups; each cell's share of
    its seat's adults."""
    band = None
    for code, label in AGE_BANDS.items():
        cond = F.col("age_code") == code
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    recoded = census.select(
        "pcon_code", F.col("sex").alias("gender"),
        F.when(F.col("qualification_code").isin(FRAME_ABC1), F.lit("ABC1")).otherwise(F.lit("C2DE")).alias("social_grade"),
        band.alias("age_band"), "Observation").filter(F.col("age_band").isNotNull())
    cells = recoded.groupBy("pcon_code", "gender", "social_grade", "age_band").agg(F.sum("Observation").alias("n"))
    totals = cells.groupBy("pcon_code").agg(F.sum("n").alias("total"))
    return cells.join(totals, "pcon_code").select("pcon_code", "gender", "social_grade", "age_band", "n", "total",
                                                   safe_ratio("n", "total").alias("proportion"))


def respondent_margins(respondents: DataFrame) -> dict[str, dict[str, float]]:
    """Weighted share of each gender, grade and age band among poll respondents (exact
    repeats once); each dimension over its own non-null rows. Only the handful of
    margin values reach the driver."""
    rows = respondents.dropDuplicates().filter(F.col("weight").isNotNull())
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level"), F.col("weight").alias("w"))
        for d in RAKE_LEVELS]))).filter(F.col("level").isNotNull())
    sums = long.groupBy("dimension", "level").agg(F.sum("w").alias("w")).collect()
    margins: dict[str, dict[str, float]] = {d: {} for d in RAKE_LEVELS}
    for d, lv, w in sums:
        margins[d][lv] = float(w)
    for d, m in margins.items():
        total = sum(m.values())
        margins[d] = {lv: (w / total if total else 0.0) for lv, w in m.items()}
    return margins


# ---------------------------------------------------------------------------------------
# Jobs


def seat_census_shares(spark: SparkSession, root: str) -> DataFrame:
    return category_shares(load_census(spark, root))


def census_seat_profile(spark: SparkSession, root: str) -> DataFrame:
    return seat_profile(load_census(spark, root))


def poststrat_frame(spark: SparkSession, root: str) -> DataFrame:
    return poststrat_cells(load_census(spark, root))


def census_group_sum(spark: SparkSession, root: str) -> DataFrame:
    return load_census(spark, root).groupBy("pcon_code", "sex_code", "age_code").agg(F.sum("Observation").alias("n"))


def census_share_of_seat(spark: SparkSession, root: str) -> DataFrame:
    census = load_census(spark, root)
    return census.join(seat_totals(census), "pcon_code").select(
        "pcon_code", "qualification_code", "sex_code", "deprivation_code", "age_code",
        F.col("Observation").alias("n"), "seat_total", safe_ratio("Observation", "seat_total").alias("share"))


def rake_seat_cells(spark: SparkSession, root: str, tol: float = 1e-9, max_iter: int = 2000) -> DataFrame:
    """Each seat's 16 census cells raked to the poll respondents' national margins,
    starting from the seat's own cell proportions."""
    margins = respondent_margins(read_table(spark, root, "poll_respondents"))
    seeds = poststrat_cells(load_census(spark, root))
    dims = list(RAKE_LEVELS)
    grid = [(g, c, a) for g in RAKE_LEVELS["gender"] for c in RAKE_LEVELS["social_grade"]
            for a in RAKE_LEVELS["age_band"]]
    # One row per seat holding its 16 seeds in row-major order; a missing cell seeds 0.
    key = F.concat_ws("|", *[F.col(d) for d in dims])
    per_seat = seeds.groupBy("pcon_code").agg(F.map_from_entries(F.collect_list(
        F.struct(key, F.coalesce(F.col("proportion").cast("double"), F.lit(0.0))))).alias("_m"))
    seed = F.array(*[F.coalesce(F.col("_m")[F.lit("|".join(cell))], F.lit(0.0)) for cell in grid])
    targets = F.array(*[F.lit(float(margins.get(d, {}).get(lv, 0.0))) for d in dims for lv in RAKE_LEVELS[d]])
    tables = per_seat.select("pcon_code", seed.alias("seed"), targets.alias("margins"))
    raked = rake_rows(tables, ["pcon_code"], RAKE_LEVELS, "seed", "margins", tol=tol, max_iter=max_iter)
    # Only the cells the seat's census table has are reported.
    present = seeds.select("pcon_code", *dims).distinct()
    return raked.join(present, ["pcon_code", *dims], "left_semi").select(
        "pcon_code", "gender", "social_grade", "age_band", "p", "converged")
