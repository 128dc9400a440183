"""Samples made to look like the electorate: interviews weighted to the census, and synthetic voters
for every seat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.scalar import hash_uniform
from seatcast.operators.sampling import draw_rows, weighted_draws
from seatcast.operators.weighting import rake_weights
from seatcast.plans.census import load_census, poststrat_cells
from seatcast.plans.demographic import poll_respondents_clean
from seatcast.plans.output import read_back, write_table
from seatcast.plans.panel import clean_panel

#: Age of the youngest adult in each census age band, by the band's code.
CENSUS_AGES = {2: 16, 3: 25, 4: 35, 5: 50, 6: 65}
#: The census code of people with a degree, and the panel's answers that mean one.
DEGREE_CODE, DEGREES = 5, ["Undergraduate", "Postgrad"]
CENSUS_COUNTRIES = ["England", "Wales"]

CELL = ["gender", "social_grade", "age_band"]
VOTERS, VOTER_SEED = 10_000, 29


def census_targets(census: DataFrame) -> dict[str, dict[str, float]]:
    """Adult population of each sex, age band and degree group, as shares."""
    adults = census.filter(F.col("age_code").isin(list(CENSUS_AGES)))
    degree = F.when(F.col("qualification_code") == DEGREE_CODE, "yes").otherwise("no")
    columns = {"sex_group": F.col("sex"), "age_group": F.col("age_code").cast("string"), "degree_group": degree}
    targets: dict[str, dict[str, float]] = {}
    for name, level in columns.items():
        counts = dict(adults.groupBy(level.alias("level")).agg(F.sum("Observation")).collect())
        targets[name] = {level: n / sum(counts.values()) for level, n in counts.items() if n}
    return targets


def panel_census_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights that make every wave's interviews match the adult census by sex, age and degree.

    Interviews outside England and Wales, which the census covers, and those that lack one of
    the three answers get no weight. A wave that no weights can match has null ones.
    """
    clean = clean_panel(spark, root, "panel_census_weights").filter(F.col("country").isin(CENSUS_COUNTRIES))
    age = F.lit(None).cast("string")
    for code, youngest in CENSUS_AGES.items():
        age = F.when(F.col("age_num") >= youngest, F.lit(str(code))).otherwise(age)
    degree = F.when(F.col("p_edlevel").isin(DEGREES), "yes").when(F.col("p_edlevel").isNotNull(), "no")
    grouped = clean.select("id", "wave", F.col("gender").alias("sex_group"), age.alias("age_group"), degree.alias("degree_group"))
    return rake_weights(grouped, ["wave"], census_targets(load_census(spark, root))).select("id", "wave", "weight")


def synthetic_voters(respondents: DataFrame, frame: DataFrame, n: int = VOTERS, seed: int = VOTER_SEED) -> DataFrame:
    """``n`` voters for every seat of the census ``frame``, each with all answers of one respondent.

    A voter's sex, grade and age group is drawn by the seat's census shares, then a respondent of that
    group by weight. Groups without respondents are skipped. Draws depend on the seed, the seat and the draw's
    number only.
    """
    donors = respondents.filter(F.col("weight") > 0)
    filled = frame.filter(F.col("proportion") > 0).join(donors.select(*CELL).distinct(), CELL)
    drawn = weighted_draws(filled, ["pcon_code"], CELL, "proportion", n, seed)
    return draw_rows(drawn, donors, CELL, "weight", ["respondent_id"], hash_uniform(seed + 1, "pcon_code", "draw"))


def synthetic_electorate(spark: SparkSession, root: str) -> DataFrame:
    """Voting intention of each seat's synthetic voters, by sex, grade and age group. The voters themselves,
    one row each with all of their answers, are written beside the result."""
    job = "synthetic_electorate"
    voters = synthetic_voters(poll_respondents_clean(spark, root), poststrat_cells(load_census(spark, root)))
    voters = read_back(spark, write_table(voters, job, root, "voters"), voters.columns)
    return voters.groupBy("pcon_code", *CELL, "vote_intention").agg(F.count(F.lit(1)).alias("n"))
