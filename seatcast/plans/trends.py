"""Change over time: uniform swing between elections, pollsters' house effects, panel
attrition and the flow of the vote between election periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import decimal_or_null, is_bad_time, wave_period
from seatcast.plans.national import period_poll_means
from seatcast.plans.output import write_table
from seatcast.plans.panel import latest_interviews, load_panel, past_targets, respondent_locations
from seatcast.plans.polls import parse_date
from seatcast.sources.tables import read_table

# Each election and the one before it.
ELECTION_STEPS = {2017: 2015, 2019: 2017, 2024: 2019}
# Measures that get house effects, and their columns once the Conservative text is a number.
HOUSE_MEASURES = {"con": "Con", "lab": "Lab", "ld": "LD", "green": "Green", "ukip": "UKIP"}
ROLLING_DAYS = 30


def next_election(period: str) -> "F.Column":
    """The election that follows ``period``."""
    return F.element_at(F.create_map(*[F.lit(p) for step in ELECTION_STEPS.items() for p in reversed(step)]), F.col(period))


def seat_swing_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Each seat's past shares moved by the change of the national poll means since the
    election before. Predictions are not clipped; what lacks a poll mean or a past share
    is null."""
    # One row per election period, so both sides of the change are small enough to broadcast.
    means = period_poll_means(spark, root).select("period", "con", "lab")
    before = means.select(F.col("period").alias("last"), F.col("con").alias("con_last"), F.col("lab").alias("lab_last"))
    seats = past_targets(spark, root).withColumnRenamed("period", "last").withColumn("period", next_election("last"))
    return (seats.join(F.broadcast(means), "period", "left").join(F.broadcast(before), "last", "left")
            .withColumn("con_swing", (F.col("con") - F.col("con_last")) / 100)
            .withColumn("lab_swing", (F.col("lab") - F.col("lab_last")) / 100)
            .select("ons_const_id", "period", "con_swing", "lab_swing",
                    (F.col("con_target") + F.col("con_swing")).alias("con_pred"),
                    (F.col("lab_target") + F.col("lab_swing")).alias("lab_pred")))


def poll_house_effects(spark: SparkSession, root: str) -> DataFrame:
    """Mean deviation of each pollster's values from the mean of all polls of the same term
    whose fieldwork ended in the 30 days up to the poll's own end.

    The rolling mean runs over sums per pollster and day, whose number the calendar
    bounds. The polls less their pollster's effects are written beside it; where a
    pollster has no effect for a measure, its values stay as they are.
    """
    polls = read_table(spark, root, "national_polls").withColumns({
        "day": F.datediff(parse_date("fieldwork_end"), F.lit("1970-01-01").cast("date")),
        "Con": decimal_or_null("Con", trim=True)})
    values = polls.filter(F.col("day").isNotNull()).select("pollster", "term", "day", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in HOUSE_MEASURES.items()])))
    daily = values.filter(F.col("value").isNotNull()).groupBy("pollster", "term", "day", "measure").agg(
        F.sum("value").alias("total"), F.count("value").alias("n"))
    month = Window.partitionBy("term", "measure").orderBy("day").rangeBetween(1 - ROLLING_DAYS, 0)
    rolled = daily.withColumn("mean", F.sum("total").over(month) / F.sum("n").over(month))
    effects = rolled.groupBy("pollster", "measure").agg(
        F.sum("n").alias("n_polls"), (F.sum(F.col("total") - F.col("n") * F.col("mean")) / F.sum("n")).alias("house_effect"))

    wide = effects.groupBy(F.col("pollster").alias("house")).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("house_effect"))).alias(f"{m}_effect") for m in HOUSE_MEASURES])
    corrected = polls.join(wide, F.col("pollster").eqNullSafe(F.col("house")), "left").select(
        "poll_id", "term", "pollster", "fieldwork_end",
        *[(F.col(c) - F.coalesce(f"{m}_effect", F.lit(0.0))).alias(m) for m, c in HOUSE_MEASURES.items()])
    write_table(corrected, "poll_house_effects", root, "corrected_polls")
    return effects


def panel_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Respondents in the panel, joined and lost per seat and wave.

    A respondent belongs to the panel from the first to the last wave they answered. They
    are counted by seat, first and last wave before the counts are spread over the waves.
    """
    panel = load_panel(spark, root)
    waves = sorted(r[0] for r in panel.select("wave").distinct().collect() if r[0] is not None)
    spans = panel.groupBy("id").agg(F.min("wave").alias("first"), F.max("wave").alias("last"))
    stays = (respondent_locations(panel).filter(F.col("pcon_code_imputed").isNotNull()).join(spans, "id")
             .groupBy(F.col("pcon_code_imputed").alias("pcon_code"), "first", "last").agg(F.count(F.lit(1)).alias("n")))

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    wave, final = F.col("wave"), F.col("wave") == F.lit(waves[-1] if waves else None)
    counts = stays.withColumn("wave", F.explode(F.array(*[F.lit(w) for w in waves]).cast("array<int>"))).groupBy("pcon_code", "wave").agg(
        total(wave.between(F.col("first"), F.col("last"))).alias("n_panel"),
        total(wave == F.col("first")).alias("n_joined"), total(wave == F.col("last")).alias("n_lost"))
    following = F.lead("n_panel").over(Window.partitionBy("pcon_code").orderBy("wave"))
    return counts.select("pcon_code", "wave", "n_panel", "n_joined", F.when(~final, F.col("n_lost")).alias("n_lost"),
                         (following < F.col("n_panel")).alias("shrinks"))


def panel_vote_flow(spark: SparkSession, root: str) -> DataFrame:
    """How respondents interviewed in two successive election periods answered the vote
    question in each; a period's latest interview counts, and no answer is a group of its own."""
    panel = load_panel(spark, root).filter(~is_bad_time("starttime") & ~is_bad_time("endtime"))
    # Partitioned by respondent, which serves the choice among resubmissions as well.
    rows = panel.select("id", "wave", "starttime", "endtime", "generalElectionVote").repartition("id")
    votes = latest_interviews(rows).withColumn("period", wave_period("wave")).filter(F.col("period").isNotNull())
    periods = sorted({*ELECTION_STEPS, *ELECTION_STEPS.values()})
    answered = votes.groupBy("id").agg(*[
        F.max_by(F.struct(F.col("generalElectionVote").alias("vote")), F.when(F.col("period") == p, F.col("wave"))).alias(f"v{p}")
        for p in periods])
    steps = answered.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("from_period"), F.lit(b).alias("to_period"), F.col(f"v{a}").alias("a"), F.col(f"v{b}").alias("b"))
        for b, a in ELECTION_STEPS.items()]))).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    flows = steps.groupBy("from_period", "to_period", F.col("a.vote").alias("from_vote"), F.col("b.vote").alias("to_vote")).agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_period", "from_vote"))
    return flows.withColumn("share", F.col("n") / total)
