"""Long survey panel: cleaning, respondent locations, election periods and seat-level
answer shares and means.

Most jobs need every respondent's rows together (to impute one seat per respondent),
so the panel is shuffled once by respondent id; exact-repeat removal, location
imputation and the join back to the rows all reuse that partitioning. Per-seat results
are then aggregated with map-side partial aggregation, which absorbs a seat holding a
large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import (TIME_FORMAT, age_number, blank_to_null, is_bad_time, left_right_number,
                                       parse_time, scale_0_10, seconds_between, wave_period)
from seatcast.operators.encode import first_appearance_codes
from seatcast.operators.lookup import last_by
from seatcast.operators.rank import global_rank
from seatcast.plans.output import read_back, write_table
from seatcast.sources.committed import commit_missing_partitions, read_committed, source_version
from seatcast.sources.tables import POSITION, read_table, table_path
from seatcast.session import ensure_checkpoint_dir, setting, work_path

# Answer columns summarised per seat and period.
SHARE_QUESTIONS = ["generalElectionVote", "partyId", "likeCon", "likeLab", "likeLD", "leftRight",
                   "turnoutUKGeneral", "p_socgrade", "p_edlevel", "euRefVote", "gender", "country", "gor"]
# Closed questions that respondent-level models take as indicators.
ENCODED_QUESTIONS = ["country", "generalElectionVote", "gor", "likeCon", "likeLD", "likeLab", "p_edlevel", "p_socgrade",
                     "leftRight", "partyId", "turnoutUKGeneral"]
# Columns that seat and period statistics read.
ANSWER_COLUMNS = ["id", "wave", "age", "wt", *SHARE_QUESTIONS]
PERIODS = [2015, 2017, 2019, 2024]
PAST_PERIODS = [2015, 2017, 2019]
#: Repeated interviews that are listed in every task's memory at most; a list of this length takes about 250 MB.
MOST_REPEATED = 4_000_000
#: Waves whose files a task writes side by side. Rows of further waves are sorted first.
MOST_WAVES = 40


def load_panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "panel_waves")


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns that tells repeats of a row from other rows. A hash passes over nulls, so which columns are null is
    hashed too."""
    return F.xxhash64(*rows.columns, *[F.col(f"`{c}`").isNull() for c in rows.columns])


def distinct_by_respondent(panel: DataFrame, columns: Sequence[str] = ANSWER_COLUMNS) -> DataFrame:
    """``columns`` of the panel's distinct rows, hash-partitioned by respondent id.

    Rows count as repeats if all columns agree. Those that nothing reads later, such as free text
    and times, are compared by a hash of the row, so the shuffle carries narrow rows. The
    partitioning satisfies every later per-respondent step.
    """
    return panel.select(*columns, row_hash(panel).alias("_row_hash")).repartition("id").dropDuplicates().drop("_row_hash")


def latest_interviews(rows: DataFrame) -> DataFrame:
    """One row per (id, wave): the latest endtime wins, then the latest starttime, then the
    greatest vote answer, nulls lowest; the other columns of ``rows`` break any last tie."""
    named = ["id", "wave", "starttime", "endtime", "generalElectionVote"]
    order = [parse_time("endtime"), parse_time("starttime"), F.col("generalElectionVote"),
             *[F.col(c) for c in rows.columns if c not in named]]
    best = Window.partitionBy("id", "wave").orderBy(*[c.desc_nulls_last() for c in order])
    return rows.withColumn("_place", F.row_number().over(best)).filter("_place = 1").drop("_place")


def respondent_locations(rows: DataFrame) -> DataFrame:
    """One row per id: ``pcon_code_imputed`` and ``msoa11_imputed``.

    '' counts as missing. For each column on its own, every distinct code a respondent
    gave has an earliest wave; the code whose earliest wave is latest wins, ties going
    to the greater code. A respondent who never gave a code gets null.
    """
    # A respondent's rows mostly repeat the same two codes, so they are merged before the codes are told apart.
    both = (rows.select("id", "wave", blank_to_null("pcon_code").alias("pcon"), blank_to_null("msoa11").alias("msoa")).repartition("id")
            .groupBy("id", "pcon", "msoa").agg(F.min("wave").alias("wave")))
    codes = both.select("id", "wave", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("code")) for f in ("pcon", "msoa")])))
    first = codes.groupBy("id", "field", "code").agg(F.min("wave").alias("first_wave"))

    def pick(field: str, out: str):
        ok = (F.col("field") == field) & F.col("code").isNotNull()
        return F.max_by(F.when(ok, F.col("code")), F.when(ok, F.struct("first_wave", "code"))).alias(out)

    return first.groupBy("id").agg(pick("pcon", "pcon_code_imputed"), pick("msoa", "msoa11_imputed"))


def located_rows(panel: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Distinct panel rows with the respondent's imputed codes and the wave's period. ``locations`` are the panel's
    ``respondent_locations``, if they are known already."""
    rows = distinct_by_respondent(panel)
    # Repeats cannot change a code's earliest wave, so the locations come from the four
    # columns they need, not from the deduplicated rows.
    locs = respondent_locations(panel) if locations is None else locations
    return rows.join(locs, "id").withColumn("period", wave_period("wave"))


def seat_period_rows(panel: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Distinct rows having both an imputed seat and an election period."""
    return (located_rows(panel, locations)
            .filter(F.col("pcon_code_imputed").isNotNull() & F.col("period").isNotNull())
            .withColumn("pcon_code", F.col("pcon_code_imputed")))


def answer_counts(panel: DataFrame, questions: Sequence[str] = SHARE_QUESTIONS, locations: DataFrame | None = None) -> DataFrame:
    """Rows with each answer per (seat, period, question), null answers included, and the sum
    and number of their survey weights.

    Every row contributes one (question, answer) pair per question. Counts are merged within a
    task before they are shuffled, so a seat or answer that most rows share costs one row per task.
    """
    pairs = seat_period_rows(panel, locations).select("pcon_code", "period", "wt", F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("answer")) for q in questions])))
    return pairs.groupBy("pcon_code", "period", "question", "answer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wt").alias("wt_sum"), F.count("wt").alias("wt_n"))


def shares_of(counts: DataFrame) -> DataFrame:
    """Share of each answer; null answers stay in the denominator, which is a window over the
    aggregated counts, never over the rows."""
    total = F.sum("n").over(Window.partitionBy("pcon_code", "period", "question"))
    return (counts.withColumn("share", F.col("n") / total)
                  .filter(F.col("answer").isNotNull())
                  .select("pcon_code", "period", "question", "answer", "n", "share"))


def means_of(counts: DataFrame) -> DataFrame:
    """The same means as ``period_means``, from the counts of the answers that stand for numbers."""
    def mean(question: str, number: Column) -> Column:
        value = F.when(F.col("question") == question, number)
        return F.try_divide(F.sum(value * F.col("n")), F.sum(F.when(value.isNotNull(), F.col("n"))))

    one = F.col("question") == "age"
    return counts.groupBy("pcon_code", "period").agg(
        F.sum(F.when(one, F.col("n"))).alias("n_rows"),
        mean("age", age_number("answer")).alias("age_num"),
        mean("likeCon", scale_0_10("answer")).alias("like_con"),
        mean("likeLab", scale_0_10("answer")).alias("like_lab"),
        mean("likeLD", scale_0_10("answer")).alias("like_ld"),
        mean("leftRight", left_right_number("answer")).alias("left_right"),
        F.try_divide(F.sum(F.when(one, F.col("wt_sum"))), F.sum(F.when(one, F.col("wt_n")))).alias("wt"))


def answer_shares(panel: DataFrame, questions: Sequence[str] = SHARE_QUESTIONS) -> DataFrame:
    """Share of each answer per (seat, period, question)."""
    return shares_of(answer_counts(panel, questions))


def period_means(panel: DataFrame) -> DataFrame:
    """Unweighted means of the numeric answers per (seat, period)."""
    rows = seat_period_rows(panel)
    return rows.groupBy("pcon_code", "period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(age_number("age")).alias("age_num"),
        F.avg(scale_0_10("likeCon")).alias("like_con"),
        F.avg(scale_0_10("likeLab")).alias("like_lab"),
        F.avg(scale_0_10("likeLD")).alias("like_ld"),
        F.avg(left_right_number("leftRight")).alias("left_right"),
        F.avg("wt").alias("wt"))


def past_targets(spark: SparkSession, root: str) -> DataFrame:
    """(ons_const_id, period, con_target, lab_target) for the past elections, from the
    last stored row of each seat code (its nulls included); codes are kept exactly."""
    past = read_table(spark, root, "past_results", with_position=True)
    last = last_by(past, ["ons_const_id"], POSITION,
                   ["con_15", "lab_15", "con_17", "lab_17", "con_19", "lab_19"])
    return last.select("ons_const_id", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"con_{p % 100}").alias("con_target"),
                 F.col(f"lab_{p % 100}").alias("lab_target")) for p in PAST_PERIODS])))


# ---------------------------------------------------------------------------------------
# Jobs


def latest_of_repeated(rows: DataFrame, valid: Column, most: int = MOST_REPEATED) -> DataFrame:
    """``latest_interviews`` of the ``valid`` rows, for a panel in which few interviews come more than once.

    Only hashes of (id, wave) are shuffled to find the repeated ones. Their list is sent to all tasks, which set their rows
    apart, and all other rows stay where they are. Rows that share a hash by chance are compared by id and wave like the
    rest. A list of more than ``most`` hashes is not sent; all rows are then brought together.
    """
    spark, key = rows.sparkSession, F.xxhash64("id", "wave")
    ensure_checkpoint_dir(spark)
    repeated = rows.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_key").checkpoint(eager=True)
    if repeated.count() > most:
        return latest_interviews(rows.filter(valid))
    keyed, repeated = rows.filter(valid).withColumn("_key", key), F.broadcast(repeated)
    once, again = (keyed.join(repeated, "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return once.unionByName(latest_interviews(again))


def clean_panel(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Clean panel table: one row per (id, wave), times parsed, codes tidied.

    Rows with an unparseable time go to a quarantine table. Among the rows of an
    (id, wave), the latest endtime wins, then the latest starttime, then the greatest
    vote answer, nulls lowest; the remaining columns break any last tie so the choice
    never depends on row order. The table is written for the job, partitioned by wave.
    """
    panel = load_panel(spark, root)
    bad = is_bad_time("starttime") | is_bad_time("endtime")
    write_table(panel.filter(bad), job, root, "quarantine")
    # The times that are left are valid, so they need no second check.
    start, end = (F.to_timestamp_ntz(c, F.lit(TIME_FORMAT)) for c in ("starttime", "endtime"))
    clean = latest_of_repeated(panel, ~bad).select(
        "id", "wave", start.alias("starttime"), end.alias("endtime"), seconds_between(start, end).alias("duration_s"),
        blank_to_null("pcon_code").alias("pcon_code"), blank_to_null("msoa11").alias("msoa11"),
        "age", age_number("age").alias("age_num"),
        "gender", "country", "gor", "generalElectionVote", "partyId", "likeCon", "likeLab", "likeLD", "leftRight",
        "turnoutUKGeneral", "p_socgrade", "p_edlevel", "euRefVote", "mii_text", "wt")
    cols = clean.columns
    # A task has rows of few waves or of all, and keeps a file open for each instead of sorting its rows by wave.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", MOST_WAVES):
        path = write_table(clean, job, root, "clean", partition_by=["wave"])
    out = read_back(spark, path, cols)
    return out.withColumn("wave", F.col("wave").cast("int")).select(*cols)


def panel_clean_load(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(spark, root, "panel_clean_load")


def panel_answer_encode(spark: SparkSession, root: str) -> DataFrame:
    """All categorical answers of each clean interview as sparse 0/1 indicators: ``active``
    lists the numbers of those that are 1.

    Every distinct answer to a question is an indicator, numbered by name; the numbered
    list is written beside the result. Each question's answers are looked up by a join of
    its own, so rows are never multiplied. The answers are few and get broadcast; a
    question with very many of them is joined by a shuffle instead.
    """
    job = "panel_answer_encode"
    clean = clean_panel(spark, root, job)
    answers = clean.select(F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer"))
                                              for q in ENCODED_QUESTIONS])))
    names = answers.filter(F.col("answer").isNotNull()).distinct().withColumn("name", F.concat_ws("_", "question", "answer"))
    numbered = global_rank(names, ["name"], "place").select((F.col("place") - 1).cast("int").alias("number"), "name", "question", "answer")
    numbered = read_back(spark, write_table(numbered, job, root, "indicators"), numbered.columns)
    out = clean.select("id", "wave", *ENCODED_QUESTIONS)
    for q in ENCODED_QUESTIONS:
        own = numbered.filter(F.col("question") == q).select(F.col("answer").alias(q), F.col("number").alias(f"n_{q}"))
        out = out.join(own, q, "left")
    active = F.array_sort(F.array_compact(F.array(*[F.col(f"n_{q}") for q in ENCODED_QUESTIONS])))
    return out.select("id", "wave", active.alias("active"), F.lit(numbered.count()).cast("int").alias("n_indicators"))


def respondent_location_impute(spark: SparkSession, root: str) -> DataFrame:
    return respondent_locations(load_panel(spark, root))


def age_to_number(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct age text with its number and row count. Texts that are neither
    digits nor a known code are written to a validation report."""
    ages = load_panel(spark, root).groupBy("age").agg(F.count(F.lit(1)).alias("n_rows"))
    out = ages.select("age", age_number("age").alias("age_num"), "n_rows")
    write_table(out.filter(F.col("age").isNotNull() & F.col("age_num").isNull()), "age_to_number", root,
                "unrecognised_ages")
    return out


def wave_period_assign(spark: SparkSession, root: str) -> DataFrame:
    panel = load_panel(spark, root).select("id", "wave").withColumn("period", wave_period("wave"))
    return panel.filter(F.col("period").isNotNull()).dropDuplicates(["id", "wave"])


def answer_factor_codes(spark: SparkSession, root: str) -> DataFrame:
    """Vote answers coded 0, 1, 2 ... by first appearance in (id, wave, answer) order;
    null is -1."""
    panel = load_panel(spark, root).select("id", "wave", "generalElectionVote")
    codes = first_appearance_codes(panel, "generalElectionVote", ["id", "wave"])
    return codes.select(F.col("generalElectionVote").alias("answer"), "code", "n_rows")


def seat_answer_shares(spark: SparkSession, root: str) -> DataFrame:
    return answer_shares(load_panel(spark, root))


def seat_period_means(spark: SparkSession, root: str) -> DataFrame:
    return period_means(load_panel(spark, root))


def period_target_attach(spark: SparkSession, root: str) -> DataFrame:
    """Past seat results attached to the panel rows of their election period.

    Past-period rows without a target (no seat, or a seat with no result) are dropped;
    2024 rows keep null targets.
    """
    rows = located_rows(load_panel(spark, root)).filter(F.col("period").isNotNull())
    targets = past_targets(spark, root)
    joined = rows.join(targets, (rows["pcon_code_imputed"] == targets["ons_const_id"])
                       & (rows["period"] == targets["period"]), "left")
    joined = joined.select("id", "wave", rows["period"], "pcon_code_imputed", "con_target", "lab_target")
    unlabelled = F.col("period").isin(PAST_PERIODS) & F.col("con_target").isNull()
    return joined.filter(~unlabelled)


def seat_msoa_pairs(locations: DataFrame) -> DataFrame:
    """One small area per seat, from ``respondent_locations``: among respondents with both imputed codes, the pair that
    first appears latest in (id, wave) order. A respondent has one pair and ids are
    ordered first, so a pair's first appearance is its smallest respondent id."""
    locs = locations.filter(F.col("pcon_code_imputed").isNotNull() & F.col("msoa11_imputed").isNotNull())
    first = locs.groupBy("pcon_code_imputed", "msoa11_imputed").agg(F.min("id").alias("first_id"))
    return first.groupBy("pcon_code_imputed").agg(
        F.max_by("msoa11_imputed", "first_id").alias("msoa11")).withColumnRenamed("pcon_code_imputed", "pcon_code")


def seat_msoa_link(spark: SparkSession, root: str) -> DataFrame:
    return seat_msoa_pairs(respondent_locations(load_panel(spark, root)))


def recode_geography(spark: SparkSession, root: str, links: DataFrame) -> DataFrame:
    """Seat small areas through the 2011-to-2021 area lookup (the greatest ObjectId wins
    where an area splits; nothing is apportioned) and the new-seat lookup."""
    changes = read_table(spark, root, "msoa_changes")
    area = changes.groupBy("MSOA11CD").agg(
        F.max_by(F.struct("MSOA21CD", "LAD22CD"), "ObjectId").alias("m"))
    area = area.select(F.col("MSOA11CD"), F.col("m.MSOA21CD").alias("msoa21cd"), F.col("m.LAD22CD").alias("lad22cd"))
    seats = read_table(spark, root, "msoa_seats").select(F.col("MSOA21CD").alias("_m21"),
                                                          F.col("PCON25CD").alias("pcon25cd"))
    out = links.join(area, links["msoa11"] == area["MSOA11CD"], "left").drop("MSOA11CD")
    out = out.join(seats, out["msoa21cd"] == seats["_m21"], "left").drop("_m21")
    return out.select("pcon_code", "msoa11", "msoa21cd", "lad22cd", "pcon25cd")


def geography_recode(spark: SparkSession, root: str) -> DataFrame:
    return recode_geography(spark, root, seat_msoa_link(spark, root))


def results_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Latest past result per respondent seat; the later stored row of a repeated code
    wins, nulls included; a seat with no result gets nulls."""
    probes = (respondent_locations(load_panel(spark, root))
              .select(F.col("pcon_code_imputed").alias("pcon_code"))
              .filter(F.col("pcon_code").isNotNull()).distinct())
    past = read_table(spark, root, "past_results", with_position=True)
    last = last_by(past, ["ons_const_id"], POSITION, ["con_19", "lab_19", "leave_est"])
    out = probes.join(last, probes["pcon_code"] == last["ons_const_id"], "left")
    return out.select("pcon_code", "con_19", "lab_19", "leave_est")


def seat_respondents_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct respondents per reported seat and wave (HyperLogLog sketch, below
    1% relative standard deviation), with the exact row count. A sketch of few respondents
    stays small and exact, and most seats have few in a wave."""
    panel = load_panel(spark, root).filter(F.col("pcon_code").isNotNull() & (F.col("pcon_code") != ""))
    return panel.groupBy("pcon_code", "wave").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(14))).alias("approx_respondents"),
        F.count(F.lit(1)).alias("n_rows"))


def wave_fieldwork_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per wave: interviews, first and last start, inverted times, mean duration and late
    interviews (started more than 28 days after the wave's first start).

    The first starts, one row per wave, are broadcast to the rows, so no task ever holds
    a whole wave. Repeats, which cannot change them, are told by a hash of the row, so only ids, times and
    hashes are shuffled.
    """
    panel = load_panel(spark, root)
    rows = panel.select("id", "wave", parse_time("starttime").alias("st"), parse_time("endtime").alias("et"),
                        row_hash(panel).alias("row_hash")).dropDuplicates()
    firsts = panel.groupBy("wave").agg(F.min(parse_time("starttime")).alias("first_start"))
    dur = seconds_between("st", "et")
    late = F.col("st") > (F.col("first_start") + F.expr("INTERVAL 28 DAYS"))
    return (rows.join(F.broadcast(firsts), "wave")
                .groupBy("wave")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.min("first_start").alias("first_start"),
                     F.max("st").alias("last_start"),
                     F.count(F.when(F.col("et") < F.col("st"), F.lit(1))).alias("n_negative"),
                     F.avg(F.when(dur >= 0, dur.cast("double"))).alias("mean_duration_s"),
                     F.count(F.when(late, F.lit(1))).alias("n_late")))


def wave_weight_deciles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of survey weights per wave (rank error at most n/10000) with
    the exact count of non-null weights."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    panel = load_panel(spark, root).filter(F.col("wt").isNotNull())
    agg = panel.groupBy("wave").agg(F.percentile_approx("wt", probs, 10000).alias("v"),
                                    F.count("wt").alias("n"))
    return agg.select("wave", F.posexplode("v").alias("i", "value"), "n").select(
        "wave", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("q"), "value", "n")


def panel_checkpoint_resume(spark: SparkSession, root: str, periods=None) -> DataFrame:
    """Seat answer shares committed one period at a time.

    Periods already committed are skipped, so a stopped run leaves whole periods only and
    a rerun fills in exactly the missing ones. Changed input starts a new table.
    """
    version = source_version(spark, table_path(root, "panel_waves"))
    table = work_path(spark, "panel_checkpoint_resume", root, version, "seat_answer_shares")
    shares = answer_shares(load_panel(spark, root))
    commit_missing_partitions(shares, table, "period", periods or PERIODS)
    return read_committed(spark, table, "period", shares.schema)
