"""Poll cross-tab workbooks: from stored cells to per-date group tables, margins,
raked joint distributions, group pairs and synthetic samples.

A workbook sheet is a grid: row 0 holds dates, column 0 holds measure names. The cells
are shuffled once by (workbook, sheet); attaching each cell's date and measure are
windows over that partitioning, and so is the per-date pivot, so the grid is rebuilt
without joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions.scalar import DECIMAL_PATTERN, decimal_or_null, normalize_label, safe_ratio
from seatcast.operators.linear import cell_statistics, dummy_design, fit_cells
from seatcast.operators.rank import position_ramp
from seatcast.operators.raking import rake_rows
from seatcast.operators.sampling import weighted_draws
from seatcast.plans.output import read_back, write_table
from seatcast.sources.tables import read_table

# Measure rows of a cross-tab sheet and the column each becomes.
MEASURES = {"Con": "con", "Lab": "lab", "Lib Dem": "lib_dem", "SNP": "snp", "Plaid Cymru": "plaid_cymru",
            "Reform UK": "reform_uk", "Green": "green", "Other": "other",
            "Unweighted base": "unweighted_base", "Base": "base"}
ALL_ADULTS = "All adults"
# Demographic groups (sheet names after '-' becomes '_') and their margin columns.
GROUP_COLUMNS = {"Male": "p_male", "Female": "p_female", "ABC1": "p_abc1", "C2DE": "p_c2de",
                 "18_24": "p_18_24", "25_49": "p_25_49", "50_64": "p_50_64", "65+": "p_65_plus",
                 "Remain": "p_remain", "Leave": "p_leave"}
# Raking dimensions: gender, social grade and age band, in the order they are applied.
RAKE_DIMS = {"gender": ["Male", "Female"], "social_grade": ["ABC1", "C2DE"],
             "age_band": ["18_24", "25_49", "50_64", "65+"]}
PAIR_GROUPS = ["Male", "Female", "ABC1", "C2DE", "18_24", "25_49", "50_64", "65+"]
CROSSTAB_COLUMNS = ["workbook", "date", "grp", *MEASURES.values(), "con_all", "lab_all",
                    "all_unweighted_base", "all_base", "proportion_unweighted", "proportion_weighted"]
SAMPLE_SIZE = 10_000
SAMPLE_SEED = 2024


def parse_date(c) -> "F.Column":
    text = F.col(c) if isinstance(c, str) else c
    return F.when(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull(), F.to_date(text, "yyyy-MM-dd"))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Cells shuffled once by sheet, repeated cells counted once."""
    return (cells.repartition("workbook", "sheet")
                 .dropDuplicates(["workbook", "sheet", "row_no", "col_no"]))


def located_cells(cells: DataFrame) -> DataFrame:
    """Each cell with its column's header date and its row's measure label."""
    by_col = Window.partitionBy("workbook", "sheet", "col_no")
    by_row = Window.partitionBy("workbook", "sheet", "row_no")
    return (distinct_cells(cells)
            .withColumn("date", parse_date(F.max(F.when(F.col("row_no") == 0, F.col("value"))).over(by_col)))
            .withColumn("measure", F.max(F.when(F.col("col_no") == 0, F.col("value"))).over(by_row)))


def bad_value_cells(cells: DataFrame) -> DataFrame:
    """Measure cells whose stored text is not a decimal number, with their position."""
    return (distinct_cells(cells)
            .filter((F.col("row_no") >= 1) & (F.col("col_no") >= 1) & F.col("value").isNotNull()
                    & ~F.col("value").rlike(DECIMAL_PATTERN))
            .select("workbook", "sheet", "row_no", "col_no", "value"))


def crosstab_rows(cells: DataFrame) -> DataFrame:
    """One row per (workbook, date, group) with the group's measures, the all-adults
    measures of the same date and the group's proportions of all adults."""
    located = located_cells(cells).filter((F.col("col_no") >= 1) & F.col("date").isNotNull())
    value = decimal_or_null("value")
    per_sheet = located.groupBy("workbook", "sheet", "date").agg(*[
        F.max(F.when((F.col("row_no") >= 1) & (F.col("measure") == F.lit(m)), value)).alias(name)
        for m, name in MEASURES.items()])
    same_date = Window.partitionBy("workbook", "date")

    def from_all(c):
        return F.max(F.when(F.col("sheet") == ALL_ADULTS, F.col(c))).over(same_date)

    wide = (per_sheet.withColumn("con_all", from_all("con")).withColumn("lab_all", from_all("lab"))
                     .withColumn("all_unweighted_base", from_all("unweighted_base"))
                     .withColumn("all_base", from_all("base")))
    return (wide.filter(F.col("sheet") != ALL_ADULTS)
                .withColumn("grp", normalize_label("sheet"))
                .withColumn("proportion_unweighted", safe_ratio("unweighted_base", "all_unweighted_base"))
                .withColumn("proportion_weighted", safe_ratio("base", "all_base"))
                .select(*CROSSTAB_COLUMNS))


def load_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return crosstab_rows(read_table(spark, root, "poll_cells"))


def margins_wide(rows: DataFrame) -> DataFrame:
    """One row per (workbook, date): each group's weighted proportion as a column."""
    aggs = [F.max(F.when(F.col("grp") == g, F.col("proportion_weighted"))).alias(c) for g, c in GROUP_COLUMNS.items()]
    return rows.groupBy("workbook", "date").agg(*aggs, F.max("con_all").alias("con_all"))


def qualifying_margins(rows: DataFrame) -> DataFrame:
    """Dates whose eight raking margins are all present and each sums above zero."""
    m = margins_wide(rows)
    cols = [GROUP_COLUMNS[g] for dim in RAKE_DIMS.values() for g in dim]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    for dim in RAKE_DIMS.values():
        total = None
        for g in dim:
            total = F.col(GROUP_COLUMNS[g]) if total is None else total + F.col(GROUP_COLUMNS[g])
        ok = ok & (total > 0)
    return m.filter(ok)


def rake_dates(rows: DataFrame, tol: float = 1e-6, max_iter: int = 2000) -> DataFrame:
    """Rake a uniform 2x2x4 table to every qualifying date's margins.

    A date's margins already sit on one row, so each row is raked where it lies; the
    tables never meet a shuffle."""
    m = qualifying_margins(rows)
    n_cells = 1
    for levels in RAKE_DIMS.values():
        n_cells *= len(levels)
    seed = F.array_repeat(F.lit(1.0 / n_cells), n_cells)
    margins = F.array(*[F.col(GROUP_COLUMNS[g]).cast("double") for levels in RAKE_DIMS.values() for g in levels])
    tables = m.select("workbook", "date", seed.alias("seed"), margins.alias("margins"))
    return rake_rows(tables, ["workbook", "date"], RAKE_DIMS, "seed", "margins", tol=tol, max_iter=max_iter)


def averaged_raking(rows: DataFrame) -> DataFrame:
    raked = rake_dates(rows)
    return raked.groupBy("workbook", "gender", "social_grade", "age_band").agg(
        F.avg("p").alias("p"), F.count(F.lit(1)).alias("n_dates"))


def pair_rows(rows: DataFrame) -> DataFrame:
    """Every ordered pair of two different groups at the same workbook and date."""
    g = rows.filter(F.col("grp").isin(PAIR_GROUPS)).select(
        "workbook", "date", "grp", F.col("proportion_weighted").alias("p"), F.col("con").alias("v"))
    a, b = g.alias("a"), g.alias("b")
    pairs = a.join(b, (F.col("a.workbook") == F.col("b.workbook")) & (F.col("a.date") == F.col("b.date"))
                   & (F.col("a.grp") != F.col("b.grp")))
    p1, p2, v1, v2 = F.col("a.p"), F.col("b.p"), F.col("a.v"), F.col("b.v")
    return pairs.select(F.col("a.workbook").alias("workbook"), F.col("a.date").alias("date"),
                        F.col("a.grp").alias("demographic_1"), F.col("b.grp").alias("demographic_2"),
                        (p1 * p2).alias("joint_proportion"),
                        F.try_divide(p1 * v1 + p2 * v2, p1 + p2).alias("joint_vote_intention"))


def fit_pair_intention(rows: DataFrame):
    """Least squares of pair intention on an intercept and drop-first dummies of both
    pair members, from per-pair cell statistics."""
    fit_rows = pair_rows(rows).filter(F.col("joint_vote_intention").isNotNull())
    cells = cell_statistics(fit_rows, ["demographic_1", "demographic_2"], "joint_vote_intention")
    levels = sorted(PAIR_GROUPS)
    columns = [("demographic_1", lv) for lv in levels[1:]] + [("demographic_2", lv) for lv in levels[1:]]
    terms = ["const"] + [f"{f}_{lv}" for f, lv in columns]
    return fit_cells(cells, terms, dummy_design(columns, intercept=True))


# ---------------------------------------------------------------------------------------
# Jobs


def poll_crosstab_load(spark: SparkSession, root: str) -> DataFrame:
    """Per-date group table from workbook cells; unusable measure cells are quarantined
    with their position and the table is written."""
    cells = read_table(spark, root, "poll_cells")
    write_table(bad_value_cells(cells), "poll_crosstab_load", root, "quarantine")
    path = write_table(crosstab_rows(cells), "poll_crosstab_load", root, "poll_table")
    return read_back(spark, path, CROSSTAB_COLUMNS)


def poll_margins_wide(spark: SparkSession, root: str) -> DataFrame:
    return margins_wide(load_crosstab(spark, root)).select(
        "workbook", "date", *GROUP_COLUMNS.values(), "con_all")


def poll_margin_raking(spark: SparkSession, root: str) -> DataFrame:
    return averaged_raking(load_crosstab(spark, root))


def rake_margins(spark: SparkSession, root: str) -> DataFrame:
    return rake_dates(load_crosstab(spark, root))


def pairwise_joint(spark: SparkSession, root: str) -> DataFrame:
    return pair_rows(load_crosstab(spark, root))


def pair_intention_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and standard errors per term; R squared and residual degrees of
    freedom go to the job's fit report."""
    fit = fit_pair_intention(load_crosstab(spark, root))
    report = spark.createDataFrame([(fit.n, fit.rank, fit.df_resid, fit.r_squared, fit.rss)],
                                   "n bigint, rank int, df_resid bigint, r_squared double, rss double")
    write_table(report, "pair_intention_fit", root, "fit_summary")
    return spark.createDataFrame(
        [(t, float(c), float(s), fit.n, fit.rank) for t, c, s in zip(fit.terms, fit.coef, fit.std_err)],
        "term string, coef double, std_err double, n bigint, rank int")


def poll_level_spread(spark: SparkSession, root: str) -> DataFrame:
    rows = load_crosstab(spark, root).filter(F.col("con").isNotNull())
    return rows.groupBy("workbook", "grp").agg(
        F.count("con").alias("n"), F.avg("con").alias("mean_con"),
        F.when(F.count("con") >= 2, F.stddev_samp("con")).alias("sd_con"),
        F.max("date").alias("latest_date"), F.max_by("con", "date").alias("con_latest"))


def poll_recency_weights(spark: SparkSession, root: str) -> DataFrame:
    dates = margins_wide(load_crosstab(spark, root)).select("workbook", "date")
    return position_ramp(dates, ["workbook"], "date", 1.0, 1.3).select("workbook", "date", "position", "weight")


def poll_latest_margins(spark: SparkSession, root: str) -> DataFrame:
    m = margins_wide(load_crosstab(spark, root))
    cols = ["date", *GROUP_COLUMNS.values(), "con_all"]
    latest = m.groupBy("workbook").agg(F.max_by(F.struct(*cols), "date").alias("r"))
    return latest.select("workbook", *[F.col(f"r.{c}").alias(c) for c in cols])


def cell_weighted_sample(spark: SparkSession, root: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    cells = averaged_raking(load_crosstab(spark, root))
    return weighted_draws(cells, ["workbook"], ["gender", "social_grade", "age_band"], "p", n, seed)


def poll_sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook sheet: header dates, measure labels, unusable value cells and the
    all-adults dates the sheet lacks."""
    cells = distinct_cells(read_table(spark, root, "poll_cells"))
    header = (F.col("row_no") == 0) & (F.col("col_no") >= 1)
    label = (F.col("row_no") >= 1) & (F.col("col_no") == 0) & F.col("value").isNotNull() & (F.col("value") != "")
    value_cell = (F.col("row_no") >= 1) & (F.col("col_no") >= 1)
    bad = value_cell & (F.col("value").isNull() | ~F.col("value").rlike(DECIMAL_PATTERN))
    d = parse_date("value")
    summary = cells.groupBy("workbook", "sheet").agg(
        F.count(F.when(header, F.lit(1))).alias("n_dates"),
        F.min(F.when(header, d)).alias("first_date"), F.max(F.when(header, d)).alias("last_date"),
        F.count(F.when(label, F.lit(1))).alias("n_measures"),
        F.count(F.when(bad, F.lit(1))).alias("n_bad"))
    dates = cells.filter(header).select("workbook", "sheet", d.alias("date")).filter(F.col("date").isNotNull()).distinct()
    all_dates = dates.filter(F.col("sheet") == ALL_ADULTS).select("workbook", "date")
    n_all = all_dates.groupBy("workbook").agg(F.count(F.lit(1)).alias("n_all"))
    matched = dates.join(all_dates, ["workbook", "date"]).groupBy("workbook", "sheet").agg(
        F.count(F.lit(1)).alias("n_matched"))
    out = (summary.join(n_all, "workbook", "left").join(matched, ["workbook", "sheet"], "left")
                  .withColumn("n_missing_dates",
                              (F.coalesce(F.col("n_all"), F.lit(0)) - F.coalesce(F.col("n_matched"), F.lit(0))).cast("bigint")))
    return out.select("workbook", "sheet", "n_dates", "first_date", "last_date", "n_measures", "n_bad",
                      "n_missing_dates")


PAIR_TERMS = ["const"] + [f"demographic_{k}_{lv}" for k in (1, 2) for lv in sorted(PAIR_GROUPS)[1:]]


def pair_fits_by_date(rows: DataFrame, rcond: float = 1e-10) -> DataFrame:
    """The pair-intention model fitted separately for every (workbook, date): one row per
    date with ``coef``, the minimum-norm least-squares coefficients in ``PAIR_TERMS``
    order.

    A date has at most 56 pair rows, gathered into one array row. Rows are fitted where
    they lie, a whole Arrow batch of dates per NumPy call: the designs are zero-padded
    to 56 rows (zero rows change neither the solution nor the singular values) and
    solved with one stacked pseudo-inverse.
    """
    import numpy as np
    import pandas as pd
    levels = sorted(PAIR_GROUPS)
    max_rows = len(PAIR_GROUPS) * (len(PAIR_GROUPS) - 1)
    fit_rows = pair_rows(rows).filter(F.col("joint_vote_intention").isNotNull())
    gathered = fit_rows.groupBy("workbook", "date").agg(
        F.collect_list(F.struct("demographic_1", "demographic_2", "joint_vote_intention")).alias("_pairs"))
    gathered = gathered.select(
        "workbook", "date",
        F.transform("_pairs", lambda x: x["demographic_1"]).alias("d1"),
        F.transform("_pairs", lambda x: x["demographic_2"]).alias("d2"),
        F.transform("_pairs", lambda x: x["joint_vote_intention"]).alias("y"))
    index = {lv: i for i, lv in enumerate(levels[1:])}
    n_terms = len(PAIR_TERMS)

    def fit(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            x = np.zeros((n, max_rows, n_terms))
            y = np.zeros((n, max_rows, 1))
            for b, (d1, d2, yy) in enumerate(zip(pdf["d1"], pdf["d2"], pdf["y"])):
                m = len(yy)
                x[b, :m, 0] = 1.0
                for r in range(m):
                    if d1[r] in index:
                        x[b, r, 1 + index[d1[r]]] = 1.0
                    if d2[r] in index:
                        x[b, r, 1 + len(index) + index[d2[r]]] = 1.0
                y[b, :m, 0] = np.asarray(yy, dtype=float)
            coef = (np.linalg.pinv(x, rcond=rcond) @ y)[:, :, 0]
            yield pd.DataFrame({"workbook": pdf["workbook"], "date": pdf["date"], "coef": list(coef)})

    return gathered.mapInPandas(fit, "workbook string, date date, coef array<double>")


#: The (gender, grade, age band) cells that seats and dates are compared on, in order.
CELLS = [(g, c, a) for g in RAKE_DIMS["gender"] for c in RAKE_DIMS["social_grade"] for a in RAKE_DIMS["age_band"]]


def date_cell_predictions(fits: DataFrame) -> DataFrame:
    """``predictions`` of every cell in the order of ``CELLS``, one row per date: the mean of
    the pair model over the six ordered pairs of the cell's three groups, which is
    const + (sum of the groups' first-member and second-member effects) / 3."""
    levels = sorted(PAIR_GROUPS)
    position = {t: i + 1 for i, t in enumerate(PAIR_TERMS)}

    def term(t: str):
        return F.coalesce(F.element_at("coef", position[t]), F.lit(0.0))

    def effect(group: str):
        if group == levels[0]:
            return F.lit(0.0)
        return term(f"demographic_1_{group}") + term(f"demographic_2_{group}")

    return fits.select("workbook", "date", F.array(*[
        term("const") + (effect(g) + effect(c) + effect(a)) / F.lit(3.0) for g, c, a in CELLS]).alias("predictions"))


def seat_cell_proportions(cells: DataFrame) -> DataFrame:
    """``proportions`` of every cell in the order of ``CELLS``, one row per seat."""
    def proportion(g, c, a):
        own = (F.col("gender") == g) & (F.col("social_grade") == c) & (normalize_label("age_band") == a)
        return F.sum(F.when(own, F.col("proportion")))

    seats = cells.groupBy("pcon_code").agg(F.array(*[proportion(*cell) for cell in CELLS]).alias("found"))
    return seats.filter(F.exists("found", lambda x: x.isNotNull())).select(
        "pcon_code", F.transform("found", lambda x: F.coalesce(x, F.lit(0.0))).alias("proportions"))


def pairwise_poststrat(spark: SparkSession, root: str) -> DataFrame:
    """Post-stratified Conservative intention per seat and poll date: the pair model of
    each date predicts every census cell, weighted by the cell's share of the seat's
    adults (not renormalised; ``covered`` is the share with a prediction).

    The result has a row for every seat and date, so one row per seat meets one row per
    date and nothing is shuffled afterwards. The dates are spread first: they are few
    bytes, but each becomes as many rows as there are seats.
    """
    from seatcast.plans.census import load_census, poststrat_cells
    dates = date_cell_predictions(pair_fits_by_date(load_crosstab(spark, root)))
    seats = seat_cell_proportions(poststrat_cells(load_census(spark, root)))
    spread = dates.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "workbook", "date")
    cells = range(len(CELLS))
    return spread.crossJoin(seats).select(
        "pcon_code", "workbook", "date",
        sum((F.get("predictions", F.lit(i)) * F.get("proportions", F.lit(i)) for i in cells), F.lit(0.0)).alias("estimate"),
        sum((F.get("proportions", F.lit(i)) for i in cells), F.lit(0.0)).alias("covered"))
