"""Operators checked against brute-force pandas / NumPy versions on small rows built
here, including odd rows: nulls, ties, repeated keys and empty groups."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from seatcast.operators.aggregate import describe, equal_width_histogram, exact_quantiles
from seatcast.operators.fanout import fanout_left_join
from seatcast.operators.rank import (equal_width_rank_bins, global_rank, rank_within, seeded_holdout,
                                     stratified_folds, winsorize_lower)
from seatcast.operators.raking import ipf, ipf_batch, rake, rake_rows
from seatcast.operators.sampling import weighted_draws


def _values(rng, n, ties=True):
    v = rng.integers(0, 20, n).astype(float) if ties else rng.normal(size=n)
    return v


def test_global_rank_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"k": np.arange(500), "v": _values(rng, 500)})
    df = spark.createDataFrame(pdf).repartition(5)
    got = global_rank(df, ["v", "k"], partitions=7).toPandas().sort_values("rank")
    want = pdf.sort_values(["v", "k"]).reset_index(drop=True)
    assert got["rank"].tolist() == list(range(1, 501))
    assert got["k"].tolist() == want["k"].tolist()


def test_rank_within_matches_groupwise_rank(spark):
    rng = np.random.default_rng(2)
    # One hot group holding most rows, several small ones and a single-row group.
    g = np.where(rng.random(400) < 0.7, "hot", rng.choice(["a", "b", "c"], 400))
    pdf = pd.DataFrame({"g": np.append(g, "solo"), "k": np.arange(401), "v": _values(rng, 401)})
    got = rank_within(spark.createDataFrame(pdf), ["g"], ["v", "k"]).toPandas().set_index("k")
    want = pdf.sort_values(["g", "v", "k"]).assign(r=lambda d: d.groupby("g").cumcount() + 1).set_index("k")
    assert (got["rank"].sort_index() == want["r"].sort_index()).all()


def test_rank_bins_follow_the_formula(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": np.arange(37), "v": _values(rng, 37)})
    got = equal_width_rank_bins(spark.createDataFrame(pdf), "v", ["k"], bins=10).toPandas()
    n = len(pdf)
    for r, b in zip(got["rank"], got["bin"]):
        assert b == max(0, math.ceil(10 * (r - 1) / (n - 1)) - 1)
    single = equal_width_rank_bins(spark.createDataFrame(pdf.head(1)), "v", ["k"]).toPandas()
    assert single["bin"].tolist() == [0]


def test_winsorize_lower_raises_only_the_lowest(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"k": np.arange(250), "v": rng.normal(size=250)})
    got = winsorize_lower(spark.createDataFrame(pdf), "v", ["k"], 0.008, "w").toPandas().set_index("k")
    k = int(0.008 * 250)
    cut = np.sort(pdf["v"].to_numpy())[k]
    want = np.maximum(pdf.set_index("k")["v"], cut)
    assert np.allclose(got["w"].sort_index(), want.sort_index())


def test_holdout_is_exact_and_reproducible(spark):
    pdf = pd.DataFrame({"a": [f"s{i % 40}" for i in range(117)], "b": [2015 + i // 40 for i in range(117)]})
    df = spark.createDataFrame(pdf)
    one = seeded_holdout(df, ["a", "b"], 123).toPandas()
    two = seeded_holdout(df.repartition(3), ["a", "b"], 123).toPandas()
    assert (one["split"] == "test").sum() == math.ceil(0.2 * 117)
    key = ["a", "b"]
    merged = one.merge(two, on=key)
    assert (merged["split_x"] == merged["split_y"]).all()


def test_stratified_folds_balance_every_stratum(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"k": np.arange(300), "s": rng.integers(0, 6, 300)})
    got = stratified_folds(spark.createDataFrame(pdf), ["k"], "s", 10, 0).toPandas()
    assert sorted(got["k"]) == list(range(300))
    for _, part in got.groupby("s"):
        sizes = part["fold"].value_counts().reindex(range(10), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def _brute_ipf(seed, targets, sweeps):
    t = seed.astype(float).copy()
    for _ in range(sweeps):
        for d, tg in enumerate(targets):
            cur = t.sum(axis=tuple(a for a in range(t.ndim) if a != d))
            f = np.where(cur > 0, tg / np.where(cur > 0, cur, 1), 0)
            shape = [1] * t.ndim
            shape[d] = -1
            t = t * f.reshape(shape)
    return t


def test_ipf_matches_margins_and_brute_force():
    rng = np.random.default_rng(6)
    seed = rng.random((3, 4)) + 0.1
    targets = [np.array([0.2, 0.5, 0.3]), np.array([0.1, 0.2, 0.3, 0.4])]
    table, sweeps, ok = ipf(seed, targets, 1e-10, 500)
    assert ok
    assert np.allclose(table.sum(axis=1), targets[0], atol=1e-9)
    assert np.allclose(table.sum(axis=0), targets[1], atol=1e-9)
    assert np.allclose(table, _brute_ipf(seed, targets, sweeps))


def test_rake_groups_independently(spark):
    rows = []
    rng = np.random.default_rng(7)
    for g in ["g1", "g2"]:
        for a in ["x", "y"]:
            for b in ["p", "q", "r"]:
                rows.append((g, a, b, float(rng.random() + 0.05)))
    rows.append(("g1", "z", "p", 1.0))  # a level outside the dimension: ignored
    cells = spark.createDataFrame(rows, "g string, a string, b string, w double")
    fixed = {"a": {"x": 0.4, "y": 0.6}, "b": {"p": 0.2, "q": 0.3, "r": 0.5}}
    got = rake(cells, ["g"], {"a": ["x", "y"], "b": ["p", "q", "r"]}, "w", fixed_targets=fixed,
               tol=1e-10).toPandas()
    assert len(got) == 12 and got["converged"].all()
    for _, part in got.groupby("g"):
        assert np.allclose(part.groupby("a")["p"].sum().to_numpy(), [0.4, 0.6])
        assert np.allclose(part.groupby("b")["p"].sum().to_numpy(), [0.2, 0.3, 0.5])


def test_weighted_draws_count_and_support(spark):
    cells = spark.createDataFrame(
        [("g1", "a", 1.0), ("g1", "b", 3.0), ("g1", "c", 0.0), ("g2", "a", 2.0), ("g3", "a", 0.0)],
        "g string, lab string, w double")
    got = weighted_draws(cells, ["g"], ["lab"], "w", 2000, 11).toPandas()
    counts = got.groupby("g").size().to_dict()
    # A group with no positive weight has nothing to draw from.
    assert counts == {"g1": 2000, "g2": 2000}
    g1 = got[got.g == "g1"]["lab"].value_counts(normalize=True)
    assert "c" not in g1.index
    assert abs(g1["b"] - 0.75) < 0.05
    again = weighted_draws(cells, ["g"], ["lab"], "w", 2000, 11).toPandas()
    assert got.sort_values(["g", "draw"]).reset_index(drop=True).equals(
        again.sort_values(["g", "draw"]).reset_index(drop=True))


def test_describe_histogram_and_quantiles(spark):
    rng = np.random.default_rng(8)
    v = rng.normal(size=101)
    df = spark.createDataFrame(pd.DataFrame({"v": np.append(v, np.nan)}).astype(object).where(
        lambda d: d.notna(), None), "v double")
    d = describe(df, "v").first().asDict()
    assert d["count"] == 101
    assert math.isclose(d["mean"], v.mean(), rel_tol=1e-9)
    assert math.isclose(d["std"], v.std(ddof=1), rel_tol=1e-9)
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert np.allclose([q[0.25], q[0.5], q[0.75]], np.quantile(v, [0.25, 0.5, 0.75]))
    hist = equal_width_histogram(df, "v", 10).toPandas()
    want, _ = np.histogram(v, bins=10, range=(v.min(), v.max()))
    count_col = [c for c in hist.columns if c in ("count", "n")][0]
    assert hist[count_col].sum() == 101
    assert sorted(hist[count_col].tolist()) == sorted(want.tolist())


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_fanout_left_join_matches_pandas(spark, max_broadcast_rows):
    # Repeated left rows, a null key and a key with no match; both the broadcast and
    # the salted plan must give the same rows.
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "n")], "k int, x string")
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (4, 40)], "k int, rid int")
    got = fanout_left_join(left, right, ["k"], "rid", max_broadcast_rows=max_broadcast_rows, salt=4).toPandas()
    want = left.toPandas().merge(right.toPandas(), on="k", how="left")
    want = want[want["k"].notna() | want["rid"].isna()]

    def canon(d):
        return sorted(tuple("<null>" if pd.isna(v) else str(int(v)) if isinstance(v, float) else str(v)
                            for v in row) for row in d[["k", "x", "rid"]].itertuples(index=False))
    assert canon(got) == canon(want)


def test_ipf_batch_equals_one_table_at_a_time():
    rng = np.random.default_rng(9)
    seeds = rng.random((6, 2, 2, 4)) + 0.01
    seeds[2] = 0.0  # an all-zero table never moves
    targets = [rng.dirichlet(np.ones(2), 6), rng.dirichlet(np.ones(2), 6), rng.dirichlet(np.ones(4), 6)]
    targets[0][4] = [0.9, 0.3]  # margins that disagree in total: never converges
    table, iterations, converged = ipf_batch(seeds, targets, 1e-6, 300)
    for i in range(6):
        one, its, ok = ipf(seeds[i], [t[i] for t in targets], 1e-6, 300)
        assert np.allclose(table[i], one, rtol=1e-12, atol=1e-15)
        assert iterations[i] == its and converged[i] == ok


def test_rake_rows_labels_cells_in_row_major_order(spark):
    dims = {"a": ["x", "y"], "b": ["p", "q", "r"]}
    rows = [("g1", [1.0] * 6, [0.3, 0.7, 0.2, 0.3, 0.5]), ("g2", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [0.5, 0.5, 0.1, 0.1, 0.8])]
    df = spark.createDataFrame(rows, "g string, seed array<double>, m array<double>")
    got = rake_rows(df, ["g"], dims, "seed", "m", tol=1e-10).toPandas()
    assert len(got) == 12 and got["converged"].all()
    for g, seed, m in rows:
        want, _, _ = ipf(np.array(seed).reshape(2, 3), [np.array(m[:2]), np.array(m[2:])], 1e-10, 2000)
        part = got[got.g == g]
        for i, a in enumerate(dims["a"]):
            for j, b in enumerate(dims["b"]):
                assert np.isclose(part[(part.a == a) & (part.b == b)]["p"].iloc[0], want[i, j])


def test_pair_fits_equal_per_date_least_squares(spark):
    import datetime

    from seatcast.plans.polls import PAIR_GROUPS, PAIR_TERMS, pair_fits_by_date
    rng = np.random.default_rng(10)
    rows = []
    for day, drop in [(1, None), (2, "50_64"), (3, "Male")]:
        for g in PAIR_GROUPS:
            if g == drop:
                continue
            con = None if (day == 2 and g == "ABC1") else float(rng.uniform(20, 50))
            rows.append(("wb", datetime.date(2024, 1, day), g, float(rng.uniform(0.05, 0.6)), con))
    df = spark.createDataFrame(rows, "workbook string, date date, grp string, proportion_weighted double, con double")
    got = {r["date"].day: np.array(r["coef"]) for r in pair_fits_by_date(df).collect()}
    levels = sorted(PAIR_GROUPS)
    for day in (1, 2, 3):
        part = [r for r in rows if r[1].day == day]
        xs, ys = [], []
        for a in part:
            for b in part:
                if a[2] == b[2] or a[4] is None or b[4] is None:
                    continue
                y = (a[3] * a[4] + b[3] * b[4]) / (a[3] + b[3])
                xs.append([1.0] + [float(a[2] == lv) for lv in levels[1:]] + [float(b[2] == lv) for lv in levels[1:]])
                ys.append(y)
        want = np.linalg.lstsq(np.array(xs), np.array(ys), rcond=1e-10)[0]
        assert len(want) == len(PAIR_TERMS)
        assert np.allclose(got[day], want, atol=1e-9)
