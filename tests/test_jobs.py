"""Jobs whose result SQL does not state, checked against brute-force pandas / NumPy
versions over the odd tables (nulls, repeated rows, repeated keys), or by their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from seatcast.plans import census, demographic, panel, polls, targets
from seatcast.plans.wide import panel_wide_to_long as wide_long


@pytest.fixture(scope="module")
def odd(odd_dir):
    return odd_dir


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _valid_time(s):
    if s is None:
        return True
    try:
        pd.Timestamp(pd.to_datetime(s, format="%Y-%m-%d %H:%M:%S"))
        return True
    except (ValueError, TypeError):
        return False


def test_panel_clean_load_matches_brute_force(spark, odd):
    raw = _table(odd, "panel_waves")
    raw = raw[raw["starttime"].map(_valid_time) & raw["endtime"].map(_valid_time)].drop_duplicates()
    raw = raw.assign(end=pd.to_datetime(raw["endtime"]), start=pd.to_datetime(raw["starttime"]))
    # Latest end, then latest start, then greatest vote; nulls lowest. The remaining
    # columns only break exact ties, which a resubmission never has on all three.
    ordered = raw.sort_values(["id", "wave", "end", "start", "generalElectionVote"],
                              na_position="first", kind="mergesort")
    want = ordered.groupby(["id", "wave"], as_index=False).tail(1)
    got = panel.panel_clean_load(spark, odd).toPandas()
    assert len(got) == len(want) == want[["id", "wave"]].drop_duplicates().shape[0]
    merged = got.merge(want, on=["id", "wave"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    same_vote = merged["generalElectionVote"].fillna("<null>") == merged["generalElectionVote_want"].fillna("<null>")
    assert same_vote.all()
    # Rows tied on all three ordering columns may differ elsewhere; any of them is right.
    tie_cols = ["id", "wave", "end", "start", "generalElectionVote"]
    top = want[tie_cols].astype(str)
    tied = raw.assign(**{c: raw[c].astype(str) for c in tie_cols}).merge(top, on=tie_cols)
    tied = tied.assign(id=tied["id"].astype("int64"), wave=tied["wave"].astype("int64"),
                       code=tied["pcon_code"].replace("", None).fillna("<null>"))
    allowed = tied.groupby(["id", "wave"])["code"].agg(set)
    have = merged.set_index(["id", "wave"])["pcon_code"].fillna("<null>")
    assert all(have[k] in allowed[k] for k in have.index)
    secs = (merged["end"] - merged["start"]).dt.total_seconds()
    both = secs.notna()
    assert (merged.loc[both, "duration_s"].astype(float) == secs[both]).all()
    assert merged.loc[~both, "duration_s"].isna().all()


def test_results_lookup_last_stored_row_wins(spark, odd):
    got = panel.results_lookup(spark, odd).toPandas().set_index("pcon_code")
    results = _table(odd, "past_results").drop_duplicates("ons_const_id", keep="last").set_index("ons_const_id")
    locs = panel.respondent_location_impute(spark, odd).toPandas()
    keys = set(locs["pcon_code_imputed"].dropna())
    assert set(got.index) == keys
    for key in keys:
        for c in ["con_19", "lab_19", "leave_est"]:
            want = results[c].get(key, np.nan) if key in results.index else np.nan
            have = got.loc[key, c]
            assert (pd.isna(want) and pd.isna(have)) or math.isclose(want, have)


def test_ols_demographic_fit_is_the_minimum_norm_solution(spark, odd):
    df = _table(odd, "poll_respondents").drop_duplicates()
    df = df.dropna(subset=["con_vote", "gender", "social_grade", "age_band"])
    levels = [("gender", "Male"), ("gender", "Female"), ("social_grade", "ABC1"), ("social_grade", "C2DE"),
              ("age_band", "18-24"), ("age_band", "25-49"), ("age_band", "50-64"), ("age_band", "65+")]
    x = np.column_stack([(df[c] == v).to_numpy(float) for c, v in levels])
    y = df["con_vote"].to_numpy(float)
    coef = np.linalg.pinv(x, rcond=1e-10) @ y
    got = demographic.ols_demographic_fit(spark, odd).toPandas().set_index("term")
    terms = ["Male", "Female", "ABC1", "C2DE", "18_24", "25_49", "50_64", "65+"]
    assert np.allclose(got.loc[terms, "coef"].to_numpy(), coef, atol=1e-9)
    assert (got["rank"] == 6).all() and (got["n"] == len(df)).all()
    resid = y - x @ coef
    s2 = resid @ resid / (len(y) - 6)
    se = np.sqrt(np.diag(s2 * np.linalg.pinv(x.T @ x, rcond=1e-10)))
    assert np.allclose(got.loc[terms, "std_err"].to_numpy(), se, rtol=1e-6)


def test_seat_poststratify_sums_cell_predictions(spark, odd):
    coef = demographic.ols_demographic_fit(spark, odd).toPandas().set_index("term")["coef"]
    from seatcast.plans import census
    frame = census.poststrat_frame(spark, odd).toPandas()
    pred = (frame["gender"].map(coef) + frame["social_grade"].map(coef)
            + frame["age_band"].str.replace("-", "_").map(coef))
    frame = frame.assign(pred=pred, contrib=pred * frame["proportion"])
    want = frame.groupby("pcon_code").agg(estimate=("contrib", lambda s: s.sum(min_count=0)))
    got = demographic.seat_poststratify(spark, odd).toPandas().set_index("pcon_code")
    assert set(got.index) == set(want.index)
    assert np.allclose(got.loc[want.index, "estimate"].to_numpy(float), want["estimate"].to_numpy(float),
                       atol=1e-9)


def test_target_rank_bins_law(spark, odd):
    got = targets.target_rank_bins(spark, odd).toPandas()
    n = len(got)
    assert sorted(got["rank"]) == list(range(1, n + 1))
    order = got.sort_values(["con_target", "ons_const_id", "period"])
    assert order["rank"].tolist() == list(range(1, n + 1))
    for r, b in zip(got["rank"], got["bin"]):
        assert b == (0 if n == 1 else max(0, math.ceil(10 * (r - 1) / (n - 1)) - 1))


def test_holdout_split_exact_fifth(spark, odd):
    got = targets.holdout_split(spark, odd).toPandas()
    labelled = targets.seat_targets_upsert(spark, odd).toPandas()
    n = labelled["con_target"].notna().sum()
    assert len(got) == n
    assert (got["split"] == "test").sum() == math.ceil(0.2 * n)


def test_cell_weighted_sample_laws(spark, small_dir):
    draws = polls.cell_weighted_sample(spark, small_dir).toPandas()
    cells = polls.poll_margin_raking(spark, small_dir).toPandas()
    n = 10_000
    assert (draws.groupby("workbook").size() == n).all()
    assert set(draws["workbook"]) == set(cells.loc[cells["p"] > 0, "workbook"])
    labels = ["gender", "social_grade", "age_band"]
    for wb, part in draws.groupby("workbook"):
        c = cells[cells.workbook == wb].set_index(labels)["p"]
        q = c / c.sum()
        freq = part.groupby(labels).size() / n
        assert set(freq.index) <= set(q[q > 0].index)
        for key, qi in q.items():
            se = math.sqrt(qi * (1 - qi) / n)
            assert abs(freq.get(key, 0.0) - qi) <= 5 * se + 1e-12


def test_panel_wide_to_long_matches_brute_force(spark, odd):
    import re
    wide = _table(odd, "panel_wide")
    pattern = re.compile(r"^(.*)W([1-9]|1[0-9]|2[0-5])$")
    stems: dict[str, dict[int, str]] = {}
    for col in wide.columns:
        m = pattern.match(col)
        if m:
            stems.setdefault(m.group(1), {})[int(m.group(2))] = col
    kept = {s: w for s, w in stems.items() if 16 <= len(w) <= 25}
    assert sorted(kept) == sorted(["likeCon", "likeLab", "age", "partyId", "euRefVote", "wt_new"])
    rows = []
    for rec in wide.to_dict("records"):
        for wave in range(1, 26):
            vals = {s: rec.get(w[wave]) if wave in w else None for s, w in kept.items()}
            vals = {s: (None if v is None or (isinstance(v, float) and math.isnan(v)) else v) for s, v in vals.items()}
            if any(v is not None for v in vals.values()):
                rows.append({"id": rec["id"], "wave": wave, **vals})
    want = pd.DataFrame(rows)
    got = wide_long(spark, odd).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["id", "wave"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    for s in kept:
        a = merged[s].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v).removesuffix(".0"))
        b = merged[f"{s}_want"].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v).removesuffix(".0"))
        assert (a.fillna("<null>") == b.fillna("<null>")).all(), s


def test_census_ols_area_estimate_scores_shares(spark, odd):
    coef = demographic.ols_demographic_fit(spark, odd).toPandas().set_index("term")["coef"]
    census = _table(odd, "census_cells")
    total = census.groupby("pcon_code")["Observation"].sum()
    share = {}
    sex = census.groupby(["pcon_code", "sex"])["Observation"].sum().unstack(fill_value=0)
    for term in ["Male", "Female"]:
        share[term] = sex.get(term, pd.Series(0, index=sex.index))
    q = census.assign(q=census["qualification_code"])
    share["ABC1"] = q[q.q == 5].groupby("pcon_code")["Observation"].sum()
    share["C2DE"] = q[q.q.isin([-8, 0, 1, 2, 4, 6])].groupby("pcon_code")["Observation"].sum()
    a = census["age_code"]
    share["18_24"] = census[a == 2].groupby("pcon_code")["Observation"].sum()
    share["25_49"] = census[a.isin([3, 4])].groupby("pcon_code")["Observation"].sum()
    share["50_64"] = census[a == 5].groupby("pcon_code")["Observation"].sum()
    share["65+"] = census[a == 6].groupby("pcon_code")["Observation"].sum()
    seats = total[total > 0].index
    est = sum(coef[t] * share[t].reindex(seats, fill_value=0) / total[seats] for t in share)
    got = demographic.census_ols_area_estimate(spark, odd).toPandas().set_index("pcon_code")
    assert set(got.index) == set(seats)
    assert np.allclose(got.loc[seats, "estimate"].to_numpy(float), est.to_numpy(float), atol=1e-9)
    assert (got.loc[seats, "population"].to_numpy() == total[seats].to_numpy()).all()


def test_rake_seat_cells_meet_national_margins(spark, odd):
    from seatcast.plans import census
    from seatcast.sources.tables import read_table
    margins = census.respondent_margins(read_table(spark, odd, "poll_respondents"))
    got = census.rake_seat_cells(spark, odd).toPandas()
    frame = census.poststrat_frame(spark, odd).toPandas()
    assert len(got) == len(frame[["pcon_code", "gender", "social_grade", "age_band"]].drop_duplicates())
    done = got[got["converged"]]
    assert len(done) > 0
    for _, seat in done.groupby("pcon_code"):
        for dim in ["gender", "social_grade", "age_band"]:
            sums = seat.groupby(dim)["p"].sum()
            for level, total in sums.items():
                assert abs(total - margins[dim][level]) < 1e-6


def test_pairwise_poststrat_averages_pair_predictions(spark, odd):
    fits = polls.pair_fits_by_date(polls.load_crosstab(spark, odd)).toPandas()
    cells = census.poststrat_cells(census.load_census(spark, odd)).toPandas()
    cells = cells.assign(age_band=cells["age_band"].str.replace("-", "_")).dropna(subset=["gender", "social_grade", "age_band"])
    want = {}
    for fit in fits.itertuples():
        coef = dict(zip(polls.PAIR_TERMS, fit.coef))

        def predict(groups):
            pairs = [(x, y) for x in groups for y in groups if x != y]
            return np.mean([coef["const"] + coef.get(f"demographic_1_{x}", 0) + coef.get(f"demographic_2_{y}", 0)
                            for x, y in pairs])

        for cell in cells.itertuples():
            estimate, covered = want.get((cell.pcon_code, fit.workbook, fit.date), (0.0, 0.0))
            want[cell.pcon_code, fit.workbook, fit.date] = (
                estimate + predict([cell.gender, cell.social_grade, cell.age_band]) * cell.proportion, covered + cell.proportion)
    got = {(r.pcon_code, r.workbook, r.date): (r.estimate, r.covered)
           for r in polls.pairwise_poststrat(spark, odd).toPandas().itertuples()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)
