"""Swing, notional results and regional sums against brute-force pandas versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from seatcast.plans import boundaries, panel


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _same(got: pd.DataFrame, want: dict, key: list[str], columns: list[str]) -> None:
    assert len(got) == len(want)
    for row in got.to_dict("records"):
        expected = want[tuple(row[k] for k in key)]
        assert np.allclose([row[c] for c in columns], np.array(expected, float), equal_nan=True, atol=1e-9), row


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_notional_results_match_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = _table(root, "panel_waves")
    rows = rows[rows["msoa11"].fillna("").ne("") & rows["pcon_code"].fillna("").ne("")]
    votes = rows.groupby(["msoa11", "pcon_code"])["id"].nunique().reset_index().sort_values(["id", "pcon_code"])
    old_seat = votes.drop_duplicates("msoa11", keep="last").set_index("msoa11")["pcon_code"]
    parts = _table(root, "msoa_changes")[["MSOA11CD", "MSOA21CD"]].dropna().drop_duplicates()
    seats = _table(root, "msoa_seats")[["MSOA21CD", "PCON25CD"]].drop_duplicates().dropna(subset=["PCON25CD"])
    targets = {(r["ons_const_id"], r["period"]): r for r in panel.past_targets(spark, root).collect()}
    pieces = [(area, new, 1 / (parts["MSOA11CD"] == area).sum())
              for area, new in parts[parts["MSOA11CD"].isin(old_seat.index)].itertuples(index=False)]
    want = {}
    for seat, own in seats.groupby("PCON25CD"):
        codes = set(own["MSOA21CD"])
        held = [(old_seat[area], w) for area, new, w in pieces if new in codes]
        for period in (2015, 2017, 2019):
            means = []
            for share in ("con_target", "lab_target"):
                known = [(targets[s, period][share], w) for s, w in held
                         if (s, period) in targets and targets[s, period][share] is not None]
                means.append(sum(v * w for v, w in known) / sum(w for _, w in known) if known else np.nan)
            want[seat, period] = [sum(w for _, w in held), *means]
    _same(boundaries.notional_results(spark, root).toPandas(), want, ["pcon25cd", "period"],
          ["n_areas", "con_notional", "lab_notional"])


def test_regions_count_seats_ahead(spark):
    forecasts = spark.createDataFrame([("a", 0.4, 0.3), ("b", 0.3, 0.3), ("c", None, 0.5), ("d", 0.2, 0.6)],
                                      "pcon_code string, con_pred double, lab_pred double")
    regions = spark.createDataFrame([("a", "North"), ("b", "North"), ("c", "North")], "pcon_code string, region string")
    results = spark.createDataFrame([("a", 0.1, 0.2), ("b", 0.5, 0.4), ("d", 0.3, None)],
                                    "pcon_code string, con_target double, lab_target double")
    found = {r["region"]: tuple(r)[1:] for r in boundaries.summed_by_region(forecasts, regions, results).collect()}
    assert found == {"North": (3, pytest.approx(0.35), pytest.approx(1.1 / 3), 1, 0, 1, 1),
                     None: (1, 0.2, 0.6, 0, 1, 0, 0)}
