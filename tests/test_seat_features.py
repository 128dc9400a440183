"""The seat feature table's vector column, its means, and principal components, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.operators.components import fit_components
from seatcast.plans import features, panel


@pytest.fixture(scope="module")
def counts(spark, odd_dir):
    return features.panel_counts(panel.load_panel(spark, odd_dir))


def test_vectors_hold_the_answer_shares(spark, odd_dir, counts):
    rows, answers = features.share_vectors(counts)
    names = {r["place"]: (r["question"], r["answer"]) for r in answers.collect()}
    assert sorted(names) == list(range(len(names)))
    found = {(r["pcon_code"], r["period"], *names[int(i)]): v for r in rows.collect()
             for i, v in zip(r["answer_shares"].indices, r["answer_shares"].values, strict=True)}
    expected = {tuple(r[:4]): r["share"] for r in panel.seat_answer_shares(spark, odd_dir).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k], abs=1e-12) for k in found)


def test_means_from_counts_equal_means_of_rows(spark, odd_dir, counts):
    key = ["pcon_code", "period"]
    found = panel.means_of(counts).toPandas().set_index(key).sort_index()
    expected = panel.seat_period_means(spark, odd_dir).toPandas().set_index(key).sort_index()[found.columns]
    assert found.index.equals(expected.index)
    assert np.allclose(found.astype(float), expected.astype(float), atol=1e-9, equal_nan=True)


def _table(spark, dense: np.ndarray):
    rows = [(i, [(int(j), float(row[j])) for j in np.flatnonzero(row)]) for i, row in enumerate(dense)]
    return spark.createDataFrame(rows, "id int, e array<struct<place: int, value: double>>").repartition(3)


@pytest.mark.parametrize("shape", [(300, 60), (8, 40), (30, 4)])
def test_components_equal_a_full_decomposition(spark, shape):
    draw = np.random.default_rng(sum(shape))
    dense = draw.normal(size=shape) * (draw.random(shape) < 0.4) * np.linspace(3, 1, shape[1])
    table = _table(spark, dense)
    model = fit_components(table, "e", shape[1], 10)
    values, vectors = np.linalg.eigh(np.cov(dense.T, bias=True))
    expected = vectors[:, ::-1][:, :min(10, int((values > 1e-10).sum()))]
    expected *= np.sign(expected[np.abs(expected).argmax(0), range(expected.shape[1])])
    assert model.loadings.shape == expected.shape and np.allclose(model.loadings, expected, atol=1e-6)
    found = np.array([r[1] for r in sorted(table.select("id", model.column(F.col("e"))).collect())])
    assert np.allclose(found, (dense - dense.mean(0)) @ expected, atol=1e-5)


def test_components_of_very_wide_rows(spark):
    """20,000 columns, of which each row fills a few; two planted directions carry most of the variance."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(1500):
        a, b = draw.normal(size=2) * (5, 3)
        rest = {int(j): float(draw.normal()) for j in draw.integers(100, 20_000, 20)}
        rows.append((i, [*[(j, float(a)) for j in range(4)], *[(j, float(b)) for j in range(4, 8)], *sorted(rest.items())]))
    table = spark.createDataFrame(rows, "id int, e array<struct<place: int, value: double>>")
    found = fit_components(table, "e", 20_000, 2).loadings
    assert np.linalg.norm(found[:4, 0]) > 0.99 and np.linalg.norm(found[4:8, 1]) > 0.99


def test_pca_scores_are_centred_and_uncorrelated(spark, small_dir):
    found = features.feature_pca(spark, small_dir).toPandas()
    past = found[found["period"] < 2024].filter(like="pc").drop(columns="pcon_code").to_numpy()
    products = past.T @ past / len(past)
    assert np.allclose(past.mean(0), 0, atol=1e-8)
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-6) and (np.diff(np.diag(products)) <= 1e-9).all()
