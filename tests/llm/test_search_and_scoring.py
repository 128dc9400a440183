"""Whitening, ranked search and n-gram scores on small invented rows, compared with brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import elias_fano, lexical_search, ngram_scoring, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {65 + i: 97 + i for i in range(26)}


@pytest.mark.parametrize("rows", [
    np.random.default_rng(0).normal(size=(200, 40)), np.random.default_rng(1).normal(size=(5, 20)),
    np.repeat(np.eye(12) * 3, 4, 0), np.ones((4, 6)), np.random.default_rng(2).normal(size=(9, 1))],
    ids=["full rank", "few rows", "equal eigenvalues", "no variance", "one dimension"])
def test_components_are_eigenvectors(rows):
    matrix = np.atleast_2d(np.cov(rows.T, bias=True))
    values, vectors = whitening.leading_components(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert len(values) == min(32, int((expected > 1e-10).sum()))
    assert np.allclose(values, expected[:len(values)], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)


def test_whitening_of_odd_vectors(spark):
    """Null, empty, short and non-finite vectors are left out; repeats count; other columns may have any name."""
    draw = np.random.default_rng(3)
    good = draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5)) + 100
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(good)] + [(1, good[1].tolist(), None)] * 2
    rows += [(None, None, None), (70, [], 1.0), (71, [1.0] * 4, 1.0), (72, [1.0, None, 1.0, 1.0, 1.0], 1.0),
             (73, [math.inf] * 5, 1.0), (74, [math.nan] * 5, 1.0)]
    df = spark.createDataFrame(rows, "v long, i array<double>, row double").repartition(3)
    model = whitening.fit_whitening(df, "i", 3)
    known = np.concatenate([good, good[[1, 1]]])
    assert model.count == 62 and model.identity_error(df, "i") < 1e-9
    found = df.select("v", model.column(F.col("i")).alias("w")).collect()
    assert sum(r["w"] is None for r in found) == 6
    values, vectors = np.linalg.eigh(np.cov(known.T, bias=True))
    expected = (good - known.mean(0)) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    for row in found:
        if row["w"] is not None:
            assert np.allclose(np.abs(row["w"]), np.abs(expected[row["v"]]), atol=1e-8)


def test_whitening_without_rows_or_variance(spark):
    df = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], "id long, v array<double>")
    assert whitening.fit_whitening(df.limit(0), "v").count == 0
    model = whitening.fit_whitening(df, "v")
    assert len(model.values) == 0 and {tuple(r[0]) for r in df.select(model.column(F.col("v"))).collect()} == {()}


def _documents(count: int = 120) -> list[tuple]:
    """Made-up texts over few words, so that scores tie, with repeats and odd rows."""
    draw = random.Random(5)
    words = ["The", "cat", "b2", "é", "Über", "漢字", "don't", "x_y", "end.", "rare1", "rare2"]
    rows = [(i, " ".join(draw.choices(words, range(11, 0, -1), k=draw.randint(1, 40)))) for i in range(count)]
    return [*rows, (3, rows[3][1]), (None, "cat cat"), (None, None), (900, ""), (901, "... !"), (902, "cat " * 5000)]


def _ranked(docs: list[tuple], text: str, k: int) -> list[tuple]:
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    total, held = sum(n for _, _, n in counted), Counter(t for _, c, _ in counted for t in c)
    found = []
    for i, own, n in counted:
        length = 10 + 90 * n * len(counted) // total
        score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 8 * length))
                    for t in set(TERM.findall(text.translate(LOWER))) if t in own)
        if score:
            found.append((-score, i is None, i or 0, i))
    return [(rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:k], 1)]


def test_search_equals_scoring_everything(spark, monkeypatch):
    """With short blocks and steps, so that searches stop early and go on across blocks."""
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    monkeypatch.setattr(lexical_search, "BLOCK", 150)
    docs = _documents()
    queries = [(1, "THE rare1 cat"), (2, "漢字 über don"), (3, "nothing here"), (4, None), (None, "b2"), (5, "rare2"), (5, "RARE1 é")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(4)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id long, text string"), 7).collect()
    texts = {1: "THE rare1 cat", 2: "漢字 über don", None: "b2", 5: "rare2 RARE1 é"}
    expected = [(item, *row) for item, text in texts.items() for row in _ranked(docs, text, 7)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_search_of_many_queries_takes_parts(spark, monkeypatch):
    docs = spark.createDataFrame(_documents(30), "doc_id long, text string")
    queries = spark.createDataFrame([(f"q{i}", t) for i, t in enumerate(["cat", "the", "b2 é", "rare1"])], "item_id string, text string")
    whole = sorted(map(tuple, lexical_search.search(docs, queries).collect()), key=str)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 5)
    assert sorted(map(tuple, lexical_search.search(docs, queries).collect()), key=str) == whole
    assert lexical_search.search(docs, queries.limit(0)).count() == lexical_search.search(docs.limit(0), queries).count() == 0


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (7, 3), (500, 40), (500, 10 ** 6), (3000, 2 ** 45)])
def test_elias_fano_round_trip_and_search(size, top):
    draw = np.random.default_rng(size)
    values = np.sort(draw.integers(0, top, size))
    coded = elias_fano.EliasFano(elias_fano.EliasFano.encode(values))
    assert (coded.get(np.arange(size)) == values).all()
    wanted = np.concatenate([values, values + 1])
    start, end = draw.integers(0, size + 1, (2, len(wanted)))
    for x, a, b, place in zip(wanted, start, end, coded.find(wanted, start, end), strict=True):
        there = np.flatnonzero(values[a:b] == x)
        assert place == (a + there[0] if len(there) else -1)


def _score(docs: list[tuple], growth: tuple) -> dict:
    """Plain dictionaries of counts, and the mixture of contexts written out."""
    tokens = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None], learned) for i, t, learned in docs]
    seen = [Counter(tuple(own[k - n:k + 1]) for _, own, learned in tokens if learned for k in range(n, len(own))) for n in range(3)]
    total = sum(seen[0].values())

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (seen[0][gram] + 1) / (total + len(seen[0]) + 1)
        context = seen[len(gram) - 2][gram[:-1]]
        extra = ngram_scoring.STRENGTH * context ** growth[len(gram) - 2] if context else 1.0
        return (seen[len(gram) - 1][gram] + extra * chance(gram[1:])) / (context + extra)

    return {i: (len(own), sum(seen[0][(w,)] > 0 for w in own), total, sum(math.log10(chance((w,))) for w in own),
                sum(math.log10(chance(tuple(own[max(0, k - 2):k + 1]))) for k in range(len(own)))) for i, own, _ in tokens}


def test_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(ngram_scoring, "BLOCK_BYTES", 600)
    monkeypatch.setattr(ngram_scoring, "RANGE_BYTES", 5000)
    monkeypatch.setattr(ngram_scoring, "LOOKED_UP", 50)
    growth = []
    monkeypatch.setattr(ngram_scoring, "_totals", lambda answers, of=ngram_scoring._totals: growth.append(of(answers)) or growth[0])
    docs = [(i, t, i % 7 != 2) for i, (_, t) in enumerate(_documents())]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, learn boolean, block string").repartition(3)
    found = {r["id"]: tuple(r)[2:] for r in ngram_scoring.score_texts(table, F.col("learn")).collect()}
    expected = _score(docs, growth[0].growth)
    assert found.keys() == expected.keys() and 0 < growth[0].growth[0] < 1
    for i, row in expected.items():
        assert found[i][:3] == row[:3]
        assert found[i][3] == pytest.approx(row[3], abs=1e-9) and found[i][4] == pytest.approx(row[4], abs=row[0] / 1000)


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a b")], "doc_id long, text string")
    assert ngram_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
    rows = ngram_scoring.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 4 and all(r["score"] == 0 and r["train_tokens"] == 0 for r in rows)
    assert sorted(r["n_tokens"] for r in ngram_scoring.score_texts(docs, F.lit(True)).collect()) == [1, 1, 2, 3]
