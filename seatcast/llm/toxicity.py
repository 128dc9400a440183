"""Toxic documents by a factorization machine over hashed terms."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.llm.words import utf8

#: Runs of letters, in bytes: A-Z is lowered first, and bytes above 127 are parts of letters.
LETTERS = re.compile(rb"[a-z\x80-\xff]+")
#: Bytes of a word's stems, which are terms beside the word itself.
STEMS = (4, 5)
TERMS, FACTORS = 2048, 4
STEPS = 1000
#: Standard errors from which two terms count as interacting; millions of pairs are tried.
PAIR_ERRORS = 7


def _terms(word: bytes) -> list[int]:
    """A word and its stems as 63-bit hashes. Stems catch inflected forms."""
    return [xxhash.xxh3_64_intdigest(word) >> 1] + [xxhash.xxh3_64_intdigest(word[:n], n) >> 1 for n in STEMS if len(word) > n]


def words_of(text: bytes) -> set[bytes]:
    return set(LETTERS.findall(text.lower()))


@dataclass
class ToxicityModel:
    """``bias + sum of weights + sum over pairs of factor products``, over the terms present."""

    terms: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    seen: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def active(self, text: bytes) -> list[int]:
        """Numbers of the model's terms in the text."""
        found: set[int] = set()
        for word in words_of(text):
            own = self.seen.get(word)
            if own is None:
                own = tuple(self.terms[t] for t in _terms(word) if t in self.terms)
                if len(self.seen) >= 500_000:
                    self.seen.clear()
                self.seen[word] = own
            found.update(own)
        return sorted(found)

    def score(self, text: bytes) -> float:
        own = self.active(text)
        total, factors = self.bias + self.weights[own].sum(), self.factors[own]
        total += 0.5 * (factors.sum(0) ** 2 - (factors ** 2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def column(self, text: Column) -> Column:
        """Each text's probability of being toxic; null counts as empty."""
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py() or b"") for t in utf8(texts)], pa.float64())
        return F.arrow_udf(run, "double")(text.cast("string"))


def _distance(inside: np.ndarray, outside: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Standard errors between a term's share of ``n`` toxic documents and of ``m`` others."""
    n, m = np.maximum(n, 1), np.maximum(m, 1)
    share = (inside + outside) / (n + m)
    return np.abs(inside / n - outside / m) / np.sqrt(np.maximum(share * (1 - share), 0) * (1 / n + 1 / m) + 1e-12)


def _presence(bags: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row per document and a column per chosen term: 1 where the document holds it."""
    present = np.zeros((len(bags), len(chosen)), np.float32)
    order = np.argsort(chosen)
    for i, bag in enumerate(bags):
        present[i, order[np.isin(chosen[order], bag)]] = 1
    return present


def interacting_terms(bags: list[np.ndarray], toxic: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Those of the ``common`` terms that tell something about the label together: among the documents that
    hold one of them, the other's share differs by label by over ``PAIR_ERRORS`` standard errors. The strongest come first."""
    present = _presence(bags, common)
    inside, outside = (part.T @ part for part in (present[toxic], present[~toxic]))
    n, m = np.diag(inside)[:, None], np.diag(outside)[:, None]
    distance = _distance(inside, outside, n, m)
    # Shares are near normal only where several documents with the term, and without it, are expected for each label.
    share = (inside + outside) / np.maximum(n + m, 1)
    distance[np.minimum(n, m) * np.minimum(share, 1 - share) < 5] = 0
    strength = np.maximum(distance.max(0, initial=0), distance.max(1, initial=0))
    order = np.argsort(-strength, kind="stable")
    return common[order[strength[order] > PAIR_ERRORS]]


def choose_terms(bags: list[np.ndarray], toxic: np.ndarray, limit: int = TERMS) -> np.ndarray:
    """The terms that tell most about the label, alone or together.

    Alone: at least five documents hold the term, and its share among toxic documents differs from the others' by
    over five standard errors. Together: ``interacting_terms`` among the ``limit`` most frequent terms, which take up
    to a quarter of the places. A word that is harmless by itself thus takes part if another one turns its meaning.
    """
    terms, number = np.unique(np.concatenate(bags), return_inverse=True)
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    inside = np.bincount(number[toxic[owner]], minlength=len(terms))
    outside = np.bincount(number, minlength=len(terms)) - inside
    distance = _distance(inside, outside, toxic.sum(), (~toxic).sum())
    distance[inside + outside < 5] = 0
    order = np.argsort(-distance, kind="stable")[:limit]
    alone = terms[order[distance[order] > 5]]
    common = terms[np.argsort(-(inside + outside), kind="stable")[:limit]]
    paired = interacting_terms(bags, toxic, common)
    paired = paired[~np.isin(paired, alone)][:limit // 4]
    return np.concatenate([alone[:limit - len(paired)], paired])


def fit_toxicity(texts: list[bytes], toxic: np.ndarray, share: float | None = None, seed: int = 9) -> ToxicityModel:
    """Learn the machine by gradient descent on the logistic loss.

    The product of two terms' factors is their interaction, so a pair of terms can weigh more than both apart.
    ``share`` is the label's share among all documents, if the sample is balanced otherwise.
    """
    toxic = np.asarray(toxic, bool)
    share = min(max(toxic.mean() if share is None and len(toxic) else share or 0.0, 1e-3), 1 - 1e-3)
    prior = float(np.log(share / (1 - share)))
    if not toxic.any():
        return ToxicityModel({}, prior, np.zeros(0), np.zeros((0, FACTORS)))
    bags = [np.unique(np.array([t for w in words_of(x) for t in _terms(w)], np.int64)) for x in texts]
    chosen = choose_terms(bags, toxic)
    model = ToxicityModel({int(t): i for i, t in enumerate(chosen)}, prior, np.zeros(len(chosen)), np.zeros((len(chosen), FACTORS)))
    present = _presence(bags, chosen)
    importance = np.where(toxic, share / toxic.mean(), (1 - share) / max((~toxic).mean(), 1e-9))
    draw = np.random.default_rng(seed)
    values = [np.array([prior]), np.zeros(len(chosen)), draw.normal(0, 0.05, (len(chosen), FACTORS))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):  # Adam on batches of documents.
        part = draw.integers(0, len(texts), 512)
        x = present[part]
        sums = x @ values[2]
        total = values[0] + x @ values[1] + 0.5 * (sums ** 2 - x @ values[2] ** 2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[part]) * importance[part] / len(part)
        slopes = [np.array([error.sum()]), x.T @ error + 1e-5 * values[1],
                  x.T @ (error[:, None] * sums) - (x.T @ error)[:, None] * values[2] + 1e-4 * values[2]]
        for k, slope in enumerate(slopes):
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope ** 2
            values[k] = values[k] - 0.03 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model.bias, model.weights, model.factors = float(values[0][0]), values[1], values[2]
    return model
