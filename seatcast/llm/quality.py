"""Document quality by Bradley-Terry ranking of preference pairs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.llm.words import utf8

#: Kinds of bytes, from the printable characters that belong to each.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", "\t\r\x0b\x0c", ".,", "!?",
         ";:'\"-()", "|/\\", "@#$%&*+=~^_<>[]{}`"]
N_KINDS = len(KINDS) + 2  # Also bytes above 127, and other control characters.

#: Preference pairs per fit, and passes over them.
PAIRS, STEPS = 40_000, 400


def _kind_table() -> np.ndarray:
    table = np.full(256, N_KINDS - 1, np.int64)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    table[128:] = N_KINDS - 2
    return table


def features(text: bytes) -> np.ndarray:
    """Describe a whole text without regard to its length: how often each kind of character
    follows each other kind, and how much its words and lines repeat.
    Every share is damped by a few units, so that a short text says little about itself."""
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    steps = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS) if len(kinds) > 1 else np.zeros(N_KINDS ** 2)
    words, lines = text.split(), [x for x in text.split(b"\n") if x.strip()]
    triples = len(set(zip(words, words[1:], words[2:], strict=False)))
    return np.concatenate([
        np.sqrt(steps / (len(kinds) + 20)),
        [1 - (triples + 5) / (max(len(words) - 2, 0) + 5), 1 - (len(set(lines)) + 1) / (len(lines) + 1),
         len(text) / (len(words) + 1) / 10, min(len(words), 50) / 50, np.log1p(len(words)) / 10]])


_KIND = _kind_table()


@dataclass
class QualityModel:
    """Scores above ``threshold`` mark the better documents."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float

    def raw(self, table: np.ndarray) -> np.ndarray:
        return np.clip((table - self.centre) / self.scale, -8, 8) @ self.weights

    def score(self, table: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.raw(table) - self.threshold), -30, 30)))

    def column(self, text: Column) -> Column:
        """Each text's score from 0 to 1, where 0.5 is the threshold; null counts as empty."""
        def run(texts: pa.Array) -> pa.Array:
            table = np.stack([features(t.as_py() or b"") for t in utf8(texts)]) if len(texts) else np.zeros((0, len(self.weights)))
            return pa.array(self.score(table))
        return F.arrow_udf(run, "double")(text.cast("string"))


def fit_quality(texts: list[bytes], good: np.ndarray, seed: int = 5) -> QualityModel:
    """Learn from preference pairs, each a better and a worse document.

    Under the Bradley-Terry model the better one wins with the logistic function of the
    difference of their scores. Scores are linear in the features, so the fit is a logistic
    regression on feature differences without a constant. The threshold is the score quantile that leaves the labels'
    share of worse documents below it, moved to where it errs least within that neighbourhood. With one label only,
    every document scores that label.
    """
    good = np.asarray(good, bool)
    width = N_KINDS ** 2 + 5
    if good.all() or not good.any():
        constant = -1.0 if good.any() or not len(good) else 1.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), constant, 5.0)
    table = np.stack([features(t) for t in texts])
    centre, scale = table.mean(0), table.std(0) + 1e-3
    z = np.clip((table - centre) / scale, -8, 8)
    draw = np.random.default_rng(seed)
    better, worse = draw.choice(np.flatnonzero(good), PAIRS), draw.choice(np.flatnonzero(~good), PAIRS)
    weights, first, second = np.zeros(width), np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):  # Adam on batches of pairs.
        part = draw.integers(0, PAIRS, 2000)
        difference = z[better[part]] - z[worse[part]]
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = -(lost @ difference) / len(part) + 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(centre, scale, weights, 0.0, 1.0)
    raw, share = model.raw(table), (~good).mean()
    near = np.quantile(raw, np.linspace(0.5 * share, min(1, 1.5 * share), 41))
    balance = [((raw < t) & ~good).sum() / (~good).sum() + ((raw >= t) & good).sum() / good.sum() for t in near]
    model.threshold = float(near[int(np.argmax(balance))])
    return model
