"""Language identification by averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.llm.words import utf8

BUCKETS, WIDTH = 1 << 14, 16
LENGTHS = (2, 3, 4)
EPOCHS, BATCH = 12, 64
UNKNOWN = "und"


def subwords(text: bytes) -> np.ndarray:
    """Buckets of the text's byte runs of 2 to 4. A-Z counts as a-z, and every ASCII character
    but letters as a word's edge."""
    letters = _FOLD[np.frombuffer(text, np.uint8)]
    found = []
    for n in LENGTHS:
        if len(letters) >= n:
            run = np.zeros(len(letters) - n + 1, np.uint32)
            for k in range(n):
                run = run * np.uint32(257) + letters[k:len(letters) - n + 1 + k]
            found.append((run * np.uint32(2654435761)) >> np.uint32(32 - 14))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _fold_table() -> np.ndarray:
    table = np.full(256, 32, np.uint32)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


_FOLD = _fold_table()


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    rejects_below: float

    def probabilities(self, text: bytes) -> np.ndarray:
        logits = self.logits(text) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def logits(self, text: bytes) -> np.ndarray:
        counts = np.bincount(subwords(text), minlength=BUCKETS)
        return counts @ self.table / max(counts.sum(), 1) + self.bias

    def column(self, text: Column) -> Column:
        """A struct of the likeliest ``language``, its calibrated ``score`` and ``accepted``, which is
        false where the score is too low to trust. A text without a letter, or null, is ``und`` with score 0 and not accepted."""
        def run(texts: pa.Array) -> pa.Array:
            rows = []
            for value in utf8(texts):
                data = value.as_py() or b""
                if self.languages and any(map(str.isalpha, data.decode("utf-8", "replace"))):
                    odds = self.probabilities(data)
                    best = int(odds.argmax())
                    rows.append((self.languages[best], float(odds[best]), bool(odds[best] >= self.rejects_below)))
                else:
                    rows.append((UNKNOWN, 0.0, False))
            names, scores, sure = zip(*rows, strict=True) if rows else ((), (), ())
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                                              ["language", "score", "accepted"])
        return F.arrow_udf(run, "language string, score double, accepted boolean")(text.cast("string"))


def fit_language(texts: list[bytes], labels: list[str], reject: float = 0.01, seed: int = 3) -> LanguageModel:
    """Learn subword embeddings and a softmax over their mean by stochastic gradient descent.

    A tenth of the texts is held back. On it, the logits' temperature is chosen so that
    scores match how often they are right, and texts scoring below the ``reject`` quantile are not accepted later.
    Pieces of each text are learned as well as the whole, so that short texts are known too.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], np.int64)
    draw = np.random.default_rng(seed)
    embedding = draw.normal(0, 0.1, (BUCKETS, WIDTH))
    softmax, bias = draw.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    held = draw.random(len(texts)) < 0.1
    known = [subwords(t) for t in texts]
    learned = np.array([i for i in range(len(texts)) if not held[i] and len(known[i])], np.int64)
    for epoch in range(EPOCHS if len(languages) > 1 else 0):
        rate = 1.0 * (1 - epoch / EPOCHS)
        draw.shuffle(learned)
        for start in range(0, len(learned), BATCH):
            part = learned[start:start + BATCH]
            bags = []
            for i in part:
                size = min(len(known[i]), int(draw.choice([20, 100, 1000])))
                bags.append(draw.choice(known[i], size))
            sizes = np.array([len(b) for b in bags])
            joined = np.concatenate(bags)
            means = np.add.reduceat(embedding[joined], np.concatenate([[0], np.cumsum(sizes)[:-1]])) / sizes[:, None]
            logits = means @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
            odds[np.arange(len(part)), target[part]] -= 1
            back = odds @ softmax.T / sizes[:, None]
            softmax -= rate * means.T @ odds / len(part)
            bias -= rate * odds.mean(0)
            np.add.at(embedding, joined, -rate * np.repeat(back, sizes, axis=0))
    model = LanguageModel(languages, embedding @ softmax, bias, 1.0, 0.0)
    checked = [i for i in np.flatnonzero(held) if len(known[i])]
    if checked:
        logits = np.stack([model.logits(texts[i]) for i in checked])
        own = target[checked]

        def loss(temperature: float) -> float:
            scaled = logits / temperature
            top = scaled.max(1, keepdims=True)
            return float((np.log(np.exp(scaled - top).sum(1)) + top[:, 0] - scaled[np.arange(len(own)), own]).mean())

        model.temperature = min((0.25 * 1.25 ** k for k in range(14)), key=loss)
        model.rejects_below = float(np.quantile([model.probabilities(texts[i]).max() for i in checked], reject))
    return model
