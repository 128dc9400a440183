"""Scores of texts under an n-gram model of the corpus they come from.

The model is never in one place. Texts are packed into blocks. Each block asks for the corpus counts of
its own distinct n-grams: sorted hashes go to the task that holds their range, and only the counts come back, in
the same order. With them a block builds the part of the model that its texts can touch, an Elias-Fano
trie, and looks its texts up there. So what any task holds is bounded by the size of a block or range, and a
frequent word, line or passage counts once in each block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.elias_fano import STEPS, NgramTrie
from seatcast.llm.tables import stored
from seatcast.llm.words import mix, slices, word_hashes

#: Bytes of text in a block, and bytes of text whose n-grams one counting task takes.
BLOCK_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
#: N-grams looked up at a time, few enough for a processor's cache.
LOOKED_UP = 1 << 14
#: Bits of an n-gram's hash beyond those that number all n-grams: one unseen n-gram in 2**13 passes for a seen one.
SPARE_BITS = 13
#: Weight of the shorter context, in expected continuations of the longer one.
STRENGTH = 3.0
#: Exponents tried for how the continuations of a context grow with its count.
GROWTH = np.linspace(0, 1, 101)
ORDERS = 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def squeeze(values: np.ndarray, differences: bool = False) -> bytes:
    """Unsigned integers, bytes of equal weight side by side; sorted ones by their differences."""
    values = np.diff(values, prepend=np.uint64(0)) if differences else values
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unsqueeze(data: bytes, differences: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if differences else values


class Block:
    """Words, pairs and triples of some texts. A text's words are lower-cased in A-Z and followed by an
    end mark; its first word has no context and its second one a context of one word."""

    def __init__(self, texts: list[bytes]) -> None:
        # No word is empty, so the empty one can stand for the end mark.
        split = [text.lower().split() for text in texts]
        self.sizes = np.array([len(words) + 1 for words in split])
        self.starts = np.cumsum(self.sizes) - self.sizes
        coded = pa.array(itertools.chain.from_iterable((*words, b"") for words in split), pa.binary()).dictionary_encode()
        self.word = coded.indices.to_numpy().astype(np.int64)
        known = coded.dictionary.to_pylist()
        self.hashes = word_hashes(known)
        depth = np.arange(len(self.word)) - np.repeat(self.starts, self.sizes)
        self.second, self.third = np.flatnonzero(depth > 0), np.flatnonzero(depth > 1)
        n = len(known)
        codes, pair = np.unique(self.word[self.second - 1] * n + self.word[self.second], return_inverse=True)
        self.first_word, self.last_word = np.divmod(codes, n)
        self.pair = np.full(len(self.word), -1)
        self.pair[self.second] = pair
        codes, self.triple = np.unique(self.pair[self.third - 1] * max(len(codes), 1) + self.pair[self.third], return_inverse=True)
        self.lead, self.tail = np.divmod(codes, max(len(self.first_word), 1))

    def keys(self, bits: int) -> list[np.ndarray]:
        """Hashes of the distinct words (64 bits), pairs and triples (``bits`` bits)."""
        pairs = mix(self.hashes[self.first_word] * _FACTOR + self.hashes[self.last_word])
        triples = mix(pairs[self.lead] * _FACTOR + self.hashes[self.last_word[self.tail]] + np.uint64(1))
        return [self.hashes, pairs >> np.uint64(64 - bits), triples >> np.uint64(64 - bits)]

    def counts(self, learned: np.ndarray) -> list[np.ndarray]:
        """How often each word, pair and triple occurs in the texts that are learned from."""
        own = np.repeat(learned, self.sizes)
        return [np.bincount(kind[own[at]], minlength=size) for kind, at, size in (
            (self.word, slice(None), len(self.hashes)), (self.pair[self.second], self.second, len(self.first_word)),
            (self.triple, self.third, len(self.lead)))]


@dataclass
class Totals:
    """Tokens learned from, distinct ones among them, and how continuations grow with a word's and a pair's count."""

    tokens: int
    words: int
    growth: tuple[float, float]


def block_trie(block: Block, counts: list[np.ndarray], totals: Totals) -> NgramTrie:
    """The model's part for a block, from the corpus counts of its words, pairs and triples.

    A word's own probability adds one to every count. After a context seen c times, the observed
    shares are mixed with the shorter context's probability, which weighs as much as ``STRENGTH`` times the number
    of different continuations that c occurrences have on average: c to the power of the growth.
    """
    one, two, three = (c.astype(float) for c in counts)
    word = (one + 1) / (totals.tokens + totals.words + 1)
    extra, pair_extra = (np.where(c > 0, STRENGTH * np.maximum(c, 1) ** g, 1.0) for c, g in zip((one, two), totals.growth, strict=True))
    first, last = block.first_word, block.last_word
    pair = (two + extra[first] * word[last]) / (one[first] + extra[first])
    triple = (three + pair_extra[block.lead] * pair[block.tail]) / (two[block.lead] + pair_extra[block.lead])
    # A hash that passes for a seen pair may lack the triples' pairs, so triples need both of theirs.
    seen = two > 0
    node = np.cumsum(seen) - 1
    deep = (three > 0) & seen[block.lead] & seen[block.tail]
    return NgramTrie(NgramTrie.encode(word, extra / (one + extra), (first[seen], last[seen], pair[seen], (pair_extra / (two + pair_extra))[seen]),
                                      (node[block.lead[deep]], node[block.tail[deep]], triple[deep])))


def block_scores(block: Block, trie: NgramTrie) -> np.ndarray:
    """Each text's base-10 log probability."""
    n_pairs, n_triples = len(block.first_word), len(block.lead)
    node, place, pair, triple = (np.empty(n, np.int64) for n in (n_pairs, n_pairs, n_pairs, n_triples))
    for at in range(0, n_pairs, LOOKED_UP):
        own = slice(at, at + LOOKED_UP)
        node[own], place[own], pair[own] = trie.pair_scores(block.first_word[own], block.last_word[own])
    for at in range(0, n_triples, LOOKED_UP):
        own = slice(at, at + LOOKED_UP)
        tail = block.tail[own]
        triple[own] = trie.triple_scores(node[block.lead[own]], np.where(node[tail] >= 0, place[tail], -1), pair[tail])
    score = trie.word[block.word].astype(np.int64)
    score[block.second] = pair[block.pair[block.second]]
    score[block.third] = triple[block.triple]
    return -np.add.reduceat(score, block.starts) / STEPS


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, rows=1 << 20, size=BLOCK_BYTES):
        joined = zstandard.ZstdCompressor(level=1).compress(b"".join(texts))
        yield pa.record_batch({"ids": pa.array([batch.column(0)], pa.list_(pa.int64())), "learned": pa.array([batch.column(1)], pa.list_(pa.bool_())),
                               "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), "texts": pa.array([joined], pa.binary())})


def _block(row: dict) -> Block:
    data, ends = zstandard.ZstdDecompressor().decompress(row["texts"]), np.cumsum(row["sizes"]).tolist()
    return Block([data[a:b] for a, b in zip([0, *ends], ends, strict=False)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _ordered(keys: np.ndarray, bits: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted keys, and where each range of hashes begins among them."""
    order = np.argsort(keys)
    bounds = np.array([(i << bits) // ranges for i in range(1, ranges)], np.uint64)
    return order, np.concatenate([[0], np.searchsorted(keys[order], bounds), [len(keys)]])


def _ask(bits: int, ranges: int):
    """Each block's distinct n-grams and own counts, a row for each order and range of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _block(row)
            for n, (keys, counts) in enumerate(zip(block.keys(bits), block.counts(np.array(row["learned"])), strict=True)):
                order, ends = _ordered(keys, bits if n else 64, ranges)
                found = [(i, order[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b]
                yield pa.record_batch({
                    "n": pa.array([n] * len(found), pa.int32()), "part": pa.array([i for i, _ in found], pa.int32()),
                    "block": pa.array([row["block"]] * len(found), pa.int64()),
                    "keys": pa.array([squeeze(keys[own], True) for _, own in found], pa.binary()),
                    "counts": pa.array([squeeze(counts[own]) for _, own in found], pa.binary())})
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up one range's counts and return each block's in the order it asked. The first row also
    has the n-grams seen, their occurrences, and sums of powers of their counts."""
    keys = [unsqueeze(k.as_py(), True) for k in table["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    own = np.concatenate([unsqueeze(c.as_py()) for c in table["counts"]])
    total = np.bincount(which, weights=own).astype(np.int64)
    often, times = np.unique(total[total > 0], return_counts=True)
    rest = [None] * (len(keys) - 1)
    return pa.table({
        "n": table["n"], "part": table["part"], "block": table["block"],
        "counts": pa.array([squeeze(x) for x in np.split(total[which], ends[:-1])], pa.binary()),
        "seen": pa.array([int(times.sum()), *rest], pa.int64()), "total": pa.array([int(total.sum()), *rest], pa.int64()),
        "powers": pa.array([(times @ often[:, None].astype(float) ** GROWTH).tolist(), *rest], pa.list_(pa.float64()))})


def _score(bits: int, ranges: int, totals: Totals):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block, counts = _block(row), []
            answers = {(a["n"], a["part"]): a["counts"] for a in row["answers"]}
            for n, keys in enumerate(block.keys(bits)):
                order, _ = _ordered(keys, bits if n else 64, 1)
                own = [unsqueeze(answers[key]) for key in sorted(answers) if key[0] == n]
                counts.append(np.zeros(len(keys), np.int64))
                counts[n][order] = np.concatenate(own) if own else 0
            plain = np.log10((counts[0] + 1) / (totals.tokens + totals.words + 1))
            yield pa.record_batch({
                "id": pa.array(row["ids"], pa.int64()), "learned": pa.array(row["learned"], pa.bool_()), "n_tokens": pa.array(block.sizes),
                "n_known": pa.array(np.add.reduceat((counts[0] > 0)[block.word].astype(np.int64), block.starts)),
                "word_score": pa.array(np.add.reduceat(plain[block.word], block.starts)),
                "score": pa.array(block_scores(block, block_trie(block, counts, totals)))})
    return run


def _totals(answers: DataFrame) -> Totals:
    first = answers.where("seen is not null")
    seen = {r["n"]: r for r in first.groupBy("n").agg(F.sum("seen").alias("seen"), F.sum("total").alias("total")).collect()}
    sums = np.zeros((ORDERS, len(GROWTH)))
    for r in first.select("n", F.posexplode("powers").alias("i", "x")).groupBy("n", "i").agg(F.sum("x").alias("x")).collect():
        sums[r["n"], r["i"]] = r["x"]
    # The exponent under which the contexts' continuations add up to the longer n-grams seen.
    growth = [float(np.interp(seen[n + 1]["seen"], sums[n], GROWTH)) if n + 1 in seen and sums[n].any() else 1.0 for n in (0, 1)]
    return Totals(seen[0]["total"], seen[0]["seen"], tuple(growth))


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log probability of every whole text under a model of up to three words, learned from the rows
    where ``learned`` is true: ``(id, learned, n_tokens, n_known, train_tokens, word_score, score)``.

    Tokens are words, A-Z in lower case, and one end mark for each text, so null and empty texts have one
    token. ``n_known`` counts those that were learned. ``word_score`` rates each token by itself, with one added to all
    counts; ``score`` in its context. Logarithms have base 10. Each row gives a row, without an id or with a repeated
    one too; other columns are ignored. If nothing is learned from, all tokens are equally unlikely.
    """
    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                       F.col(text_column).cast("string").alias("text"))
    blocks = stored(slim.mapInArrow(_pack, "ids array<long>, learned array<boolean>, sizes array<long>, texts binary")
                    .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0]
    schema = "id long, learned boolean, n_tokens long, n_known long, word_score double, score double"
    if size is None:
        return docs.sparkSession.createDataFrame([], schema.replace("word_score", "train_tokens long, word_score"))
    bits, ranges = min(64, SPARE_BITS + int(size).bit_length()), 1 + size // RANGE_BYTES
    asked = blocks.mapInArrow(_ask(bits, ranges), "n int, part int, block long, keys binary, counts binary")
    answers = stored(asked.groupBy("n", "part").applyInArrow(
        _answer, "n int, part int, block long, counts binary, seen long, total long, powers array<double>"), "ngram-counts")
    totals = _totals(answers)
    own = answers.groupBy("block").agg(F.collect_list(F.struct("n", "part", "counts")).alias("answers"))
    return (blocks.join(own, "block").mapInArrow(_score(bits, ranges, totals), schema)
            .select("id", "learned", "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "word_score", "score"))
