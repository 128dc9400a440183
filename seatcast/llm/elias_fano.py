"""Elias-Fano coded sequences and the n-gram trie built from them.

Everything lies in flat buffers that are read in place, so a sequence or trie works as well from a
memory-mapped file as from bytes, without being unpacked. All look-ups take whole arrays of queries.
"""

from __future__ import annotations

import struct

import numpy as np

#: Steps of a quantised base-10 logarithm in one unit.
STEPS = 2000


class Bits:
    """A bit vector that finds its i-th set or clear bit."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        ones = np.bitwise_count(words).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.arange(len(words) + 1) * 64 - self.ones

    def select(self, number: np.ndarray, bit: bool = True) -> np.ndarray:
        before = self.ones if bit else self.zeros
        at = np.searchsorted(before, number, "right") - 1
        word = self.words[at] if bit else ~self.words[at]
        left = (number - before[at]).astype(np.uint8)
        place = at << 6
        for width in (32, 16, 8):
            count = np.bitwise_count(word & np.uint64((1 << width) - 1))
            skip = left >= count
            left -= count * skip
            skip = skip * np.uint8(width)
            word >>= skip
            place += skip
        return place + _IN_BYTE[(word & np.uint64(255)).astype(np.int64) << 3 | left]


def _bit_places() -> np.ndarray:
    """Place of the i-th set bit of each byte."""
    places = np.zeros((256, 8), np.int64)
    for byte in range(256):
        own = [i for i in range(8) if byte >> i & 1]
        places[byte, :len(own)] = own
    return places.ravel()


_IN_BYTE = _bit_places()


class EliasFano:
    """A sequence of integers that never falls: low bits as they are, high bits in unary."""

    HEAD = "<QQQ"

    def __init__(self, buffer, at: int = 0) -> None:
        self.size, self.low_bits, n_high = struct.unpack_from(self.HEAD, buffer, at)
        at += struct.calcsize(self.HEAD)
        n_low = self.size * self.low_bits // 64 + 2
        self.low = np.frombuffer(buffer, "<u8", n_low, at)
        self.high = Bits(np.frombuffer(buffer, "<u8", n_high, at + 8 * n_low))
        self.end = at + 8 * (n_low + n_high)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        size, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        n_high = ((top >> low_bits) + size) // 64 + 1
        unary = np.zeros(n_high * 64, np.uint8)
        unary[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = 1
        low = np.zeros(size * low_bits // 64 + 2, np.uint64)
        if low_bits and size:
            own = values & np.uint64((1 << low_bits) - 1)
            bit = np.arange(size, dtype=np.int64) * low_bits
            word, shift = bit >> 6, (bit & 63).astype(np.uint64)
            # All pieces of a word are joined at once; its last piece may run over into the next word.
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            low[word[firsts]] = np.bitwise_or.reduceat(own << shift, firsts)
            over = np.flatnonzero(shift.astype(np.int64) + low_bits > 64)
            low[word[over] + 1] |= own[over] >> (np.uint64(64) - shift[over])
        return (struct.pack(cls.HEAD, size, low_bits, n_high) + low.astype("<u8").tobytes()
                + np.packbits(unary, bitorder="little").tobytes())

    def lows(self, at: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(at), np.int64)
        bit = at * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        found = self.low[word] >> shift
        found |= self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        return (found & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        return ((self.high.select(at) - at) << self.low_bits) | self.lows(at)

    def find(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value lies between its ``start`` and ``end``, or -1. The high bits name the few
        places that can hold it; the successor among them is found by bisection."""
        high = values >> self.low_bits
        low = values & ((1 << self.low_bits) - 1)
        known = (start < end) & (high < self.high.zeros[-1])
        found = np.full(len(values), -1, np.int64)
        at = np.flatnonzero(known)
        high, low = high[at], low[at]
        first = np.where(high > 0, self.high.select(np.maximum(high - 1, 0), False) - high + 1, 0)
        last = self.high.select(high, False) - high
        left, right = np.maximum(first, start[at]), np.minimum(last, end[at])
        limit = right.copy()
        open_ = np.flatnonzero(left < right)
        while len(open_):
            middle = (left[open_] + right[open_]) >> 1
            less = self.lows(middle) < low[open_]
            left[open_[less]], right[open_[~less]] = middle[less] + 1, middle[~less]
            open_ = open_[left[open_] < right[open_]]
        there = np.flatnonzero(left < limit)
        there = there[self.lows(left[there]) == low[there]]
        found[at[there]] = left[there]
        return found


class Level:
    """Children of the nodes of one trie level: a monotone pointer for each parent, and numbers that
    rise among siblings. Each family's numbers go on from the last one of the family before it."""

    def __init__(self, buffer, at: int = 0) -> None:
        self.pointers = EliasFano(buffer, at)
        self.numbers = EliasFano(buffer, self.pointers.end)
        self.end = self.numbers.end

    @classmethod
    def encode(cls, parents: np.ndarray, numbers: np.ndarray, n_parents: int) -> bytes:
        """Children sorted by parent, then number."""
        last = np.flatnonzero(np.diff(parents, append=-1))
        family = np.concatenate([[0], np.cumsum(np.diff(parents) != 0)]) if len(parents) else parents
        before = np.concatenate([[0], np.cumsum(numbers[last])])
        return EliasFano.encode(np.searchsorted(parents, np.arange(n_parents + 1))) + EliasFano.encode(numbers + before[family])

    def families(self, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sorted parents: each one's first child, the one after its last, and the number its children count from."""
        new = np.diff(parents, prepend=-1) != 0
        heads, which = parents[new], np.cumsum(new) - 1
        start, end = self.pointers.get(heads), self.pointers.get(heads + 1)
        base = np.zeros(len(heads), np.int64)
        later = np.flatnonzero((start > 0) & (start < end))
        base[later] = self.numbers.get(start[later] - 1)
        return start[which], end[which], base[which]


def quantised(probability: np.ndarray) -> np.ndarray:
    """Base-10 logarithms in steps of 1/2000, as unsigned 16-bit integers."""
    return np.minimum(np.rint(-np.log10(probability) * STEPS), 65535).astype("<u2")


class NgramTrie:
    """Probabilities of words after up to two others, with weights for words not seen there.

    A child's number is its word on the second level. On the third it is the word's place among the
    words that follow the middle word, which is much smaller.
    """

    def __init__(self, buffer) -> None:
        n_words, n_pairs, n_triples = struct.unpack_from("<QQQ", buffer)
        self.pairs = Level(buffer, 24)
        self.triples = Level(buffer, self.pairs.end)
        at, parts = self.triples.end, []
        for size in (n_words, n_words, n_pairs, n_pairs, n_triples):
            parts.append(np.frombuffer(buffer, "<u2", size, at))
            at += 2 * size
        self.word, self.word_weight, self.pair, self.pair_weight, self.triple = parts

    @staticmethod
    def encode(word: np.ndarray, word_weight: np.ndarray, pairs: tuple, triples: tuple) -> bytes:
        """``word`` and ``word_weight`` by word. ``pairs`` are (first word, second word, probability,
        weight), sorted by the words. ``triples`` are (first pair, last pair, probability), sorted by
        the pairs' places in ``pairs``. Weights scale the shorter context's probability."""
        first, second, pair, pair_weight = pairs
        lead, tail, triple = triples
        starts = np.searchsorted(first, np.arange(len(word) + 1))
        return b"".join([struct.pack("<QQQ", len(word), len(first), len(lead)), Level.encode(first, second, len(word)),
                         Level.encode(lead, tail - starts[first[tail]], len(first)),
                         *[quantised(x).tobytes() for x in (word, word_weight, pair, pair_weight, triple)]])

    def pair_scores(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pairs sorted by first word: each one's node or -1, its place among its siblings, and
        the quantised logarithm of the second word's probability after the first."""
        start, end, base = self.pairs.families(first)
        node = self.pairs.numbers.find(base + second, start, end)
        score = np.where(node >= 0, self.pair[node] if len(self.pair) else 0, self.word_weight[first].astype(np.int64) + self.word[second])
        return node, node - start, score

    def triple_scores(self, lead: np.ndarray, place: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """For triples sorted by their first pair's node ``lead``: the quantised logarithm of the last
        word's probability. ``place`` is that word's place after the middle one (negative if unknown),
        ``shorter`` its score there."""
        out = shorter.copy()
        known = np.flatnonzero(lead >= 0)
        start, end, base = self.triples.families(lead[known])
        node = self.triples.numbers.find(base + np.maximum(place[known], 0), start, np.where(place[known] >= 0, end, start))
        out[known] = np.where(node >= 0, self.triple[node] if len(self.triple) else 0, self.pair_weight[lead[known]] + shorter[known])
        return out
