"""Packing token streams into training sequences by dynamic programming over cut points."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.tables import stored
from seatcast.llm.tokens import tokenizer_path, word_encoder
from seatcast.llm.words import slices

LENGTH = 4096
END = 2
#: What a cut costs in padded tokens: none between documents, a little between sentences,
#: more between words that end no sentence.
SENTENCE_CUT, FORCED_CUT = 2, 64
#: Forced cut points are offered this many tokens apart where no sentence ends.
FORCED_STEP = 512
#: Tokens that are planned at once; the last window of a plan goes on in the next one.
PLANNED = 1 << 20

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, padding long")


def plan_windows(cuts: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Choose the window ends among ``cuts``: ascending positions, the first 0 and the last
    the stream's end, at most ``length`` apart. Minimises the padding of all windows plus
    the cost of each cut used.

    The best plan up to a cut adds one window to the best plan up to an earlier cut within
    reach. With the padding written as ``length - (end - start)``, all that matters of the
    start is its total plus its position, so the best start in reach is the minimum of a
    sliding window. A queue kept in rising order yields it in constant time per cut.
    """
    where, price = cuts.tolist(), costs.tolist()
    came, total = [0] * len(where), 0
    reach: deque[tuple[int, int]] = deque([(where[0], 0)])
    for i in range(1, len(where)):
        while where[reach[0][1]] < where[i] - length:
            reach.popleft()
        best, came[i] = reach[0]
        total = best + length - where[i] + price[i]
        while reach and reach[-1][0] >= total + where[i]:
            reach.pop()
        reach.append((total + where[i], i))
    ends, i = [], len(where) - 1
    while i:
        ends.append(where[i])
        i = came[i]
    return ends[::-1]


def _cut_points(ids: list[np.ndarray], stops: np.ndarray, carried: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut points and costs over the documents' joined ids."""
    ends = np.cumsum([len(x) for x in ids])
    joined = np.concatenate(ids)
    sentence = np.flatnonzero(stops[joined]) + 1
    cost = np.full(ends[-1] + 1, -1, np.int64)
    cost[np.arange(0, len(cost), FORCED_STEP if length > FORCED_STEP else 1)] = FORCED_CUT
    cost[sentence] = SENTENCE_CUT
    cost[ends] = 0
    cost[[0, carried]] = 0
    cuts = np.flatnonzero(cost >= 0)
    return cuts, cost[cuts]


def _powers(size: int) -> list[int]:
    """A length as a sum of falling powers of two."""
    return [1 << k for k in range(size.bit_length() - 1, -1, -1) if size >> k & 1]


class _Packer:
    """Packs the documents of one partition in their order."""

    def __init__(self, partition: int, length: int, stops: np.ndarray) -> None:
        self.length, self.stops = length, stops
        self.sequence = partition << 33
        self.waiting: list[tuple] = []  # (doc_id, ids, start of what is left, all its ids)
        self.held = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = 0
        while at < len(ids):
            take = min(len(ids) - at, PLANNED - self.held)
            self.waiting.append((doc_id, ids[at:at + take], at, len(ids)))
            self.held += take
            at += take
            if self.held >= PLANNED:
                yield self.flush(last=False)

    def flush(self, last: bool) -> pa.RecordBatch:
        if not self.waiting:
            return pa.RecordBatch.from_pylist([], schema=_SCHEMA)
        cuts, costs = _cut_points([w[1] for w in self.waiting], self.stops, 0, self.length)
        ends = plan_windows(cuts, costs, self.length)
        if last:
            # The rest fills windows of power-of-two lengths, which take no padding.
            start = ends[-2] if len(ends) > 1 else 0
            ends[-1:] = (start + np.cumsum(_powers(ends[-1] - start))).tolist()
        elif len(ends) > 1:
            ends.pop()
        return self._cut(ends)

    def _cut(self, ends: list[int]) -> pa.RecordBatch:
        rows: list[tuple] = []
        begin, k, used = 0, 0, 0
        for end in ends:
            at, size = begin, end - begin
            padding = 0 if size & (size - 1) == 0 else self.length - size
            while at < end:
                doc_id, ids, first, whole = self.waiting[k]
                take = min(end - at, len(ids) - used)
                part = ids[used:used + take].astype("<u4")
                rows.append((doc_id, first + used, take, zlib.crc32(part.tobytes()), whole,
                             self.sequence, at - begin, padding))
                at, used = at + take, used + take
                if used == len(ids):
                    k, used = k + 1, 0
            self.sequence += 1
            begin = end
        rest = self.waiting[k:]
        if rest and used:
            doc_id, ids, first, whole = rest[0]
            rest[0] = (doc_id, ids[used:], first + used, whole)
        self.waiting, self.held = rest, self.held - begin
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], schema=_SCHEMA)


_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])


def pack(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
         tokenizer: str | None = None) -> DataFrame:
    """Pack every document's token ids, each closed by the end id 2, into sequences of at
    most ``length`` ids with little padding.

    Returns one row per piece: the document, the piece's ``start`` among its ids and its
    ``length``, the CRC-32 of its ids, the document's number of ids, the sequence, the
    piece's ``offset`` there, and the ``padding`` of the whole sequence. Sequences whose
    length is a power of two are not padded. A null or empty text is its end id alone. Null and
    repeated ids are kept as they are, each row packed for itself; an empty table gives no
    pieces; other columns are ignored.

    How it works: documents stay in the order of their partition, so no text is shuffled.
    Each task plans about a million ids at a time: windows end at documents or sentences
    where that costs little padding, and inside a sentence only where none ends in reach. The
    pieces, which hold no text, are written to the shared folder.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(path), None
        stops = np.zeros(1 << 16, bool)
        for mark in (b".", b"!", b"?"):
            stops[encoder.encode(mark)] = True
        for batch, texts in slices(batches):
            if packer is None:
                packer = _Packer(batch.column(2)[0].as_py(), length, stops)
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                yield from packer.add(doc_id, np.append(encoder.encode(text), np.uint16(END)))
        if packer is not None:
            yield packer.flush(last=True)

    slim = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.spark_partition_id().alias("part"))
    pieces = stored(slim.mapInArrow(run, PIECES), "pieces")
    return pieces.withColumnRenamed("doc_id", id_column)
