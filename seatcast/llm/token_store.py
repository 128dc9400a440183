"""Token ids in binary shards, each with a minimal perfect hash index for keyed access.

A store is a folder with ``shards`` and ``manifest``. A shard file holds the documents of
one range of keys: their ids in ascending key order as little-endian unsigned 16-bit
integers, then the index, then a closing line feed. The index has a fingerprint, the first
document and the number of documents at each key's slot, and the sorted keys for reading everything.
Documents without a key come first. A tail of fixed size before the line feed locates the index. The
manifest has a row per shard.

Both are written and read by Spark's own readers and writers, so a store can lie in any
file system of the cluster, and lost tasks leave nothing behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.llm.tokens import tokenizer_path, word_encoder
from seatcast.llm.words import mix, slices

END = 1
#: Bits per key left in a level of the hash function.
GAMMA = 2
#: Bytes of text in a shard.
SHARD_BYTES = 16 << 20
#: The payload's length, the numbers of documents, of those without a key and of distinct keys, and the number of levels.
TAIL = "<QQQQB"
MANIFEST = "file string, first_key long, last_key long, n_docs long, n_tokens long"
_LEVEL = 0x9E3779B97F4A7C15


class PerfectHash:
    """A minimal perfect hash function of distinct unsigned 64-bit keys.

    Each level has ``GAMMA`` bits for every key it is offered. A key that no other key of
    the level meets sets its bit; the others go on to the next level. A key's slot is the
    number of set bits before its own, so n keys get the slots 0 to n - 1.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        set_bits = np.concatenate([[0], np.cumsum(np.concatenate(levels))]) if levels else np.zeros(1, np.int64)
        self.before = set_bits.astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum([len(x) for x in levels])]).astype(np.int64)

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _LEVEL % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = GAMMA * len(keys)
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that is not in the set gets any slot, or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            place = self._place(keys[open_], k, len(bits))
            hit = bits[place]
            found[open_[hit]] = self.before[self.starts[k] + place[hit]]
            open_ = open_[~hit]
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(_LEVEL)) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard's payload and index; ``find`` takes constant time per key.

    ``keys`` and ``sizes`` describe the documents in order, the first ``keyless`` of them without a key. The
    documents of a key lie side by side: ``first`` and ``copies`` tell where, at the key's slot.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, keyless: int, payload: bytes, function: PerfectHash,
                 prints: np.ndarray, first: np.ndarray, copies: np.ndarray) -> None:
        self.keys, self.sizes, self.keyless, self.payload = keys, sizes, keyless, payload
        self.function, self.prints, self.first, self.copies = function, prints, first, copies
        self.starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    @classmethod
    def build(cls, keys: list[int | None], payloads: list[bytes]) -> Shard:
        """A shard of documents in ascending order of their keys, those without one first."""
        keyless = keys.count(None)
        own = np.array([0] * keyless + keys[keyless:], np.int64)
        distinct, first, copies = np.unique(own[keyless:], return_index=True, return_counts=True)
        function = PerfectHash.build(distinct.view(np.uint64))
        order = np.argsort(function.slots(distinct.view(np.uint64)))
        sizes = np.array([len(p) // 2 for p in payloads], np.int64)
        return cls(own, sizes, keyless, b"".join(payloads), function, fingerprints(distinct.view(np.uint64))[order],
                   first[order] + keyless, copies[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``keys`` and the number in the shard of each document that has one of them. A key
        whose fingerprint differs has none; an absent key passes for a present one once in four billion times."""
        hashes = keys.astype(np.int64).view(np.uint64)
        slots = self.function.slots(hashes)
        place = np.flatnonzero(slots >= 0)
        place = place[self.prints[slots[place]] == fingerprints(hashes[place])]
        copies = self.copies[slots[place]].astype(np.int64)
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(place, copies), np.repeat(self.first[slots[place]].astype(np.int64), copies) + within

    def ids(self, number: int) -> np.ndarray:
        return np.frombuffer(self.payload, "<u2", self.sizes[number], 2 * self.starts[number])

    def to_bytes(self) -> bytes:
        levels = self.function.levels
        bits = [np.packbits(x).tobytes() for x in levels]
        index = b"".join([self.keys.astype("<i8").tobytes(), self.sizes.astype("<i8").tobytes(), self.prints.astype("<u4").tobytes(),
                          self.first.astype("<u4").tobytes(), self.copies.astype("<u4").tobytes(),
                          np.array([len(x) for x in levels], "<i8").tobytes(), *bits])
        return self.payload + index + struct.pack(TAIL, len(self.payload), len(self.keys), self.keyless, len(self.prints), len(levels))

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        end, count, keyless, distinct, depth = struct.unpack_from(TAIL, data, len(data) - struct.calcsize(TAIL) - 1)
        at = end

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, n, at)
            at += part.nbytes
            return part

        keys, sizes = take("<i8", count), take("<i8", count)
        prints, first, copies = (take("<u4", distinct) for _ in range(3))
        levels = [np.unpackbits(take("u1", (n + 7) // 8), count=n).astype(bool) for n in take("<i8", depth).tolist()]
        return cls(keys, sizes, keyless, data[:end], PerfectHash(levels), prints, first, copies)


def _write_shard(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, payloads = word_encoder(path), [], []
        for batch, texts in slices(batches):
            for key, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                keys.append(key)
                payloads.append(np.append(encoder.encode(text), np.uint16(END)).astype("<u2").tobytes())
        if keys:
            yield pa.record_batch({"shard": pa.array([Shard.build(keys, payloads).to_bytes()], pa.binary())})
    return run


def _shards(spark: SparkSession, *paths: str) -> DataFrame:
    """``(file, content)`` of shard files or of a folder of them, one at a time in each task."""
    return (spark.read.format("binaryFile").load(list(paths)).where("length > 1")
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1), strict=True):
            yield file.as_py(), Shard.from_bytes(content.as_py())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, shard in _read(batches):
        keyed = shard.keys[shard.keyless:]
        yield pa.record_batch({"file": pa.array([file]), "first_key": pa.array(keyed[:1].tolist() or [None], pa.int64()),
                               "last_key": pa.array(keyed[-1:].tolist() or [None], pa.int64()),
                               "n_docs": pa.array([len(shard.keys)]), "n_tokens": pa.array([int(shard.starts[-1])])})


def write_store(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                tokenizer: str | None = None, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every whole text, close it with the end id 1, and write a store to ``path``,
    which must not exist yet.

    Null and empty texts are their end id alone. Every row is stored: those without a key come first, and those
    that share a key lie side by side, in an order that follows from their texts. An empty table gives an empty
    store; other columns are ignored. A shard covers a range of keys with about ``shard_bytes`` of text
    and is built and read in one piece; rows that share a key may fill several.
    """
    spark = docs.sparkSession
    slim = (docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).cast("string").alias("text"))
            .withColumn("print", F.xxhash64("text")))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = (slim.repartitionByRange(1 + size // shard_bytes, "key", "print")
              .sortWithinPartitions("key", "print", "text").select("key", "text"))
    # Spark's text writer puts out a string's bytes as they are, followed by a line feed.
    (ranges.mapInArrow(_write_shard(tokenizer_path(tokenizer)), "shard binary")
     .select(F.col("shard").cast("string")).write.text(f"{path}/shards"))
    manifest = _shards(spark, f"{path}/shards").mapInArrow(_summarise, MANIFEST)
    # File names start with the number of the range, with more digits from 100,000 on.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard.
    manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/manifest")


def _everything(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file, shard in _read(batches):
        distinct = np.unique(shard.keys[shard.keyless:])
        parts = [(None, np.arange(shard.keyless))]
        for at in range(0, len(distinct), 1024):
            place, numbers = shard.find(distinct[at:at + 1024])
            parts.append((distinct[at + place], numbers))
        for keys, numbers in parts:
            for at in range(0, len(numbers), 1024):
                found = numbers[at:at + 1024]
                yield pa.record_batch({
                    "file": pa.array([file] * len(found), pa.string()),
                    "key": pa.nulls(len(found), pa.int64()) if keys is None else pa.array(keys[at:at + 1024]),
                    "before": pa.array(shard.starts[found]), "n_tokens": pa.array(shard.sizes[found]),
                    "ids": pa.array([shard.ids(n).astype("<u4").tobytes() for n in found], pa.binary())})


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store, each found through its shard's index: ``key``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids``, little-endian unsigned
    32-bit integers."""
    manifest = spark.read.parquet(f"{path}/manifest").select("file", F.col("start").alias("shard_start"))
    rows = _shards(spark, f"{path}/shards").mapInArrow(_everything, "file string, key long, before long, n_tokens long, ids binary")
    return rows.join(manifest, "file").select("key", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``(key, ids)`` of the documents with the given keys, one row for each document; absent keys give
    none. Only the shards whose key range holds one of them are read."""
    wanted, schema = np.unique(np.array(keys, np.int64)), "key long, ids binary"
    holds = F.exists(F.lit(wanted.tolist()).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))
    files = [r["file"] for r in spark.read.parquet(f"{path}/manifest").where(holds).select("file").collect()]
    if not files:
        return spark.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _read(batches):
            place, numbers = shard.find(wanted)
            yield pa.record_batch({"key": pa.array(wanted[place]),
                                   "ids": pa.array([shard.ids(n).astype("<u4").tobytes() for n in numbers], pa.binary())})

    return _shards(spark, *(f"{path}/shards/{file}" for file in files)).mapInArrow(run, schema)
