"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.components import EDGE, UnionFind, connected_components
from seatcast.llm.tables import numbered, stored, unused
from seatcast.llm.words import mix, slices, word_hashes

WORDS = 5
#: Signature slots (a prime), and how often two documents at the threshold may share no band of them.
SLOTS, MISSED = 127, 1 / 20_000
#: Members of a bucket that are compared in one task; larger buckets are compared block by block.
BLOCK = 512
#: Slots of the filter that picks the documents whose full sets are needed.
FILTER = 1 << 22

_STEP = 0x9E3779B97F4A7C15
_LINK = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words. A shorter text is one
    run as a whole; a text without words has none."""
    hashes = word_hashes(text.lower().split())
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for k in range(length):
        runs = mix(runs * _LINK + hashes[k:len(hashes) - length + 1 + k])
    return np.unique(runs)


def super_minhash(elements: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """SuperMinHash signatures of ``count`` sets at once.

    Each element visits the slots in a permutation of its own and offers the slot visited
    at rank r a value in [r, r + 1). Slots keep their smallest offer. The ranks of one
    element are thus correlated across slots, which lowers the variance against
    independent hashes, and a set is finished as soon as each of its slots holds a value
    below the next rank: large sets stop after one or two ranks. The permutation steps
    through the slots by a stride; their number is prime, so it reaches all of them.
    """
    best = np.full((count, SLOTS), np.iinfo(np.uint64).max)
    flat = best.reshape(-1)
    slots = np.uint64(SLOTS)
    base = owner.astype(np.uint64) * slots
    slot, stride = elements % slots, elements // slots % (slots - np.uint64(1)) + np.uint64(1)
    for rank in range(SLOTS):
        offer = mix(elements + np.uint64((rank + 1) * _STEP % (1 << 64))) >> np.uint64(32)
        np.minimum.at(flat, base + slot, offer | np.uint64(rank << 32))
        going = (best.max(axis=1) >= np.uint64((rank + 1) << 32))[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, base, slot, stride = (x[going] for x in (elements, owner, base, slot, stride))
        slot = (slot + stride) % slots
    return best


def band_rows(percent: int) -> int:
    """Slots in a band: as many as keep the misses at ``percent`` similarity within ``MISSED``. That makes 21 bands
    of 6 at 85 percent and 25 bands of 5 at 80."""
    return max((r for r in range(1, SLOTS) if (1 - (percent / 100) ** r) ** (SLOTS // r) <= MISSED), default=1)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` slots; the band's number is part of its key."""
    count = SLOTS // rows
    bands = signatures[:, :count * rows].reshape(len(signatures), count, rows)
    keys = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = mix(keys * _LINK + bands[:, :, k])
    return keys


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())


def _describe(rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sets = [shingle_set(t) for t in texts]
            sizes = np.array([len(s) for s in sets])
            keys = band_keys(super_minhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets)), rows)
            ends = np.arange(len(sets) + 1) * keys.shape[1]
            yield pa.record_batch({"row": batch.column(0), "id": batch.column(1), "n_shingles": pa.array(sizes, pa.int64()),
                                   "digest": _digests(sets), "bands": _lists(np.ascontiguousarray(keys).reshape(-1), ends)})
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set with its text's key; a task yields repeats of a set under one key once."""
    seen = set()
    for batch, texts in slices(batches):
        sets = [shingle_set(t) for t in texts]
        digests, keys, new = _digests(sets), batch.column(0), []
        for i, own in enumerate(zip(keys.to_pylist(), digests.to_pylist(), strict=True)):
            if own not in seen:
                seen.add(own)
                new.append(i)
        if new:
            sets = [sets[i] for i in new]
            yield pa.record_batch({"key": keys.take(pa.array(new)), "digest": digests.take(pa.array(new)), "shingles": _lists(
                np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))})


def _links_within(sets: list[np.ndarray], nodes: list[int], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Links with ``percent`` similarity that join the labelled sets, without those
    that would only join what is joined already."""
    found, joined = [], UnionFind()
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    mark = np.zeros(len(terms), np.int64)
    for i, size in enumerate(sizes):
        own = terms[starts[i]:starts[i] + size]
        mark[own] = 1
        shared = np.add.reduceat(mark[terms], starts)
        mark[own] = 0
        close = 100 * shared >= percent * (size + sizes - shared)
        for j in np.flatnonzero(close):
            if j != i and joined.union(labels[i], labels[j]):
                found.append((nodes[i], nodes[j]))
    return found


def _compare(percent: int):
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s) for s in frame["shingles"]]
        return pd.DataFrame(_links_within(sets, frame["row"].tolist(), frame["label"].tolist(), percent),
                            columns=["src", "dst"], dtype="int64")
    return compare


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 85, row_column: str | None = None) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of
    ``percent`` hundredths or more, directly or through other documents.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id
    of its group) and ``kept`` (the row whose id is that one). A-Z count as a-z. Null and
    empty texts have no runs and are linked with nothing. A row without an id forms groups
    like any other; a group without ids has a null ``component_id``. Rows that repeat an id are rows of one group if
    their texts are near duplicates. An empty table gives an empty result; other columns are ignored. A ``row_column`` of unique row numbers comes out too.

    How it works: rows with equal sets are one node. Nodes that share a band of their
    SuperMinHash signatures form a bucket. First every member is compared with its
    bucket's first member, which joins groups of close copies however large they are.
    Only buckets that still hold several groups are then compared in full, in blocks, and
    tasks return the links that join groups, never all pairs. Every link is confirmed on the full sets.
    """
    row = F.col(row_column) if row_column else F.monotonically_increasing_id()
    slim = docs.select(row.alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    described = slim.mapInArrow(_describe(band_rows(percent)), "row long, id long, n_shingles long, digest binary, bands array<long>")
    described = stored(described, "signatures")
    nodes = stored(described.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node")), "nodes")
    firsts = described.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    # A second scan finds a document again by its row number if it has a lasting one, else by its id.
    key = "row" if row_column else "id"
    slot = F.pmod(F.xxhash64(key, "digest"), F.lit(FILTER)).cast("int").alias("slot")
    members = firsts.select("row", slot, "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("row").alias("first"),
                                             F.sum(F.shiftrightunsigned(F.xxhash64("row"), 24)).alias("who"))
               .where("size > 1")
               # Copies share many bands: buckets with the same members count once.
               .groupBy("size", "first", "who").agg(F.min("bucket").alias("bucket")))
    members = stored(members.join(buckets, "bucket").select("bucket", "size", "first", "row", "slot", "n_shingles"), "members")

    # The full sets are made again for members only. The filter has a fixed number of slots,
    # so it can go to every task; what passes it by chance is dropped by the join.
    wanted = F.broadcast(members.select("slot").distinct())
    sets = (slim.select(key, "text").mapInArrow(_sets, "key long, digest binary, shingles array<long>")
            .join(wanted, F.pmod(F.xxhash64("key", "digest"), F.lit(FILTER)) == F.col("slot"), "left_semi")
            .join(firsts.select("row", F.col(key).alias("own"), "digest"), "digest").where("key <=> own").select("row", "shingles"))
    repeats = described.groupBy(key, "digest").agg(F.count("*").alias("rows")).where("rows > 1")
    if not row_column and not repeats.isEmpty():
        sets = sets.dropDuplicates(["row"])  # Several tasks met the same id and set.
    sets = stored(sets, "shingles")
    sizes = members.where("row = first").select("first", F.col("n_shingles").alias("first_size")).distinct()
    pairs = (members.where("row <> first").select("row", "first", "n_shingles").distinct().join(sizes, "first")
             .where(100 * F.least("n_shingles", "first_size") >= percent * F.greatest("n_shingles", "first_size"))
             .select("row", "first"))
    shared = F.size(F.array_intersect("shingles", "first_shingles"))
    either = F.size("shingles") + F.size("first_shingles") - shared
    links = stored(pairs.join(sets, "row").join(sets.toDF("first", "first_shingles"), "first")
                   .where(100 * shared >= percent * either)
                   .select(F.col("row").alias("src"), F.col("first").alias("dst")), "links")
    groups = connected_components(links)

    labelled = (members.where("size > 2").join(groups, F.col("row") == F.col("node"), "left")
                .select("bucket", "size", "row", F.coalesce("component", "row").alias("label")))
    mixed = (labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("bucket"))
    # Block pairs (a, b) with a <= b: each member goes to every pair that holds its block.
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("row"), blocks)
    rest = (labelled.join(mixed, "bucket")
            .select("bucket", "row", "label", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .select("bucket", "row", "label", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    more = rest.join(sets, "row").groupBy("bucket", "a", "b").applyInPandas(_compare(percent), EDGE)
    groups = connected_components(links.union(more))

    named = (described.select("row", "id", "n_shingles", "digest").join(nodes, "digest", "left")
             .join(groups, "node", "left")
             .withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
                         .otherwise(-1 - F.col("row"))))
    lowest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return (named.join(lowest, "group")
            .select(*([F.col("row").alias(row_column)] if row_column else []), F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         percent: int = 85) -> DataFrame:
    """``docs`` with one document of each group of near duplicates. Each row is
    judged by its own text, also if it repeats an id; near duplicates that share the kept id stay, and so do rows without an id."""
    row = unused(docs, "_row")
    rows = numbered(docs, row)
    dropped = (near_duplicates(rows, id_column, text_column, percent, row)
               .where(~F.col("kept") & F.col(id_column).isNotNull()).select(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
