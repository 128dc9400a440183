"""Near-duplicate embeddings by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.components import connected_components
from seatcast.llm.tables import stored

#: Sign bits in a sort key.
BITS = 48
ROWS = 4096
#: Vectors in a block that is compared with another one, and rings that the linking angle is divided into.
BLOCK, RINGS = 2048, 16
#: Members up to which the vectors of a group are compared one by one to count their links.
SMALL = 64
#: Share of isolated pairs at the linking angle that all passes together may miss, and the fewest passes for labels
#: wider than the window.
MISSED, LEAST_PASSES = 0.001, 8
#: What a range of the sorted vectors yields: rows of one group, and the vectors at its ends with their place in it.
FOUND = "src long, dst long, part int, at int, held long, row long, label long, pass int, vector array<double>"


def _keys(seed: int):
    """Sort keys of each vector, as many as its label has passes: the signs of the products of its offset from the
    label's centre with random directions, concatenated."""
    directions: dict[tuple[int, int], np.ndarray] = {}
    weights = 1 << np.arange(BITS, dtype=np.int64)[::-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                passes = part.column(3).to_numpy()
                offsets = [np.asarray(v, np.float64) for v in part.column(4).to_pylist()]
                widths = np.array([len(v) for v in offsets])
                keys: list[list[int]] = [[] for _ in offsets]
                for width in np.unique(widths).tolist():
                    own = np.flatnonzero(widths == width)
                    rows = np.stack([offsets[i] for i in own])
                    for k in range(passes[own].max()):
                        if (width, k) not in directions:
                            directions[width, k] = np.random.default_rng((seed, width, k)).standard_normal((width, BITS))
                        taking = passes[own] > k
                        for i, key in zip(own[taking], (rows[taking] @ directions[width, k] > 0) @ weights, strict=True):
                            keys[i].append(int(key))
                yield pa.record_batch({"row": part.column(0), "label": part.column(1), "vector": part.column(2),
                                       "keys": pa.array(keys, pa.list_(pa.int64()))})
    return run


def passes_needed(rows: Column, spread: Column, window: int, least: float) -> Column:
    """Passes that bring all but ``MISSED`` of the pairs at the linking angle within ``window`` of each other, among
    ``rows`` vectors whose squared distance from their centre is ``spread`` on average.

    So many vectors share about log2(rows / window) leading bits with their neighbours in the window. Two vectors
    agree on each bit with a probability of one minus their angle's share of a half turn. The angle is the one seen
    from the centre, which is wider the more crowded the vectors are. One pass compares all of up to ``window`` vectors.
    """
    angle = F.acos(F.greatest(F.lit(0.0), 1 - (1 - least) / spread))
    met = F.pow(1 - angle / math.pi, F.log2(rows / window))
    needed = F.ceil(math.log(MISSED) / F.log1p(-met)).cast("int")
    return F.when(rows <= window, 1).otherwise(F.greatest(F.lit(LEAST_PASSES), needed))


def _with_passes(unique: DataFrame, window: int, least: float, passes: int | None) -> DataFrame:
    """``unique(row, label, vector)`` with the number of ``passes`` of its label and the unit vector's ``offset`` from
    the label's centre. Vectors of another length have a centre of their own."""
    norm = F.sqrt(_product(F.col("vector"), F.col("vector")))
    units = unique.withColumn("norm", norm).select(
        "row", "label", "vector", F.size("vector").alias("width"), F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
    width = units.agg(F.max("width")).first()[0] or 0
    centres = stored(units.groupBy("label", "width").agg(
        F.count("*").alias("rows"), F.array(*[F.avg(F.get("unit", F.lit(i))) for i in range(width)]).alias("centre")), "centres")
    placed = units.join(centres, ["label", "width"]).withColumn(
        "offset", F.zip_with("unit", F.slice("centre", F.lit(1), F.col("width")), lambda x, m: x - m))
    if passes is not None:
        return placed.select("row", "label", "vector", F.lit(passes).alias("passes"), "offset")
    # Vectors closer to the centre than this are mostly close to each other, so they find one another anyway.
    apart = _product(F.col("offset"), F.col("offset"))
    spread = (placed.select("label", "width", "rows", apart.alias("apart")).groupBy("label", "width", "rows")
              .agg(F.coalesce(F.avg(F.when(F.col("apart") > 1 - least, F.col("apart"))), F.lit(1.0)).alias("spread")))
    needed = stored(spread.select("label", "width", passes_needed(F.col("rows"), F.col("spread"), window, least).alias("passes")), "passes")
    return placed.join(needed, ["label", "width"]).select("row", "label", "vector", "passes", "offset")


def _neighbours(window: int, least: float):
    """Group each vector with close ones among the ``window`` before it in the partition's order. The first and last
    ``window`` vectors come out too, placed from 0 upwards and from -1 downwards, for ``_groups_across``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        number, seen = TaskContext.get().partitionId(), 0

        def ends(rows: pd.DataFrame, first: int) -> pd.DataFrame:
            return _found(rows.assign(part=number, at=np.arange(first, first + len(rows)), held=seen))

        for frame in frames:
            for start in range(0, len(frame), ROWS):
                part = frame.iloc[start:start + ROWS]
                new = len(part)
                if seen < window:
                    yield ends(part.iloc[:window - seen], seen)
                seen += new
                part = part if held is None else pd.concat([held, part])
                held = part.iloc[-window:]
                yield _found(_grouped(part, len(part) - new, window, least))
        if held is not None:
            yield ends(held, -len(held))
    return run


def _links_within(least: float):
    """All links between vectors of one label, in labels of up to ``SMALL`` vectors that lie side by side."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for frame in frames:
            for start in range(0, len(frame), ROWS):
                part = frame.iloc[start:start + ROWS]
                new = len(part)
                part = part if held is None else pd.concat([held, part])
                held = part.iloc[-SMALL:]
                yield _close(part, len(part) - new, SMALL, least)
    return run


def _found(frame: pd.DataFrame) -> pd.DataFrame:
    """``frame`` with the columns of ``FOUND``; those it lacks are null."""
    names = [c.split()[0] for c in FOUND.split(", ")]
    return pd.DataFrame({c: frame[c] if c in frame else pd.Series([None] * len(frame), frame.index, object) for c in names})


def _groups_across(ends: DataFrame, window: int, least: float) -> DataFrame:
    """Groups of close vectors of different ranges that lie within ``window`` of each other in the whole order: the last
    vectors before each range are compared with its first ones."""
    sizes = sorted(tuple(r) for r in ends.where("at = -1").select("part", "held").collect())
    carried = []
    for k, (part, _) in enumerate(sizes):
        between, before = 0, k - 1
        while before >= 0 and between < window:
            carried.append((sizes[before][0], part, between))
            between, before = between + sizes[before][1], before - 1
    carried = ends.sparkSession.createDataFrame(carried, "part int, into int, between int")
    columns = ["row", "label", "pass", "vector"]
    last = (ends.where("at < 0").join(carried, "part").select("into", (F.col("at") - F.col("between")).alias("at"), *columns)
            .where(F.col("at") >= -window))
    first = ends.where("at >= 0").select(F.col("part").alias("into"), "at", *columns)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        return _grouped(frame.sort_values("at"), int((frame["at"] < 0).sum()), window, least)
    return last.union(first).groupBy("into").applyInPandas(run, "src long, dst long")


def _units(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as unit rows, filled up with zeros, and their lengths."""
    sizes = np.array([len(v) for v in frame["vector"]])
    unit = np.zeros((len(frame), max(sizes, default=0)))
    for i, vector in enumerate(frame["vector"]):
        unit[i, :len(vector)] = vector
    return unit / np.linalg.norm(unit, axis=1, keepdims=True), sizes


def _grouped(frame: pd.DataFrame, first: int, window: int, least: float) -> pd.DataFrame:
    """Rows from ``first`` on, and those up to ``window`` before them, with a row that close vectors join them to.
    There is at most one such pair for each row of a block, however many vectors are close."""
    rows = frame["row"].to_numpy()
    unit, sizes = _units(frame)
    kind = np.stack([frame["label"].to_numpy(), frame["pass"].to_numpy(), sizes], 1)
    found = [np.zeros((0, 2), np.int64)]
    for start in range(first, len(frame), window):
        low, high = max(0, start - window), min(start + window, len(frame))
        i, j = np.nonzero(unit[start:high] @ unit[low:high].T >= least)
        i += start - low
        same = (i > j) & (kind[low + i] == kind[low + j]).all(1)
        i, j = i[same], j[same]
        if not len(i):
            continue
        group, before = np.arange(high - low), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, i, before[j])
            np.minimum.at(group, j, before[i])
            group = group[group]
        joined = np.flatnonzero(group != np.arange(high - low))
        found.append(np.stack([rows[low + group[joined]], rows[low + joined]], 1))
    return pd.DataFrame(np.concatenate(found), columns=["src", "dst"], dtype="int64")


def _close(frame: pd.DataFrame, first: int, window: int, least: float) -> pd.DataFrame:
    """Links between each row from ``first`` on and the ``window`` before it."""
    rows, labels, passes = (frame[c].to_numpy() for c in ("row", "label", "pass"))
    unit, sizes = _units(frame)
    found = []
    for back in range(1, min(window, len(frame) - 1) + 1):
        i = np.arange(max(first, back), len(frame))
        j = i - back
        same = (labels[i] == labels[j]) & (passes[i] == passes[j]) & (sizes[i] == sizes[j])
        i, j = i[same], j[same]
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= least
        found.append(np.stack([np.minimum(rows[i], rows[j])[near], np.maximum(rows[i], rows[j])[near]], 1))
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2)), columns=["src", "dst"], dtype="int64").drop_duplicates()


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * F.coalesce(y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)


def _count_close(least: float):
    """Copies among the right rows that each left row of a pair of blocks is close to."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        left, right = frame[frame["left"]], frame[~frame["left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "found": []}, dtype="int64")
        close = np.stack(left["unit"]) @ np.stack(right["unit"]).T >= least
        return pd.DataFrame({"node": left["node"].to_numpy(), "found": close @ right["copies"].to_numpy()})
    return run


def links_in_groups(members: DataFrame, least: float) -> DataFrame:
    """``(node, others)``: the exact number of vectors close to each node of ``members(component, node, copies,
    vector)`` within its component.

    Nodes are sorted into rings by their angle to the component's mean. Two nodes whose angles add up to less than the
    linking angle are close, and two whose angles differ by more are not, so most links are counted from the
    sizes of the rings. Only rings that neither rule settles are compared, in pairs of blocks of bounded size.
    """
    members = stored(members.withColumn("norm", F.sqrt(_product(F.col("vector"), F.col("vector")))).select(
        "component", "node", "copies", F.transform("vector", lambda x: x / F.col("norm")).alias("unit")), "members")
    width = members.agg(F.max(F.size("unit"))).first()[0] or 0
    centres = members.groupBy("component").agg(F.array(*[F.sum(F.get("unit", F.lit(i))) for i in range(width)]).alias("sum"))
    cosine = _product(F.col("unit"), F.col("sum")) / F.nullif(F.sqrt(_product(F.col("total"), F.col("total"))), F.lit(0.0))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(-1.0)))))
    ringed = stored(members.join(centres.withColumn("total", F.transform("sum", lambda x: F.coalesce(x, F.lit(0.0)))), "component")
                    .select("component", "node", "copies", "unit",
                            F.floor(angle * RINGS / math.acos(least)).cast("int").alias("ring")), "rings")
    rings = ringed.groupBy("component", "ring").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.sum("copies").alias("held"))
    other = rings.select("component", F.col("ring").alias("other"), F.col("blocks").alias("other_blocks"), "held")
    pairs = rings.drop("held").join(other, "component").where(F.abs(F.col("ring") - F.col("other")) <= RINGS + 1)
    settled = F.col("ring") + F.col("other") + 2 < RINGS
    sure = pairs.where(settled).groupBy("component", "ring").agg(F.sum("held").alias("sure"))

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    open_pairs = pairs.where(~settled).drop("held")
    left = (ringed.join(open_pairs, ["component", "ring"])
            .select("component", "ring", "other", block.alias("a"), F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("b"),
                    F.lit(True).alias("left"), "node", "copies", "unit"))
    turned = open_pairs.select("component", F.col("other").alias("ring"), F.col("ring").alias("other"),
                               F.col("other_blocks").alias("blocks"), F.col("blocks").alias("other_blocks"))
    right = (ringed.join(turned, ["component", "ring"])
             .select("component", F.col("other").alias("ring"), F.col("ring").alias("other"),
                     F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("a"), block.alias("b"),
                     F.lit(False).alias("left"), "node", "copies", "unit"))
    compared = (left.union(right).groupBy("component", "ring", "other", "a", "b")
                .applyInPandas(_count_close(least), "node long, found long")
                .groupBy("node").agg(F.sum("found").alias("found")))
    return (ringed.select("component", "ring", "node", "copies").join(sure, ["component", "ring"], "left")
            .join(compared, "node", "left")
            .select("node", (F.coalesce("sure", F.lit(0)) + F.coalesce("found", F.lit(0)) - F.col("copies")).alias("others")))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", least: float = 0.93, passes: int | None = None,
                           window: int = 512, seed: int = 11) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them.

    Returns one row per input row: the id, ``n_links`` (other vectors it was linked with),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the row with that id).
    Vectors that are null, empty, zero or hold null or non-finite components, and those with a null label, are linked
    with nothing, nor are vectors of different lengths. Repeated rows are vectors of their own and link with each
    other. A group without ids has a null ``component_id``. An empty table gives no rows; other columns are ignored.

    How it works: equal vectors of a label are one node that counts as often as it occurs,
    so copies cost nothing however many there are. In each pass the nodes are sorted by a key of concatenated
    random sign bits, and each is compared with the ``window`` nodes before it in double precision. Close vectors
    agree on long key prefixes, so each pass is likely to bring them near each other. The bits are taken from the
    label's centre, as learned vectors often point in similar directions. The larger and the more crowded a label, the
    more vectors come between close ones, so each label's number of ``passes`` follows from its size and spread unless
    it is given (``passes_needed``). Groups of all passes are united.
    A group of near copies that exceeds the window is still joined, through links between neighbours in the order.
    All links are counted anew within each group: by comparing all members of small ones, else by ``links_in_groups``.
    """
    slim = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), F.col(id_column).cast("long").alias("id"))
    table = stored(slim, "vectors")
    squares = _product(F.col("vector"), F.col("vector"))  # null with a null component; NaN counts as above infinity
    usable = table.where(F.col("label").isNotNull() & (squares > 0) & (squares < float("inf")))
    copies = stored(usable.select("row", "label", F.sha2(F.to_json("vector").cast("binary"), 256).alias("print"), "vector"), "copies")
    nodes = stored(copies.groupBy("label", "print").agg(F.min("row").alias("node"), F.count("*").alias("copies")), "nodes")
    unique = stored(copies.join(nodes.select(F.col("node").alias("row")), "row", "left_semi").select("row", "label", "vector"), "unique")
    keyed = stored(_with_passes(unique, window, least, passes).mapInArrow(
        _keys(seed), "row long, label long, vector array<double>, keys array<long>"), "keys")
    spread = keyed.select("row", "label", "vector", F.posexplode("keys").alias("pass", "key"))
    ordered = spread.repartitionByRange("label", "pass", "key", "row").sortWithinPartitions("label", "pass", "key", "row")
    found = stored(ordered.mapInPandas(_neighbours(window, least), FOUND), "found")
    links = found.where("src is not null").select("src", "dst").union(_groups_across(found.where("at is not null"), window, least))
    groups = stored(connected_components(links), "groups")

    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    members = stored(unique.select(F.col("row").alias("node"), "vector").join(sized, "node")
                     .join(nodes.select("node", "copies"), "node"), "grouped")
    in_large = members.where(F.col("size") > SMALL).drop("size")
    links = (members.where(F.col("size") <= SMALL)
             .select(F.col("node").alias("row"), F.col("component").alias("label"), F.lit(0).alias("pass"), "vector")
             .repartition("label").sortWithinPartitions("label")
             .mapInPandas(_links_within(least), "src long, dst long"))
    both = links.union(links.select("dst", "src"))
    counts = (both.join(nodes.select(F.col("node").alias("dst"), "copies"), "dst")
              .groupBy(F.col("src").alias("node")).agg(F.sum("copies").alias("others"))
              .union(links_in_groups(in_large, least)))
    member = (copies.select("row", "label", "print").join(nodes, ["label", "print"])
              .join(counts, "node", "left").join(groups, "node", "left")
              .select("row", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
                      F.coalesce("component", "node").alias("found")))
    named = (table.select("row", "id").join(member, "row", "left")
             .withColumn("group", F.coalesce("found", -1 - F.col("row"))))
    lowest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    return (named.join(lowest, "group")
            .select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))
