"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.tables import stored

EDGE = "src long, dst long"


class UnionFind:
    """Disjoint sets of integers; the smallest member of a set is its root."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        parent = self.parent
        root = node
        while (above := parent.get(root, root)) != root:
            root = above
        while node != root:
            parent[node], node = root, parent.get(node, node)
        return root

    def union(self, a: int, b: int) -> bool:
        """Join the sets of ``a`` and ``b``; false if they were one already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def _contract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of edges by the stars of its union-find sets."""
    for frame in frames:
        sets = UnionFind()
        for a, b in zip(frame["src"].tolist(), frame["dst"].tolist(), strict=True):
            sets.union(a, b)
        nodes = list(sets.parent)
        yield pd.DataFrame({"src": nodes, "dst": [sets.find(n) for n in nodes]}, dtype="int64")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    lowest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (both.join(lowest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst <> low").select(F.col("dst").alias("src"), "low")
    return moved.union(lowest.select("src", "low")).toDF("src", "dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``, long columns; a
    component is named after its smallest node.

    Batches of edges are first contracted by union-find inside their tasks; the stars that
    remain are joined by alternating large-star and small-star steps until they no longer
    change, which takes about as many steps as the logarithm of the longest path. A node
    with very many edges adds one row per task to the grouping, and the joins leave its
    rows to skew handling. Self-edges and null ends are ignored; no edges give no rows.
    """
    edges = edges.select("src", "dst").where("src <> dst")
    edges = stored(edges.mapInPandas(_contract, EDGE).where("src <> dst"), "edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
                edges.select("dst", "dst").distinct())
        seen = state
        edges = stored(_small_star(_large_star(edges)), "edges")
