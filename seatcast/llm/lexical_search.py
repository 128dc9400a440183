"""Ranked search of documents by the words of many queries at once.

A first pass counts, in every document, the terms that queries ask for. A second one searches each
task's documents by the Best Position Algorithm: every term has a list of documents by falling
impact; a document met in one list is looked up in all the others, and its places there count as
seen. No unseen document can score more than the impacts at the first unseen place of each
list add up to, so the search stops once the k-th best score is strictly above that sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.tables import stored
from seatcast.llm.words import slices

#: Bytes of query text whose terms are sent to every task in one search; more queries take several.
QUERY_BYTES = 8 << 20
#: Counted terms that a task searches at a time.
BLOCK = 2_000_000
#: Places read from each list in the first round; every further round doubles them.
FIRST_DEPTH = 32


def _term_table() -> bytes:
    """Bytes of terms, A-Z as a-z; ASCII characters other than letters and digits become spaces."""
    keep = [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)]
    return bytes(keep).lower()


_TERMS = _term_table()


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and characters from U+0080 on, in UTF-8; only A-Z change case."""
    return text.translate(_TERMS).split()


class ImpactLists:
    """Lists of documents by falling impact, one for each term, with direct access by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int) -> None:
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        keys = term[order] * n_docs + self.doc
        self.place = np.argsort(keys)
        self.keys = keys[self.place]

    def find(self, wanted: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each document in each wanted term's list, and whether it is there."""
        keys = wanted[:, None] * self.n_docs + docs[None, :]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.place[at], self.keys[at] == keys

    def search(self, wanted: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the ``k`` best for the terms, ties included. ``least`` is a
        score that ``k`` documents elsewhere reach already: nothing below it is sought."""
        begin, end = self.starts[wanted], self.starts[wanted + 1]
        wanted, begin, end = wanted[end > begin], begin[end > begin], end[end > begin]
        unseen, scored = np.ones(len(self.doc), bool), np.zeros(self.n_docs, bool)
        best, read, depth = begin.copy(), begin.copy(), FIRST_DEPTH
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        top = np.zeros(0, np.int64)
        while len(wanted):
            until = np.minimum(read + depth, end)
            met = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read, until, strict=True)]))
            met, read, depth = met[~scored[met]], until, 2 * depth
            if len(met):
                place, there = self.find(wanted, met)
                total = np.where(there, self.impact[place], 0).sum(0)
                unseen[place[there]], scored[met] = False, True
                docs.append(met)
                scores.append(total)
                top = np.sort(np.concatenate([top, total]))[-k:]
            for i, (a, b) in enumerate(zip(best, end, strict=True)):
                step = a + int(unseen[a:b].argmax()) if a < b else b
                best[i] = step if a < b and unseen[step] else b
            open_ = best < end
            bound = self.impact[best[open_]].sum()
            kth = max(least, int(top[0]) if len(top) == k else 0)
            if not open_.any() or kth > bound:
                break
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        good = (scores > 0) & (scores >= max(least, int(top[0]) if len(top) == k else 0))
        return docs[good], scores[good]


def _count(vocabulary: dict[bytes, int]):
    """Each document's number of terms, and which wanted terms it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            sizes, ends, found, counts = [], [0], [], []
            for text in texts:
                own = terms(text)
                held = Counter(map(vocabulary.get, own))
                held.pop(None, None)
                sizes.append(len(own))
                found.extend(held)
                counts.extend(held.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch({"id": batch.column(0), "size": pa.array(sizes, pa.int64()),
                                   "terms": pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                                   "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})
    return run


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def impacts(term: np.ndarray, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        length = 10 + 90 * size * n_docs // n_terms
        return weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length))

    def block(batches: list[pa.RecordBatch], best: list[pa.Table | None]) -> None:
        table = pa.Table.from_batches(batches).sort_by([("id", "ascending")])  # Nulls come last.
        held = table["terms"].combine_chunks()
        per_doc = np.diff(held.offsets.to_numpy())
        doc = np.repeat(np.arange(len(table)), per_doc)
        term = held.flatten().to_numpy().astype(np.int64)
        count = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        lists = ImpactLists(term, doc, impacts(term, count, np.repeat(table["size"].to_numpy(), per_doc)), len(weights), len(table))
        for number, wanted in enumerate(queries):
            so_far = best[number]
            least = so_far["score"][-1].as_py() if so_far is not None and len(so_far) == k else 0
            docs, scores = lists.search(wanted, k, least)
            if len(docs):
                own = pa.table({"doc_id": table["id"].take(pa.array(docs)), "score": pa.array(scores, pa.int64())})
                own = pa.concat_tables([own] if so_far is None else [so_far, own])
                best[number] = own.sort_by([("score", "descending"), ("doc_id", "ascending")])[:k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[pa.Table | None] = [None] * len(queries)
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= BLOCK:
                block(held, best)
                held, size = [], 0
        if size:
            block(held, best)
        for number, table in enumerate(best):
            if table is not None:
                for part in table.combine_chunks().to_batches():
                    yield pa.record_batch({"query": pa.array([number] * len(part), pa.int32()), "doc_id": part.column(0), "score": part.column(1)})
    return run


def _search_part(docs: DataFrame, items: list, item_type: str, k: int) -> DataFrame:
    """Search for the items of one part: their terms are bounded by ``QUERY_BYTES``."""
    spark = docs.sparkSession
    texts: dict = {}
    for row in items:
        texts.setdefault(row["item"], set()).update(terms((row["text"] or "").encode()))
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*texts.values())))}
    queries = [np.array(sorted(vocabulary[t] for t in own), np.int64) for own in texts.values()]
    counted = stored(docs.mapInArrow(_count(vocabulary), "id long, size long, terms array<int>, counts array<int>").where("size > 0"), "terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("size")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    found = counted.where(F.size("terms") > 0).mapInArrow(_search(queries, weights, n_docs, n_terms or 1, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(list(enumerate(texts)), f"query int, item_id {item_type}")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           item_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each query, as ``(item_id, rank, doc_id, score)``.

    A document scores, for each distinct term of the query that it holds, the term's rarity times a
    share that grows with the term's count and falls with the document's length. Ties go to the
    smaller document id, missing ids last. Documents that share no term with a query aren't
    ranked, so null and empty texts never are. Every row is a document of its own, repeats included.
    Queries that share an id are one query with the terms of all its texts; a missing id counts as an id.
    Without documents or queries there are no rows; other columns are ignored.
    """
    slim = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = queries.select(F.col(item_column).alias("item"), F.col(query_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    kind = items.schema["item"].dataType.simpleString()
    chosen = (items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect() for part in range(parts))
    return reduce(DataFrame.union, (_search_part(slim, rows, kind, k) for rows in chosen))
