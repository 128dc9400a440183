"""Mixing sources to target weights with exact token budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.tables import numbered, stored, unused
from seatcast.llm.words import WORD_PATTERN

#: Documents in one range of random keys, on average.
RANGE_ROWS = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, source: str, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Split ``share`` of all sizes over the sources of ``totals(source, source_size)`` by
    weight, with no target above ``most`` times the source's size: ``(source, source_size,
    target)``.

    What a full source can't take goes to the others by weight. In the end every open
    source gets the same amount per unit of weight, its level. Sources fill up in the
    order of their size per weight, so running sums in that order give the level.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    by_fill = Window.orderBy("fills_at", F.col(source).asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    whole = Window.partitionBy()
    ranked = (totals.withColumn("weight", weight).withColumn("full", most * F.col("source_size"))
              .withColumn("fills_at", F.col("full") / F.col("weight")))
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levelled = ranked.withColumn("level", left / open_weight)
    # The first source that its level does not fill sets the level of all open ones; later
    # rows give lower ones, as they leave out more of what the open sources take.
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole)
    return levelled.select(source, "source_size", F.least("full", F.coalesce(level * F.col("weight"), "full")).alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (3, 1, 2), seed: int = 7,
                row_column: str | None = None) -> DataFrame:
    """Decide how many words the mix takes from every document.

    A document's ``size`` is its number of words, null texts having none. Sources in code point
    order, null last, weigh ``weights`` in turn and share ``share`` times all words; a
    source gives ``most`` times its own words at most, and the excess goes to the others. Within a
    source, documents come in random order, the same in every run, and are taken whole
    until the target is reached. A target above the source's size takes all of them and starts over.
    The last document is taken in part, so that each source meets its target to the word.

    Returns one row per input row: id, source, ``size``, ``source_size``, ``target`` and
    ``taken``. Rows without an id or with a repeated one are documents of their own. An
    empty table gives no rows; other columns are ignored. A ``row_column`` of unique row numbers comes out too.

    How it works: texts are reduced to their sizes where they are read. Sources are cut into
    ranges of the random keys, of some 50,000 documents each; sums per range give each range
    its start, and running sums inside the ranges give each document its place.
    A source with a third of all rows is thus spread over many tasks.
    """
    own = [row_column] if row_column else []
    sized = docs.select(*own, F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size"))
    # Ties of the random keys are broken by id and size; rows equal in both are interchangeable.
    sized = stored(sized.withColumn("key", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 34)), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(totals.select("source", "source_size"), "source", share, most, weights)
    targets = (targets.join(totals.select(F.col("source").alias("name"), "n"), F.col("source").eqNullSafe(F.col("name")))
               .select("name", "source_size", "target", F.ceil(F.col("n") / RANGE_ROWS).alias("ranges")))
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("range", F.floor(F.col("key") * F.col("ranges") / F.lit(1 << 30))))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "range").agg(F.sum("size").alias("held"))
              .select(F.col("source").alias("name"), F.col("range").alias("part"),
                      F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("range_start")))
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (placed.join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
            .withColumn("before", before)
            .select(*own, F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size",
                    "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                    **options) -> DataFrame:
    """The rows of the mix: each document as often as ``mix_sources`` takes it, the last one
    of a source if at least half of it fits. Documents without words stay once, as they cost nothing.
    Rows without an id or with a repeated one are documents of their own."""
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size")).cast("int")).otherwise(1)
    row, times, copy = (unused(docs, name) for name in ("_row", "_times", "_copy"))
    rows = numbered(docs, row)
    chosen = (mix_sources(rows, id_column, source_column, text_column, row_column=row, **options)
              .select(row, copies.alias(times)).where(F.col(times) > 0))
    again = F.explode(F.sequence(F.lit(1), F.col(times)))
    return rows.join(chosen, row).select(*docs.columns, again.alias(copy)).drop(copy)
