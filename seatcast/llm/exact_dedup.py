"""Exact duplicates by deterministic naming of text blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.tables import numbered, stored, unused
from seatcast.llm.words import WHITE_SPACE

#: Characters in a block.
BLOCK = 4096


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, the last one shorter; an empty text is
    one empty block."""
    found = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(found)


def _print(block: Column, salt: int) -> Column:
    return F.unhex(F.md5(F.concat(F.lit(f"{salt}:"), block).cast("binary")))


def _named(keys: DataFrame, *columns: str) -> DataFrame:
    """Sort the distinct keys and number them. The table is written, so that a key keeps
    its number when tasks run again."""
    distinct = keys.select(*columns).distinct()
    ordered = distinct.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def _fingerprints(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Describe each row with its blocks' fingerprints, and list the fingerprints. They
    stand for the blocks only after all distinct blocks have shown distinct ones; if two
    ever met, another salt is taken."""
    plain = without_space(F.col("text"))
    salt = 0
    while True:
        seen = (texts.select(F.explode(_blocks(plain)).alias("block")).select(_print(F.col("block"), salt).alias("print"), "block")
                .groupBy("print", "block").agg(F.lit(1).alias("one")).groupBy("print").agg(F.sum("one").alias("contents")))
        seen = stored(seen, "prints")
        if seen.where("contents > 1").isEmpty():
            break
        salt += 1
    described = texts.select(
        "row", "id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.sha2(plain.cast("binary"), 256).alias("text_sha256"),
        F.transform(_blocks(plain), lambda b: _print(b, salt)).alias("prints"))
    return stored(described, "blocks"), seen.select("print")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     row_column: str | None = None) -> DataFrame:
    """Group documents whose texts are equal once spaces and the control characters 9 to
    13 are deleted; null counts as empty.

    Returns one row per input row: the id, ``keep_id`` (id of the row that stays: the longest
    original text, then the smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space. Of rows that also repeat the id, one is kept. Rows without an id lose to rows with one of
    the same length. An empty table gives no rows; other columns are ignored. A ``row_column`` of unique row
    numbers comes out too.

    How it works: texts are cut into blocks of fixed size, and the distinct blocks are
    sorted into integer names. Then neighbouring names are paired and the distinct pairs
    get names in turn, which halves a document's names each time, until one is left. Equal
    texts, and only those, end with equal names after equally many steps. A block's text moves once, after
    each task has dropped its own repeats; all later steps handle fingerprints and integers.
    """
    row = F.col(row_column) if row_column else F.monotonically_increasing_id()
    texts = docs.select(row.alias("row"), F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).cast("string").alias("text"))
    described, prints = _fingerprints(texts)
    names = _named(prints, "print")
    items = stored(described.select("row", F.size("prints").alias("left"), F.posexplode("prints").alias("pos", "print"))
                   .join(names, "print").select("row", "left", "pos", "name"), "items")
    done, step = [], 0
    while True:
        done.append(items.where("left = 1").select("row", F.lit(step).alias("step"), "name"))
        rest = items.where("left > 1")
        if rest.isEmpty():
            break
        pairs = (rest.groupBy("row", "left", F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b")))
        items = stored(pairs.join(_named(pairs, "a", "b"), ["a", "b"])
                       .select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), "pos", "name"), "items")
        step += 1
    identity = done[0]
    for more in done[1:]:
        identity = identity.union(more)

    named = described.drop("prints").join(identity, "row")
    order = F.struct("n_chars", (-F.col("id")).alias("low"), (-F.col("row")).alias("first"))
    groups = named.groupBy("step", "name").agg(F.count("*").alias("group_size"), F.max(order).alias("best"))
    return (named.join(groups, ["step", "name"])
            .select(*([F.col("row").alias(row_column)] if row_column else []), F.col("id").alias(id_column), (-F.col("best.low")).alias("keep_id"), "group_size",
                    (F.col("row") == -F.col("best.first")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows that repeat an id with another text
    are documents of their own. Rows without an id stay, but for exact copies of each other."""
    row = unused(docs, "_row")
    rows = numbered(docs, row)
    dropped = (exact_duplicates(rows, id_column, text_column, row)
               .where(~F.col("kept") & F.col(id_column).isNotNull()).select(row))
    nameless = rows.where(F.col(id_column).isNull()).select(row, F.sha2(F.col(text_column).cast("binary"), 256).alias("print"))
    again = nameless.select(row).join(nameless.groupBy("print").agg(F.min(row).alias(row)), row, "left_anti")
    return rows.join(dropped.union(again), row, "left_anti").select(*docs.columns)
