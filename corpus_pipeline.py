"""A training corpus from raw documents: toxic documents go, then copies, then near copies;
sources are mixed to target weights, and the mix is packed into token sequences.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns a DataFrame. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import queries
from seatcast.llm.exact_dedup import drop_copies
from seatcast.llm.mixing import mixed_documents
from seatcast.llm.near_dedup import drop_near_duplicates
from seatcast.llm.packing import pack
from seatcast.llm.tables import read, stored

#: Percent of shared five-word runs from which two documents are near copies.
NEAR = 80


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the rejection threshold. The model learns from
    a sample of the folder's labelled documents. Null and empty texts hold no terms, so they
    score the corpus's share of toxic documents and stay; without labels everything does.
    The result is written here, so that texts are scored in small batches."""
    model = queries.toxicity_model(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return stored(docs.where(model.column(F.col("text")) < queries.TOXIC), "harmless")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space. Null and
    empty texts are equal."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. Texts without words and documents without
    an id stay."""
    return drop_near_duplicates(docs, percent=NEAR)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their source takes them, which may be never or twice."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of token ids, as ``pack`` returns them."""
    return pack(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written to the shared
    folder and read again by the next one."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
