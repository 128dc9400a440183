"""Ready-made corpus jobs over a folder of tables: each takes the session and the folder,
works on every row and whole text, and returns one digest row per document, piece or vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import (embedding_dedup, exact_dedup, language, lexical_search, mixing, near_dedup, ngram_scoring,
                          packing, quality, secret_scan, token_store, toxicity, whitening)
from seatcast.llm.samples import labelled_sample
from seatcast.llm.tables import new_path, read
from seatcast.llm.words import fold

#: Toxicity from which a document is rejected.
TOXIC = 0.7
#: Labelled documents that a classifier learns from, for each label.
SAMPLE, LANGUAGE_SAMPLE = 4000, 1000


def _sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int = SAMPLE) -> tuple[list[bytes], list]:
    own = labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    table = labelled_sample(docs.select(F.col("doc_id").alias("id"), "text"), own, per_label)
    return [t.encode() for t in table["text"].to_pylist()], table["label"].to_pylist()


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    texts, good = _sample(docs, labels, "quality")
    return quality.fit_quality(texts, [x == 1 for x in good])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    share = labels.agg(F.avg("toxic")).first()[0]
    texts, toxic = _sample(docs, labels, "toxic")
    return toxicity.fit_toxicity(texts, [x == 1 for x in toxic], share)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, at 85% shared five-word runs."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids packed into sequences of 4096."""
    return packing.pack(read(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and group among the embeddings of its label."""
    return embedding_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a token store and read every document back through its index."""
    path = new_path(spark, "tokens")
    token_store.write_store(read(spark, folder, "documents"), path)
    return (token_store.read_store(spark, path)
            .select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, white space aside."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score; a third of the labels is held out."""
    docs, held = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = quality_model(docs, read(spark, folder, "labels").where(~held))
    return docs.select("doc_id", held.alias("held_out"), model.column(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; a third of the labels is held out."""
    docs, held = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = toxicity_model(docs, read(spark, folder, "labels").where(~held))
    return docs.select("doc_id", held.alias("held_out"), model.column(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out."""
    docs, held = read(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    texts, names = _sample(docs, docs.where(~held), "lang", LANGUAGE_SAMPLE)
    found = language.fit_language(texts, names).column(F.col("text"))
    return docs.select("doc_id", held.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets as counts and as ``kind:start:end`` spans."""
    found = read(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("found", lambda x: x["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans(F.col("found")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's whitened coordinates, fitted on all embeddings in steps of 1/64.

    A row per vector and component, with the vector's exact squared distance from the mean (times
    the squared number of vectors; null beyond a long). Entries of 2**30 or more count as unusable.
    """
    def step(x: Column) -> Column:
        return F.when(F.abs(x.cast("double")) < 2.0 ** 30, F.floor(x.cast("double") * 64) + 1_000_000)

    steps = read(spark, folder, "embeddings").select("vec_id", F.transform("embedding", step).alias("x"))
    model = whitening.fit_whitening(steps, "x")
    explained = (model.values / (model.trace or 1.0)).tolist()
    away = F.zip_with("x", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, total: F.lit(model.count) * x - total)
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = steps.where(model.fits(F.col("x"))).select(
        "vec_id", squares.alias("deviation"), F.posexplode(model.column(F.col("x"))).alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(F.lit(explained).cast("array<double>"), F.col("place") + 1).alias("explained"),
                       F.lit(model.identity_error(steps, "x")).alias("identity_error"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the item's words."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def text_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under an n-gram model; a seventh of the documents is held out."""
    scored = ngram_scoring.score_texts(read(spark, folder, "documents"), fold(F.col("doc_id"), 7) != 2)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("word_score").alias("base_score"), "score")
