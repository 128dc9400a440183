"""Held-out accuracy of the classifiers and the pipeline's decisions on the supplied tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatcast.llm import queries
from seatcast.llm.exact_dedup import exact_duplicates


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("job, label, least", [(queries.document_quality, "quality", 0.97), (queries.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, folder, job, label, least):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = job(spark, folder).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_language_accuracy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = queries.document_language(spark, folder).where("held_out").join(docs, "doc_id")
    assert held.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_odd_tables_run(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for job in (queries.document_quality, queries.document_toxicity, queries.document_language, queries.document_secrets):
        assert job(spark, odd_dir).count() == rows


def test_pipeline_drops_near_copies_from_four_fifths(spark, small_dir):
    """Made-up texts of 200 five-word runs. Each changed word breaks five of them: 4 leave a similarity of 0.82, 5 one of 0.78."""
    rows = []
    for i in range(20):
        words = [f"w{i}x{k}" for k in range(204)]
        changed = {20 * k + 10 for k in range(4 + i % 2)}
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join("new" + w if k in changed else w for k, w in enumerate(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()}
    assert kept == {d for d in range(40) if d % 4 != 1}


def test_pipeline_leaves_no_copies(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns
    assert exact_duplicates(docs).where("group_size > 1").count() == 0
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.where("length > 0").count() == packed.count() > 0
