"""Nothing gets lost: columns with any name, long training texts, and secrets in very long values."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seatcast.llm import exact_dedup, mixing, near_dedup, packing, queries, secret_scan
from seatcast.llm.samples import labelled_sample


@pytest.mark.parametrize("operator", [exact_dedup.drop_copies, near_dedup.drop_near_duplicates, mixing.mixed_documents], ids=lambda f: f.__name__)
def test_columns_named_like_helpers_stay(spark, operator):
    names = ["_row", "_copy", "_times", "__row"]
    rows = [(i, f"text number {i} with words of its own {i * 7} {i * 13}", "s", *[f"{n}{i}" for n in names]) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = operator(docs)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} == set(rows)


@pytest.mark.parametrize("module, operator", [(near_dedup, near_dedup.near_duplicates), (packing, packing.pack)], ids=["near_duplicates", "pack"])
def test_texts_go_to_python_in_small_batches(spark, monkeypatch, module, operator):
    cut = module.slices

    def small(batches):
        for batch in batches:
            assert batch.nbytes < 2 << 20
            yield from cut([batch])

    monkeypatch.setattr(module, "slices", small)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.concat("id", F.repeat(F.lit(" word"), 600)).alias("text"))
    assert operator(docs).select("doc_id").distinct().count() == 2000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_whole_texts_are_read_few_at_a_time(spark, monkeypatch, tmp_path):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before, write, rows = spark.conf.get(setting), DataFrameWriter.parquet, []

    def noted(self, path, *args, **options):
        rows.append(int(spark.conf.get(setting)))
        write(self, path, *args, **options)

    spark.createDataFrame([(i, f"text {i // 2}") for i in range(10)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    assert exact_dedup.drop_copies(spark.read.parquet(f"{tmp_path}/docs")).count() == 5
    assert rows and max(rows) <= 512
    assert spark.conf.get(setting) == before


def test_long_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(i, "word " * (20_000 if i < 5 else 3)) for i in range(20)], "id long, text string")
    labels = docs.select("id", F.when(F.col("id") < 5, 1).otherwise(0).alias("label"))
    sample = labelled_sample(docs, labels, 100)
    assert sorted(sample["label"].to_pylist()) == [0] * 15 + [1] * 5
    assert max(map(len, sample["text"].to_pylist())) == 100_000


def _cheapest(value: str) -> float:
    """Try every way to cut the value into parts, straight from the prices' definitions."""
    low, size = value.lower(), len(value)
    best = [0.0] + [math.inf] * size
    for end in range(1, size + 1):
        for start in range(end):
            part, own, n = value[start:end], low[start:end], end - start
            bits = [secret_scan._character_bits(part) + part.isupper()] if n == 1 else []
            if own in secret_scan.RANKS:
                bits.append(1 + math.log2(secret_scan.RANKS[own]) + 1 + 2 * (part != own))
            for unit in range(1, 9):
                if n % unit == 0 and n // unit > (2 if unit == 1 else 1) and own == own[:unit] * (n // unit):
                    bits.append(1 + sum(map(secret_scan._character_bits, part[:unit])) + math.log2(n // unit))
            if n >= 3 and all(pair in secret_scan.STEPS for pair in zip(own, own[1:], strict=False)):
                bits.append(1 + math.log2(40) + math.log2(n) + 1)
            if secret_scan.DATE.fullmatch(part):
                bits.append(1 + (secret_scan.YEAR_BITS if n == 4 else secret_scan.DAY_BITS))
            best[end] = min([best[end], *(best[start] + b for b in bits)])
    return best[size]


def test_guess_costs_against_every_segmentation():
    """Made-up passwords of words, dates, repeats, walks and single characters."""
    draw = random.Random(9)
    parts = ["password", "Dragon", "1999", "2011-12-25", "aaaa", "abab", "xyzxyz", "qwer", "asdf", "7", "Q", "#", "k9", "zz"]
    for _ in range(200):
        value = "".join(draw.choices(parts, k=draw.randint(1, 4)))
        assert secret_scan.guess_bits(value) == pytest.approx(_cheapest(value))


def test_very_long_values_take_seconds():
    """A megabyte of made-up zeros behind a credential's name, and a text with thousands of made-up tokens."""
    began = time.time()
    assert [x[0] for x in secret_scan.find_secrets("token=" + "0" * 1_000_000)] == ["assign", "hex"]
    many = " ".join(f"token={i:08d}" for i in range(20_000))
    assert len(secret_scan.find_secrets(many)) == 20_000
    assert time.time() - began < 60


def test_secret_columns(spark, tmp_path):
    """Made-up credentials in every kind, beside odd texts; spans are counted in code points."""
    texts = ["é password=hunter22 end", 'API_KEY: "abc" AKIA' + "Z" * 16, "id " + "0a" * 12 + " secret=short", None, "", "apikey = Xy7-Kq2_Lm9.Tr4"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"()(AKIA[A-Z0-9]+)", "hex": r"()([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in queries.document_secrets(spark, str(tmp_path)).collect():
        spans = [(m.start(), list(patterns).index(kind), m.end(), kind) for kind, pattern in patterns.items()
                 for m in re.finditer(pattern, texts[row["doc_id"]] or "", re.ASCII) if len(m[2]) >= least[kind]]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in patterns] == [sum(s[3] == kind for s in spans) for kind in patterns]
        assert set(filter(None, base.split(","))) <= set(row["spans"].split(","))
