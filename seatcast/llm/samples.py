"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASHES = 1 << 30


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """Texts and labels of about ``per_label`` documents of each label, as ``text`` and
    ``label``.

    ``labels(id, label)`` names the documents that may be learned from, with few distinct
    labels; ``docs(id, text)`` holds their texts, which are taken whole. The choice depends on the
    ids alone, so it is the same in every run. Null labels, ids and texts are left out.
    """
    labels = labels.dropna()
    counts = labels.groupBy("label").count().collect()  # One row per label.
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit(1)), 34)
    within = F.lit(False)
    for label, count in counts:
        within |= (F.col("label") == label) & (draw < int(HASHES * min(1.0, per_label / count)))
    # The sample's ids are bounded by its parameters, so they are sent to every task.
    chosen = F.broadcast(labels.where(within).dropDuplicates(["id"]))
    return (docs.dropna().join(chosen, "id")
            .orderBy("id").select("text", "label").toArrow())
