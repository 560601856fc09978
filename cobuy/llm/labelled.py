"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """text and label of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Null labels and null texts are left out. An id labelled twice counts with its
    larger label. The choice doesn't depend on the order of the rows.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.where("text is not null").select("doc_id", "text")
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
