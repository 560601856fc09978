"""The corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. ``folder`` holds the labels
that the classifiers learn from. All stages but the last keep the columns of
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.near_join import drop_near_copies
from cobuy.llm.quality import fit_quality, keep_good
from cobuy.llm.queries import held_out, pack_documents
from cobuy.llm.secret_scan import redact_secrets
from cobuy.llm.toxicity import drop_toxic, fit_toxicity
from cobuy.session import stored


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out())


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, _labels(spark, folder)))


def remove_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as good."""
    return keep_good(docs, fit_quality(docs, _labels(spark, folder)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a placeholder for every secret and ``n_chars`` to match."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of every document in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_bad),
    ("near duplicates", remove_near_duplicates),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
