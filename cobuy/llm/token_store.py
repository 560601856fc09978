"""Tokenized documents stored as shards, each one compressed wavelet matrix.

Documents are sorted by id, and consecutive ones share a shard. A shard is one
row of a Parquet table: its documents' ids and ends, and the file body, a wavelet
matrix under zstd compression. From the body alone a token can be read, counted
or located without decoding the rest.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobuy.llm.wavelet import WaveletMatrix
from cobuy.llm.word_ids import SLICE_BYTES, word_encoder
from cobuy.llm.words import strings_from, text_slices, texts_of

SHARD_TOKENS = 2 << 20


def _pack(body: bytes) -> bytes:
    return len(body).to_bytes(8, "little") + pa.compress(body, "zstd", asbytes=True)


def open_shard(body: bytes) -> WaveletMatrix:
    """The wavelet matrix in a shard's ``body``."""
    return WaveletMatrix.from_bytes(pa.decompress(body[8:], int.from_bytes(body[:8], "little"), "zstd", asbytes=True))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Write the token ids of every row of ``docs``, ``end`` after each, as a new table of shards at ``path``.

    Shards and the documents in them ascend by doc_id; null ids come first, and
    equal ids stay separate documents. A null or empty text is its end id. A
    shard closes at about two million ids, and a longer document makes a longer one.
    """
    levels = max(_vocabulary_size(tokenizer), end + 1).bit_length()
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def shards(batches):
        ids, keys, ends, held, number = [], [], [], 0, 0
        part_id = _partition_id()

        def close():
            body = _pack(WaveletMatrix.build(np.concatenate(ids), levels).to_bytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([part_id], pa.int32()), pa.array([number], pa.int32()), pa.array([held], pa.int64()),
                 pa.array([pa.concat_arrays(keys)], pa.list_(keys[0].type)), pa.array([np.concatenate(ends)], pa.list_(pa.int64())),
                 pa.array([body], pa.binary())], ["part", "shard", "n_tokens", "doc_ids", "ends", "body"])

        for part in (p for b in batches for p in text_slices(b, max_bytes=SLICE_BYTES)):
            found, starts = word_encoder(tokenizer).encode(texts_of(part), end)
            ids.append(found.astype(np.uint32))
            keys.append(part.column("doc_id"))
            ends.append(starts[1:] + held)
            held += len(found)
            if held >= SHARD_TOKENS:
                yield close()
                ids, keys, ends, held, number = [], [], [], 0, number + 1
        if ids:
            yield close()

    ranged = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(shards, f"part int, shard int, n_tokens bigint, doc_ids array<{kind}>, ends array<bigint>, body binary") \
        .write.option("compression", "none").parquet(path)


def _partition_id() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _vocabulary_size(tokenizer: str) -> int:
    return word_encoder(os.fspath(tokenizer)).tokenizer.get_vocab_size()


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at ``path`` with ``start``, the number of ids in all shards before each."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each writing task
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    places = shards.select("part", "shard", inside.alias("inside")).join(before, "part") \
        .select("part", "shard", (F.col("before") + F.col("inside")).alias("start"))
    return shards.join(places, ["part", "shard"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids (little-endian unsigned 32-bit) of each stored document."""
    shards = read_shards(spark, path)

    def run(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            ids = open_shard(row.column("body")[0].as_py()).decode()
            ends = row.column("ends").flatten().to_numpy()
            starts = np.concatenate(([0], ends[:-1]))
            held = strings_from(np.append(0, ends) * 4, ids, pa.binary())
            yield pa.RecordBatch.from_arrays([row.column("doc_ids").flatten(), pa.array(starts + row.column("start")[0].as_py()), pa.array(ends - starts), held],
                                             ["doc_id", "start", "n_tokens", "ids"])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return shards.select("doc_ids", "ends", "body", "start").mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """doc_id and place (ids of the document before it) of every occurrence of ``token``, found by select."""
    shards = spark.read.parquet(path)

    def run(batches):
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            matrix = open_shard(row.column("body")[0].as_py())
            places = np.array([matrix.select(token, n) for n in range(matrix.count(token))], np.int64)
            ends = row.column("ends").flatten().to_numpy()
            docs = np.searchsorted(ends, places, side="right")
            yield pa.RecordBatch.from_arrays([row.column("doc_ids").flatten().take(pa.array(docs)), pa.array(places - np.concatenate(([0], ends))[docs])], ["doc_id", "place"])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return shards.select("doc_ids", "ends", "body").mapInArrow(run, f"doc_id {kind}, place bigint")
