"""Draw documents that resemble a target collection, by importance resampling over hashed n-grams.

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its share in the
target texts and in all documents. A document weighs the sum of its n-grams' gains, and a fixed
random number for its id turns the weights into a draw without replacement (Gumbel top-k): the
highest sums of weight and noise are drawn.

Each text is scanned once. Its n-grams' buckets are stored and serve both the counts and the weights.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.crc_grams import RunningCrcs
from cobuy.llm.words import map_text_slices, string_buffers, strings_from, sums, texts_of
from cobuy.session import stored

SCALE = 1000  # gains and noise are whole thousandths


def hash_grams(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """doc_id, n_words, n_features and ``features``: the bucket (32 bits) of every run of 1 to ``longest`` words.

    Words are runs of ASCII letters and digits and of other characters outside ASCII; A-Z count as a-z.
    A bucket is the run's CRC-32, words joined by one space, modulo ``buckets``. A null text has no words.
    """

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        crcs = RunningCrcs(texts_of(batch).cast(pa.binary()).to_pylist())
        found = [crcs.grams(size) for size in range(1, longest + 1)]
        texts = np.concatenate([t for _, t in found])
        order = np.argsort(texts, kind="stable") if longest > 1 else slice(None)
        features = (np.concatenate([c for c, _ in found])[order] % buckets).astype(np.uint32)
        counts = np.bincount(texts, minlength=batch.num_rows)
        binary = strings_from(4 * np.concatenate(([0], np.cumsum(counts))), features.view(np.uint8), pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(crcs.counts), pa.array(counts, pa.int64()), binary],
                                          ["doc_id", "n_words", "n_features", "features"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, features binary"
    return map_text_slices(docs.select("doc_id", "text"), hashed, schema)


def bucket_counts(hashed: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all rows fall in each bucket. At most ``buckets`` rows reach Spark's driver."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(string_buffers(batch.column("features"))[1].view(np.uint32), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["bucket", "n"])

    found = hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of ln(target share / corpus share) of each bucket, one added to every count, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``hashed`` with ``weight``, the sum of the gains of its n-grams, in place of ``features``."""

    def total(batches):
        for batch in batches:
            bounds, features = string_buffers(batch.column("features"))
            weights = sums(gains[features.view(np.uint32)], bounds // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights)], ["doc_id", "n_words", "n_features", "weight"])

    kept = hashed.select("doc_id", "n_words", "n_features", "features")
    return kept.mapInArrow(total, f"doc_id {hashed.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(seed: int, doc_id: str = "doc_id") -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``; the drawn ones have a rank, from 1.

    ``target`` has a column text, ``docs`` also doc_id; other columns play no part. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn, rounded down: those with the highest scores, ties to the smaller
    id. A text without n-grams weighs 0. Without any target text the draw favours rare n-grams slightly.
    """
    hashed = stored(hash_grams(docs, longest, buckets), "hashed-grams")
    wanted = hash_grams(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    scored = weigh(hashed, gains).withColumn("score", F.col("weight") + noise(seed))

    # rank in ranges of the score: a row's place is the number of rows in earlier ranges plus its place in its own
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("open", F.col("n_words") >= least_words)
    order = [F.desc("open"), F.desc("score"), F.asc("doc_id")]
    sorted_rows = stored(scored.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "resampled")
    sizes = sorted_rows.groupBy("range").agg(F.count(F.lit(1)).alias("held"), F.count_if("open").alias("held_open"))
    everything = Window.partitionBy(F.lit(0))
    sizes = sizes.select("range", (F.sum("held").over(everything.orderBy("range")) - F.col("held")).alias("earlier"),
                         F.floor(F.sum("held_open").over(everything) * percent / 100).alias("drawn"))
    place = F.col("earlier") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return (sorted_rows.join(sizes, "range").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank")))
