"""One function for each corpus job over a folder of tables: (spark, folder) -> DataFrame.

The folder holds ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``benchmark`` (text) as Parquet. Tokenizer files are looked
up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm.byte_bpe import encode_bytes
from cobuy.llm.host_rules import judge_by_host
from cobuy.llm.license_scan import scan_licences
from cobuy.llm.mixing import count_words, mix_sources
from cobuy.llm.near_join import join_near_texts
from cobuy.llm.packing import cut_documents, pack_pieces
from cobuy.llm.permutation_index import choose_pivots, nearest, order_pivots, usable_vectors
from cobuy.llm.quality import fit_quality, score_quality
from cobuy.llm.resampling import resample
from cobuy.llm.secret_scan import scan_secrets
from cobuy.llm.token_alignment import index_alignment, pair_counts, rate_alignment
from cobuy.llm.token_store import read_tokens, write_tokens
from cobuy.llm.toxicity import fit_toxicity, score_toxicity
from cobuy.session import scratch_path, stored

SEQUENCE = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of the ids, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, its number of licence notices and the notices, for every document."""
    return scan_licences(_table(spark, folder, "documents")).select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the checksum of each document's ids, written as shards and read back."""
    path = scratch_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; ``base_sha256`` digests those of known form."""
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *(count(k) for k in ("assign", "access", "hex")), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) for every document."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, class_id and n_links for every document: five-word n-grams at a Jaccard similarity of 0.8."""
    return join_near_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: toxic) for every document."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """query_id, rank, vec_id and score of the five vectors found nearest to each vec_id divisible by 50."""
    vectors = stored(usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    index = stored(order_pivots(vectors, choose_pivots(vectors)), "pivot-orders")
    return nearest(index, index.where("id % 50 = 0"), count=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def pack_documents(docs: DataFrame) -> DataFrame:
    """doc_id, piece, start, length, checksum, sequence_id and offset of each piece of every document."""
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE, end=0)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(pieces, SEQUENCE, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens, and digests of each document's ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = encode_bytes(_table(spark, folder, "documents"), ranks, decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, whether it fails them, and whether it stays."""
    return judge_by_host(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and the words taken of every document, with sources weighed 1, 2, 3 in turn."""
    sizes = _table(spark, folder, "documents").select("doc_id", "source", count_words().alias("size"))
    return mix_sources(stored(sizes, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens of a byte-level and of a piece tokenizer, their groups and links, and how common the links are."""
    index = stored(index_alignment(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")), "alignment")
    rated = rate_alignment(index, stored(pair_counts(index), "token-pairs"))
    return rated.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; a tenth is drawn to resemble the benchmark texts."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
