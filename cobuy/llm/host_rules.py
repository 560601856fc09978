"""Quality rules judged twice: on each document, and on the host it comes from.

Every text is measured by fixed rules. Failures are then counted by host, and
each host's failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to their spread. A host with few documents is therefore not condemned for
one bad page. A document stays if it passes the base rules and its host is not rejected.
Symbols and repeated lines alone condemn no document, but they count against its host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.words import hash_strings, map_text_slices, mix, split_words, sums, text_numbers, texts_of, window_hashes
from cobuy.session import stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: A page with more symbols per 100 words, or more repeated lines per 100 lines with a word, counts against its host.
MAX_SYMBOLS, MAX_REPEATED_LINES = 10, 30


def _repeated_words(codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window found at least twice in that text."""
    windows, places = window_hashes(hashes[codes], starts, WINDOW)
    # the text's number is part of the key, so equal windows of two texts don't meet
    keys = windows ^ mix(text_numbers(starts)[places].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(codes) + 1, np.int32)
    edges[places[again]] += 1
    np.subtract.at(edges, places[again] + WINDOW, 1)
    return sums(np.cumsum(edges[:-1]) > 0, starts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text that hold a word, and those of them that equal an earlier line."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten().dictionary_encode()
    filled = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    keys = (numbers * max(len(filled), 1) + codes)[filled[codes]]
    total = np.bincount(keys // max(len(filled), 1), minlength=len(texts))
    return total, total - np.bincount(np.unique(keys) // max(len(filled), 1), minlength=len(texts))


def _measure(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = texts_of(part)
    codes, starts, vocabulary = split_words(texts)
    chars = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False)
    symbols = pc.count_substring_regex(vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)
    lines, repeated = _count_lines(texts)
    values = [np.diff(starts), sums(chars[codes], starts), sums(symbols[codes], starts), repeated,
              _repeated_words(codes, starts, hash_strings(vocabulary)), lines]
    return pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array(v, pa.int64()) for v in values)],
                                      ["doc_id", "host", *MEASURES, "n_lines"])


def measure_texts(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of each whole text; a null text has no words."""
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_text_slices(rows, _measure, f"doc_id {kind}, host string, " + ", ".join(f"{m} bigint" for m in [*MEASURES, "n_lines"]))


def base_failed() -> Column:
    """Under 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def counts_against_host() -> Column:
    """A page that fails the base rules, or is full of symbols or repeated lines."""
    return (base_failed() | (100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines")))


def host_rates(measured: DataFrame, failed: Column) -> DataFrame:
    """host, n_docs, n_failed and the shrunk ``rate`` of failure.

    The prior's mean is the share of failures over all hosted documents. Its
    weight follows from the spread of the hosts' own rates: the less they
    differ, the more a host is drawn to the mean. It lies between 2 and 1,000
    documents, and is 1,000 where hosts don't differ at all.
    """
    hosts = measured.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    fitted = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                       F.var_pop(F.col("n_failed") / F.col("n_docs")).alias("spread")).first()
    mean, weight = fitted["mean"] or 0.0, 1000.0
    if fitted["spread"]:
        weight = min(max(mean * (1 - mean) / fitted["spread"] - 1, 2.0), 1000.0)
    return hosts.withColumn("rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge_by_host(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Each document's measures, ``base_failed``, its host's shrunk ``host_rate`` and ``kept``.

    One row comes back for each row of ``docs``, repeated ids included. A null
    or empty text fails the rules. A document without a host is judged by its
    text alone. A host is rejected if its shrunk rate exceeds ``max_rate``.
    Other columns of ``docs`` are not read and may have any name.
    """
    measured = stored(measure_texts(docs, host).withColumn("base_failed", base_failed()), "host-rules")
    # once stored, the rates have a known size: few are broadcast, many are joined by a shuffle that splits large hosts
    rates = stored(host_rates(measured, counts_against_host()).select("host", F.col("rate").alias("host_rate")), "host-rates")
    return measured.join(rates, "host", "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_rate)).alias("kept"),
        "host", "host_rate")
