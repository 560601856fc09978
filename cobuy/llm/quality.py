"""Document quality by a linear classifier over n-grams weighted by naive Bayes.

The features of a text are which n-grams it holds, once each: words and pairs of
words, and runs of up to three word shapes (letter case, digits, punctuation, and
whether a word repeats the one before). Each indicator is scaled by the log ratio
of its share in good and in bad documents, and a linear model with hinge loss is
fitted to the scaled indicators by dual coordinate descent. A logistic curve,
fitted on rows held back from that, turns margins into scores from 0 to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.labelled import labelled_sample
from cobuy.llm.words import hash_strings, map_text_slices, mix, split_words, text_numbers, texts_of

BUCKETS = 1 << 20
REPEATED = np.uint64(0x5EED)


class QualityModel(NamedTuple):
    buckets: np.ndarray  # those of the n-grams in use
    ratios: np.ndarray  # their log-count ratios
    weights: np.ndarray  # for their indicators, once scaled by the ratios
    bias: float
    slope: float
    shift: float


def _shapes(vocabulary: pa.Array) -> pa.Array:
    for pattern, mark in ((r"\p{Lu}[\p{Lu}\p{M}]+", "AA"), (r"\p{Lu}", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "9")):
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, mark)
    return vocabulary


def ngram_indicators(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every n-gram a text holds whose bucket is ``wanted``, each pair once."""
    codes, starts, vocabulary = split_words(texts)
    words = hash_strings(pc.utf8_lower(vocabulary))[codes]
    shapes = mix(hash_strings(_shapes(vocabulary)) + np.uint64(1))[codes]
    numbers = text_numbers(starts)
    joined = numbers[1:] == numbers[:-1]
    shapes[1:][joined & (codes[1:] == codes[:-1])] = REPEATED
    found = []
    for values, sizes in ((words, 2), (shapes, 3)):
        run = np.zeros(len(values), np.uint64)
        for size in range(1, sizes + 1):
            run = mix(run[:len(values) - size + 1] * np.uint64(31) + values[size - 1:]) if len(values) >= size else run[:0]
            inside = numbers[:len(run)] == numbers[size - 1:size - 1 + len(run)]
            buckets = (run % np.uint64(BUCKETS)).astype(np.int64)
            keep = inside & wanted[buckets]
            found.append(numbers[:len(run)][keep] * BUCKETS + buckets[keep])
    return np.divmod(np.unique(np.concatenate(found)), BUCKETS)


def _fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the squared norm plus ``cost`` times the hinge losses, by dual coordinate descent."""
    signs = np.where(labels > 0, 1.0, -1.0)
    # both classes weigh the same in total
    limits = cost * np.where(signs > 0, len(signs) / (2 * max((signs > 0).sum(), 1)), len(signs) / (2 * max((signs < 0).sum(), 1)))
    weights, bias, alphas = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    values = [ratios[r] / max(np.sqrt((ratios[r] ** 2).sum()), 1e-9) for r in rows]
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(alphas[i] - gradient / 2.0, 0.0), limits[i])  # the row and its constant have unit length each
            if new != alphas[i]:
                weights[rows[i]] += (new - alphas[i]) * signs[i] * values[i]
                bias += (new - alphas[i]) * signs[i]
                alphas[i] = new
    return weights, bias


def _margins(texts_count: int, numbers: np.ndarray, buckets: np.ndarray, ratios: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    length = np.sqrt(np.bincount(numbers, ratios[buckets] ** 2, texts_count))
    return np.bincount(numbers, weights[buckets] * ratios[buckets], texts_count) / np.maximum(length, 1e-9) + bias


def _fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through smoothed labels, by Newton's method."""
    good, bad = (labels > 0).sum(), (labels <= 0).sum()
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (targets - p) - 1e-3 * at
        at = at + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return float(max(at[0], 1e-3)), float(at[1])


def _spread(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` by bucket, 0 elsewhere."""
    out = np.zeros(BUCKETS)
    out[buckets] = values
    return out


def _count_buckets(part: pa.RecordBatch) -> pa.RecordBatch:
    numbers, buckets = ngram_indicators(texts_of(part), np.ones(BUCKETS, bool))
    labels = part.column("label").to_numpy(zero_copy_only=False)
    seen, place, total = np.unique(buckets, return_inverse=True, return_counts=True)
    good = np.bincount(place, labels[numbers], len(seen)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (seen, good, total)], ["bucket", "good", "total"])


def _list_buckets(wanted: np.ndarray):
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        numbers, buckets = ngram_indicators(texts_of(part), wanted)
        ends = np.searchsorted(numbers, np.arange(part.num_rows + 1))
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets, pa.int32())),
                                           part.column("label")], ["buckets", "label"])

    return make


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit the model on at most ``max_rows`` labelled documents.

    ``labels`` holds doc_id and quality (1 good, 0 bad). N-grams in fewer than
    three of the documents, or one in 500, are left out. A fifth of the rows fits the
    logistic curve. Without labels of both kinds every text scores the share of
    good ones (0.5 if there are none).
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    least = max(3, sample.count() // 500)
    counts = map_text_slices(sample, _count_buckets, "bucket bigint, good bigint, total bigint") \
        .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("total").alias("total")).where(F.col("total") >= least).toPandas()
    buckets = counts["bucket"].to_numpy(np.int64)
    good, total = _spread(buckets, counts["good"]), _spread(buckets, counts["total"])
    rows = map_text_slices(sample, _list_buckets(total > 0), "buckets array<int>, label int").toArrow()
    marks = rows.column("label").to_numpy()
    if len(set(marks)) < 2:
        share = min(max(marks.mean(), 1e-6), 1 - 1e-6) if len(marks) else 0.5
        return QualityModel(buckets[:0], np.zeros(0), np.zeros(0), 0.0, 1.0, float(np.log(share / (1 - share))))
    ratios = np.where(total > 0, np.log((good + 1) / (total - good + 1) * ((marks == 0).sum() + 2) / ((marks == 1).sum() + 2)), 0.0)
    lists = [np.asarray(r.values) for r in rows.column("buckets")]
    held = np.arange(len(lists)) % 5 == 0
    weights, bias = _fit_hinge([r for r, h in zip(lists, held) if not h], marks[~held], ratios, cost, passes)
    own = [r for r, h in zip(lists, held) if h]
    numbers = np.repeat(np.arange(len(own)), [len(r) for r in own])
    margins = _margins(len(own), numbers, np.concatenate(own) if own else numbers, ratios, weights, bias)
    slope, shift = _fit_curve(margins, marks[held])
    return QualityModel(buckets, ratios[buckets], weights[buckets], bias, slope, shift)


def _scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    ratios, weights = _spread(model.buckets, model.ratios), _spread(model.buckets, model.weights)
    numbers, buckets = ngram_indicators(texts, ratios != 0)
    margins = _margins(len(texts), numbers, buckets, ratios, weights, model.bias)
    filled = pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    return np.where(filled, 1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -30, 30))), 0.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) of every row of ``docs``; a text without words scores 0."""
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(texts_of(part), model))], ["doc_id", "score"])

    return map_text_slices(docs.select("doc_id", "text"), make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts score at least ``limit``.

    A model that has learned no n-gram, for want of labels of both kinds, can't tell texts apart: then all rows stay.
    """
    if not len(model.buckets):
        return docs

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(_scores(texts_of(part), model) >= limit))

    return map_text_slices(docs, make, docs.schema)
