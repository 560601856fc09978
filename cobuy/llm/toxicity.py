"""Toxicity from a learned lexicon, misspellings included, with abuse told from quotation.

The lexicon's terms and word stems are those that labelled documents use almost
only when toxic, mere quotations aside. A word matches a term within one edit, by a Levenshtein
automaton run against the lexicon's trie. The words around a match then say how
it is used: inside quotation marks or beside a word of reporting, an insult is
mentioned rather than meant, and counts for less. How much each kind of match
counts is calibrated on the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.fuzzy_terms import Term, TermMatcher
from cobuy.llm.labelled import labelled_sample
from cobuy.llm.near_join import join_near_texts
from cobuy.llm.words import Words, map_text_slices, split_words, text_numbers, text_slices, texts_of
from cobuy.session import stored

STEM_LENGTHS = (4, 5, 6)
EDGES = ".,;:!?()[]{}<>*_~-\"'`“”„«»‘’…"
QUOTES = "[\"“”„«»]"
REPORTING = ["said", "says", "called", "calling", "calls", "word", "term", "quote", "quoted", "quoting", "wrote", "slur", "insult"]
WINDOW = 5
PURE = 0.95  # least toxic share of the documents with a term
PLAIN, QUOTED, REPORTED, TOLD = 0, 1, 2, 3  # reported: quoted beside a word of reporting; told: beside one without quotation marks
#: Share of documents taken as toxic before any are counted, by context: what is plain is mostly meant.
PRIOR = {PLAIN: 0.9, QUOTED: 0.4, REPORTED: 0.15, TOLD: 0.9}


class ToxicityModel(NamedTuple):
    terms: list[Term]
    weights: np.ndarray  # by term and number of edits
    contexts: np.ndarray  # factor by context


def _plain(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), characters=EDGES)


def _contexts(words: Words, plain: pa.Array, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """How the words at ``places``, in the texts ``numbers``, are used."""
    codes, starts, vocabulary = words
    marked = np.concatenate(([0], np.cumsum(pc.match_substring_regex(vocabulary, QUOTES).to_numpy(zero_copy_only=False)[codes])))
    telling = np.concatenate(([0], np.cumsum(pc.is_in(plain, pa.array(REPORTING)).to_numpy(zero_copy_only=False)[codes])))
    low, high = np.maximum(places - WINDOW, starts[numbers]), np.minimum(places + WINDOW + 1, starts[numbers + 1])
    quoted = (marked[places + 1] > marked[low]) & (marked[high] > marked[places])  # a mark at or before the word, and one at or after it
    told = telling[high] - telling[low] > telling[places + 1] - telling[places]  # by another word than itself
    return np.where(quoted, np.where(told, REPORTED, QUOTED), np.where(told, TOLD, PLAIN))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word and each stem, by label; ``meant`` counts only those with a plain use."""
    for part in (p for b in batches for p in text_slices(b)):
        codes, starts, vocabulary = split = split_words(texts_of(part))
        words = _plain(vocabulary)
        labels = part.column("label").to_numpy(zero_copy_only=False)
        numbers = text_numbers(starts)
        meant = _contexts(split, words, np.arange(len(codes)), numbers) == PLAIN
        for length in (0, *STEM_LENGTHS):
            keys = words if not length else pc.utf8_slice_codeunits(words, 0, length)
            known = pc.greater_equal(pc.utf8_length(words), length + 1).to_numpy(zero_copy_only=False)
            encoded = keys.dictionary_encode()
            own = encoded.indices.to_numpy(zero_copy_only=False)
            counts = []
            for chosen in (known[codes], known[codes] & meant):
                pairs = np.unique(numbers[chosen] * np.int64(len(encoded.dictionary)) + own[codes[chosen]])
                number, term = np.divmod(pairs, len(encoded.dictionary)) if len(pairs) else (pairs, pairs)
                counts += [np.bincount(term, labels[number], len(encoded.dictionary)).astype(np.int64),
                           np.bincount(term, minlength=len(encoded.dictionary)).astype(np.int64)]
            seen = np.flatnonzero(counts[1])
            yield pa.RecordBatch.from_arrays(
                [encoded.dictionary.take(pa.array(seen)), pa.array(np.full(len(seen), length > 0)), *(pa.array(c[seen]) for c in counts)],
                ["term", "stem", "toxic", "total", "meant_toxic", "meant_total"])


def _longest_terms(rows: list) -> list[Term]:
    """Without each stem that one longer term can stand for."""
    best: dict[str, int] = {}  # most documents covered by a longer term, by stem
    for r in rows:
        for n in STEM_LENGTHS:
            if len(r["term"]) > n or (len(r["term"]) == n and not r["stem"]):
                best[r["term"][:n]] = max(best.get(r["term"][:n], 0), r["toxic"])
    return [Term(r["term"], r["stem"]) for r in rows if not r["stem"] or best.get(r["term"], 0) < 0.9 * r["toxic"]]


@lru_cache(maxsize=100_000)
def _chance(toxic: int, total: int, usual: float) -> float:
    """How likely at least ``toxic`` of ``total`` documents are toxic if the usual share of them is."""
    log = lambda k: math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) + k * math.log(usual) + (total - k) * math.log1p(-usual)
    return min(sum(math.exp(log(k)) for k in range(toxic, total + 1)), 1.0)


def _pure_counts(row) -> list[tuple[int, int]]:
    """Toxic and all documents with a term, over all uses and over plain ones, where nearly all are toxic."""
    return [(t, n) for t, n in ((row["toxic"], row["total"]), (row["meant_toxic"], row["meant_total"])) if n and t >= PURE * n]


def _most_by_chance(rows: list, tested: int, usual: float, false_share: float) -> float:
    """The greatest chance at which ``false_share`` of the terms kept are expected to be chance (Benjamini-Hochberg)."""
    counts = Counter(key for r in rows for key in _pure_counts(r)[:1])
    ranked = sorted((_chance(*key, usual), n) for key, n in counts.items())
    ranks = accumulate(n for _, n in ranked)
    return max((chance for (chance, _), rank in zip(ranked, ranks) if chance <= false_share * rank / tested), default=0.0)


def _find_uses(terms: list[Term]):
    """(class_id, term): the terms, by number, that each text uses exactly."""
    numbers = {length: [i for i, t in enumerate(terms) if (len(t.text) if t.stem else 0) == length] for length in (0, *STEM_LENGTHS)}

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        codes, starts, vocabulary = split_words(texts_of(part))
        words, texts = _plain(vocabulary), text_numbers(starts)
        pairs = []
        for length, own in numbers.items():
            keys = words if not length else pc.utf8_slice_codeunits(words, 0, length)
            places = pc.fill_null(pc.index_in(keys, pa.array([terms[i].text for i in own], pa.string())), -1).to_numpy(zero_copy_only=False)[codes]
            pairs.append(np.stack([texts[places >= 0], np.array([*own, -1])[places[places >= 0]]], axis=1))
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_arrays([part.column("class_id").take(pa.array(found[:, 0])), pa.array(found[:, 1], pa.int64())], ["class_id", "term"])

    return make


def _without_covered(terms: list[Term]) -> list[Term]:
    """Without terms that start with another one's stem, which matches the same words."""
    stems = {t.text for t in terms if t.stem}
    return [t for t in terms if not any(t.text[:n] in stems for n in STEM_LENGTHS if n < len(t.text) or (n == len(t.text) and not t.stem))]


class Matches(NamedTuple):
    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: np.ndarray


def _find(words: Words, matcher: TermMatcher) -> Matches:
    codes, starts, vocabulary = words
    plain = _plain(vocabulary)
    term, edits = matcher.match(plain)
    places = np.flatnonzero((term >= 0)[codes])
    numbers = np.searchsorted(starts, places, side="right") - 1
    context = _contexts(words, plain, places, numbers)
    return Matches(numbers, term[codes[places]], edits[codes[places]], context)


def _count_matches(matcher: TermMatcher):
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _find(split_words(texts_of(part)), matcher)
        labels = part.column("label").to_numpy(zero_copy_only=False)
        rows = np.unique(np.stack([found.text, found.term, found.edits, found.context], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([*(pa.array(rows[:, i], pa.int64()) for i in (1, 2, 3)), pa.array(labels[rows[:, 0]], pa.int64())],
                                          ["term", "edits", "context", "label"])

    return make


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, false_share: float = 0.01) -> ToxicityModel:
    """Learn the lexicon and its weights from at most ``max_rows`` labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1). 95 % of the documents with
    a term, or of those that neither quote nor report it, must be toxic. There must be three or more, and too many to
    be chance at the usual toxic share, near copies counted once; about ``false_share`` of the terms may be chance after all. Words of any length
    count, and the lexicon has no largest size. Without labelled documents it is empty.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    size = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
    toxic = size["toxic"] or 0
    if not 0 < toxic < size["n"]:  # nothing to tell apart
        return ToxicityModel([], np.zeros((0, 2)), np.ones(len(PRIOR)))
    usual = toxic / size["n"]
    kinds = ["toxic", "total", "meant_toxic", "meant_total"]
    counted = stored(sample.mapInArrow(_count_terms, "term string, stem boolean, " + ", ".join(f"{k} bigint" for k in kinds))
                     .groupBy("term", "stem").agg(*(F.sum(k).alias(k) for k in kinds)).where("total >= 3"), "terms")
    pure = lambda kind: (F.col(f"{kind}toxic") >= 3) & (F.col(f"{kind}toxic") >= PURE * F.col(f"{kind}total"))
    rows = counted.where(pure("") | pure("meant_")).orderBy(F.desc("toxic"), "term", "stem").collect()
    most = _most_by_chance(rows, counted.count(), usual, false_share)
    rows = [r for r in rows if min(_chance(*key, usual) for key in _pure_counts(r)) <= most]
    # copies of one toxic text are a single proof against its rare words
    toxic_texts = stored(sample.where("label = 1").select(F.monotonically_increasing_id().alias("doc_id"), "text"), "toxic-texts")
    if rows:
        classes = join_near_texts(toxic_texts, threshold=0.4, size=3).select("doc_id", "class_id")
        found = map_text_slices(toxic_texts.join(classes, "doc_id").select("class_id", "text"), _find_uses([Term(r["term"], r["stem"]) for r in rows]),
                                "class_id bigint, term bigint")
        distinct = {r["term"]: r["n"] for r in found.groupBy("term").agg(F.countDistinct("class_id").alias("n")).collect()}
    rows = [r for i, r in enumerate(rows)
            if any(_chance(n := min(distinct.get(i, 0), t), n + total - t, usual) <= most for t, total in _pure_counts(r))]
    terms = _without_covered(_longest_terms(rows))
    if not terms:
        return ToxicityModel([], np.zeros((0, 2)), np.ones(len(PRIOR)))
    matches = map_text_slices(sample, _count_matches(TermMatcher(terms)), "term bigint, edits bigint, context bigint, label bigint") \
        .groupBy("term", "edits", "context").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("total")).collect()
    counts = np.zeros((len(terms), 2, len(PRIOR), 2))
    for r in matches:
        counts[r["term"], r["edits"], r["context"]] = r["toxic"], r["total"]
    lift = lambda rate: np.clip((rate - usual) / max(1 - usual, 1e-9), 0, 0.999)  # what a match adds to the usual share
    own = counts[:, :, PLAIN]  # how a term is quoted says nothing about its plain use
    by_edits = own.sum(axis=0)
    shrunk = (own[..., 0] + 4 * (by_edits[:, 0] + 1.0) / (by_edits[:, 1] + 2.0)) / (own[..., 1] + 4)
    by_context = counts[:, 0].sum(axis=0)
    contexts = np.array([(by_context[c, 0] + 20 * PRIOR[c]) / (by_context[c, 1] + 20) for c in PRIOR])
    weights = lift(shrunk)
    return ToxicityModel(terms, weights, contexts)


def _scores(texts: pa.Array, matcher: TermMatcher, model: ToxicityModel) -> np.ndarray:
    """One minus the chance that no match in the text is meant; each term counts once, by its strongest use."""
    found = _find(split_words(texts), matcher)
    strength = model.weights[found.term, found.edits] * model.contexts[found.context]
    keys, own = np.unique(found.text * np.int64(max(len(model.terms), 1)) + found.term, return_inverse=True)
    best = np.zeros(len(keys))
    np.maximum.at(best, own, strength)
    clean = np.ones(len(texts))
    np.multiply.at(clean, keys // max(len(model.terms), 1), 1 - best)
    return 1 - clean


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row of ``docs``; null and empty texts score 0."""
    matcher = TermMatcher(model.terms)

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(texts_of(part), matcher, model))], ["doc_id", "score"])

    return map_text_slices(docs.select("doc_id", "text"), make, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts score under ``limit``."""
    matcher = TermMatcher(model.terms)

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(_scores(texts_of(part), matcher, model) < limit))

    return map_text_slices(docs, make, docs.schema)
