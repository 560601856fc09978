"""Self-join of texts by the Jaccard similarity of their word n-grams, over MinHash bands.

Each distinct text gets several MinHash signatures, the trees. Texts whose
signatures start alike in some tree share a branch of it, and only those
are compared. The length of that start is fixed for the whole join: the greatest
with which even a pair right at the threshold meets in some tree with the
wanted probability. All pairs that meet are then compared exactly.

Exact copies are folded into one text first. A branch with many texts is split
into blocks, and every pair of blocks is a task's work of its own. Pairs are
counted where they are compared and never become rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.components import components
from cobuy.llm.words import hash_strings, map_text_slices, mix, split_words, texts_of, window_hashes
from cobuy.session import stored

TREES, DEPTH = 12, 8
BLOCK = 256
_FACTORS = mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix by which pairs at ``threshold`` still meet in one of the trees with probability ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - threshold ** length) ** TREES >= recall:
            return length
    return 1


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and where each text's begin. A shorter text is one n-gram."""
    codes, starts, vocabulary = split_words(texts)
    hashes = hash_strings(vocabulary)[codes]
    lengths = np.diff(starts)
    values, places = window_hashes(hashes, starts, size)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    found = np.empty(begins[-1], np.uint64)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = np.ones(len(found), bool)
    whole[begins[short]] = False
    found[whole] = values
    for i in short:
        found[begins[i]] = window_hashes(hashes[starts[i]:starts[i + 1]], np.array([0, lengths[i]]), int(lengths[i]))[0][0]
    return found, begins


def _sign(size: int, length: int):
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        found, begins = shingles(texts_of(part), size)
        filled = np.flatnonzero(np.diff(begins))
        branches = np.zeros((len(filled), TREES), np.uint64)
        for tree in range(TREES if len(filled) else 0):
            for i in range(tree * DEPTH, tree * DEPTH + length):
                branches[:, tree] = mix(branches[:, tree] + np.minimum.reduceat(found * _FACTORS[i], begins[filled]))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * TREES, pa.int32()), pa.array(branches.ravel().view(np.int64)))
        place = np.full(part.num_rows, -1)
        place[filled] = np.arange(len(filled))
        return pa.RecordBatch.from_arrays(
            [part.column(0), part.column(2), lists.take(pa.array(place, mask=place < 0))], ["doc_id", "copy_key", "branches"])

    return make


def _sets(size: int):
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        found, begins = shingles(texts_of(part), size)
        sets = [np.unique(found[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["copy_key", "grams"])

    return make


def _compare(keys: list[str], sides: np.ndarray, tree: int, branches: np.ndarray, copies: np.ndarray, grams: list, threshold: float):
    """For the texts of one block pair: documents each is linked to, and the least text of its linked group."""
    n = len(keys)
    pairs = np.triu(np.ones((n, n), bool), 1)
    if len(set(sides)) > 1:
        pairs &= sides[:, None] != sides[None, :]
    for earlier in range(tree):  # a pair counts only in the first tree where it meets
        column = branches[:, earlier]
        pairs &= column[:, None] != column[None, :]
    rows = np.flatnonzero(pairs.any(axis=1))
    links, root = np.zeros(n, np.int64), list(range(n))
    if not len(rows):
        return links, root
    sets = [np.frombuffer(g, np.uint64) for g in grams]
    sizes = np.array([len(s) for s in sets])
    begins = np.concatenate(([0], np.cumsum(sizes)))[:-1]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(codes.max() + 1, np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in rows:
        own = codes[begins[i]:begins[i] + sizes[i]]
        present[own] = 1
        common = np.add.reduceat(present[codes], begins)
        present[own] = 0
        near = np.flatnonzero(pairs[i] & (common >= threshold * (sizes + sizes[i] - common) - 1e-9))
        links[i] += copies[near].sum()
        links[near] += copies[i]
        for j in near:
            a, b = top(i), top(int(j))
            if a != b:
                low, high = (a, b) if keys[a] < keys[b] else (b, a)
                root[high] = low
    return links, [top(i) for i in range(n)]


def _verify(threshold: float):
    columns = ["copy_key", "links", "root"]

    def flush(rows: list[dict]):
        tree, branches = rows[0]["tree"], np.array([r["branches"] for r in rows], np.int64)
        keys = [r["copy_key"] for r in rows]
        links, root = _compare(keys, np.array([r["block"] for r in rows]), tree, branches,
                               np.array([r["copies"] for r in rows]), [r["grams"] for r in rows], threshold)
        return [(keys[i], int(links[i]), keys[root[i]]) for i in np.flatnonzero(links)]

    def run(batches):
        group, held = None, []
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, BLOCK):
                for row in batch.slice(start, BLOCK).to_pylist():
                    key = (row["tree"], row["branch"], row["low"], row["high"])
                    if key != group:
                        if len(held) > 1:
                            found += flush(held)
                        group, held = key, []
                    held.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], columns)
        if len(held) > 1 and (found := flush(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], columns)

    return run


def _meetings(texts: DataFrame) -> DataFrame:
    """A row for each text and block pair in which it meets others: tree, branch, low, high, block, copy_key."""
    spots = texts.select("copy_key", F.posexplode("branches").alias("tree", "branch"))
    crowds = spots.groupBy("tree", "branch").agg(
        F.count(F.lit(1)).alias("count"), *(F.sum(F.xxhash64(F.lit(i), "copy_key").cast("decimal(38,0)")).alias(f"members{i}") for i in (0, 1))).where("count > 1")
    # where the same texts meet in several trees, all their pairs are known from the first
    crowds = crowds.groupBy("count", "members0", "members1").agg(F.min(F.struct("tree", "branch")).alias("spot")).select("spot.*", "count")
    met = spots.join(crowds, ["tree", "branch"])
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    met = met.withColumn("blocks", blocks).withColumn("block", F.expr("cast(pmod(xxhash64(copy_key), blocks) as int)"))
    return met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "tree", "branch", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "copy_key")


def _text_classes(docs: DataFrame, threshold: float, size: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """The rows' keys (doc_id, copy_key: null without words), and class_id, n_links and ``head`` of each distinct text.

    The head of a class is the text whose first document names the class.
    """
    key = F.md5("text")
    signed = stored(map_text_slices(docs.select("doc_id", "text", key.alias("copy_key")), _sign(size, prefix_length(threshold, recall)),
                                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, copy_key string, branches array<bigint>"), "near-signed")
    filled = signed.where("branches is not null")
    texts = stored(filled.groupBy("copy_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                                  F.first("branches").alias("branches")), "near-texts")
    met = stored(_meetings(texts), "near-met")
    chosen = texts.join(met.select("copy_key").distinct(), "copy_key")
    # one document brings the text; its own id is part of the join key, so that copies spread
    source = docs.select(F.col("doc_id").alias("id"), "text", key.alias("key"))
    wanted = source.join(chosen.select("copy_key", "first_id"), (F.col("id").eqNullSafe(F.col("first_id"))) & (F.col("key") == F.col("copy_key")))
    grams = map_text_slices(wanted.select("copy_key", "text"), _sets(size), "copy_key string, grams binary").dropDuplicates(["copy_key"])
    compared = met.join(chosen.select("copy_key", "copies", "branches").join(grams, "copy_key"), "copy_key")
    groups = ["tree", "branch", "low", "high"]
    links = stored(compared.repartition(*groups).sortWithinPartitions(*groups)
                   .mapInArrow(_verify(threshold), "copy_key string, links bigint, root string"), "near-links")
    joined = components(links.select(F.col("copy_key").alias("a"), F.col("root").alias("b")))
    known = texts.join(joined.withColumnRenamed("node", "copy_key"), "copy_key", "left") \
        .join(links.groupBy("copy_key").agg(F.sum("links").alias("links")), "copy_key", "left") \
        .select("copy_key", "first_id", F.coalesce("component", "copy_key").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    heads = known.groupBy("component").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "copy_key")).alias("first"))
    known = known.join(heads, "component").select(
        "copy_key", F.col("first.first_id").alias("class_id"), "n_links", (F.col("copy_key") == F.col("first.copy_key")).alias("head"), "first_id")
    return signed.select("doc_id", F.when(F.col("branches").isNotNull(), F.col("copy_key")).alias("copy_key")), known


def join_near_texts(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """doc_id, class_id and n_links of each row of ``docs``.

    Two documents are linked if their sets of ``size``-word n-grams have a
    Jaccard similarity of at least ``threshold``. ``n_links`` counts the other
    documents a document is linked to, exact copies included. ``class_id`` is
    the least doc_id among all documents it reaches over links. A pair at the
    threshold is found with probability ``recall``, a nearer one with more. Under a
    threshold of about 0.44 there are too few trees for 0.999: it is 0.998 at 0.4 and 0.931 at 0.2.

    A text of fewer words counts as one n-gram. Null and empty texts have no
    links and are a class of their own. Repeated rows are copies of each other,
    and two rows with one id but different texts are compared like any others.
    """
    rows, texts = _text_classes(docs, threshold, size, recall)
    return rows.join(texts, "copy_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """``docs``, all columns as they are, with one document left of each class of :func:`join_near_texts`.

    The one with the least id stays. Texts without words are no copies of each
    other and all stay, but of rows equal in id and text only one does.
    """
    rows, texts = _text_classes(docs, threshold, size, recall)
    text_name, row_name = (next(n for i in range(len(docs.columns) + 1) if (n := f"_{name}{i}") not in docs.columns) for name in ("text", "row"))
    row_key = F.concat_ws(":", F.coalesce(text_name, F.lit("-")), F.col("doc_id").cast("string"))
    heads = texts.where("head").select(F.col("copy_key").alias(text_name), F.col("first_id").alias("doc_id"))
    empty = rows.where("copy_key is null").select(F.lit(None).cast("string").alias(text_name), "doc_id")
    kept = heads.unionByName(empty).select(row_key.alias(row_name))
    has_words = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.md5("text"))
    return docs.withColumn(text_name, has_words).withColumn(row_name, row_key).join(kept, row_name, "left_semi") \
        .dropDuplicates([row_name]).select(*docs.columns)
