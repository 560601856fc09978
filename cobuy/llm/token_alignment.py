"""Align the tokens of two tokenizers over a corpus, and rate each link by how many documents hold it.

Every text is tokenized twice. Two tokens are linked if they share a byte. An inverted
index keeps, for each pair of ids and each slice of the corpus, the documents that hold the pair linked, as
compressed bitmaps: plane 0 marks the documents, and planes 1, 2, ... hold the binary digits of the
number of further links in each. Its bitmaps give the pairs' document counts, and
its postings carry these counts back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.unit_aligner import UnitAligner, unit_aligner, units_of
from cobuy.llm.words import strings_from, text_slices, texts_of

SLICE_TEXTS = 2048  # so that the place of a byte in a slice's bitmap is itself a byte
MEASURES = ["n_first", "n_second", "n_groups", "n_links"]
_BITS = np.array([bin(b).count("1") for b in range(256)])


def _bitmaps(pairs: np.ndarray, texts: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By plane: its pairs, the number of documents of each, and where each one's marks start, and the marks.

    ``pairs`` are sorted and each pair's ``texts`` differ. Marks are the filled bytes of the bitmap, each after its place.
    """
    plane, more = 0, np.ones(len(pairs), np.int64)
    while plane == 0 or len(pairs):
        on = more & 1 == 1
        at = pairs[on] << 8 | texts[on] >> 3
        first = np.flatnonzero(np.diff(at, prepend=-1))
        filled = np.bitwise_or.reduceat(1 << (texts[on] & 7), first) if len(first) else first
        owner = at[first] >> 8
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        held = np.add.reduceat(_BITS[filled], start) if len(start) else start
        yield plane, owner[start], held, np.append(start, len(first)), np.stack([at[first] & 255, filled], axis=1).astype(np.uint8)
        more = times - 1 if plane == 0 else more >> 1
        left = more > 0
        pairs, texts, times, more, plane = pairs[left], texts[left], times[left], more[left], plane + 1


def _index_slice(aligner: UnitAligner, batch: pa.RecordBatch, number: int) -> pa.Table:
    """A row for each document of the slice and for each posting, with nulls in the columns of the other kind."""
    by_text = list(map(units_of, texts_of(batch).to_pylist()))
    found = dict(zip(units := list(dict.fromkeys(chain.from_iterable(by_text))), aligner.align(units)))
    bad = {unit for unit, aligned in found.items() if aligned is None}
    if bad:
        by_text = [own if bad.isdisjoint(own) else [] for own in by_text]
        units = [unit for unit in units if unit not in bad]
    written = {unit: found[unit].groups for unit in units}
    digests = [hashlib.sha256(b"".join(map(written.__getitem__, own))[:-1]).hexdigest() if own else "" for own in by_text]

    counts = np.fromiter(map(len, by_text), np.int64, len(by_text))
    codes = dict(zip(units, range(len(units))))
    flat = np.fromiter(map(codes.__getitem__, chain.from_iterable(by_text)), np.int64, counts.sum())
    texts = np.repeat(np.arange(len(by_text)), counts)
    sizes = np.frombuffer(b"".join([found[unit].sizes for unit in units]), np.uint32).reshape(-1, 4).astype(np.int64)
    measures = [np.bincount(texts, sizes[flat, k], len(by_text)).astype(np.int64) for k in range(4)]

    # each text's distinct units with their number, then the links of these
    held, times = np.unique(texts * max(1, len(units)) + flat, return_counts=True)
    texts, flat = np.divmod(held, max(1, len(units)))
    links, link_pairs = np.unique(np.frombuffer(b"".join([found[unit].links for unit in units]), np.uint64), return_inverse=True)
    lengths = sizes[flat, 3]
    starts = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[flat]
    places_of = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    # sorted as one number each: pair, text, and how often the text has the unit
    width = int(times.max(initial=0)).bit_length()
    packed = (link_pairs[places_of] * SLICE_TEXTS + np.repeat(texts, lengths)) << width | np.repeat(times, lengths)
    packed.sort()
    key, times = packed >> width, packed & ((1 << width) - 1)
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    pairs, texts = np.divmod(key[first], SLICE_TEXTS)

    postings = []
    for plane, owners, documents, bounds, marks in _bitmaps(pairs, texts, times):
        ids = links[owners]
        postings.append(pa.table(
            [pa.array(np.full(len(ids), number)), pa.array((ids >> np.uint64(32)).astype(np.int32)), pa.array(ids.astype(np.uint32).astype(np.int32)),
             pa.array(np.full(len(ids), plane, np.int32)), pa.array(documents.astype(np.int64)), strings_from(2 * bounds, marks.reshape(-1), pa.binary())],
            ["slice", "first_id", "second_id", "plane", "documents", "marks"]))
    rows = pa.table([pa.array(np.full(len(by_text), number)), pa.array(np.arange(len(by_text), dtype=np.int32)), batch.column("doc_id"),
                     *map(pa.array, measures), pa.array(digests)], ["slice", "place", "doc_id", *MEASURES, "groups_sha256"])
    return pa.concat_tables([rows, *postings], promote_options="default")


def index_alignment(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """The index: a row for every document and for every posting. Store it before use, for it is read several times.

    ``docs`` has doc_id and text. The text is tokenized with a space before it. Texts that are null or empty, or that either
    tokenizer changes, have no tokens. ``groups_sha256`` digests the shortest runs of tokens that start and end together,
    written ``first ids|second ids`` with commas between ids and semicolons between groups; it is empty without tokens.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    document = ["place", "doc_id", *MEASURES, "groups_sha256"]
    posting = ["first_id", "second_id", "plane", "documents", "marks"]
    types = dict(zip(document + posting, ["int", doc_id, *["long"] * 4, "string", "int", "int", "int", "long", "binary"]))

    def index(batches):
        aligner = unit_aligner(first_file, second_file)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in (batch.slice(i, SLICE_TEXTS) for i in range(0, batch.num_rows, SLICE_TEXTS)):
                for part in text_slices(some):
                    yield from _index_slice(aligner, part, number).select(["slice", *types]).to_batches()
                    number += 1

    schema = ", ".join(["slice long", *(f"{n} {t}" for n, t in types.items())])
    return docs.select("doc_id", "text").mapInArrow(index, schema)


def pair_counts(index: DataFrame) -> DataFrame:
    """first_id, second_id, ``documents`` that hold the pair linked, and ``best``: no other pair of the first id is in more."""
    counts = index.where("plane = 0").groupBy("first_id", "second_id").agg(F.sum("documents").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("first_id")))


def _places(marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which row and which document of the slice each mark stands for."""
    sizes = np.fromiter(map(len, marks.to_pylist()), np.int64, len(marks)) // 2
    flat = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(-1, 2)
    byte, bit = np.nonzero(np.unpackbits(flat[:, 1:], axis=1, bitorder="little"))
    return np.repeat(np.arange(len(marks)), sizes)[byte], flat[byte, 0].astype(np.int64) * 8 + bit


def rate_alignment(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each document's measures with ``n_best``, its links that are the best of their first id, and ``count_sum``.

    ``count_sum`` adds up, over the document's links, how many documents hold the linked pair.
    """
    documents = index.where("place is not null").select("slice", "place", "doc_id", *MEASURES, "groups_sha256")
    postings = index.where("plane is not null").select("slice", "first_id", "second_id", "plane", "marks") \
        .join(pairs, ["first_id", "second_id"]).select(F.col("slice").alias("in_slice"), "plane", "marks", "documents", "best")

    def rate(own: pa.Table, held: pa.Table) -> pa.Table:
        best, total = np.zeros(own.num_rows, np.int64), np.zeros(own.num_rows, np.int64)
        at = own.column("place").to_numpy()
        if held.num_rows:
            rows, places = _places(held.column("marks").combine_chunks())
            plane = held.column("plane").to_numpy()[rows]
            links = np.where(plane > 0, 1 << np.maximum(plane - 1, 0).astype(np.int64), 1)
            np.add.at(total, places, links * held.column("documents").to_numpy()[rows])
            np.add.at(best, places, links * held.column("best").to_numpy(zero_copy_only=False)[rows])
        return own.drop_columns(["slice", "place"]).append_column("n_best", pa.array(best[at])).append_column("count_sum", pa.array(total[at]))

    schema = f"doc_id {index.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{m} long' for m in MEASURES)}, groups_sha256 string, n_best long, count_sum long"
    return documents.groupBy("slice").cogroup(postings.groupBy("in_slice")).applyInArrow(rate, schema)


def documents_with(index: DataFrame, first_id: int, second_id: int) -> DataFrame:
    """doc_id and ``links`` of every document in which tokens with these ids are linked."""
    postings = index.where((F.col("first_id") == first_id) & (F.col("second_id") == second_id)).select("slice", "plane", "marks")

    def unpack(batches):
        for batch in batches:
            rows, places = _places(batch.column("marks"))
            plane = batch.column("plane").to_numpy()[rows].astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("slice").take(pa.array(rows)), pa.array(places), pa.array(np.where(plane > 0, 1 << np.maximum(plane - 1, 0), 1))],
                                             ["slice", "place", "links"])

    found = postings.mapInArrow(unpack, "slice long, place long, links long").groupBy("slice", "place").agg(F.sum("links").alias("links"))
    return index.where("place is not null").select("slice", "place", "doc_id").join(found, ["slice", "place"]).select("doc_id", "links")
