"""Packing of tokenized documents into sequences of fixed length, with as little padding as possible.

Documents are cut only where they are longer than a sequence. The plan is made on
the histogram of lengths, whose size doesn't grow with the data. Patterns of up
to three rough lengths that fill a sequence are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the
histogram. Repeats are rounded down, each pattern takes real lengths that fit
closest, and the rest is packed best-fit, longest first. Spark then numbers the
pieces of each length and hands every piece its place in the plan.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.word_ids import SLICE_BYTES, word_encoder
from cobuy.llm.words import strings_from, text_slices, texts_of
from cobuy.session import stored

BINS = 128


class Filled(NamedTuple):
    """``count`` sequences that all hold pieces of these lengths, in this order."""

    lengths: tuple[int, ...]
    count: int


def solve_nonnegative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimizes the squared norm of ``matrix @ x - target``, by the active-set method."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    gram, right = matrix.T @ matrix, matrix.T @ target
    for _ in range(3 * matrix.shape[1]):
        gain = np.where(active, -np.inf, right - gram @ x)
        if gain.max() <= 1e-9 * max(np.abs(right).max(), 1):
            break
        active[gain.argmax()] = True
        while True:
            own = np.flatnonzero(active)
            best = np.linalg.lstsq(gram[np.ix_(own, own)], right[own], rcond=None)[0]
            if (best > 1e-12).all():
                x[:] = 0
                x[own] = best
                break
            falling = best <= 1e-12
            step = (x[own][falling] / np.maximum(x[own][falling] - best[falling], 1e-300)).min()
            x[own] += step * (best - x[own])
            active[own[x[own] <= 1e-12]] = False
            x[~active] = 0
    return x


def _patterns(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` with at most three parts, largest first."""
    return [(bins,), *((a, bins - a) for a in range(bins - 1, (bins - 1) // 2, -1) if a >= bins - a > 0),
            *((a, b, bins - a - b) for a in range(bins - 2, 0, -1) for b in range(min(a, bins - a - 1), 0, -1) if b >= bins - a - b)]


class _Lengths:
    """How many pieces of each length are left."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in histogram.items():
            self.left[length] += count

    def longest(self, low: int, high: int) -> int:
        """The greatest length in low..high of which a piece is left, or 0."""
        found = np.flatnonzero(self.left[low:high + 1]) if high >= low else ()
        return int(found[-1]) + low if len(found) else 0


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Filled]:
    """Sequences that together hold every piece of the histogram (length to count, lengths from 1 to ``capacity``).

    Patterns that use up all short pieces leave none to fill other gaps with. So
    their repeats are also tried at smaller shares, and the shortest plan is kept.
    """
    return min((_plan(histogram, capacity, share) for share in (1.0, 0.9, 0.75, 0.5)), key=lambda plan: sum(f.count for f in plan))


def _plan(histogram: dict[int, int], capacity: int, share: float) -> list[Filled]:
    lengths, done, open_groups = _Lengths(histogram, capacity), [], defaultdict(list)
    if lengths.left[capacity]:
        done.append(Filled((capacity,), int(lengths.left[capacity])))
        lengths.left[capacity] = 0

    def close(held: tuple[int, ...], count: int):
        room = capacity - sum(held)
        (open_groups[room] if room else done).append(Filled(held, count))

    width = -(-capacity // BINS)
    bins = -(-capacity // width)
    rough = np.bincount(-(-np.arange(capacity + 1) // width), lengths.left, bins + 1)[1:]
    patterns = _patterns(bins)
    matrix = np.zeros((bins, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], np.array(pattern) - 1, 1)
    for pattern, repeats in zip(patterns, np.floor(share * solve_nonnegative(matrix, rough) + 1e-6).astype(int)):
        while repeats > 0:
            held: tuple[int, ...] = ()
            for place, part in enumerate(pattern):
                room = capacity - sum(held)
                low = 1 if place and place == len(pattern) - 1 else (part - 1) * width + 1
                length = lengths.longest(low, min(room, capacity if low == 1 else part * width))
                if not length or lengths.left[length] <= held.count(length):
                    break
                held += (length,)
            if len(held) < len(pattern):
                break
            count = min(int(repeats), *(int(lengths.left[n]) // held.count(n) for n in held))
            for length in held:
                lengths.left[length] -= count
            repeats -= count
            close(held, count)
    for length in range(capacity, 0, -1):
        count = int(lengths.left[length])
        for room in range(length, capacity + 1):  # the fullest sequences that still take this length come first
            while count and open_groups.get(room):
                held, copies = open_groups[room].pop()
                each = min(room // length, count)
                used = min(copies, count // each)
                if used < copies:
                    open_groups[room].append(Filled(held, copies - used))
                close(held + (length,) * each, used)
                count -= used * each
            if not count:
                break
        each = capacity // length
        if count >= each:
            close((length,) * each, count // each)
        if count % each:
            close((length,) * (count % each), 1)
    return done + [g for groups in open_groups.values() for g in groups]


def _slots(plan: list[Filled]) -> dict[str, np.ndarray]:
    """A row for each place in a group of equal sequences: length, first piece of that length, first sequence, offset."""
    rows, used, sequence = [], defaultdict(int), 0
    for held, count in plan:
        offset = 0
        for length in held:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(["length", "first", "sequence", "offset"], table.T))


def pack_pieces(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in a sequence of ``capacity`` tokens.

    ``length`` lies between 1 and ``capacity``. ``key`` names columns that tell
    pieces apart; pieces with equal keys are still placed one by one. ``pieces``
    is read twice, so pass a stored table. Its other columns are kept.
    """
    spots = pieces.select("length", F.pmod(F.xxhash64(*key), F.lit(1 << 10)).alias("spot")).groupBy("length", "spot").count()
    before = stored(spots.withColumn("first", F.sum("count").over(Window.partitionBy("length").orderBy("spot")) - F.col("count")), "packing-spots")
    histogram = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))
    # one sorted key holds length and number, so that one search finds a piece's slot
    wide = np.int64(1 << 48)
    starts = slots["length"] * wide + slots["first"]

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            at = np.searchsorted(starts, length * wide + number, side="right") - 1
            rest = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(slots["sequence"][at] + number - slots["first"][at]), pa.array(slots["offset"][at])],
                [*rest.schema.names, "sequence_id", "offset"])

    spot = F.pmod(F.xxhash64(*key), F.lit(1 << 10))
    numbered = pieces.withColumn("_spot", spot).withColumn("_row", F.row_number().over(Window.partitionBy("length", "_spot").orderBy(*key)))
    offsets = before.select("length", F.col("spot").alias("_spot"), F.col("first").alias("_first"))
    numbered = numbered.join(offsets, ["length", "_spot"]).select(*pieces.columns, (F.col("_first") + F.col("_row") - 1).alias("_number"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    """The token ids of each document, ``end`` appended, in pieces of at most ``capacity``.

    Columns: doc_id, piece (from 0), start (the document's ids before the piece),
    length and ids (little-endian unsigned 32-bit). Only the last piece of a
    document may be shorter than ``capacity``. A null or empty text is its end id.
    """
    def run(batches):
        for part in (p for b in batches for p in text_slices(b, max_bytes=SLICE_BYTES)):
            ids, starts = word_encoder(tokenizer).encode(texts_of(part), end)
            pieces = -(-np.diff(starts) // capacity)
            rows = np.repeat(np.arange(part.num_rows), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = starts[rows] + piece * capacity
            stop = np.minimum(begin + capacity, starts[rows + 1])
            held = strings_from(np.append(begin, stop[-1:]) * 4, ids, pa.binary())  # pieces lie side by side
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(piece * np.int64(capacity)),
                 pa.array(stop - begin), held], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """sequence_id and ids of each sequence, from placed pieces that still hold their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")) \
        .select("sequence_id", F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.ids))").alias("ids"))
