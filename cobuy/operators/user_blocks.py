"""Scores of a group of users for a strip of items, summed with numpy inside one task.

A block holds all ratings of its users and all matrix cells of its items. The
cells and ratings travel as rows of parallel arrays, so a shuffle moves few and compact rows.
In the task they take the smallest types that hold them exactly, so a block can be large and
few copies are needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "part int, kind int, a array<bigint>, b array<bigint>, v array<double>"
SCORE_SCHEMA = "user_id bigint, item_id bigint, score double"
CELLS, RATINGS, LEADERS = range(3)
ITEMS_AT_ONCE = 256
USERS_AT_ONCE = 2_000
SEED_ITEMS = 32
ROWS_OUT = 500_000


def packer(kind: int, rows: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from flat (part, a, b, v) rows to ``PACKED_SCHEMA``, ascending by a and b.

    It gives one row per part for about every ``rows`` rows, or for the whole partition.
    """
    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        part, a, b, v = (np.concatenate([x.column(i).to_numpy(zero_copy_only=False) for x in batches]) for i in range(4))
        order = np.lexsort((b, a, part))  # equal neighbors compress well
        parts, starts = np.unique(part[order], return_index=True)
        edges = pa.array(np.append(starts, len(order)), pa.int32())
        lists = [pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (a, b, v)]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(np.full(len(parts), kind), pa.int32()), *lists],
                                          names=["part", "kind", "a", "b", "v"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if rows and size >= rows:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    return pack


def _columns(pieces: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*pieces)]


def _narrow(values: np.ndarray, *kinds: type) -> np.ndarray:
    """A copy in the first of these types that holds every value exactly."""
    with np.errstate(all="ignore"):
        for kind in kinds:
            small = values.astype(kind)
            if (small == values).all():
                return small
    return values.copy()


def _blocks(batches: Iterator[pa.RecordBatch]) -> dict[int, dict[int, list]]:
    """By part and kind, the arrays of the packed rows."""
    blocks = defaultdict(lambda: defaultdict(list))
    for batch in batches:
        lists = [batch.column(i) for i in (2, 3, 4)]
        for row, (part, kind) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
            a, b, v = (x[row].values.to_numpy() for x in lists)
            blocks[part][kind].append((_narrow(a, np.int32), _narrow(b, np.int32), _narrow(v, np.int16, np.float32)))
    return blocks


def _places(names: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in the sorted ``names``, which hold them all."""
    places = np.empty(len(values), dtype=np.int32)
    for at in range(0, len(values), ROWS_OUT):
        places[at:at + ROWS_OUT] = np.searchsorted(names, values[at:at + ROWS_OUT])
    return places


def _reach(codes: int, by_code: np.ndarray, ratings: np.ndarray, tops: np.ndarray, least: float) -> int:
    """The number of leading items whose score can still be ``least``.

    ``by_code`` holds each item's greatest count, falling, and ``tops`` that of each rated item. No count exceeds either,
    so an item's score is at most the sum of rating x the smaller of both over the positive ratings.
    """
    if least <= 0:
        return codes
    order = np.argsort(tops)
    tops, gains = tops[order], np.maximum(ratings[order], 0.0)
    below = np.cumsum(gains * tops) - gains * tops
    above = np.cumsum(gains[::-1])[::-1]
    at = np.searchsorted(below + above * tops, least)
    if at == len(tops):
        return 0
    return int(np.searchsorted(-by_code, -(least - below[at]) / above[at] * (1 - 1e-9), side="right"))


class _Strip:
    """The matrix cells of some items, grouped by the other item, which a user rated. Items with the greatest counts come first."""

    def __init__(self, pieces: list[tuple[np.ndarray, ...]]):
        via, js, ns = _columns(pieces)
        pieces.clear()
        self.names, self.items = np.unique(via), np.unique(js)
        self.width = len(self.items)
        codes = _places(self.items, js)
        self.peaks = np.zeros(self.width)
        np.maximum.at(self.peaks, codes, ns)
        order = np.lexsort((self.items, -self.peaks))
        place = np.empty(self.width, dtype=np.int32)
        place[order] = np.arange(self.width)
        self.items, self.peaks, codes = self.items[order], self.peaks[order], place[codes]
        self.keys = _places(self.names, via).astype(np.int64)
        del via, js
        self.keys *= self.width
        self.keys += codes
        order = np.argsort(self.keys)
        self.keys, self.codes, self.ns = self.keys[order], codes[order], ns[order]
        self.starts = np.searchsorted(self.keys, np.arange(len(self.names) + 1) * self.width)
        self.row_peaks = np.maximum.reduceat(self.ns, self.starts[:-1]).astype(np.float64)
        self.positive = bool((ns > 0).all())

    def rows(self, rated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each rated item, and whether it has one."""
        rows = np.minimum(np.searchsorted(self.names, rated), len(self.names) - 1)
        return rows, self.names[rows] == rated

    def leaders(self) -> tuple[np.ndarray, ...]:
        """The cells of the first items."""
        first = np.flatnonzero(self.codes < SEED_ITEMS)
        return self.names[self.keys[first] // self.width], self.items[self.codes[first]], self.ns[first]

    def add(self, rows: np.ndarray, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """The sums of rating x count for the first ``reach`` items, and which of them have one."""
        starts = self.starts[rows]
        ends = self.starts[rows + 1] if reach == self.width else np.searchsorted(self.keys, rows * self.width + reach)
        total, seen = np.zeros(reach), np.zeros(reach, dtype=bool)
        for at in range(0, len(values), ITEMS_AT_ONCE):
            some = slice(at, at + ITEMS_AT_ONCE)
            cells = [slice(*x) for x in zip(starts[some].tolist(), ends[some].tolist())]
            hit = np.concatenate([self.codes[c] for c in cells])
            weights = np.concatenate([self.ns[c] for c in cells]) * np.repeat(values[some], ends[some] - starts[some])
            sums = np.bincount(hit, weights, reach)
            total += sums
            seen |= sums > 0 if self.positive and (values[some] > 0).all() else np.bincount(hit, minlength=reach) > 0
        return total, seen


def _least(leaders: tuple[np.ndarray, ...], edges: np.ndarray, rated: np.ndarray, ratings: np.ndarray, n: int,
           exclude_rated: bool) -> np.ndarray:
    """For each user, a score that n of the leaders' items reach, or minus infinity. ``edges`` has where each user's ratings start."""
    via, js, ns = leaders
    names, items = np.unique(via), np.unique(js)
    counts = np.zeros((len(names) + 1, len(items)))  # the last row is for items without a cell
    counts[np.searchsorted(names, via), np.searchsorted(items, js)] = ns
    least = np.full(len(edges) - 1, -np.inf)
    if len(items) < n:
        return least
    rows = np.minimum(np.searchsorted(names, rated), len(names) - 1)
    rows[names[rows] != rated] = len(names)
    for first in range(0, len(least), USERS_AT_ONCE):
        bounds = edges[first:first + USERS_AT_ONCE + 1]
        here = slice(bounds[0], bounds[-1])
        cells, starts = counts[rows[here]], bounds[:-1] - bounds[0]
        sums = np.add.reduceat(cells * ratings[here, None], starts)
        sums[~np.logical_or.reduceat(cells != 0, starts)] = -np.inf
        if exclude_rated:
            place = np.minimum(np.searchsorted(items, rated[here]), len(items) - 1)
            own = np.flatnonzero(items[place] == rated[here])
            sums[np.searchsorted(starts, own, side="right") - 1, place[own]] = -np.inf
        least[first:first + USERS_AT_ONCE] = np.partition(sums, -n, axis=1)[:, -n]
    return least - 1e-9 * np.abs(least)  # another order of adding may round differently


def _block(held: dict[int, list], n: int | None, exclude_rated: bool, prune: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """(users, items, scores) of one user after the other."""
    strip = _Strip(held.pop(CELLS))
    prune = prune and n is not None
    if prune:
        leaders = _columns(held.pop(LEADERS)) if held[LEADERS] else strip.leaders()
    for users, rated, ratings in held.pop(RATINGS):
        ratings = ratings.astype(np.float64)
        rows, known = strip.rows(rated)
        edges = np.append(np.flatnonzero(np.diff(users, prepend=users[:1] - 1)), len(users))
        least = _least(leaders, edges, rated, ratings, n, exclude_rated).tolist() if prune else [-np.inf] * len(edges)
        for start, end, enough in zip(edges[:-1].tolist(), edges[1:].tolist(), least):
            here = known[start:end]
            mine, values = rows[start:end][here], ratings[start:end][here]
            if not len(mine):
                continue
            reach = _reach(strip.width, strip.peaks, values, strip.row_peaks[mine], enough) if strip.positive else strip.width
            if not reach:
                continue
            total, seen = strip.add(mine, values, reach)
            found = np.flatnonzero(seen & (total >= enough))
            ids, sums = strip.items[found], total[found]
            if exclude_rated:
                new = ~np.isin(ids, rated[start:end])
                ids, sums = ids[new], sums[new]
            if n is not None and len(sums) > n:
                near = sums >= np.partition(sums, -n)[-n]
                ids, sums = ids[near], sums[near]
                best = np.lexsort((ids, -sums))[:n]
                ids, sums = ids[best], sums[best]
            if len(ids):
                yield np.full(len(ids), users[start]), ids, sums


def block_scorer(n: int | None = None, exclude_rated: bool = False,
                 prune: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from the packed rows of whole blocks to (user_id, item_id, score).

    ``part`` names the block. Its ``CELLS`` are (item, neighbor, count), its ``RATINGS`` (user, item, rating), and
    a packed row of ratings holds all of its users' ratings.
    With ``n``, only each user's n best items of the block leave the task,
    ties to the smaller item. ``prune`` then leaves out items that can't reach what n others score. These are
    sought among ``LEADERS``, the cells of a few neighbors that score high for most users, or else in the block.
    """
    def table(pieces: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        users, items, sums = _columns(pieces)
        return pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), pa.array(items, pa.int64()), pa.array(sums)],
                                          names=["user_id", "item_id", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(batches)
        while blocks:
            _, held = blocks.popitem()
            if not (held[CELLS] and held[RATINGS]):
                continue
            out, size = [], 0
            for piece in _block(held, n, exclude_rated, prune):
                out.append(piece)
                size += len(piece[0])
                if size >= ROWS_OUT:
                    yield table(out)
                    out, size = [], 0
            if out:
                yield table(out)

    return score
