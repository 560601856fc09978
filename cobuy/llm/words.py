"""Words of whole texts as integer codes, worked on one bounded Arrow slice at a time.

A word is a run of characters other than ASCII white space. Texts stay whole:
a slice ends between two rows, so one very long text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as places in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts together hold at most ``max_bytes``, or a single text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def map_text_slices(df: DataFrame, make: Callable[[pa.RecordBatch], pa.RecordBatch], schema, column: str = "text") -> DataFrame:
    """``make`` applied to every slice of ``df``; its results form the rows of the new DataFrame."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, column):
                yield make(part)
        # the worker lives on, so it gives back what Arrow holds in reserve
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a slice; null counts as the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string starts (one more than strings), and the bytes of all of them."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset) if len(strings) else np.zeros(1, np.int32)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return bounds - bounds[0], data[bounds[0]:bounds[-1]]


def strings_from(bounds: np.ndarray, data: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The strings (or binary values) of ``kind`` that lie in ``data`` between ``bounds``, which count bytes."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    # white space at either end of a text leaves an empty string there
    keep = codes != pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    before = np.concatenate(([0], np.cumsum(keep)))
    return Words(codes[keep], before[np.concatenate(([0], ends))], encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near values end far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False).astype(np.uint64)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[starts])


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside a text, and the place of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + count]
    ends = np.repeat(starts[1:], np.diff(starts))[:count]
    places = np.flatnonzero(np.arange(size, count + size) <= ends)
    return mix(total[places]), places


def text_numbers(starts: np.ndarray) -> np.ndarray:
    """For each word, the number of its text in the slice."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
