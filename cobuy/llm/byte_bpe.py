"""Byte-level BPE over a corpus, each distinct word encoded once for all documents.

A text is cut before white space that follows other characters. The split pattern
always ends a match there, so each piece has the same ids wherever it stands. A
block of texts keeps its pieces as codes into its own dictionary. The dictionaries
are dealt by the hash of the word, so that all blocks' copies of a word meet in one
task, where it is encoded. The ids then return to their blocks, whose texts are put
together again by position.

Dictionaries travel as packed rows, one for each block and bucket, not as a row a
word. A frequent word is one entry in each block, so no task gets a hot word.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.word_ids import SLICE_BYTES
from cobuy.llm.words import string_buffers, strings_from, text_slices, texts_of

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 500_000
MOST_BUCKETS = 4096
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Last bytes of the white space beyond ASCII, as numbers of three bytes; those of two bytes stand alone.
_WIDE = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]
_NARROW = [0xC285, 0xC2A0]


@lru_cache(maxsize=1)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=load_ranks(path), special_tokens={})


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and where each text's begin (one more than texts)."""
    bounds, data = string_buffers(texts)
    space = _SPACE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last = data[cuts - 1].astype(np.int64) + (data[np.maximum(cuts - 2, 0)].astype(np.int64) << 8)
    wide = last + (data[np.maximum(cuts - 3, 0)].astype(np.int64) << 16)
    cuts = cuts[~(np.isin(last, _NARROW) | np.isin(wide, _WIDE))]
    filled = bounds[:-1][np.diff(bounds) > 0]
    begins = np.union1d(cuts, filled)
    return strings_from(np.append(begins, bounds[-1]), data, pa.string()), np.searchsorted(begins, bounds)


def _pack(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed string."""
    batch, out = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(packed: bytes) -> dict[str, pa.Array]:
    """The columns of one or more packed strings in a row."""
    source, found = pa.BufferReader(packed), {}
    while source.tell() < len(packed):
        stream = pa.ipc.open_stream(source)
        for batch in stream:
            found |= zip(batch.schema.names, batch.columns)
    return found


def _block(texts: pa.Array, buckets: int) -> tuple[str, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """A block's key, its codes, where each text's begin, its dictionary by bucket, and where each bucket begins."""
    pieces, starts = cut_pieces(texts)
    encoded = pieces.dictionary_encode()
    words = encoded.dictionary
    bucket = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    words = words.take(pa.array(order))
    key = hashlib.blake2b(digest_size=16)
    for buffer in words.buffers()[1:]:
        key.update(buffer or b"")
    return key.hexdigest(), place[encoded.indices.to_numpy(zero_copy_only=False)], starts, words, np.searchsorted(bucket[order], np.arange(buckets + 1))


def encode_bytes(docs: DataFrame, ranks: str, decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian unsigned 32-bit) of every row of ``docs``.

    ``ranks`` is the path of a rank file. Ids are those that the tiktoken library
    gives for the whole text, without special tokens. A null or empty text has
    none. ``decoded`` adds what :func:`decode_bytes` would, in the same task, so
    that the ids needn't travel to another one. ``docs`` is read twice and must yield the same rows in the same order,
    as stored tables do; otherwise the job fails and says so.
    """
    rows = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_BUCKETS)

    def parts(batches):
        return (p for b in batches for p in text_slices(b, max_bytes=SLICE_BYTES))

    def dictionaries(batches):
        for part in parts(batches):
            key, _, _, words, begins = _block(texts_of(part), buckets)
            filled = np.flatnonzero(np.diff(begins))
            packed = [_pack(words=words[begins[b]:begins[b + 1]]) for b in filled]
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(filled)), pa.array(filled, pa.int32()), pa.array(packed, pa.binary())], ["block", "bucket", "words"])
            pa.default_memory_pool().release_unused()

    def encode(batches):
        encoding, known = _encoding(ranks), {}
        for batch in batches:
            packed = []
            for words in batch.column("words"):
                if len(known) > REMEMBERED:
                    known.clear()
                found = []
                for word in _unpack(words.as_py())["words"].to_numpy(zero_copy_only=False).tolist():
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = array("I", encoding.encode_ordinary(word)).tobytes()
                    found.append(ids)
                sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
                packed.append(_pack(sizes=pa.array(sizes)) + _pack(ids=pa.array(np.frombuffer(b"".join(found), np.uint32))))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("bucket"), pa.array(packed, pa.binary())], ["block", "bucket", "ids"])

    def positions(batches):
        for part in parts(batches):
            key, codes, starts, _, _ = _block(texts_of(part), buckets)
            ends = pa.ListArray.from_arrays(pa.array([0, len(starts)], pa.int32()), pa.array(starts, pa.int64()))
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column("doc_id")]))
            yield pa.RecordBatch.from_arrays([pa.array([key]), ids, ends, pa.array([_pack(low=pa.array(codes & 255, pa.uint8()), middle=pa.array(codes >> 8 & 255, pa.uint8()), high=pa.array(codes >> 16, pa.int32()))], pa.binary())],
                                             ["block", "doc_ids", "starts", "codes"])

    def reassemble(batches):
        table = TokenBytes(ranks) if decoded else None
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            found = _join_ids(row.column("doc_ids").flatten(), row.column("starts").flatten().to_numpy(), row.column("codes")[0].as_py(), row.column("parts")[0].as_py())
            for part in text_slices(found, "ids", SLICE_BYTES):
                yield part.append_column("decoded", table.decode(part.column("ids"))) if table else part
            pa.default_memory_pool().release_unused()  # an idle worker would keep it

    encoded = rows.mapInArrow(dictionaries, "block string, bucket int, words binary").repartition(buckets, "bucket") \
        .mapInArrow(encode, "block string, bucket int, ids binary")
    whole = encoded.groupBy("block").agg(F.collect_list(F.struct("bucket", "ids")).alias("parts"))
    coded = rows.mapInArrow(positions, f"block string, doc_ids array<{kind}>, starts array<bigint>, codes binary")
    return coded.join(whole, "block", "left").mapInArrow(reassemble, f"doc_id {kind}, n_tokens bigint, ids binary" + ", decoded binary" * decoded)


def _join_ids(doc_ids: pa.Array, starts: np.ndarray, codes: bytes, parts: list[dict] | None) -> pa.RecordBatch:
    """The ids of a block's documents, from their codes and the encoded dictionary."""
    low, middle, high = (_unpack(codes)[part].to_numpy().astype(np.int32) for part in ("low", "middle", "high"))
    codes = low | middle << 8 | high << 16
    if parts is None and len(codes):
        raise ValueError("the documents changed between two reads; store them first")
    by_bucket = {p["bucket"]: p["ids"] for p in parts or []}  # equal blocks bring equal parts
    words = [_unpack(by_bucket[b]) for b in sorted(by_bucket)]
    sizes = np.concatenate([np.empty(0, np.int32), *(w["sizes"].to_numpy() for w in words)])
    flat = np.concatenate([np.empty(0, np.uint32), *(w["ids"].to_numpy() for w in words)])
    lengths = sizes[codes]
    ends = np.append(np.int32(0), np.cumsum(lengths, dtype=np.int32))
    places = np.repeat((np.cumsum(sizes, dtype=np.int32) - sizes)[codes] - ends[:-1], lengths)
    places += np.arange(len(places), dtype=np.int32)
    ids = flat[places]
    bounds = ends[starts]
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(bounds), pa.int64()), strings_from(4 * bounds, ids.astype(np.uint32), pa.binary())],
                                      ["doc_id", "n_tokens", "ids"])


class TokenBytes:
    """The table of the bytes that each token stands for."""

    def __init__(self, ranks: str):
        table = load_ranks(ranks)
        pieces = [b""] * (max(table.values(), default=-1) + 1)
        for token, number in table.items():
            pieces[number] = token
        self.sizes = np.array([len(p) for p in pieces], np.int32)
        self.begins, self.data = np.cumsum(self.sizes, dtype=np.int32) - self.sizes, np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text bytes of each row of ids; null ids count as none."""
        bounds, data = string_buffers(pc.fill_null(packed.cast(pa.binary()), b""))
        ids, bounds = data.copy().view(np.uint32), bounds // 4
        sizes = self.sizes[ids]
        ends = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
        places = np.repeat(self.begins[ids] - ends[:-1], sizes)
        places += np.arange(len(places), dtype=np.int32)
        return strings_from(ends[bounds], self.data[places], pa.binary())


def decode_bytes(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ``ids`` stand for.

    The table of token bytes is as large as the vocabulary, whatever the data.
    It therefore goes to every task, and the ids are looked up where they are.
    Null ids count as none.
    """
    def run(batches):
        table = TokenBytes(ranks)
        for part in (p for b in batches for p in text_slices(b, "ids", SLICE_BYTES)):
            yield part.append_column("decoded", table.decode(part.column("ids")))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded binary")
