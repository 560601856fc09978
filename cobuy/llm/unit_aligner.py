"""Byte alignment of two tokenizations, worked out once for each distinct stretch of text.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a
sentencepiece BPE that puts a space before every text. Neither has tokens in which white space follows
another character. So a text falls into units that can be encoded alone: white space that
begins with a space, and all up to the next space after a word. White space at the very end stays with the unit before it.
Units are held without the space that they begin with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from cobuy.llm.byte_bpe import SPLIT
from cobuy.llm.word_ids import BYTE_MARKS

REMEMBERED = 250_000
UNIT = re.compile(r" (\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s*\Z)")
#: Where this occurs, a space doesn't simply part two units.
UNEVEN = re.compile(r"\A |\s | \s*\Z")


def units_of(text: str) -> list[str]:
    """The units of a text with a space before it; none for an empty text."""
    if not text:
        return []
    return UNIT.findall(f" {text}") if UNEVEN.search(text) else text.split(" ")


class Aligned(NamedTuple):
    """``groups`` writes ``first ids|second ids;`` for the shortest runs of tokens that start and end together.

    ``links`` holds first id << 32 | second id for every two tokens that share a byte, 64 bits each.
    """

    groups: bytes
    links: bytes
    sizes: bytes  # how many tokens of either kind, groups and links, 32 bits each


class UnitAligner:
    def __init__(self, first_file: str, second_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        first = Tokenizer.from_file(first_file)
        self.second = SentencePieceProcessor(model_file=second_file)
        byte_of = {chr(mark): byte for byte, mark in BYTE_MARKS.items()}
        entries = map(first.id_to_token, range(first.get_vocab_size(with_added_tokens=False)))
        self.first_bytes = [bytes(byte_of.get(c, 0) for c in entry) for entry in entries]
        # ids follow the order of the merges, so they serve as ranks for a faster encoder
        ranks = {entry: i for i, entry in enumerate(self.first_bytes)}
        self.first = Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        sample = " Don't encode 1234 ünlike   this...\n\n\t ✓<|x|> twoWords"
        if self.first.encode_ordinary(sample) != first.encode(sample, add_special_tokens=False).ids:
            raise ValueError("the first tokenizer is no byte-level BPE whose ids follow its merges")
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the second tokenizer has pieces that span words")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(b) for b in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        #: each id followed by a comma or by what ends its side of a group; those of the second tokenizer after those of the first
        self.written = [f"{i}{mark}".encode() for table, close in zip(self.sizes, "|;") for i in range(len(table)) for mark in ("," + close)]
        self.recent: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def align(self, units: list[str]) -> list[Aligned | None]:
        """The alignment of each unit; None where either tokenizer doesn't give back its bytes."""
        if len(self.recent) > REMEMBERED:  # of two generations, the older goes
            self.older, self.recent = self.recent, {}
        new, ending = [], []
        for unit in units:
            if unit not in self.recent:
                if unit in self.older:
                    self.recent[unit] = self.older[unit]
                else:
                    (ending if unit[-1:].isspace() or not unit else new).append(unit)
        for part in (own[i:i + 5000] for own in (new, ending) for i in range(0, len(own), 5000)):
            firsts = self._encode_first(part)
            seconds = self.second.encode(part, num_threads=1)
            given = lambda table, ids: b"".join(map(table.__getitem__, ids))
            if not given(self.first_bytes, chain(*firsts)) == given(self.second_bytes, chain(*seconds)) == " ".join(["", *part]).encode():
                for unit, first, second in zip(part, firsts, seconds):
                    if not given(self.first_bytes, first) == given(self.second_bytes, second) == f" {unit}".encode():
                        self.recent[unit] = None
                        first.clear()
                        second.clear()
            self.recent.update((unit, found) for unit, found in zip(part, self._link(firsts, seconds)) if unit not in self.recent)
        return [self.recent[unit] for unit in units]

    def _encode_first(self, part: list[str]) -> list[list[int]]:
        """The first tokenizer's ids of each unit. They are encoded as one text, unless white space at their ends would run together."""
        if part[0][-1:].isspace() or not part[0]:
            return [self.first.encode_ordinary(f" {unit}") for unit in part]
        ids = self.first.encode_ordinary(" ".join(["", *part]))
        ends = np.cumsum([len(unit.encode()) + 1 for unit in part])
        bounds = np.searchsorted(np.cumsum(self.sizes[0][ids]), ends, side="right").tolist()
        return [ids[a:b] for a, b in zip([0, *bounds], bounds)]

    def _link(self, firsts: list[list[int]], seconds: list[list[int]]) -> Iterator[Aligned]:
        """Align the tokens of many units, laid end to end."""
        counts = [np.fromiter(map(len, own), np.int64, len(own)) for own in (firsts, seconds)]
        ids = [np.fromiter(chain.from_iterable(own), np.int64, n.sum()) for own, n in zip((firsts, seconds), counts)]
        sizes = [table[own] for table, own in zip(self.sizes, ids)]
        ends = [np.cumsum(own) for own in sizes]
        closes = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        groups = [np.cumsum(own) - own for own in closes]

        # a group's second ids are written after its first ids
        written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        written[np.arange(len(ids[0])) + np.searchsorted(groups[1], groups[0])] = 2 * ids[0] + closes[0]
        written[np.arange(len(ids[1])) + np.searchsorted(groups[0], groups[1], side="right")] = 2 * (ids[1] + len(self.sizes[0])) + closes[1]
        texts = [self.written[i] for i in written.tolist()]

        # a token is linked to the others from the one that holds its first byte to the one that holds its last
        low = np.searchsorted(ends[1], ends[0] - sizes[0], side="right")
        shared = np.searchsorted(ends[1] - sizes[1], ends[0]) - low
        others = np.repeat(low - (np.cumsum(shared) - shared), shared) + np.arange(shared.sum())
        links = (np.repeat(ids[0], shared) << 32 | ids[1][others]).tobytes()

        bounds = [np.concatenate(([0], np.cumsum(n))) for n in counts]
        link_bounds = np.concatenate(([0], np.cumsum(shared)))[bounds[0]]
        n_groups = np.diff(np.concatenate(([0], np.cumsum(closes[0])))[bounds[0]])
        measures = np.stack([*counts, n_groups, np.diff(link_bounds)], axis=1).astype(np.uint32).tobytes()
        both, link_bounds = (bounds[0] + bounds[1]).tolist(), (8 * link_bounds).tolist()
        for i in range(len(firsts)):
            yield Aligned(b"".join(texts[both[i]:both[i + 1]]), links[link_bounds[i]:link_bounds[i + 1]], measures[16 * i:16 * i + 16])


@lru_cache(maxsize=1)
def unit_aligner(first_file: str, second_file: str) -> UnitAligner:
    """The worker's aligner for these files, kept from task to task."""
    return UnitAligner(first_file, second_file)
