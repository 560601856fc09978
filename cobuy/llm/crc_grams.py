"""CRC-32 of every word n-gram of many texts from one scan of their bytes.

A CRC is linear over GF(2): appending m bytes to a text shifts its CRC by 8m places, and
what the new bytes add doesn't depend on the text. So crc(B) = crc(AB) xor shift(crc(A), len(B)),
and the running CRCs at the word boundaries give the CRC of any stretch between them.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, chain
from zlib import crc32

import numpy as np

#: What a byte of a text becomes: A-Z lower case, ASCII other than letters and digits a space.
NORMAL = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_DIGIT = 6  # bits of a length that one table covers


def _apply(tables: np.ndarray, crcs: np.ndarray, first: np.ndarray | int = 0) -> np.ndarray:
    """Look each byte of ``crcs`` up in its own 256 entries of ``tables``, from ``first`` on, and combine them."""
    out = tables[first + (crcs & 255)]
    for byte in range(1, 4):
        out ^= tables[first + (256 * byte + (crcs >> 8 * byte & 255))]
    return out


def _shift_tables(levels: int) -> list[np.ndarray]:
    """By level l: for each digit d, the 4 x 256 entries that shift a CRC by d * 64^l bytes."""
    same = np.concatenate([np.arange(256) << 8 * byte for byte in range(4)])
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)])  # what a byte adds
    step = same >> 8 ^ one[same & 255]
    tables = []
    for _ in range(levels):
        level = [same]
        for _ in range((1 << _DIGIT) - 1):
            level.append(_apply(step, level[-1]))
        tables.append(np.concatenate(level))
        step = _apply(step, level[-1])
    return tables


_TABLES = _shift_tables(6)  # for stretches of up to 64^6 bytes


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``crcs`` as they continue over ``lengths`` further bytes, without what these bytes add."""
    for tables in _TABLES:
        crcs = _apply(tables, crcs, (lengths & ((1 << _DIGIT) - 1)) << 10)
        lengths = lengths >> _DIGIT
        if not lengths.any():
            break
    return crcs


class RunningCrcs:
    """Running CRCs over the words of texts, lower-cased and joined by single spaces."""

    def __init__(self, texts: Iterable[bytes]):
        by_text = [t.translate(NORMAL).split() for t in texts]
        words = list(chain.from_iterable(by_text))
        self.counts = np.fromiter(map(len, by_text), np.int64, len(by_text))
        running = accumulate([b" " + w for w in words], lambda crc, word: crc32(word, crc), initial=0)
        #: before the first word and after each word; and how many bytes lie before that place
        self.crcs = np.fromiter(running, np.int64, len(words) + 1)
        self.places = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)))
        #: after the space before each word
        self.starts = shift(self.crcs[:-1], np.int64(1)) ^ crc32(b" ")

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """CRC-32 of each run of ``size`` words of one text, joined by single spaces, and the number of its text."""
        texts = np.repeat(np.arange(len(self.counts)), self.counts)
        first = np.arange(max(0, len(texts) - size + 1))
        first = first[texts[first] == texts[first + size - 1]]
        last = first + size
        return self.crcs[last] ^ shift(self.starts[first], self.places[last] - self.places[first] - 1), texts[first]
