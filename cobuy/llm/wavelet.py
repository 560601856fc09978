"""A wavelet matrix: a sequence of ids as bit planes that answer access, rank and select.

Plane by plane, from the highest bit down, the sequence is split into the ids
whose bit is 0, kept in order, and then those whose bit is 1. Counts of ones at
regular places make rank fast, and select searches them.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """``planes``: packed bits by level; ``zeros``: ids with a 0 bit by level; ``ones``: ones before each block."""

    def __init__(self, size: int, planes: np.ndarray, zeros: np.ndarray, ones: np.ndarray):
        self.size, self.planes, self.zeros, self.ones = size, planes, zeros, ones
        self.levels = len(zeros)

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        width = -(-len(ids) // BLOCK) * BLOCK // 8
        planes, zeros = np.zeros((levels, width), np.uint8), np.zeros(levels, np.int64)
        order = ids
        for level in range(levels):
            bits = ((order >> np.uint32(levels - 1 - level)) & np.uint32(1)).astype(bool)
            packed = np.packbits(bits)
            planes[level, :len(packed)] = packed
            low = np.flatnonzero(~bits)  # much faster to gather by than the mask itself
            zeros[level] = len(low)
            order = np.concatenate((order[low], order[np.flatnonzero(bits)]))
        counts = np.bitwise_count(planes).reshape(levels, -1, BLOCK // 8).sum(axis=2, dtype=np.int64)
        ones = np.concatenate((np.zeros((levels, 1), np.int64), np.cumsum(counts, axis=1)), axis=1).astype(np.uint32)
        return cls(len(ids), planes, zeros, ones)

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.levels, *self.zeros], np.int64)
        return head.tobytes() + self.ones.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        size, levels = (int(x) for x in np.frombuffer(data, np.int64, 2))
        zeros, blocks = np.frombuffer(data, np.int64, levels, 16), -(-size // BLOCK)
        at = 16 + 8 * levels
        ones = np.frombuffer(data, np.uint32, levels * (blocks + 1), at).reshape(levels, blocks + 1)
        planes = np.frombuffer(data, np.uint8, levels * blocks * BLOCK // 8, at + ones.nbytes).reshape(levels, -1)
        return cls(size, planes, zeros, ones)

    def _bit(self, level: int, place: int) -> int:
        return int(self.planes[level, place >> 3]) >> (7 - (place & 7)) & 1

    def _ones_before(self, level: int, place: int) -> int:
        block = place // BLOCK
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8:(place + 7) // 8])[:place - block * BLOCK]
        return int(self.ones[level, block]) + int(bits.sum())

    def access(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level in range(self.levels):
            bit, before = self._bit(level, place), self._ones_before(level, place)
            found = 2 * found + bit
            place = int(self.zeros[level]) + before if bit else place - before
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the lowest level keeps the occurrences of ``token`` before ``end``."""
        low, high = 0, end
        for level in range(self.levels):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            if token >> (self.levels - 1 - level) & 1:
                low, high = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before place ``end``."""
        if token >> self.levels:
            return 0
        low, high = self._range(token, end)
        return high - low

    def count(self, token: int) -> int:
        return self.rank(token, self.size)

    def select(self, token: int, number: int) -> int:
        """The place of occurrence ``number`` (from 0) of ``token``."""
        low, high = self._range(token, self.size) if not token >> self.levels else (0, 0)
        if not 0 <= number < high - low:
            raise IndexError(f"token {token} has no occurrence {number}")
        place = low + number
        for level in reversed(range(self.levels)):
            bit = token >> (self.levels - 1 - level) & 1
            place = self._find(level, bit, place - int(self.zeros[level]) * bit)
        return place

    def _find(self, level: int, bit: int, number: int) -> int:
        """The place of bit ``number`` (from 0) that equals ``bit``."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, number, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[number - before[block]])

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the splits from the lowest level up."""
        order = np.zeros(self.size, np.uint32)
        for level in reversed(range(self.levels)):
            bits = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            merged = np.empty(self.size, np.uint32)
            merged[np.flatnonzero(~bits)] = order[:self.zeros[level]]
            merged[np.flatnonzero(bits)] = order[self.zeros[level]:] | np.uint32(1 << (self.levels - 1 - level))
            order = merged
        return order
