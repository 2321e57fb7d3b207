"""Wavelet matrix over token ids: succinct bit planes with rank and select.

Level ``k`` stores bit ``k`` (most significant first) of every id, after the
ids were stably split by all earlier bits, zeros first. The planes take as many
bits as the ids themselves; beside them lies one running count per 512 bits,
a sixteenth of their size. Access, counting and occurrence lookup each cost one
rank or select per level, for any number of positions at once. Decoding all ids
needs the planes alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def build(ids: np.ndarray, n_bits: int) -> tuple[bytes, bytes]:
    """The packed planes of ``ids``, one after the other, and the ones before each block of every plane."""
    ids = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
    blocks = -(-len(ids) // BLOCK)
    planes = np.zeros((n_bits, blocks * BLOCK // 8), np.uint8)
    before = np.zeros((n_bits, blocks + 1), np.uint32)
    for level in range(n_bits):
        ones = (ids >> ids.dtype.type(n_bits - 1 - level)) & ids.dtype.type(1) != 0
        packed = np.packbits(ones)
        planes[level, : len(packed)] = packed
        np.cumsum(np.bitwise_count(planes[level].view(np.uint64)).reshape(blocks, BLOCK // 64).sum(axis=1), out=before[level, 1:])
        ids = np.concatenate([ids[~ones], ids[ones]])
    return planes.tobytes(), before.tobytes()


class WaveletMatrix:
    """Read access to ``n`` ids of ``n_bits`` bits; without ``before`` they can only be decoded."""

    def __init__(self, planes: bytes, before: bytes | None, n: int, n_bits: int):
        self.n, self.n_bits = n, n_bits
        self.planes = np.frombuffer(planes, np.uint8).reshape(n_bits, -(-n // BLOCK) * BLOCK // 8)
        self.words = self.planes.view(">u8")
        if before is not None:
            self.before = np.frombuffer(before, np.uint32).reshape(n_bits, -1).astype(np.int64)
            self.zeros = n - self.before[:, -1]

    def _ones(self, level: int, ends: np.ndarray) -> np.ndarray:
        """Ones among the first ``end`` bits of a level, for each of ``ends``."""
        words, at = self.words[level], ends // 64
        found = self.before[level, ends // BLOCK]
        for back in range(1, BLOCK // 64):  # whole words since the block began
            found = found + np.where(at % (BLOCK // 64) >= back, np.bitwise_count(words[at - back]), 0)
        last = words[np.minimum(at, len(words) - 1)].astype(np.uint64)
        return found + np.bitwise_count(last >> np.uint64(1) >> (63 - ends % 64).astype(np.uint64))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``."""
        at = np.asarray(positions, np.int64)
        if len(at) and not 0 <= at.min() <= at.max() < self.n:
            raise IndexError(f"positions from {at.min()} to {at.max()} among {self.n} ids")
        values = np.zeros(len(at), np.uint32)
        for level in range(self.n_bits if len(at) else 0):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) > ones
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            values = values << np.uint32(1) | bit
        return values

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie below the last level."""
        bounds = np.array([0, end], np.int64)
        if value >> self.n_bits or not self.n:
            return 0, 0
        for level in range(self.n_bits):
            ones = self._ones(level, bounds)
            bounds = self.zeros[level] + ones if value >> (self.n_bits - 1 - level) & 1 else bounds - ones
        return int(bounds[0]), int(bounds[1])

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (default: anywhere)."""
        lo, hi = self._range(value, self.n if end is None else end)
        return hi - lo

    def occurrences(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending."""
        at = np.arange(*self._range(value, self.n))
        for level in range(self.n_bits - 1 if len(at) else -1, -1, -1):
            one = value >> (self.n_bits - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``."""
        lo, hi = self._range(value, self.n)
        if not 0 <= k < hi - lo:
            raise IndexError(k)
        at = np.array([lo + k])
        for level in range(self.n_bits - 1, -1, -1):
            one = value >> (self.n_bits - 1 - level) & 1
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return int(at[0])

    def _select(self, level: int, bit: int, ks: np.ndarray) -> np.ndarray:
        """Positions of the ``ks``-th bits of the given kind in a level; only their blocks are unpacked."""
        before = self.before[level] if bit else np.arange(len(self.before[level])) * BLOCK - self.before[level]
        blocks, place = np.unique(np.searchsorted(before, ks, side="right") - 1, return_inverse=True)
        bits = np.unpackbits(self.planes[level].reshape(-1, BLOCK // 8)[blocks], axis=1) == bit
        row, column = np.nonzero(bits)
        firsts = np.searchsorted(row, np.arange(len(blocks)))
        found = firsts[place] + ks - before[blocks[place]]
        return blocks[row[found]] * BLOCK + column[found]

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the splits from the last level up."""
        values = np.zeros(self.n, np.uint16 if self.n_bits <= 16 else np.uint32)
        for level in range(self.n_bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n).view(bool)
            zeros = self.n - int(np.count_nonzero(ones))
            before = np.empty_like(values)
            before[~ones] = values[:zeros]
            before[ones] = values[zeros:] | values.dtype.type(1 << (self.n_bits - 1 - level))
            values = before
        return values.astype(np.uint32)
