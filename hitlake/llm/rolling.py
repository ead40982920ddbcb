"""Hashes of all byte windows of a text, and the anchors that windows agree on.

A window's hash depends on its bytes only, wherever they stand, so equal
windows of different texts meet when rows are grouped by hash.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; kept for the next power of two."""
    return _powers(base, 1 << max(12, int(size - 1).bit_length()))[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHash:
    """Hash of any range of one byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n + 1)[:n], out=self.sums[1:])
        self.inverse = powers(INVERSE, n + 1)

    def windows(self, size: int) -> np.ndarray:
        """Hash of each window of size bytes, by its start."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of width neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values
