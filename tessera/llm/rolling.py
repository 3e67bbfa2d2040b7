"""Hashes of all strings of one length in a buffer."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # any odd number
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        x = np.full(n, base, np.uint64)
        x[:1] = 1
        return np.multiply.accumulate(x)
    return of(_BASE), of(pow(_BASE, -1, 1 << 64))


def rolling_hashes(text: np.ndarray, length: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash of the ``length`` bytes from each position of ``text`` that has as many; equal strings hash alike."""
    up, down = table
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * up[:len(text)], dtype=np.uint64)])
    out = (sums[length:] - sums[:-length]) * down[:max(0, len(text) - length + 1)]
    out = (out ^ out >> np.uint64(32)) * _MIX
    return out ^ out >> np.uint64(29)
