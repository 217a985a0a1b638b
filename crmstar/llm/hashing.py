"""Hashes of words and of runs of words, computed for a whole text at once.

A run's hash is a polynomial over its words' 64-bit hashes, taken from one
cumulative sum, so hashing all runs of a text costs the same for any length.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for factor in (_BASE, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0, 1, ... of the base and of its inverse, count of each at least."""
    return _powers(max(1 << 12, 1 << count.bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all bits, one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words; empty if there are fewer words."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    up, down = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mixed((total[length:] - total[:count]) * down[:count])
