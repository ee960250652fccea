"""64-bit hashes of words and of runs of consecutive words."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def hash_words(words: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words; none if there are fewer words."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for at in range(size):
        rolled = rolled * _FACTOR + hashes[at:at + count]
    return spread(rolled)


def spread(values: np.ndarray) -> np.ndarray:
    """Mix all bits of each value into all others, one to one."""
    values = (values ^ values >> np.uint64(30)) * _SPREAD
    values = (values ^ values >> np.uint64(27)) * _FACTOR
    return values ^ values >> np.uint64(31)
