"""Word shingles of texts as numbers, and how much two texts share."""

from __future__ import annotations

import functools

import numpy as np

WORDS = 5
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
#: ASCII white space.
_GAPS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE, np.uint64)]), dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order."""
    data = np.frombuffer(text, np.uint8)
    gap = np.concatenate([[True], _GAPS[data], [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each byte weighs a power of the base by its distance from the word's start.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if place is None:
        return word_hashes(text[starts[0] :])
    letters = np.where(gap[1:-1], np.uint64(0), _byte_values()[data] * _powers(int(place.max()))[place])
    return mix(np.add.reduceat(letters, starts) + (ends - starts).astype(np.uint64))


def shingles(text: bytes, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words in ascending order, and how often each occurs.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes = word_hashes(text)
    width = min(width, len(hashes))
    if not width:
        return hashes, np.zeros(0, np.int64)
    joined = hashes[: len(hashes) - width + 1].copy()
    for k in range(1, width):
        joined = mix(joined * np.uint64(3) + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(joined, return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of shingles; 0 if both are empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(int(a[1].sum() + b[1].sum()) - shared, 1)
