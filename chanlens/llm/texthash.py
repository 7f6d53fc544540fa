"""Hashes of all stretches of a text from one pass over its bytes.

With H[i] the sum of the first i byte values times rising powers of an odd
base (all modulo 2^64), any stretch's hash is a difference of two sums times
an inverse power. numpy then hashes every window, of any length, at once.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 5
INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWERED = VALUES.copy()
LOWERED[65:91] = VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for k, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


class TextHash:
    """Hashes of stretches of ``data``; ``lower`` takes A-Z as a-z."""

    def __init__(self, data: bytes, lower: bool = False):
        self.data = np.frombuffer(data, dtype=np.uint8)
        power, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((LOWERED if lower else VALUES)[self.data] * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """An unmixed hash of every stretch of ``length`` bytes; its upper bits are the good ones."""
        n = len(self.data) - length + 1
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n]


def shingles(data: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, A-Z lower-cased.

    A text of fewer words has its whole sequence as one; without words, none.
    """
    text = TextHash(data, lower=True)
    word = np.concatenate(([False], ~IS_SPACE[text.data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    hashes = text.of(edges[::2], edges[1::2])
    run = min(words, len(hashes))
    total = np.full(len(hashes) - run + 1, run, dtype=np.uint64)
    for j in range(run):
        total = total * np.uint64(BASE) + hashes[j : len(hashes) - run + 1 + j]
    return np.unique(mix(total))
