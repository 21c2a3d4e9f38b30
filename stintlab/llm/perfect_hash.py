"""A minimal perfect hash: numbers a known set of integers without gaps, by a few bits of memory for each."""

from __future__ import annotations

import numpy as np


def _scatter(keys: np.ndarray, level: int) -> np.ndarray:
    """Well-mixed 64-bit values of `keys`, other ones on every level."""
    x = keys.astype(np.uint64) + np.uint64(((level + 1) * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers distinct non-negative integers from 0 to one less than their count.

    Each level hashes the keys left over into twice as many places.  A key alone in its place is
    done, and its number is the rank of that place among all such places; the others go on to
    the next level.  Stored keys tell unknown integers from known ones.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        left, taken = keys.astype(np.int64), 0
        self.keys = np.empty(len(keys), np.int64)
        while len(left):
            place = (_scatter(left, len(self._levels)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            numbers = np.where(alone, taken + np.cumsum(alone) - 1, -1).astype(np.int32)
            self._levels.append(numbers)
            done = alone[place]
            self.keys[numbers[place[done]]] = left[done]
            left, taken = left[~done], taken + int(done.sum())

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each of `keys`, or -1 for one that is not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self._levels):
            if not len(left):
                break
            hit = numbers[(_scatter(keys[left], level) % np.uint64(len(numbers))).astype(np.int64)]
            found[left] = hit
            left = left[hit < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
