"""A minimal perfect hash of 64-bit keys, for dense vectors with one place for each key.

Each level throws the keys that are left into twice as many places; a key that is alone in its
place is settled there, the others go on to the next level.  The place of a key is the number
of settled places before its own.  The keys themselves are kept in this order, so that keys
from outside the set are told apart.
"""

from __future__ import annotations

import numpy as np

from formsift.llm.texts import mix

_SPREAD = 2
_U = np.uint64


class PairIndex:
    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct."""
        self.levels: list[np.ndarray] = []   # bits of the settled places, packed
        self.before: list[np.ndarray] = []   # settled places before each byte of bits
        left, total = keys.astype(np.uint64), 0
        while len(left):
            size = -(-_SPREAD * len(left) // 8) * 8
            place = self._throw(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append(bits)
            self.before.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())
            left = left[~alone[place]]
        self.keys = np.empty(len(keys), np.uint64)
        self.keys[self._places(keys.astype(np.uint64))] = keys.astype(np.uint64)

    @staticmethod
    def _throw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % _U(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        rows = np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            place = self._throw(keys[rows], level, 8 * len(bits))
            byte, bit = bits[place >> 3], (place & 7).astype(np.uint8)
            here = (byte >> bit) & 1 == 1
            lower = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[rows[here]] = before[place[here] >> 3] + lower[here]
            rows = rows[~here]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys outside the set."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        keys = keys.astype(np.uint64)
        place = self._places(keys)
        return np.where(self.keys[place] == keys, place, -1)
