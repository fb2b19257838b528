"""A cuckoo filter over 64-bit keys: a compact set that also forgets keys."""

from __future__ import annotations

import numpy as np

from conformant.llm.arrays import mix

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Answers "no" only for keys it doesn't hold; a "yes" is wrong for about 1 key in 8,000.

    Each key leaves a 16-bit print in one of two buckets of four slots. A print that finds both full pushes
    another one on to that one's second bucket. Only keys that were added may be removed.
    """

    def __init__(self, keys: int = 0, data: bytes | None = None) -> None:
        """An empty filter with room for ``keys`` keys, or the one that ``to_bytes`` gave ``data`` for."""
        if data is None:
            self.table = np.zeros((1 << max(4, int(keys / SLOTS / 0.8)).bit_length(), SLOTS), np.uint16)
        else:
            self.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's print and its two buckets."""
        hashed = mix(keys.astype(np.uint64))
        prints = (hashed >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        first = (hashed & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """For each key whether the filter may hold it."""
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys, each once; false if the filter is too full to take them all."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            bucket = buckets[0] if (self.table[buckets[0]] == 0).any() else buckets[1]
            for move in range(MAX_MOVES):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = (mark + move) % SLOTS
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket = int(self._other(np.array([bucket]), np.array([mark], np.uint16))[0])
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
