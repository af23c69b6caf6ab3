"""A minimal perfect hash with arrays beside it, for sets that are looked up only."""

from __future__ import annotations

import numpy as np

LEVELS = 32
STEP = np.uint64(0x9E3779B97F4A7C15)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys + STEP * np.uint64(level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct 64-bit keys 0 to n - 1 without storing them.

    Each level is a bit array: keys that hash to a bit alone set it and leave, the others
    go to the next level.  A key's number is the count of set bits before its own.
    Other keys get some number too; a fingerprint array tells them apart.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0] + [int(bits.sum()) for bits in levels])
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == LEVELS:
                raise ValueError("keys are not distinct")
            size = max(8, len(keys) * 3 // 2)
            places = _places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that are not in the set."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = _places(keys[open_], level, len(bits))
            hit = bits[places]
            found[open_[hit]] = self.before[level] + ranks[places[hit]]
            open_ = open_[~hit]
        return found

    def to_bytes(self) -> tuple[list[int], bytes]:
        return [len(bits) for bits in self.levels], b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, sizes: list[int], data: bytes) -> PerfectHash:
        packed, at, levels = np.frombuffer(data, np.uint8), 0, []
        for size in sizes:
            end = at + (size + 7) // 8
            levels.append(np.unpackbits(packed[at:end], count=size).astype(bool))
            at = end
        return cls(levels)
