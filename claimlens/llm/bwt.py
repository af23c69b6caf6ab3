"""Merging Burrows-Wheeler transforms of string collections by interleave refinement."""

from __future__ import annotations

import numpy as np

END = 0                                 # closes each string; a byte b is the symbol b + 1
BLOCK = 8                               # symbols handled at once; they fill 64 bits


def transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a small collection of UTF-8 strings, and the ``BLOCK`` symbols before each.

    Strings are closed with ``END`` and read as rings, so every suffix has predecessors.
    Each step sorts by as many neighbouring ranks as 64 bits hold, which multiplies the
    compared length, until no further suffixes differ.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\xff".join([*strings, b""]), np.uint8) + np.uint8(1)     # 0xFF never occurs in UTF-8
    ahead = np.arange(1, len(symbols) + 1)
    ahead[ends - 1] = ends - sizes                       # after the end of a ring comes its start
    block = symbols.astype(np.uint64)
    for bits in (8, 16, 32):
        block, ahead = block << np.uint64(bits) | block[ahead], ahead[ahead]
    before = np.empty_like(block)
    before[ahead] = block
    rank, classes = np.unique(block, return_inverse=True)[1], 0
    bits = len(rank).bit_length()
    while classes < rank.max() + 1 < len(rank):
        classes, several, at = rank.max() + 1, rank.astype(np.uint64), ahead
        for _ in range(64 // bits - 1):
            several, at = several << np.uint64(bits) | rank.astype(np.uint64)[at], ahead[at]
        rank, ahead = np.unique(several, return_inverse=True)[1], at
    order = np.argsort(rank, kind="stable")              # equal rings stay in string order
    return order, before[order]


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted suffixes of several collections by their first ``depth`` symbols.

    Returns, for each place of the merged order, the collection whose next suffix stands
    there, and the number of its interval: suffixes in one interval share ``depth`` symbols.
    Each round puts a block of symbols in front of every suffix and deals the suffixes out by
    it, keeping their order; so the order becomes right a block deeper, and an interval splits
    where blocks or the previous intervals differ.  If ``depth`` is no multiple of ``BLOCK``,
    the first round takes only the rest, the symbols next to each suffix.
    """
    ends = np.cumsum([len(t) for t in transforms])
    numbers = np.arange(len(transforms), dtype=np.min_scalar_type(len(transforms)))
    source = np.repeat(numbers, np.diff(ends, prepend=0))
    interval = np.zeros(len(source), np.int32)
    symbols = np.concatenate(transforms)

    def deal(blocks: np.ndarray, rounds: int) -> None:
        nonlocal source
        kinds, number = np.unique(blocks, return_inverse=True)
        number = number.astype(np.uint16 if len(kinds) <= 1 << 16 else np.uint32)   # 16 bits: a radix sort
        before = np.empty_like(number)
        for _ in range(rounds):
            for i, some in enumerate(np.split(number, ends[:-1])):
                before[np.flatnonzero(source == i)] = some
            order = np.argsort(before, kind="stable")
            source, previous, block = source[order], interval[order], before[order]
            splits = (block[1:] != block[:-1]) | (previous[1:] != previous[:-1])
            interval[0] = 0
            np.cumsum(splits, out=interval[1:])

    if depth % BLOCK:
        deal(symbols & np.uint64((1 << 8 * (depth % BLOCK)) - 1), 1)
    deal(symbols, depth // BLOCK)
    return source, interval


def repeated_starts(shards: list[list[bytes]], length: int) -> list[list[np.ndarray]]:
    """For each string of each shard, whether the ``length`` bytes from each start
    occur at any other start in any shard."""
    built = [transform(strings) for strings in shards]
    source, interval = merge([before for _, before in built], length)
    counts = np.bincount(interval)
    result = []
    for number, (strings, (order, _)) in enumerate(zip(shards, built)):
        twice = np.empty(len(order), bool)
        twice[order] = counts[interval[source == number]] > 1
        ends = np.cumsum([len(s) + 1 for s in strings])
        result.append([twice[end - len(s) - 1:end - length] for s, end in zip(strings, ends)])
    return result
