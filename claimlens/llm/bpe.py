"""Byte-level BPE encoding and decoding with an existing vocabulary.

Words that some texts bring anew are encoded together: merges are replayed in rank order, one
per word at a time, on arrays that hold all words of the same number of tokens.

That takes quadratic time in the length of a word, so long ones go another way.  Instead of
replaying merges, a long word is covered left to right by the longest vocabulary
entry at each byte, found with an Aho-Corasick automaton (bytes are mapped to Latin-1
characters for it).  Two neighbouring tokens may stand side by side exactly if no merge
would ever cross their border; where that fails, the search backs up to the next shorter
entry.  Positions found to be dead ends are remembered, so the work stays linear in the
length of the word, and the outcome equals that of applying all merges in rank order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimlens.session import ship_package

# The vocabulary's published split pattern.  White space is spelt out as the Unicode
# property because regex engines differ in what \s covers.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
WORDS_KEPT = 200_000                # encoded words each Python worker remembers, besides those of the texts at hand
LONGEST_MERGED = 32                 # bytes of a word whose merges are replayed
SLICE = 1 << 20                     # characters of text that are encoded at once
NO_MERGE = np.iinfo(np.int32).max


class BytePairEncoder:
    """Encodes words (as Latin-1 images of their bytes) by vocabulary ranks."""

    def __init__(self, rank_file: bytes):
        import ahocorasick
        import regex

        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.text = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()
        self.byte_ranks = np.array([self.ranks[chr(byte)] for byte in range(256)], np.int32)
        merges = {self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        keys = np.fromiter(merges, np.int64, len(merges))
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], np.fromiter(merges.values(), np.int32, len(merges))[order]
        self.vocabulary = pa.array([self.text[rank].encode("latin-1") if rank in self.text else None
                                    for rank in range(max(self.text) + 1)], pa.binary())
        self.halves = cache(self._halves)
        self.fits = cache(self._fits)
        self.shorter = cache(self._shorter)
        self.words: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge forms ``token``; None for a single byte."""
        text = self.text[token]
        for i in range(1, len(text)):
            left, right = self.ranks.get(text[:i]), self.ranks.get(text[i:])
            if left is not None and right is not None and max(left, right) < token \
                    and self._fits(left, right, token):
                return left, right
        return None

    def _fits(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether no merge ranked below ``limit`` crosses the border of two neighbours.

        The merges that built both tokens are undone from the border outwards, latest
        first; a crossing merge counts if it comes before the one just undone.
        """
        while True:
            crossing = self.ranks.get(self.text[left] + self.text[right])
            if crossing is not None and crossing < limit:
                return False
            in_left, in_right = self.halves(left), self.halves(right)
            if in_left and (left > right or not in_right):
                limit, left = left, in_left[1]
            elif in_right:
                limit, right = right + 1, in_right[0]    # equal ranks merge leftmost first
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that is a proper prefix of ``token``."""
        text = self.text[token]
        return next((self.ranks[text[:i]] for i in range(len(text) - 1, 0, -1)
                     if text[:i] in self.ranks), None)

    def encode_word(self, word: str) -> list[int]:
        if word in self.ranks:
            return [self.ranks[word]]
        longest = [0] * len(word)
        for end, rank in self.automaton.iter(word):      # a later end is a longer match
            longest[end + 1 - len(self.text[rank])] = rank
        tokens: list[int] = []
        dead = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while True:
            end = at + len(self.text[token])
            if not dead[end] and (not tokens or self.fits(tokens[-1], token)):
                tokens.append(token)
                if end == len(word):
                    return tokens
                at, token = end, longest[end]
                continue
            token = self.shorter(token)
            while token is None:                         # nothing fits here: back up
                dead[at] = 1
                token = tokens.pop()
                at -= len(self.text[token])
                token = self.shorter(token)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs of neighbours merge into, or ``NO_MERGE``."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], np.int32(NO_MERGE))

    def _replay_merges(self, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """(place in ``words``, packed token ids) of every word, in any order."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        longest = int(sizes.max(initial=0))
        # Words that now have ``size`` tokens: their places, tokens, and what each pair of neighbours merges into.
        place, tokens, merged = np.empty(0, np.int64), np.empty((0, longest), np.int32), np.empty((0, max(longest - 1, 0)), np.int32)
        for size in range(longest, 0, -1):
            new = np.flatnonzero(sizes == size)
            new_tokens = self.byte_ranks[data[starts[new, None] + np.arange(size)]]
            place, tokens = np.concatenate([place, new]), np.concatenate([tokens, new_tokens])
            merged = np.concatenate([merged, self._merged(new_tokens[:, :-1], new_tokens[:, 1:])])
            first = merged.argmin(axis=1) if size > 1 else np.zeros(len(place), np.int64)    # equal ranks merge leftmost first
            rank = merged[np.arange(len(place)), first] if size > 1 else np.full(len(place), NO_MERGE)
            done = rank == NO_MERGE
            packed, width = tokens[done].tobytes(), 4 * size
            for n, word in enumerate(place[done].tolist()):
                yield word, packed[n * width:(n + 1) * width]
            if size == 1:
                return
            place, tokens, merged, first, rank = (x[~done] for x in (place, tokens, merged, first, rank))
            row = np.arange(len(place))
            tokens[row, first] = rank
            tokens = tokens[np.arange(size) != first[:, None] + 1].reshape(len(row), size - 1)
            merged = merged[np.arange(size - 1) != first[:, None]].reshape(len(row), size - 2)
            for rows, left in ((row[first > 0], first[first > 0] - 1), (row[first < size - 2], first[first < size - 2])):
                merged[rows, left] = self._merged(tokens[rows, left], tokens[rows, left + 1])

    def _learn(self, words: Iterable[str]) -> None:
        """Encode words and remember them."""
        short, their_bytes = [], []
        for word in words:
            as_bytes = word.encode()
            if len(as_bytes) > LONGEST_MERGED or as_bytes.decode("latin-1") in self.ranks:
                self.words[word] = np.array(self.encode_word(as_bytes.decode("latin-1")), np.int32).tobytes()
            else:
                short.append(word)
                their_bytes.append(as_bytes)
        for place, ids in self._replay_merges(their_bytes):
            self.words[short[place]] = ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text; quicker than one text at a time."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        split = [self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: pa.Array) -> bytes:
        """The bytes that token ids stand for."""
        if not len(ids):
            return b""
        tokens = self.vocabulary.take(ids)
        if tokens.null_count:
            raise ValueError("token ids outside the vocabulary")
        _, ends, data = tokens.buffers()
        return data[:np.frombuffer(ends, np.int32)[len(tokens)]].to_pybytes()


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in their order, about ``SLICE`` characters at a time; null counts as empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE:
            yield part
            part, size = [], 0
    yield part


@cache
def _encoder(rank_file: bytes) -> BytePairEncoder:
    return BytePairEncoder(rank_file)                    # once per Python worker


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the 50k vocabulary in folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, rank_file: str | None = None) -> Column:
    """Token ids (``array<int>``) of a text column.

    Null and empty texts have no tokens.  Strings that look like special tokens are
    ordinary text.  ``rank_file`` is read on the driver and broadcast; its size is that
    of the vocabulary, not of the data.
    """
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value)
        packed = [ids for part in slices(texts) for ids in encoder.encode_all(part)]
        ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, rank_file: str | None = None) -> Column:
    """The bytes (``binary``) that a column of token ids stands for; null or no ids: none."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def text_bytes(arrays: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value)
        return pa.array([encoder.decode(a.values) if a.is_valid else b"" for a in arrays], pa.binary())

    return text_bytes(ids)
