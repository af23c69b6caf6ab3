"""Exact token counts of texts of any length, with bounded memory per document.

An encoding holds a record per token, so a huge document is never encoded whole.  It is
encoded in chunks that overlap, and neighbouring chunks are spliced where both start a word
at the same place.  There the splice is exact: the tokenizer splits text into words from left
to right, a word never depends on what stands before it, and every token lies inside a word.
Where an overlap has no such place (a very long word), it is widened, at most back to the last
splice.
"""

from __future__ import annotations

import json
import os
from functools import cache
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimlens.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK = 100_000                     # characters that are encoded at once
OVERLAP = 500                       # characters that neighbouring chunks share at first
WORDS_KEPT = 200_000                # words that a Python worker remembers, with and without their counts

# White space as Unicode defines it, as the tokenizer's split pattern does.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class TokenCounter:
    """Counts the tokens that a byte-level tokenizer gives a text."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import re
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer_json)
        added = rules["added_tokens"]
        if (rules["pre_tokenizer"]["type"] != "ByteLevel" or rules["pre_tokenizer"]["add_prefix_space"]
                or rules["normalizer"] or any(a["lstrip"] or a["rstrip"] or a["single_word"] or
                                              re.search(f"[{SPACE}]", a["content"]) for a in added)):
            raise ValueError("token counts need a byte-level tokenizer that leaves its input as it is")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        # Where a word ends can depend on as many characters behind it: a suffix such as 're or an added token.
        self.ahead = max([3, *(len(a["content"]) for a in added)])
        self.spaced_words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.known: dict[str, int] = {}
        self.met_once: set[str] = set()

    def count(self, text: str) -> int:
        return self._count_spliced(text) if len(text) > self.chunk else self._count_short(text)

    def _count_short(self, text: str) -> int:
        """A word begins wherever white space follows another character, so counts add up there.

        Words met before have known counts; the others are encoded together, in their order.
        """
        words = self.spaced_words(text)
        known = self.known
        new = [w for w in words if w not in known]
        total = sum(map(known.get, words, repeat(0)))
        if new:
            total += self._encoded_length("".join(new))
            for word in self.met_once.intersection(new):
                known[word] = self._encoded_length(word)
            self.met_once.update(new)
            if len(known) > WORDS_KEPT:
                known.clear()
            if len(self.met_once) > WORDS_KEPT:
                self.met_once.clear()
        return total

    def _encoded_length(self, text: str) -> int:
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0])

    def _word_starts(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Where words start in ``text[start:end]``, with the number of tokens before each, and of all."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        starts, last = {}, None
        for number, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
            if word != last:
                starts[start + at] = number
            last = word
        return starts, len(encoding)

    def _count_spliced(self, text: str) -> int:
        """Tokens before each splice come from the left chunk, those behind it from the right one."""
        splice, end, total = 0, self.chunk, 0
        left, tokens = self._word_starts(text, 0, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(end - overlap, splice)
                next_end = end + max(self.chunk, overlap)
                right, right_tokens = self._word_starts(text, start, next_end)
                # The right chunk may start inside a word, unless it starts at a splice.
                common = [at for at in right if at in left and at <= end - self.ahead and (at > start or at == splice)]
                if common:
                    break
                overlap *= 2
            total += left[common[0]] - left[splice]
            splice, end, left, tokens = common[0], next_end, right, right_tokens
        return total + tokens - left[splice]


@cache
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)                  # once per Python worker


def count_tokens(spark: SparkSession, text: Column, tokenizer_file: str | None = None) -> Column:
    """Number of tokens (``long``) of a text column; null and empty texts have none.

    Counts are those of the tokenizers library without begin and end tokens; added tokens
    that a text spells out count as one, as by the library's default.  ``tokenizer_file`` is
    the 50k byte-level vocabulary in folder ``TOKENIZER_DIR`` if not given; it is read on the
    driver and broadcast, and its size is that of the vocabulary, not of the data.
    """
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        rules = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        count = _counter(rules.value).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return n_tokens(text)
