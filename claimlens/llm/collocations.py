"""Mining of phrases whose words stand together more often than chance explains.

Counting every phrase of up to five words would shuffle several rows per word of the corpus.
A sample tells which phrases are worth counting: those that are common in it, and the phrases
just beyond (themselves rare in it, but not their parts without the first or the last word).
One pass over all documents counts both.  Some phrases just beyond turn out to be common after
all: the sample missed them.  Every common phrase that this pass has not counted holds a missed
one, so a second pass counts the phrases around these, and the result is exact whatever the
sample holds.

The common phrases of the sample travel to the tasks as bits of a table whose size is bounded.
Two phrases may share a bit; then some phrases are counted that need not be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import stored
from claimlens.session import ship_package

LONGEST = 5                         # words of a phrase
SAMPLE = 1 / 16                     # share of the documents in the sample
BITS_PER_PHRASE, FEWEST_BITS, MOST_BITS = 32, 1 << 20, 1 << 30
SLICE_BYTES = 4 << 20               # text whose words are numbered at once
BITS_PER_ROW = 8 * 4096             # what Spark's bitmap functions hold in one row

PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
KIND = np.zeros(256, np.uint8)      # 0: part of a word, 1: blank, 2: end of a piece
KIND[list(BLANKS)], KIND[list(PIECE_BREAKS)] = 1, 2
MIX = np.uint64(0x9E3779B97F4A7C15)


def is_marked(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bits of ``marks`` are set in a bit table."""
    at = marks & np.uint64(8 * len(table) - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Words:
    """The words of some texts as numbers, in order, with their language and piece of text."""

    def __init__(self, texts: pa.StringArray, langs: pa.StringArray):
        joined = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")     # a break after each text
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
        data = FOLD[np.frombuffer(joined.buffers()[2], np.uint8)[:offsets[-1]]]
        kind = KIND[data]
        in_word = np.concatenate([[False], kind == 0])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])                         # start, end, start, end, ...
        starts = edges[::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        between = max(len(edges) - 1, 0)
        texts_and_gaps = pa.Array.from_buffers(pa.string(), between, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
        coded = texts_and_gaps.dictionary_encode()
        self.word, self.words = coded.indices.to_numpy()[::2].astype(np.int64), coded.dictionary
        coded = pc.fill_null(langs, "und").dictionary_encode()
        self.langs = coded.dictionary
        self.lang = coded.indices.to_numpy()[np.searchsorted(offsets, starts, "right") - 1].astype(np.int64)

    def hashes(self, strings: pa.StringArray) -> np.ndarray:
        return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object))

    def phrases(self, longest: int, opens=None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: (length, words at which a phrase starts, numbers of these phrases, and
        for each number a word at which it starts, and a mark).

        ``opens(example, marks)`` of the last two tells which phrases may be part of a longer
        one; if not given, all may.
        """
        word_hash = self.hashes(self.words)
        at = np.arange(len(self.word))
        key, mark = self.word * len(self.langs) + self.lang, self.hashes(self.langs)[self.lang]
        for length in range(1, longest + 1):
            number, different = pd.factorize(key)
            marks = np.empty(len(different), np.uint64)
            marks[number] = (mark + word_hash[self.word[at + length - 1]]) * MIX
            example = np.empty(len(different), np.int64)
            example[number] = at
            yield length, at, number, example, marks
            phrase = np.full(len(self.word) + 1, -1)                 # the phrase that starts at each word
            going = np.ones(len(at), bool) if opens is None else opens(example, marks)[number]
            phrase[at[going]] = number[going]
            at = np.flatnonzero((phrase[:-1] >= 0) & (phrase[1:] >= 0))
            at = at[at + length < len(self.word)]
            at = at[self.piece[at] == self.piece[at + length]]
            key, mark = phrase[at] * len(self.words) + self.word[at + length], marks[phrase[at]]

    def texts(self, at: np.ndarray, length: int) -> pa.StringArray:
        return pc.binary_join_element_wise(*[self.words.take(pa.array(self.word[at + i])) for i in range(length)], " ")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of batches with columns text and lang, some megabytes of text at a time."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield Words(batch["text"].slice(start, end - start), batch["lang"].slice(start, end - start))
            start = end


def sampled_marks(docs: DataFrame, least: int) -> DataFrame:
    """(mark) of the phrases that occur at least ``least`` times in ``docs``."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in slices(batches):
            for _, _, number, _, mark in words.phrases(LONGEST):
                yield pa.record_batch({"mark": mark.view(np.int64), "n": np.bincount(number, minlength=len(mark))})

    return (docs.mapInArrow(marks, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("mark"))


def bit_table(marks: DataFrame, bits: int) -> np.ndarray:
    """Set one of ``bits`` bits for each mark; the driver receives ``bits`` / 8 bytes at most."""
    at = marks.select(F.col("mark").bitwiseAND(bits - 1).alias("at"))
    rows = (at.groupBy(F.floor(F.col("at") / BITS_PER_ROW).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("at") % BITS_PER_ROW).alias("bits")).toLocalIterator())
    table = np.zeros((bits // BITS_PER_ROW, BITS_PER_ROW // 8), np.uint8)
    for row in rows:
        table[row.row] = np.frombuffer(row.bits, np.uint8)
    return table.reshape(-1)


def count_phrases(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(lang, phrase, mark, n): partial counts of phrases in all documents.

    Phrases in ``table`` are counted by their text (mark is null).  Those just beyond, whose
    parts without the last and without the first word are in ``table``, are counted by their
    mark alone (lang and phrase are null): there are many of them, and few are common.  All
    words of a language are counted as phrase "".
    """
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for words in slices(batches):
            n = np.bincount(words.lang, minlength=len(words.langs))
            yield phrase_counts(words.langs, pa.array([""] * len(n), pa.string()), n)
            for length, _, number, example, marks in words.phrases(LONGEST, lambda _, marks: is_marked(table, marks)):
                n, known = np.bincount(number, minlength=len(marks)), is_marked(table, marks)
                yield phrase_counts(words.langs.take(pa.array(words.lang[example[known]])), words.texts(example[known], length), n[known])
                beyond = pa.nulls(int((~known).sum()), pa.string())
                yield phrase_counts(beyond, beyond, n[~known], marks[~known])

    return docs.mapInArrow(counts, "lang string, phrase string, mark long, n long")


def phrase_counts(lang: pa.Array, phrase: pa.Array, n: np.ndarray, mark: np.ndarray | None = None) -> pa.RecordBatch:
    marks = pa.nulls(len(n), pa.int64()) if mark is None else pa.array(mark.view(np.int64))
    return pa.record_batch([lang, phrase, marks, pa.array(n)], ["lang", "phrase", "mark", "n"])


def count_around(docs: DataFrame, table: np.ndarray, missed: np.ndarray) -> DataFrame:
    """(lang, phrase, mark, n): partial counts of the phrases that are in ``missed`` or hold one
    that is, in all documents; mark is null.

    A common phrase that holds no missed one is in ``table``, so others need not be extended.
    """
    sent = docs.sparkSession.sparkContext.broadcast((table, missed))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, missed = sent.value
        for words in slices(batches):
            holds = np.zeros(len(words.word) + 1, bool)      # whether the phrase from each word on holds a missed one

            def opens(example: np.ndarray, marks: np.ndarray) -> np.ndarray:
                return holds[example] | is_marked(table, marks)

            for length, at, number, example, marks in words.phrases(LONGEST, opens):
                held = is_marked(missed, marks) | holds[example] | holds[example + 1]
                n = np.bincount(number, minlength=len(marks))[held]
                yield phrase_counts(words.langs.take(pa.array(words.lang[example[held]])), words.texts(example[held], length), n)
                holds = np.zeros(len(holds), bool)
                holds[at] = held[number]

    return docs.mapInArrow(counts, "lang string, phrase string, mark long, n long")


def common_phrases(docs: DataFrame, least: int = 100, sample: float = SAMPLE) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to five words with at least ``least`` occurrences
    in a language, and the number of all its words as phrase ""."""
    ship_package(docs.sparkSession)
    docs = docs.select("text", "lang")
    proposed = stored(sampled_marks(docs.sample(sample, seed=1), max(1, int(least * sample / 2))), "proposed-phrases")
    wanted = BITS_PER_PHRASE * proposed.count()
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << wanted.bit_length()))

    def common(counts: DataFrame) -> DataFrame:
        return stored(counts.groupBy("lang", "phrase", "mark").agg(F.sum("n").alias("n"))
                      .where((F.col("n") >= least) | (F.col("phrase") == "")), "common-phrases")

    table = bit_table(proposed, bits)
    found = common(count_phrases(docs, table))
    missed = found.where(F.col("mark").isNotNull()).select("mark")
    found = found.where(F.col("mark").isNull()).select("lang", "phrase", "n")
    if missed.isEmpty():
        return found
    around = common(count_around(docs, table, bit_table(missed, bits))).select("lang", "phrase", "n")
    # Where marks share a bit, both passes may have counted a phrase, each time all its occurrences.
    return found.union(around).groupBy("lang", "phrase").agg(F.max("n").alias("n"))


def cohesion(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 * a * n / (l * r)) of four columns of counts, exact beyond 64 bits."""
    a, n, l, r = (f"cast({name} as decimal(18, 0))" for name in (a, n, l, r))
    return F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most above chance.

    Words are separated by blanks and tabs, pieces of text by .,;:!? and line ends; A-Z count as
    a-z.  A phrase has 2 to 5 words of one piece and at least ``least`` occurrences (a).  Cut in
    two parts with l and r occurrences, in a language of n words, it scores
    floor(1000 * a * n / (l * r)); the cut with the lowest score counts, on ties the first.
    Phrases that occur only inside one longer phrase are left out.

    ``docs`` has text and lang (null: ``und``); null and empty texts have no words, repeated
    rows count again, other columns do not matter, an empty table gives no rows.  Returns lang,
    rank, phrase, a, l, r, n, score; equal scores rank by a, then by phrase.  ``sample`` changes
    the work, never the result.
    """
    counts = stored(common_phrases(docs, least, sample), "phrase-counts")
    totals = stored(counts.where("phrase = ''").select("lang", F.col("n").alias("total")), "word-totals")
    phrases = (counts.where("phrase like '% %'").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " ")))

    def joined(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    # Every longer phrase holds one that is longer by a single word and at least as common.
    inside = (phrases.where(size > 2)
              .select("lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = phrases.join(stored(inside, "longer-phrases"), ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = (kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("left"), joined(F.col("k") + 1, size - F.col("k")).alias("right")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    scored = (cuts.join(totals, "lang").withColumn("score", cohesion("a", "total", "l", "r"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "total")).alias("cut"))
              .select("lang", "phrase", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
