"""Language identification with a string kernel.

Two texts are similar if they share character n-grams of one to three characters (blended
spectrum, presence only).  Texts are compared with a fixed set of landmark texts (Nyström
approximation), and one ridge regression per language turns the comparisons into scores.  The
landmarks are a random choice; the regressions learn from all labelled texts, of which every
task adds up its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import ship_package

UNKNOWN = "und"
BINS = 1 << 13                       # n-grams are hashed to this many presence bits
BLOCK = 256                          # texts per matrix product
LENGTHS = (1, 16, 64, 256)           # short texts score lower, so each range of lengths has its own least score
HELD_OUT = 5                         # one text in so many tests the least scores
OUTLIERS = 0.001                     # share of held-out texts that may score lower than the least score
UNIT = 1 << 26                       # moments are sums of whole numbers, so the order of texts does not change them
MIX = np.uint32(2654435761)


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with a 1 for every n-gram bin it has, scaled to length 1."""
    rows = np.zeros((len(texts), BINS), np.float32)
    for row, text in zip(rows, texts):
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        grams = chars * MIX
        row[grams >> np.uint32(19)] = 1
        for n in (1, 2):
            grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(31) + chars[n:] * MIX
            row[(grams ^ (grams << np.uint32(7))) >> np.uint32(19)] = 1
    return rows / np.sqrt(rows.sum(1, keepdims=True))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray            # bins x landmarks
    weights: np.ndarray              # landmarks x languages

    def scores(self, texts: list[str]) -> np.ndarray:
        return presence(texts) @ self.landmarks @ self.weights


@dataclass
class Kernel:
    """Comparison with landmark texts, as features of length 1 at most."""
    landmarks: np.ndarray            # bins x landmarks
    root: np.ndarray                 # landmarks x features

    @classmethod
    def of(cls, texts: list[str], landmarks: int = 256) -> Kernel:
        # Texts come in random order; taking every so many gives each language its share.
        at = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
        chosen = np.ascontiguousarray(presence([texts[i] for i in at]).T)
        values, vectors = np.linalg.eigh((chosen.T @ chosen).astype(float))
        keep = values > 1e-6 * values[-1]
        return cls(chosen, vectors[:, keep] / np.sqrt(values[keep]))

    def moments(self, texts: list[str], languages: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted sums of all products of features and languages (as numbers) of some texts."""
        marks, others = ((x > 0).astype(np.float32) for x in (presence(texts), self.landmarks))
        likeness = (marks @ others).astype(float) / np.sqrt(marks.sum(1)[:, None] * others.sum(0))      # counts are exact in any order
        rows = np.hstack([likeness @ self.root, np.eye(len(weights))[languages]])
        rows = np.rint(UNIT * np.sqrt(weights[languages])[:, None] * rows)
        return rows.T @ rows

    def solve(self, names: list[str], moments: np.ndarray, ridge: float = 1e-2) -> LanguageModel:
        """One-versus-rest ridge regressions."""
        n = self.root.shape[1]
        gram = moments[:n, :n] / UNIT**2
        solved = np.linalg.solve(gram + ridge * np.trace(gram) / n * np.eye(n), moments[:n, n:] / UNIT**2)
        return LanguageModel(names, self.landmarks, (self.root @ solved).astype(np.float32))


def labelled_texts(docs: DataFrame) -> DataFrame:
    """(text, lang, held_out) of the texts that can be learned from: those with letters and a language."""
    return (docs.where("lang is not null and text is not null and text rlike '\\\\p{L}'")
            .select("text", "lang", (F.pmod(F.xxhash64(F.lit(HELD_OUT), "text"), F.lit(HELD_OUT)) == 0).alias("held_out")))


def landmark_texts(usable: DataFrame, counts: dict[str, int], per_language: int) -> list[str]:
    """A random choice of about ``per_language`` texts of each language.

    A text's hash times the number of texts in its language is the place it would take in a
    shuffled queue of that language; the lowest places are chosen.
    """
    size = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    place = (F.shiftrightunsigned(F.xxhash64("text"), 12) / F.lit(float(1 << 52))) * size
    rows = (usable.select("text", "lang", place.alias("place")).where(F.col("place") < 2 * per_language)
            .orderBy("place", "lang").limit(per_language * len(counts)).collect())
    return [r["text"] for r in rows]


def learn(usable: DataFrame, per_language: int = 400) -> tuple[LanguageModel, LanguageModel | None] | None:
    """Models of all texts in ``usable`` (see :func:`labelled_texts`), and of those not held out.

    Every language weighs the same, however many texts it has.  None if there are no texts.
    """
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang")
              .limit(500).collect()}
    if not counts:
        return None
    ship_package(usable.sparkSession)
    names = sorted(counts)
    number, weights = {name: i for i, name in enumerate(names)}, np.array([1 / counts[name] / len(names) for name in names])
    sent = usable.sparkSession.sparkContext.broadcast(Kernel.of(landmark_texts(usable, counts, per_language)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = sent.value
        size = kernel.root.shape[1] + len(names)
        total = np.zeros((2, size, size))
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                texts, languages, held_out = (column.to_pylist() for column in batch.slice(start, BLOCK).columns)
                for part in (False, True):
                    at = [i for i, held in enumerate(held_out) if held == part and languages[i] in number]
                    if at:
                        total[int(part)] += kernel.moments([texts[i] for i in at], np.array([number[languages[i]] for i in at]), weights)
        yield pa.record_batch({"moments": [total.tobytes()]})

    known, held_out = (usable.mapInArrow(add_up, "moments binary").rdd.map(lambda r: np.frombuffer(r.moments))
                       .treeReduce(np.add).reshape(2, -1, sent.value.root.shape[1] + len(names)))
    return sent.value.solve(names, known + held_out), sent.value.solve(names, known) if known.any() else None


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Fit on all labelled texts, compared with landmarks among about ``per_language`` of each language.

    Null and empty texts and null labels are not learned from; None if nothing is left.
    """
    models = learn(labelled_texts(labelled), per_language)
    return models[0] if models else None


def least_scores(usable: DataFrame, model: LanguageModel | None) -> dict[int, float]:
    """For texts from each of ``LENGTHS`` on, the score below which they are in no known language.

    All held-out texts are cut to that length and scored by a ``model`` of the others; half of
    the score that nearly all of them reach leaves room for texts that are less typical still.
    Where no text can be held out, the next shorter length decides, or 0.
    """
    reached: dict[int, float | None] = {}
    if model:
        shared = usable.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("double")
        def best(texts: pa.Array) -> pa.Array:
            blocks = (texts.slice(start, BLOCK).to_pylist() for start in range(0, len(texts), BLOCK))
            return pa.array(np.concatenate([shared.value.scores(block).max(1) for block in blocks] or [np.zeros(0)]), pa.float64())

        learned = usable.where("not held_out").select("lang").distinct()
        cuts = F.array(*[F.when(F.length("text") >= n, F.struct(F.lit(n).alias("length"), F.left("text", F.lit(n)).alias("start")))
                         for n in LENGTHS])
        starts = usable.where("held_out").join(F.broadcast(learned), "lang").select(F.inline(F.array_compact(cuts)))
        reached = {r.length: r.least for r in starts.select("length", best("start").alias("score")).groupBy("length")
                   .agg(F.percentile_approx("score", OUTLIERS, F.lit(100_000)).alias("least")).collect()}
    least, found = 0.0, {}
    for length in LENGTHS:
        if length in reached:
            least = max(0.0, reached[length] / 2)
        found[length] = least
    return found


def predict(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """struct(lang_pred, score) of a text column, from the text alone.

    Null, empty and letterless texts are ``und`` with score 0, as are all texts if there
    is no model.  The score is the winning regression's value, kept within 0 and 1.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)         # its size is set by bins and landmarks

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def languages(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        block: list[tuple[int, str]] = []

        def finish() -> None:
            if block:
                where, some = zip(*block)
                found = model.scores(list(some))
                best = found.argmax(1)
                names[list(where)] = np.array(model.languages, object)[best]
                scores[list(where)] = np.clip(found[np.arange(len(best)), best], 0, 1)
                block.clear()

        for i, t in enumerate(texts):
            t = t.as_py()
            if model and t and any(map(str.isalpha, t)):
                block.append((i, t))
                if len(block) == BLOCK:
                    finish()
        finish()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return languages(text)


def keep_known(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Documents in a known language: those with letters that score like held-out texts.

    Learns from the labelled rows of ``docs`` itself unless others are given.  If none are
    labelled, nothing is known about languages, and every document with letters stays.
    """
    usable = labelled_texts(labelled if labelled is not None else docs)
    lettered = docs.where(F.col("text").rlike("\\p{L}"))
    models = learn(usable)
    if not models:
        return lettered
    score = predict(docs.sparkSession, models[0], F.col("text"))["score"]
    least = F.lit(0.0)
    for length, value in least_scores(usable, models[1]).items():
        least = F.when(F.length("text") >= length, value).otherwise(least)
    return lettered.where(score >= least)
