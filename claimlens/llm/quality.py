"""Quality filtering by weak supervision.

Each rule votes on a document: good, bad, or no opinion.  Expectation-maximisation over
the counts of vote patterns estimates how often each rule votes each way on good and on
bad documents, without labels.  The posterior probability of being good then decides,
so one unusual measure does not reject a document that the other rules trust.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import cut
from claimlens.session import ship_package

SYMBOLS = b"#*$%&|<>"
BLANK_BYTES = b" \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct_words", "n_capitals", "n_ends"]

# rule: (measure as SQL, votes good up to, votes bad from); in between it abstains.
RULES = {
    "symbols per word": ("n_symbols / n_words", 0.05, 0.2),
    "words in repeated windows": ("n_repeat_words / n_words", 0.2, 0.5),
    "lines seen before": ("n_dup_lines / n_lines", 0.2, 0.5),
    "capitals per character": ("n_capitals / word_chars", 0.1, 0.3),
    "sentence ends per word": ("n_ends / n_words", 0.4, 1.0),
    "words used again": ("1 - n_distinct_words / sqrt(n_words * (n_words + 100))", 0.8, 0.95),
    "distance from a usual word length": ("abs(word_chars / n_words - 6)", 2.5, 5.0),
}
ABSTAIN, GOOD, BAD = 0, 1, 2


def _repeated_words(ids: np.ndarray, width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs at least twice."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    windows = ids[:n]
    for k in range(1, width):             # renumbering keeps codes small in texts of any length
        windows = np.unique(windows * len(ids) + ids[k:n + k], return_inverse=True)[1]
    twice = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k:n + k] |= twice
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES``; all 0 for a null or empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()                                 # splits at the ASCII blanks only
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    lines = [line for line in data.split(b"\n") if line.strip(BLANK_BYTES)]
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    count = lambda some: int(chars[list(some)].sum())
    return (len(words), len(text) - count(BLANK_BYTES), count(SYMBOLS), len(lines) - len(set(lines)),
            _repeated_words(ids), len(lines), len(numbers), count(range(65, 91)), count(b".!?"))


def with_measures(docs: DataFrame) -> DataFrame:
    """Replace the text column by its measures (see ``MEASURES``)."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(f"struct<{','.join(f'{m}:bigint' for m in MEASURES)}>")
    def measures(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], MEASURES)

    return (docs.withColumn("_measures", measures("text"))
            .select(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), "_measures.*"))


def vote_pattern(rules: Mapping[str, tuple[str, float, float]] = RULES):
    """All votes on a document as one number, a digit of base 3 per rule."""
    pattern = F.lit(0)
    for expression, good, bad in rules.values():
        value = F.expr(expression)
        vote = F.when(value <= good, GOOD).when(value >= bad, BAD).otherwise(ABSTAIN)
        pattern = pattern * 3 + F.when(F.col("n_words") > 0, vote).otherwise(ABSTAIN)
    return pattern.cast("int")


def fit_posteriors(patterns: np.ndarray, counts: np.ndarray, n_rules: int, rounds: int = 100,
                   false_alarms: float = 0.002, hits: float = 0.3) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Starts by doubting every document with a bad vote, then alternates between estimating
    how each rule votes on either kind and re-weighting the patterns.  Two limits keep the
    kinds from drifting to "fails in the commonest way" and "all others": good documents
    get a bad vote from a rule at most as often as ``false_alarms``, and, as a document is
    usually bad for one reason, a rule finds at most the share ``hits`` of bad ones.  One
    pseudo-document per rule and vote keeps estimates off 0 and 1.
    """
    votes = np.stack([patterns // 3 ** k % 3 for k in reversed(range(n_rules))], 1)
    good = np.where((votes == BAD).any(1), 0.2, 0.95)
    for _ in range(rounds):
        score = []
        for belief, most_bad in ((good, false_alarms), (1 - good, hits)):
            weight = belief * counts
            log = np.full(len(patterns), np.log(weight.sum() + 1))
            for k in range(n_rules):
                share = np.bincount(votes[:, k], weight, 3) + 1.0
                share /= share.sum()
                if share[BAD] > most_bad:
                    share *= (1 - most_bad) / (1 - share[BAD])
                    share[BAD] = most_bad
                log += np.log(share)[votes[:, k]]
            score.append(log)
        good = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    return good


def with_quality(measured: DataFrame, rules: Mapping[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """Add the posterior probability ``p_good`` to measured documents.

    All documents count towards the estimates, as at most 3^rules pattern counts; only
    those reach the driver.  Documents without words get no votes but abstentions.
    """
    voted = measured.withColumn("_pattern", vote_pattern(rules))
    found = voted.groupBy("_pattern").count().collect()
    patterns = np.array([r["_pattern"] for r in found], np.int64)
    posterior = fit_posteriors(patterns, np.array([r["count"] for r in found], float), len(rules))
    table = measured.sparkSession.createDataFrame(
        list(zip(patterns.tolist(), posterior.tolist())), "_pattern int, p_good double")
    return voted.join(F.broadcast(table), "_pattern").drop("_pattern")      # at most 3^rules rows


def judge(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, min_posterior: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, ``p_good`` and ``kept`` of every document.

    A document fails the base test with fewer than ``min_words`` words (null and empty
    texts have none) or more than ``most_repeated`` of its words in repeated windows.
    Other columns, repeated rows and null ids pass through.
    """
    measured = cut(with_measures(docs))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (with_quality(measured).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("p_good") >= min_posterior)))
