"""What each of a set of document filters removes, in every order they could run in.

A document fails some subset of the filters, and an order of filters removes it at the first
one that it fails.  So all that matters are coalition counts: how many documents each set of
filters removes together.  With five filters there are 32 of them for every part of the
corpus.  What one step removes is the difference of two coalitions, and a filter's fair share
of all removals (its Shapley value) is the solution of a small weighted least-squares problem
over the coalitions, solved in exact fractions.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import WORD_BREAK, cut

LETTERS = "ABCDE"
ORDER_SCHEMA = "array<struct<filter_order string, step int, weights array<long>, before int, alone int>>"
DUPLICATE = 1 << 4                  # the filter that needs other documents


def text_failures() -> Column:
    """Which of the filters A to D the column ``text`` fails, as bits 0 to 3; ``words`` holds its words.

    A: under 200 words; B: fewer than half of the words are different; C: more than 3 percent
    capital letters A-Z; D: holds one of #$%&*|.
    """
    n_words, n_chars = F.size("words"), F.length("text")
    fails = [n_words < 200,
             100 * F.size(F.array_distinct("words")) < 50 * n_words,
             100 * (n_chars - F.length(F.regexp_replace("text", "[A-Z]+", ""))) > 3 * n_chars,
             F.col("text").rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve a regular linear system with several right-hand sides by elimination.

    ``rows`` holds the square matrix with the right-hand sides appended.
    """
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the weight of every coalition's count in its removals summed
    over all n! orders.

    Filter shares x minimise the sum over coalitions S of k(S) * (count(S) - sum of x in S)^2,
    where k(S) = (n - 1) / (C(n, s) * s * (n - s)), under the constraint that all shares add up
    to the count of the whole set.  The solution is linear in the counts, so it is worked out
    once, with one right-hand side for each coalition.
    """
    everything = (1 << n) - 1
    kernel = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count()))
              for s in range(1, everything)}
    rows = []
    for i in range(n):
        matrix = [sum(k for s, k in kernel.items() if s >> i & s >> j & 1) for j in range(n)]
        rows.append([Fraction(x) for x in [*matrix, 1, *(kernel.get(s, 0) * (s >> i & 1) for s in range(everything + 1))]])
    rows.append([Fraction(x) for x in [*[1] * n, 0, *(int(s == everything) for s in range(everything + 1))]])
    shares = solve(rows)[:n]
    return [[int(factorial(n) * x) for x in share] for share in shares]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per language, order of the filters and step: what the step's filter removes.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic; other columns do
    not matter.  Columns: part (the language; null: empty text), filter_order, step, and counts
    of documents: kept, removed, redundant (fails, but was removed before), unique_fails (fails
    no other filter), good_lost and toxic_lost (removed here, with that label), shapley.

    Filters A to D are those of ``text_failures``; null texts are empty.  Filter E fails every
    document but one of those with identical texts: the one with the smallest doc_id (a null id
    comes last; one row stays if the id repeats).  A document whose labels repeat has a label if
    any row says so.  Empty tables give no rows.

    Documents are only counted, never joined with their copies: E passes exactly one document
    for each different text, so two aggregates tell how many fail it.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("words", F.filter(F.split("text", WORD_BREAK), lambda w: w != ""))
              .select("doc_id", "part", text_failures().alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))
              .join(known, "doc_id", "left").na.fill(False, ["good", "toxic"]))
    judged = cut(judged)                                 # two aggregates read it; texts are judged once
    kind = ["part", "fails", "good", "toxic"]
    # One document of each text passes E: its row counts as passing, and not as failing.
    first = (judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first"))
             .select("first.*").groupBy(kind).agg(F.count("*").alias("n")))
    everyone = judged.groupBy(kind).agg(F.count("*").alias("n"))
    moved = first.select("part", (F.col("fails") + DUPLICATE).alias("fails"), "good", "toxic", (-F.col("n")).alias("n"))
    counted = (everyone.withColumn("fails", F.col("fails") + DUPLICATE).unionByName(moved).unionByName(first))
    return steps(counted)


def steps(counted: DataFrame) -> DataFrame:
    """Turn counts n of documents by part, failed filters (bits), good and toxic into the steps
    of all orders of the filters."""
    n = len(LETTERS)
    coalitions = range(1 << n)

    def removed_by_each(condition: Column) -> Column:
        return F.array(*[F.sum(F.when(condition & (F.col("fails").bitwiseAND(s) != 0), F.col("n")).otherwise(0))
                         for s in coalitions])

    parts = counted.groupBy("part").agg(
        F.sum("n").alias("total"), removed_by_each(F.lit(True)).alias("all"),
        removed_by_each(F.col("good")).alias("good"), removed_by_each(F.col("toxic")).alias("toxic"))
    weights = shapley_weights(n)
    orders = [{"filter_order": "".join(LETTERS[i] for i in order), "step": step + 1, "weights": weights[order[step]],
               "before": sum(1 << i for i in order[:step]), "alone": 1 << order[step]}
              for order in permutations(range(n)) for step in range(n)]
    every_step = F.from_json(F.lit(json.dumps(orders)), ORDER_SCHEMA)
    before, alone = F.col("before"), F.col("alone")
    after = before + alone

    def lost(counts: str) -> Column:
        return F.get(counts, after) - F.get(counts, before)

    whole = F.lit(len(coalitions) - 1)
    return (parts.select("*", F.inline(every_step))
            .select("part", "filter_order", "step", (F.col("total") - F.get("all", after)).alias("kept"),
                    lost("all").alias("removed"), (F.get("all", alone) - lost("all")).alias("redundant"),
                    (F.get("all", whole) - F.get("all", whole - alone)).alias("unique_fails"),
                    lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
                    F.aggregate(F.zip_with("weights", "all", lambda w, c: w * c), F.lit(0).cast("long"),
                                lambda total, x: total + x).alias("shapley")))
