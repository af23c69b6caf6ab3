"""Outcome rates of groups with the other factors held equal.

A logistic model gives every level of every factor a coefficient.  It is fitted by Newton
steps on counts of factor combinations: each step is one aggregate over those counts, and only
sums per level and per pair of levels reach the driver, never claims.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import ensure_checkpoint_dir

MOST_STEPS = 100


def combination_counts(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """Rows n and positive outcomes per combination of levels; rows with a null factor are left out."""
    ensure_checkpoint_dir(df.sparkSession)
    return (df.dropna(subset=list(factors)).groupBy(*[F.col(f).cast("string").alias(f) for f in factors])
            .agg(F.count("*").alias("n"), F.sum(F.col(outcome).cast("long")).alias("positive")).checkpoint())


def modelled_rate(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def fit_coefficients(cells: DataFrame, size: int) -> np.ndarray:
    """Coefficients of levels 1 .. ``size`` and, at place 0, the intercept.

    ``cells`` has columns at (the numbers of a combination's levels), n and positive.  The
    coefficients minimise the log loss summed over rows plus half the sum of their squares
    without the intercept's.  A step that does not lower this is halved.
    """
    total = cells.agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")).first()
    penalty = np.ones(size + 1)
    penalty[0] = 0
    places = F.concat(F.array(F.lit(0)), "at")

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at ``b``."""
        known = F.lit(b.tolist())
        scored = cells.withColumn("score", F.aggregate(places, F.lit(0.0), lambda s, i: s + F.get(known, i)))
        p = modelled_rate(F.col("score"))
        # log(1 + exp(score)) without overflow
        softplus = F.greatest("score", F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
        terms = scored.select(places.alias("at"), (F.col("n") * softplus - F.col("positive") * F.col("score")).alias("loss"),
                              (F.col("n") * p - F.col("positive")).alias("slope"), (F.col("n") * p * (1 - p)).alias("weight"))
        pairs = (terms.select(F.explode("at").alias("i"), "at", "loss", "slope", "weight")
                 .select("i", F.explode("at").alias("j"), "loss", "slope", "weight")
                 .groupBy("i", "j").agg(F.sum("loss"), F.sum("slope"), F.sum("weight")).toPandas().to_numpy())
        i, j = pairs[:, 0].astype(int), pairs[:, 1].astype(int)
        curvature, gradient = np.diag(penalty), penalty * b
        curvature[i, j] += pairs[:, 4]
        own = i == j
        gradient[i[own]] += pairs[own, 3]
        return pairs[own & (i == 0), 2].sum() + (penalty * b * b).sum() / 2, gradient, curvature

    b = np.zeros(size + 1)
    b[0] = np.log(total.positive / (total.n - total.positive))
    loss, gradient, curvature = sums(b)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < 1e-10:
            break
        while True:
            tried = sums(b - step)
            if tried[0] <= loss + 1e-9 * abs(loss) or np.abs(step).max() < 1e-10:
                break
            step = step / 2
        b, (loss, gradient, curvature) = b - step, tried
    return b


def adjusted_rates(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """(factor, level, n, raw_rate, adjusted_rate) of every level of ``factors``.

    The adjusted rate is the mean modelled probability of a positive outcome over all rows if
    each had this level and kept its other factors.  ``outcome`` is 0 or 1.  Rows with a null
    factor are left out; if all others share one outcome, that is every adjusted rate.
    """
    counts = combination_counts(df, factors, outcome)
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors])
    levels = (counts.select("n", "positive", F.inline(pairs)).groupBy("factor", "level")
              .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")))
    rates = levels.select("factor", "level", "n", (F.col("positive") / F.col("n")).alias("raw_rate"))
    outcomes = counts.agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")).first()
    if not outcomes.positive or outcomes.positive == outcomes.n:
        return rates.withColumn("adjusted_rate", F.lit(float(bool(outcomes.positive))))

    listed = sorted((r.factor, r.level) for r in rates.select("factor", "level").collect())
    spark = df.sparkSession
    numbers = spark.createDataFrame([(f, level, i) for i, (f, level) in enumerate(listed, 1)], "factor string, level string, number int")
    cells = counts
    for f in factors:
        own = numbers.where(F.col("factor") == f).select(F.col("level").alias(f), F.col("number").alias(f"at_{f}"))
        cells = cells.join(own, f)
    cells = cells.select(F.array(*[f"at_{f}" for f in factors]).alias("at"), "n", "positive").checkpoint()
    b = fit_coefficients(cells, len(listed))

    # Replace each combination's level of a factor by every level of that factor in turn.
    known = F.lit(b.tolist())
    of_factor = [F.lit([i for i, (f, _) in enumerate(listed, 1) if f == name]) for name in factors]
    score = F.get(known, F.lit(0)) + F.aggregate("at", F.lit(0.0), lambda s, i: s + F.get(known, i))
    replaced = F.flatten(F.transform(F.arrays_zip(F.col("at").alias("old"), F.array(*of_factor).alias("all")),
                                     lambda x: F.transform(x["all"], lambda new: F.struct(x["old"].alias("old"), new.alias("number")))))
    adjusted = (cells.withColumn("score", score).select("n", "score", F.inline(replaced))
                .withColumn("p", modelled_rate(F.col("score") - F.get(known, F.col("old")) + F.get(known, F.col("number"))))
                .groupBy("number").agg((F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("adjusted_rate")))
    return (rates.join(numbers, ["factor", "level"]).join(adjusted, "number")
            .select("factor", "level", "n", "raw_rate", "adjusted_rate"))
