"""Which outcome rate a score stands for: isotonic regression of outcomes on scores.

The regression never falls as the score rises and is otherwise as close to the outcomes as can
be.  Neighbouring scores in the wrong order are pooled until none are left.  Pooling may start
anywhere, so ranges of scores are pooled by many tasks first, and the few pools that they leave
are pooled once more.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.cumulative import with_buckets
from claimlens.session import ensure_checkpoint_dir, ship_package


def pool(n: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Number, from 0, of the pool that each entry ends up in; entries are in rising order of
    scores, and rates positive / n rise from pool to pool.  Works on whole numbers only."""
    pools: list[list[int]] = []                              # rows, positives, entries
    for rows, hits in zip(n.tolist(), positive.tolist()):
        pools.append([rows, hits, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat(np.arange(len(pools)), [p[2] for p in pools])


def calibration_curve(scored: DataFrame, group: Sequence[str], buckets: int = 64) -> DataFrame:
    """(group..., low, high, n, calibrated): the outcome rate of the scores from low to high.

    ``scored`` has columns score and actual (0 or 1); null and NaN scores do not count.  Between
    two ranges no score occurred; a later score there may take either rate.
    """
    spark, group = scored.sparkSession, list(group)
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    counts = (scored.where(F.col("score").isNotNull() & ~F.isnan("score")).groupBy(*group, "score")
              .agg(F.count("*").alias("n"), F.sum(F.col("actual").cast("long")).alias("positive")).checkpoint())
    ranges = with_buckets(counts, group, "score", buckets).select(
        *group, "_bucket", F.col("score").alias("low"), F.col("score").alias("high"), "n", "positive")

    def pooled(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("low")
        keys = [c for c in part.columns if c not in ("low", "high", "n", "positive")]
        number = pool(part["n"].to_numpy(), part["positive"].to_numpy())
        return part.groupby(number).agg({**{k: "first" for k in keys}, "low": "first", "high": "last",
                                         "n": "sum", "positive": "sum"})[list(part.columns)]

    first = ranges.groupBy(*group, "_bucket").applyInPandas(pooled, ranges.schema).drop("_bucket")
    curve = first.groupBy(*group).applyInPandas(pooled, first.schema)
    return curve.select(*group, "low", "high", "n", (F.col("positive") / F.col("n")).alias("calibrated"))


def calibrate(scored: DataFrame, curve: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``calibrated`` to rows whose score lies in a range of their group's curve; others are
    left out.  A group's curve is gathered into one array, as it has few ranges."""
    lows = curve.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("low", "high", "calibrated"))).alias("_curve"))
    within = F.filter("_curve", lambda r: (r["low"] <= F.col("score")) & (F.col("score") <= r["high"]))
    return (scored.join(lows, list(group)).withColumn("calibrated", F.get(within, F.lit(0))["calibrated"]).drop("_curve")
            .where(F.col("calibrated").isNotNull()))
