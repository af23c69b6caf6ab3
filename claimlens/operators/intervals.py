"""How certain the gaps between groups are, and the groups' places in a ranking.

The bootstrap asks how a figure would vary if the rows were drawn again.  A group's rate
depends on the rows only through its counts, and the counts of a redraw follow a multinomial
distribution.  So rows are counted once and only counts are redrawn: the work does not grow
with the table, and the numbers depend on the counts alone, not on files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDRAWS = 4000
REDRAWS_PER_TASK = 200


def gaps_and_ranks(n: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gap in points to the other levels' rows, and rank by rate, for each level (last axis).

    Levels without rows have neither, and a level without others has no gap: NaN.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        rate = positive / n
        others = (positive.sum(-1, keepdims=True) - positive) / (n.sum(-1, keepdims=True) - n)
    ordered = np.sort(rate, axis=-1)                                    # NaN last
    flat_rates, flat_order = rate.reshape(-1, rate.shape[-1]), ordered.reshape(-1, rate.shape[-1])
    lower = np.array([np.searchsorted(o, r) for o, r in zip(flat_order, flat_rates)]).reshape(rate.shape)
    return 100 * (rate - others), np.where(np.isnan(rate), np.nan, 1.0 + lower)


def redraw(n: np.ndarray, positive: np.ndarray, total: int, times: int, seed: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (n, positive) per redraw and level when ``total`` rows are drawn again with replacement."""
    cells = np.concatenate([positive, n - positive, [total - n.sum()]])
    drawn = np.random.default_rng(seed).multinomial(total, cells / total, times)
    return drawn[:, :len(n)] + drawn[:, len(n):-1], drawn[:, :len(n)]


def gap_intervals(df: DataFrame, factors: Sequence[str], outcome: str, least: int = 5, redraws: int = REDRAWS) -> DataFrame:
    """Rate, gap to the factor's other levels and rank of every level, with 95 % intervals.

    Levels of at least ``least`` rows are listed and compared; all rows take part in the redraws.
    Redraws without a level do not count for it.  ``outcome`` is 0 or 1.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    counts = (df.select(F.col(outcome).cast("long").alias("outcome"), F.inline(pairs)).groupBy("factor", "level")
              .agg(F.count("*").alias("n"), F.sum("outcome").alias("positive")))
    total = counts.groupBy("factor").agg(F.sum("n").alias("total"))     # null levels included: all rows
    listed = counts.where(F.col("level").isNotNull() & (F.col("n") >= least)).join(total, "factor")
    parts = -(-redraws // REDRAWS_PER_TASK)

    def figures(key: tuple, levels: pd.DataFrame) -> pd.DataFrame:
        """Gaps and ranks of one factor: as counted (part 0), or in one part of the redraws."""
        levels = levels.sort_values("level")
        n, positive = levels["n"].to_numpy(), levels["positive"].to_numpy()
        times = 1
        if key[1]:
            times = min(REDRAWS_PER_TASK, redraws - (key[1] - 1) * REDRAWS_PER_TASK)
            n, positive = redraw(n, positive, int(levels["total"].iloc[0]), times, [key[1], *key[0].encode()])
        gap, rank = gaps_and_ranks(n, positive)
        return pd.DataFrame({"factor": key[0], "level": np.tile(levels["level"].to_numpy(), times), "part": key[1],
                             "n": np.tile(levels["n"].to_numpy(), times), "positive": np.tile(levels["positive"].to_numpy(), times),
                             "gap": gap.ravel(), "rank": rank.ravel()})

    found = (listed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts)))).groupBy("factor", "part")
             .applyInPandas(figures, "factor string, level string, part int, n long, positive long, gap double, rank double"))

    def end(column: str, share: float):
        return F.expr(f"percentile_disc({share}) within group (order by if(part > 0, {column}, null))")

    counted = F.col("part") == 0
    return (found.groupBy("factor", "level", "n", (F.col("positive") / F.col("n")).alias("approval_rate"))
            .agg(F.max(F.when(counted, F.col("gap"))).alias("gap"), end("gap", 0.025).alias("gap_low"), end("gap", 0.975).alias("gap_high"),
                 F.max(F.when(counted, F.col("rank"))).cast("int").alias("rank"),
                 end("rank", 0.025).cast("int").alias("rank_low"), end("rank", 0.975).cast("int").alias("rank_high")))
