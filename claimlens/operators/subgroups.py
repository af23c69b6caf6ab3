"""Search for subgroups whose outcome rate no coarser group explains.

A subgroup fixes the levels of some factors and leaves the others free.  Rows are counted once
per combination of levels; a cube over those counts gives every subgroup, so the search costs one
pass over the rows, however many factors a subgroup fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.chisq import chi2_sf
from claimlens.session import ensure_checkpoint_dir


def subgroup_counts(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """(key, n, positive) of every subgroup, the one of all rows included.

    ``key`` lists the levels in the order of ``factors``, null where a factor is free.  A row
    with a null level belongs to the subgroups that leave this factor free.
    """
    levels = [F.col(f).cast("string").alias(f) for f in factors]
    cells = df.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(F.col(outcome).cast("long")).alias("positive"))
    cube = cells.cube(*factors).agg(F.grouping_id().alias("free"), F.sum("n").alias("n"), F.sum("positive").alias("positive"))
    key = F.array(*factors)
    nulls = F.size(F.filter(key, lambda level: level.isNull()))
    return cube.where(nulls == F.bit_count("free")).select(key.alias("key"), "n", "positive")


def membership_chi2(n: Column, positive: Column, total: Column, total_positive: Column) -> Column:
    """Chi-square statistic, with Yates' correction, of belonging to a part of n rows against the outcome."""
    rest, negative = total - n, total - total_positive
    off = F.abs(positive - n * total_positive / total)
    shrunk = F.greatest(off - 0.5, F.lit(0.0))
    return shrunk * shrunk * total * (1 / n + 1 / rest) * (1 / total_positive + 1 / negative)


def disadvantaged_subgroups(df: DataFrame, factors: Sequence[str], outcome: str, least: int = 5,
                            level: float = 0.05) -> DataFrame:
    """Subgroups with a lower outcome rate than each of their parents, beyond chance.

    A parent frees one more factor.  Subgroups of at least ``least`` rows are tested against all
    their parents; ``level`` is shared among them, as thousands of subgroups are tested at once.
    Returns the factors (null where free), n, approval_rate, parent_rate (of the lowest parent),
    gap in points and p_value (of the weakest test).  ``outcome`` is 0 or 1.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = subgroup_counts(df, factors, outcome).where(F.col("n") >= least).checkpoint()
    fixed = F.filter(F.sequence(F.lit(0), F.lit(len(factors) - 1)), lambda i: F.get("key", i).isNotNull())
    freed = F.transform("key", lambda value, i: F.when(i != F.col("at"), value))
    tested = groups.where(F.size(fixed) > 0)
    threshold = level / max(tested.count(), 1)
    parents = groups.select(F.col("key").alias("parent"), F.col("n").alias("total"), F.col("positive").alias("total_positive"))
    rate, parent_rate = F.col("positive") / F.col("n"), F.col("total_positive") / F.col("total")
    # Below its parent's rate a subgroup is neither the whole parent nor are all outcomes alike,
    # so no margin of the table is 0.
    chi2 = F.when(rate < parent_rate, membership_chi2(*map(F.col, ("n", "positive", "total", "total_positive"))))
    compared = (tested.withColumn("at", F.explode(fixed)).withColumn("parent", freed).join(parents, "parent")
                .select("key", "n", rate.alias("approval_rate"), parent_rate.alias("parent_rate"),
                        F.coalesce(chi2, F.lit(0.0)).alias("chi2"), F.lit(1).alias("dof"))
                .withColumn("p_value", chi2_sf("chi2", "dof")))
    found = (compared.groupBy("key", "n", "approval_rate")
             .agg(F.min("parent_rate").alias("parent_rate"), F.max("p_value").alias("p_value"))
             .where((F.col("approval_rate") < F.col("parent_rate")) & (F.col("p_value") < threshold)))
    return found.select(*[F.get("key", F.lit(i)).alias(f) for i, f in enumerate(factors)], "n", "approval_rate", "parent_rate",
                        (100 * (F.col("parent_rate") - F.col("approval_rate"))).alias("gap"), "p_value")
