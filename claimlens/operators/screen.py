"""Contingency tables, chi-square tests of independence and the bias screen.

All factors are counted in one pass: the factor columns are unpivoted into
``(factor, level, outcome)`` rows and grouped once, with partial aggregation before the
shuffle.  Everything after that works on the count cells only (levels x outcomes per
factor), never on claim rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.bins import AGE_BINS, INCOME_BINS, SUM_ASSURED_BINS
from claimlens.functions.chisq import chi2_sf

# The seven factors screened for association with the claim outcome.
SCREEN_FACTORS = ["pi_gender", "early_non", "medical_nonmed", "zone", "payment_mode",
                  "age_group", "income_group"]

# The eight factors of the descriptive cross-tabulations.
CROSSTAB_FACTORS = ["pi_gender", "age_group", "zone", "payment_mode", "medical_nonmed",
                    "early_non", "income_group", "sa_group"]

SIGNIFICANCE = 0.05
HIGH_RISK = 0.01


def with_bins(cleaned: DataFrame) -> DataFrame:
    """Add the age, income and cover groups and their 1-based orders (for the source
    columns present)."""
    bins = {}
    for binning, source in ((AGE_BINS, "pi_age"), (INCOME_BINS, "pi_annual_income"),
                            (SUM_ASSURED_BINS, "sum_assured")):
        if source in cleaned.columns:
            bins[binning.name] = binning.label(source)
            bins[binning.order_name] = binning.order(source)
    return cleaned.withColumns(bins)


def factor_levels(df: DataFrame, factors: Sequence[str], by: Sequence[str] = (),
                  outcome: str = "policy_status") -> DataFrame:
    """Unpivot ``factors`` into ``(by..., factor, level, outcome)``.

    Levels are cast to text so mixed column types can share one column.  Rows whose
    level or outcome is null are left out.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
                      for f in factors])
    return (df.select(*by, F.col(outcome).alias("outcome"), F.inline(pairs))
              .where(F.col("level").isNotNull() & F.col("outcome").isNotNull()))


def contingency_table(df: DataFrame, factors: Sequence[str] = SCREEN_FACTORS,
                      by: Sequence[str] = (), outcome: str = "policy_status") -> DataFrame:
    """Counts per ``(by..., factor, level, outcome)``, zero-filled.

    A factor's levels and outcomes are those seen among its rows with both values
    present; every level x outcome cell appears, with n = 0 when no row has it.
    """
    counts = (factor_levels(df, factors, by, outcome)
              .groupBy(*by, "factor", "level", "outcome").agg(F.count(F.lit(1)).alias("n")))
    return zero_fill(counts, by)


def zero_fill(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Complete positive cell counts to every level x outcome cell of each factor."""
    g = [*by, "factor"]
    counts = counts.where(F.col("n") > 0)
    levels = counts.select(*g, "level").distinct()
    outcomes = counts.select(*g, "outcome").distinct()
    return (levels.join(outcomes, g)
                  .join(counts, [*g, "level", "outcome"], "left")
                  .select(*g, "level", "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def cell_counts(df: DataFrame, factors: Sequence[str] = SCREEN_FACTORS, by: Sequence[str] = (),
                outcome: str = "policy_status") -> DataFrame:
    """Non-empty cell counts ``(by..., factor, level, outcome, n)`` of all factors, from
    one aggregate over the rows."""
    return (factor_levels(df, factors, by, outcome)
            .groupBy(*by, "factor", "level", "outcome").agg(F.count(F.lit(1)).alias("n")))


def chi_square(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pearson chi-square test of independence per ``(by..., factor)``.

    ``cells`` holds cell counts ``(by..., factor, level, outcome, n)``; empty cells may be
    listed with n = 0 or left out.  E = level total x outcome total / n and
    dof = (levels - 1)(outcomes - 1).  With one degree of freedom each |O - E| shrinks
    by 0.5 (Yates), not below 0.  dof 0 gives chi2 0 and p-value 1.

    Empty cells count but need not be listed.  Without the correction an empty cell
    adds exactly its E; per level those add level total x (n - the outcome totals of
    its non-empty cells) / n, an exact integer ratio.  In a 2 x 2 table |O - E| is the
    same in all four cells, so the corrected statistic is (|O - E| - 0.5)^2 times the sum
    of 1/E over the four cells, which follows from the two level and two outcome totals.
    Margins come from windows over each factor's cells, so no zero-filled grid and no
    joins are needed.
    """
    g = [*by, "factor"]
    cells = cells.where(F.col("n") > 0).select(*g, "level", "outcome", "n")
    w_level = Window.partitionBy(*g, "level")
    w_outcome = Window.partitionBy(*g, "outcome")
    with_cols = cells.select(*g, "level", "outcome", "n",
                             F.sum("n").over(w_outcome).alias("col_total"),
                             (F.row_number().over(w_outcome.orderBy("level")) == 1).alias("out1"))
    c = with_cols.select(*g, "n", "col_total", "out1",
                         F.sum("n").over(w_level).alias("row_total"),
                         F.sum("col_total").over(w_level).alias("present_cols"),
                         (F.row_number().over(w_level.orderBy("outcome")) == 1).alias("lvl1"),
                         F.sum("n").over(Window.partitionBy(*g)).alias("total"))
    n = F.col("total").cast("double")
    expected = F.col("row_total").cast("double") * F.col("col_total") / n
    dev = F.col("n") - expected
    empty_expected = F.col("row_total").cast("double") * (F.col("total") - F.col("present_cols")) / n
    stats = c.groupBy(*g).agg(
        F.first("total").alias("n"),
        F.count_if("lvl1").alias("n_levels"), F.count_if("out1").alias("n_outcomes"),
        F.sum(dev * dev / expected).alias("present_terms"),
        F.sum(F.when(F.col("lvl1"), empty_expected).otherwise(F.lit(0.0))).alias("empty_terms"),
        F.max(F.abs(dev)).alias("abs_dev"),
        F.min(F.when(F.col("lvl1"), F.col("row_total"))).alias("r1"),
        F.max(F.when(F.col("lvl1"), F.col("row_total"))).alias("r2"),
        F.min(F.when(F.col("out1"), F.col("col_total"))).alias("c1"),
        F.max(F.when(F.col("out1"), F.col("col_total"))).alias("c2"))
    dof = (F.col("n_levels") - 1) * (F.col("n_outcomes") - 1)
    shrunk = F.greatest(F.col("abs_dev") - F.lit(0.5), F.lit(0.0))
    inv_e = (F.col("n").cast("double") * (F.lit(1.0) / F.col("r1") + F.lit(1.0) / F.col("r2"))
             * (F.lit(1.0) / F.col("c1") + F.lit(1.0) / F.col("c2")))
    chi2 = (F.when(dof == 0, F.lit(0.0))
             .when(dof == 1, shrunk * shrunk * inv_e)
             .otherwise(F.col("present_terms") + F.col("empty_terms")))
    out = stats.select(*g, chi2.cast("double").alias("chi2"), dof.cast("int").alias("dof"),
                       "n_levels", "n_outcomes", "n")
    return out.select(*g, "chi2", "dof", chi2_sf("chi2", "dof").alias("p_value"),
                      F.col("n_levels").cast("int").alias("n_levels"),
                      F.col("n_outcomes").cast("int").alias("n_outcomes"),
                      F.col("n").cast("long").alias("n"))


def grade(tests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Significance at 5% and a HIGH / MEDIUM / LOW risk grade on the unrounded p-value."""
    p = F.col("p_value")
    return tests.select(*by, "factor", "chi2", "dof", "p_value",
                        (p < SIGNIFICANCE).alias("significant"),
                        F.when(p < HIGH_RISK, "HIGH").when(p < SIGNIFICANCE, "MEDIUM")
                         .otherwise("LOW").alias("risk"))


def bias_screen(binned: DataFrame, factors: Sequence[str] = SCREEN_FACTORS,
                by: Sequence[str] = (), outcome: str = "policy_status") -> DataFrame:
    """Chi-square screen of ``factors`` against the outcome, graded by risk."""
    present = [f for f in factors if f in binned.columns]
    return grade(chi_square(cell_counts(binned, present, by, outcome), by), by)
