"""Approval rates by segment: summaries, gaps, drill-downs and cross-tabulations.

Every operator aggregates claim rows once (partial aggregation before the shuffle) and
then works on one row per level.  Windows used for ordering and shares are partitioned
by factor and run over levels, never over claim rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.bins import AGE_BINS, INCOME_BINS, SUM_ASSURED_BINS, Binning
from claimlens.operators.intake import APPROVED, REPUDIATED
from claimlens.operators.screen import contingency_table, factor_levels

BINNINGS = {b.name: b for b in (AGE_BINS, INCOME_BINS, SUM_ASSURED_BINS)}

# Segment pairs compared by the gap reports: (factor, level a, level b).
GAP_PAIRS = [
    ("pi_gender", "F", "M"),
    ("early_non", "EARLY", "NON EARLY"),
    ("income_group", "≤1L", "5L+"),
]


def _labels_df(spark, binning: Binning, factor: str | None = None) -> DataFrame:
    rows = [(factor or binning.name, label, i + 1) for i, label in enumerate(binning.labels)]
    return spark.createDataFrame(rows, "factor string, level string, bin_order int")


def outcome_summary(cleaned: DataFrame, status: str = "policy_status") -> DataFrame:
    """Total, approved and repudiated counts (exact status texts) and approval percent."""
    s = F.col(status)
    agg = cleaned.agg(F.count(F.lit(1)).alias("total"),
                      F.count_if(s == APPROVED).alias("approved"),
                      F.count_if(s == REPUDIATED).alias("repudiated"))
    return agg.withColumn("approval_pct",
                          F.try_divide(F.col("approved") * F.lit(100.0), F.col("total")))


def segment_stats(df: DataFrame, pairs=GAP_PAIRS, label: str = "claim_status") -> DataFrame:
    """Rate (percent of ``label``) and size of both segments of every pair, one pass."""
    aggs = []
    for i, (col, a, b) in enumerate(pairs):
        for side, level in (("a", a), ("b", b)):
            hit = F.col(col) == F.lit(level)
            aggs += [F.count_if(hit).alias(f"n_{side}{i}"),
                     (F.avg(F.when(hit, F.col(label))) * 100.0).alias(f"rate_{side}{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(col).alias("factor"), F.lit(a).alias("level_a"),
                              F.lit(b).alias("level_b"),
                              F.col(f"n_a{i}").alias("n_a"), F.col(f"n_b{i}").alias("n_b"),
                              F.col(f"rate_a{i}").alias("rate_a"), F.col(f"rate_b{i}").alias("rate_b"))
                     for i, (col, a, b) in enumerate(pairs)])
    return wide.select(F.inline(rows))


def rate_gap(binned: DataFrame, pairs=GAP_PAIRS, label: str = "claim_status") -> DataFrame:
    """Approval rate of two segments per factor and the absolute gap in points."""
    s = segment_stats(binned, pairs, label)
    return s.select("factor", "level_a", "level_b", "n_a", "n_b", "rate_a", "rate_b",
                    F.abs(F.col("rate_a") - F.col("rate_b")).alias("gap"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column, as (factor, level, n)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level"))
                      for c in cols])
    return (df.select(F.inline(pairs)).where(F.col("level").isNotNull())
              .groupBy("factor", "level").agg(F.count(F.lit(1)).alias("n")))


def level_rates(df: DataFrame, factors: Sequence[str], label: str = "claim_status",
                by: Sequence[str] = ()) -> DataFrame:
    """Mean ``label`` and row count per (by..., factor, level); null levels left out."""
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
                      for f in factors])
    return (df.select(*by, F.col(label).alias("_y"), F.inline(pairs))
              .where(F.col("level").isNotNull())
              .groupBy(*by, "factor", "level")
              .agg(F.avg("_y").cast("double").alias("rate"), F.count(F.lit(1)).alias("n")))


def complete_bins(rates: DataFrame, binning: Binning, factor: str | None = None) -> DataFrame:
    """Add the unused groups of ``binning`` to ``rates`` with n 0 and null rate."""
    factor = factor or binning.name
    labels = _labels_df(rates.sparkSession, binning, factor).select("factor", "level")
    present = rates.where(F.col("factor") == factor)
    others = rates.where(F.col("factor") != factor)
    filled = (labels.join(present, ["factor", "level"], "left")
              .select("factor", "level", "rate", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    return others.unionByName(filled)


def group_rate(binned: DataFrame) -> DataFrame:
    """Approval rate and count by exact age, income group (all five) and zone."""
    rates = level_rates(binned, ["pi_age", "income_group", "zone"])
    return complete_bins(rates, INCOME_BINS)


def min_support(cleaned: DataFrame, min_n: int = 5, col: str = "pi_age") -> DataFrame:
    """Approval rate per value of ``col``, keeping values with at least ``min_n`` claims."""
    return (cleaned.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.avg("claim_status").cast("double").alias("rate"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_n))


def overall_rate(df: DataFrame, label: str = "claim_status"):
    """Mean ``label`` over all rows as a scalar-subquery Column."""
    return df.select(F.avg(label).cast("double")).scalar()


def rate_vs_baseline(binned: DataFrame) -> DataFrame:
    """Income groups (all five) and zones against the overall approval rate."""
    rates = complete_bins(level_rates(binned, ["income_group", "zone"]), INCOME_BINS)
    return (rates.withColumn("baseline", overall_rate(binned))
                 .withColumn("below", F.col("rate") < F.col("baseline")))


def sort_by_rate(cleaned: DataFrame, col: str = "zone") -> DataFrame:
    """Levels of ``col`` ranked from lowest to highest approval rate (ties by text).

    The ranking window sees one aggregated row per level, never claim rows."""
    rates = (cleaned.where(F.col(col).isNotNull()).groupBy(col)
             .agg(F.avg("claim_status").cast("double").alias("rate"), F.count(F.lit(1)).alias("n")))
    w = Window.orderBy("rate", col)
    return rates.withColumn("position", F.row_number().over(w))


def disparity_range(binned: DataFrame,
                    factors: Sequence[str] = ("income_group", "zone", "age_group",
                                              "pi_gender", "early_non")) -> DataFrame:
    """Lowest- and highest-rate level of each factor and the spread in points.

    Ties go to the least level text in both directions.
    """
    rates = level_rates(binned, factors)
    low = F.min_by(F.struct("level", "rate"), F.struct("rate", "level"))
    high = F.min_by(F.struct("level", "rate"), F.struct(-F.col("rate"), F.col("level")))
    agg = rates.groupBy("factor").agg(low.alias("lo"), high.alias("hi"))
    return agg.select("factor", F.col("lo.level").alias("low_level"), F.col("lo.rate").alias("low_rate"),
                      F.col("hi.level").alias("high_level"), F.col("hi.rate").alias("high_rate"),
                      ((F.col("hi.rate") - F.col("lo.rate")) * 100.0).alias("spread"))


def interaction_pivot(binned: DataFrame, row: Binning = AGE_BINS,
                      col: Binning = INCOME_BINS) -> DataFrame:
    """Count and approval rate of every row-group x column-group cell, all of them;
    an empty cell has n 0 and a null rate."""
    spark = binned.sparkSession
    grid = spark.createDataFrame(list(product(row.labels, col.labels)),
                                 f"{row.name} string, {col.name} string")
    cells = (binned.where(F.col(row.name).isNotNull() & F.col(col.name).isNotNull())
             .groupBy(row.name, col.name)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("claim_status").cast("double").alias("rate")))
    return (grid.join(cells, [row.name, col.name], "left")
                .select(row.name, col.name, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rate"))


INCOME_COLUMNS = ["income_le_1l", "income_1_2l", "income_2_3l", "income_3_5l", "income_5l_plus"]


def income_age_matrix(binned: DataFrame) -> DataFrame:
    """The age x income approval rates laid out wide: one row per age group in bin
    order, one column per income group."""
    spark = binned.sparkSession
    cells = interaction_pivot(binned)
    wide = (cells.groupBy("age_group")
            .pivot("income_group", list(INCOME_BINS.labels)).agg(F.first("rate")))
    wide = wide.select("age_group", *[F.col(f"`{label}`").alias(name)
                                      for label, name in zip(INCOME_BINS.labels, INCOME_COLUMNS)])
    orders = spark.createDataFrame([(label, i + 1) for i, label in enumerate(AGE_BINS.labels)],
                                   "age_group string, age_order int")
    return orders.join(wide, "age_group", "left").select("age_group", "age_order", *INCOME_COLUMNS)


def crosstab_counts(binned: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Zero-filled counts with each status as a percent of its level's rows."""
    table = contingency_table(binned, factors)
    level_total = F.sum("n").over(Window.partitionBy("factor", "level"))
    return table.withColumn("pct_raw", F.col("n") * 100.0 / level_total)


def crosstab_percent(binned: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Each status as a percent of its level's claims, rounded half-to-even to 2 places."""
    return crosstab_counts(binned, factors).select(
        "factor", "level", "outcome", F.bround("pct_raw", 2).alias("pct"))


def _bin_order(level: str) -> F.Column:
    """1-based position of a level within its factor's bins (null for unbinned factors)."""
    expr = None
    for name, b in BINNINGS.items():
        pos = F.array_position(F.array(*[F.lit(x) for x in b.labels]), F.col(level)).cast("int")
        cond = F.col("factor") == name
        expr = F.when(cond, pos) if expr is None else expr.when(cond, pos)
    return expr


def descriptive_crosstabs(binned: DataFrame, factors: Sequence[str],
                          approved: str = APPROVED) -> DataFrame:
    """Counts and row percents per factor, level and status, with a report order of
    levels: bins in bin order, zones by ascending approved percent, others by text."""
    cells = crosstab_counts(binned, factors)
    per_level = (cells.groupBy("factor", "level")
                 .agg(F.coalesce(F.max(F.when(F.col("outcome") == approved, F.col("pct_raw"))),
                                 F.lit(0.0)).alias("approved_pct")))
    key = (F.when(F.col("factor") == "zone", F.col("approved_pct"))
            .otherwise(_bin_order("level").cast("double")))
    ordered = per_level.withColumn(
        "level_order",
        F.row_number().over(Window.partitionBy("factor").orderBy(key.asc_nulls_first(), "level")))
    return (cells.join(ordered.select("factor", "level", "level_order"), ["factor", "level"])
                 .select("factor", "level", "outcome", "n", F.bround("pct_raw", 2).alias("pct"),
                         F.col("level_order").cast("int").alias("level_order")))


def diagnostic_drilldown(binned: DataFrame, min_n: int = 5) -> DataFrame:
    """Approval by age (ages with at least ``min_n`` claims), income group (all five) and
    zone against the overall rate, numbered in report order within each factor."""
    rates = complete_bins(level_rates(binned, ["pi_age", "income_group", "zone"]), INCOME_BINS)
    rates = rates.where((F.col("factor") != "pi_age") | (F.col("n") >= min_n))
    key = (F.when(F.col("factor") == "pi_age", F.col("level").cast("double"))
            .when(F.col("factor") == "income_group", _bin_order("level").cast("double"))
            .otherwise(F.col("rate")))
    w = Window.partitionBy("factor").orderBy(key.asc_nulls_first(), "level")
    return (rates.withColumn("baseline", overall_rate(binned))
                 .withColumn("below", F.col("rate") < F.col("baseline"))
                 .withColumn("position", F.row_number().over(w).cast("int"))
                 .select("factor", "level", "rate", "n", "baseline", "below", "position"))


def category_rates(df: DataFrame, col: str, label: str = "claim_status") -> DataFrame:
    """Claims, approvals and approval rate per value of an always-present category."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("approved"))
              .withColumn("rate", F.col("approved") / F.col("n")))


def executive_summary(binned: DataFrame) -> DataFrame:
    """Headline figures in one row, from a single aggregate: counts, approval percent
    and the gender, timing and income gaps, percent columns rounded half-to-even to one
    decimal."""
    status = F.col("policy_status")
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if(status == APPROVED).alias("approved"),
            F.count_if(status == REPUDIATED).alias("repudiated")]
    names = {}
    for col, a, b in GAP_PAIRS:
        for side, level in (("a", a), ("b", b)):
            names[(col, side)] = f"{col}_{side}"
            aggs.append((F.avg(F.when(F.col(col) == F.lit(level), F.col("claim_status"))) * 100.0)
                        .alias(f"{col}_{side}"))
    row = binned.agg(*aggs)

    def pct(col, side):
        return F.bround(F.col(names[(col, side)]), 1)

    def gap(col):
        return F.bround(F.abs(F.col(names[(col, "a")]) - F.col(names[(col, "b")])), 1)

    return row.select(
        "total", "approved", "repudiated",
        F.bround(F.try_divide(F.col("approved") * F.lit(100.0), F.col("total")), 1).alias("approval_pct"),
        pct("pi_gender", "a").alias("female_pct"), pct("pi_gender", "b").alias("male_pct"),
        gap("pi_gender").alias("gender_gap"),
        pct("early_non", "a").alias("early_pct"), pct("early_non", "b").alias("non_early_pct"),
        gap("early_non").alias("timing_gap"),
        pct("income_group", "a").alias("low_income_pct"),
        pct("income_group", "b").alias("high_income_pct"),
        gap("income_group").alias("income_gap"))


def key_findings(binned: DataFrame, screen_results: DataFrame) -> DataFrame:
    """Income, zone, gender and timing approval gaps with their screen p-values.

    Zone compares the lowest- and highest-approval zones; the others compare fixed
    segment pairs.  Percents and gaps are rounded half-to-even to one decimal.
    """
    pairs = segment_stats(binned).select(
        F.when(F.col("factor") == "pi_gender", "gender").when(F.col("factor") == "early_non", "timing")
         .otherwise("income").alias("finding"),
        "factor", "level_a", "rate_a", "level_b", "rate_b")
    zone = disparity_range(binned, ["zone"]).select(
        F.lit("zone").alias("finding"), "factor", F.col("low_level").alias("level_a"),
        (F.col("low_rate") * 100.0).alias("rate_a"), F.col("high_level").alias("level_b"),
        (F.col("high_rate") * 100.0).alias("rate_b"))
    p = screen_results.select("factor", "p_value")
    return (pairs.unionByName(zone).join(p, "factor", "left")
            .select("finding", "level_a", F.bround("rate_a", 1).alias("pct_a"),
                    "level_b", F.bround("rate_b", 1).alias("pct_b"),
                    F.bround(F.abs(F.col("rate_a") - F.col("rate_b")), 1).alias("gap"), "p_value"))
