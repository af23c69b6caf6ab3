"""Bias diagnosis jobs: which factors are associated with a claim being approved?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import intervals, screen, subgroups
from claimlens.operators.adjusted import adjusted_rates
from claimlens.plans.common import (CLEANED_CLAIMS_SQL, binned_claims, chi2_p_value_sql, chi_square_sql,
                                    table_location, unpivot_sql, write_table)

# Record columns the screen needs: the factors, the sources of the age and income
# groups, and the status.
SCREEN_COLUMNS = ["pi_gender", "early_non", "medical_nonmed", "zone", "payment_mode", "pi_age",
                  "pi_annual_income", "policy_status"]

_SCREEN_LONG = (",\nscreen_long AS (\n  "
                + unpivot_sql("binned_claims", screen.SCREEN_FACTORS) + "\n)")

# Reference SQL: zero-filled contingency cells of the seven screened factors.
CONTINGENCY_TABLE_SQL = (CLEANED_CLAIMS_SQL + _SCREEN_LONG + chi_square_sql("screen_long")
                         + "\nSELECT factor, level, outcome, CAST(n AS BIGINT) AS n FROM cells")

# Reference SQL: chi-square statistic, degrees of freedom and p-value per factor.
CHI_SQUARE_SQL = (CLEANED_CLAIMS_SQL + _SCREEN_LONG + chi_square_sql("screen_long")
                  + "\nSELECT factor, chi2, dof, p_value, n_levels, n_outcomes, n FROM chi_stats")

_GRADE = ("chi2, dof, p_value, p_value < 0.05 AS significant, "
          "CASE WHEN p_value < 0.01 THEN 'HIGH' WHEN p_value < 0.05 THEN 'MEDIUM' ELSE 'LOW' END AS risk")

# Reference SQL: the graded seven-factor bias screen.
BIAS_SCREEN_SQL = (CLEANED_CLAIMS_SQL + _SCREEN_LONG + chi_square_sql("screen_long")
                   + f"\nSELECT factor, {_GRADE} FROM chi_stats")

# Reference SQL: the bias screen inside every zone.
ZONE_BIAS_SCREEN_SQL = (
    CLEANED_CLAIMS_SQL + ",\nzone_long AS (\n  "
    + unpivot_sql("binned_claims", [f for f in screen.SCREEN_FACTORS if f != "zone"], by=["zone"])
    .replace("WHERE ", "WHERE zone IS NOT NULL AND ")
    + "\n)" + chi_square_sql("zone_long", by=["zone"])
    + f"\nSELECT zone, factor, {_GRADE} FROM chi_stats")

_FACTOR_LIST = ", ".join(screen.SCREEN_FACTORS)

# Reference SQL: subgroups approved less often than each group that frees one more factor.
DISADVANTAGED_SUBGROUPS_SQL = CLEANED_CLAIMS_SQL + f""",
cube AS (
  SELECT {_FACTOR_LIST}, GROUPING({_FACTOR_LIST}) AS free, count(*) AS n, sum(claim_status) AS a
  FROM binned_claims GROUP BY CUBE ({_FACTOR_LIST}) HAVING count(*) >= 5
),
subgroups AS (
  SELECT *, [{", ".join(f"CAST({f} AS VARCHAR)" for f in screen.SCREEN_FACTORS)}] AS key FROM cube
  WHERE {" AND ".join(f"({f} IS NOT NULL OR free & {1 << (6 - i)} > 0)" for i, f in enumerate(screen.SCREEN_FACTORS))}
),
compared AS (
  SELECT c.*, c.a / c.n AS rate, p.a / p.n AS above,
         pow(greatest(abs(c.a - CAST(c.n AS DOUBLE) * p.a / p.n) - 0.5, 0), 2)
         * (p.n / c.n + p.n / (p.n - c.n)) * (1 / p.a + 1 / (p.n - p.a)) AS chi2
  FROM subgroups c, range(7) bits(b), subgroups p
  WHERE c.free & (1 << b) = 0 AND p.free = c.free | (1 << b)
    AND p.key = list_transform(c.key, lambda x, i: CASE WHEN i = 7 - b THEN NULL ELSE x END)
),
tested AS (
  SELECT *, CASE WHEN rate < above THEN {chi2_p_value_sql("chi2", "1")} ELSE 1.0 END AS p FROM compared
)
SELECT {_FACTOR_LIST}, n, rate AS approval_rate, min(above) AS parent_rate,
       100 * (min(above) - rate) AS gap, max(p) AS p_value
FROM tested GROUP BY {_FACTOR_LIST}, n, rate
HAVING bool_and(rate < above) AND max(p) < 0.05 / (SELECT count(*) FROM subgroups WHERE free < 127)"""


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per level and status of the seven screened factors, zero-filled."""
    return screen.contingency_table(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS)


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each screened factor against the claim status."""
    return screen.chi_square(screen.cell_counts(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS))


def bias_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-factor bias screen with significance and risk grade."""
    return screen.bias_screen(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS)


def bias_diagnosis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw claim feed to the bias screen, written as a result table."""
    result = screen.bias_screen(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS)
    return write_table(result.coalesce(1),
                       table_location(spark, data_dir, "bias_screen", out_dir))


def adjusted_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate of every level of the seven factors with the other six held equal, to tell
    a group's own disparity from differences in its mix of claims."""
    return adjusted_rates(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS, "claim_status")


def disadvantaged_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of the seven factors whose claims are approved less often than any coarser
    group explains."""
    claims = binned_claims(spark, data_dir, SCREEN_COLUMNS)
    return subgroups.disadvantaged_subgroups(claims, screen.SCREEN_FACTORS, "claim_status")


def approval_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval gap and rank of every level of the seven factors with 95 % intervals, so that
    small groups are not blamed for chance."""
    found = intervals.gap_intervals(binned_claims(spark, data_dir, SCREEN_COLUMNS), screen.SCREEN_FACTORS, "claim_status")
    return found.select("factor", "level", "n", "approval_rate", "gap", "gap_low", "gap_high", "rank", "rank_low", "rank_high")


def zone_bias_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bias screen run inside every zone, for the six factors other than zone."""
    binned = binned_claims(spark, data_dir, SCREEN_COLUMNS).where(F.col("zone").isNotNull())
    factors = [f for f in screen.SCREEN_FACTORS if f != "zone"]
    return screen.bias_screen(binned, factors, by=["zone"])
