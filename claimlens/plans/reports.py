"""Descriptive and diagnostic report jobs over the cleaned claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.rules import (OCCUPATION_GROUPS, STATE_REGIONS, classify_keywords,
                                      lookup_occupation, lookup_region)
from claimlens.operators import rates, screen
from claimlens.plans.common import (CLEANED_CLAIMS_SQL, binned_claims, chi_square_sql,
                                    cleaned_claims, map_sql, reason_category_sql,
                                    table_location, unpivot_sql, write_table)


# Record columns of the eight cross-tabulated factors and the status.
CROSSTAB_COLUMNS = ["pi_gender", "pi_age", "zone", "payment_mode", "medical_nonmed", "early_non",
                    "pi_annual_income", "sum_assured", "policy_status"]


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, approved and repudiated claims and the approval percent."""
    return rates.outcome_summary(cleaned_claims(spark, data_dir, ["policy_status"]))


def rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, timing and income approval gaps in points."""
    return rates.rate_gap(binned_claims(spark, data_dir, ["pi_gender", "early_non", "pi_annual_income", "policy_status"]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per distinct zone and per distinct payment mode."""
    return rates.value_counts(cleaned_claims(spark, data_dir, ["zone", "payment_mode"]), ["zone", "payment_mode"])


def group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate and count by exact age, income group and zone."""
    return rates.group_rate(binned_claims(spark, data_dir, ["pi_age", "pi_annual_income", "zone", "policy_status"]))


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate by exact age for ages with at least five claims."""
    return rates.min_support(cleaned_claims(spark, data_dir, ["pi_age", "policy_status"]), 5)


def rate_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income groups and zones against the overall approval rate."""
    return rates.rate_vs_baseline(binned_claims(spark, data_dir, ["pi_annual_income", "zone", "policy_status"]))


def sort_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked from lowest to highest approval rate."""
    return rates.sort_by_rate(cleaned_claims(spark, data_dir, ["zone", "policy_status"]), "zone").select(
        "zone", "rate", "n", F.col("position").cast("int").alias("position"))


def disparity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest- and highest-approval level per factor and the spread in points."""
    return rates.disparity_range(binned_claims(spark, data_dir, ["pi_annual_income", "zone", "pi_age", "pi_gender", "early_non", "policy_status"]))


def interaction_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate of every age group x income group cell."""
    return rates.interaction_pivot(binned_claims(spark, data_dir, ["pi_age", "pi_annual_income", "policy_status"]))


def income_age_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-by-income approval matrix, one row per age group."""
    return rates.income_age_matrix(binned_claims(spark, data_dir, ["pi_age", "pi_annual_income", "policy_status"]))


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status as a percent of its level's claims for eight factors."""
    return rates.crosstab_percent(binned_claims(spark, data_dir, CROSSTAB_COLUMNS), screen.CROSSTAB_FACTORS)


def descriptive_crosstabs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Descriptive report of counts and row percents, written as a report table."""
    report = rates.descriptive_crosstabs(binned_claims(spark, data_dir, CROSSTAB_COLUMNS), screen.CROSSTAB_FACTORS)
    return write_table(report.coalesce(1),
                       table_location(spark, data_dir, "descriptive_crosstabs", out_dir))


def diagnostic_drilldown(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approval by age, income group and zone against the overall rate, written as a
    report table."""
    report = rates.diagnostic_drilldown(binned_claims(spark, data_dir, ["pi_age", "pi_annual_income", "zone", "policy_status"]), 5)
    return write_table(report.coalesce(1),
                       table_location(spark, data_dir, "diagnostic_drilldown", out_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts, approval percent and gaps as one row."""
    return rates.executive_summary(binned_claims(spark, data_dir, ["pi_gender", "early_non", "pi_annual_income", "policy_status"]))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, zone, gender and timing gaps with their screen p-values."""
    binned = binned_claims(spark, data_dir, ["pi_annual_income", "zone", "pi_gender", "early_non", "policy_status"])
    tests = screen.bias_screen(binned, ["income_group", "zone", "pi_gender", "early_non"])
    return rates.key_findings(binned, tests)


def region_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, approvals and approval rate per region of the insured's state."""
    cc = cleaned_claims(spark, data_dir, ["pi_state", "policy_status"]).withColumn("region", lookup_region("pi_state"))
    return rates.category_rates(cc, "region")


def reason_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, approvals and approval rate per cause-of-death category."""
    cc = cleaned_claims(spark, data_dir, ["reason_for_claim", "policy_status"]).withColumn(
        "reason_category", classify_keywords("reason_for_claim"))
    return rates.category_rates(cc, "reason_category")


def occupation_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, approvals and approval rate per occupation group."""
    cc = cleaned_claims(spark, data_dir, ["pi_occupation", "policy_status"]).withColumn(
        "occupation_group", lookup_occupation("pi_occupation"))
    return rates.category_rates(cc, "occupation_group")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_INCOME_LABELS = "(VALUES ('≤1L', 1), ('1-2L', 2), ('2-3L', 3), ('3-5L', 4), ('5L+', 5)) AS il(level, bin_order)"
_AGE_LABELS = "(VALUES ('≤40', 1), ('41-50', 2), ('51-60', 3), ('61-70', 4), ('70+', 5)) AS al(age_group, age_order)"

OUTCOME_SUMMARY_SQL = CLEANED_CLAIMS_SQL + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE policy_status = 'Approved Death Claim') AS approved,
       count(*) FILTER (WHERE policy_status = 'Repudiate Death') AS repudiated,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         100.0 * count(*) FILTER (WHERE policy_status = 'Approved Death Claim') / count(*) END AS approval_pct
FROM cleaned_claims"""

_PAIR_SQL = """
  SELECT '{f}' AS factor, '{a}' AS level_a, '{b}' AS level_b,
         count(*) FILTER (WHERE {f} = '{a}') AS n_a, count(*) FILTER (WHERE {f} = '{b}') AS n_b,
         100.0 * avg(claim_status) FILTER (WHERE {f} = '{a}') AS rate_a,
         100.0 * avg(claim_status) FILTER (WHERE {f} = '{b}') AS rate_b
  FROM binned_claims"""

RATE_GAP_SQL = CLEANED_CLAIMS_SQL + ",\npairs AS (" + " UNION ALL ".join(
    _PAIR_SQL.format(f=f, a=a, b=b) for f, a, b in rates.GAP_PAIRS) + """
)
SELECT factor, level_a, level_b, n_a, n_b, CAST(rate_a AS DOUBLE) AS rate_a,
       CAST(rate_b AS DOUBLE) AS rate_b, CAST(abs(rate_a - rate_b) AS DOUBLE) AS gap FROM pairs"""

VALUE_COUNTS_SQL = CLEANED_CLAIMS_SQL + """
SELECT 'zone' AS factor, zone AS level, count(*) AS n FROM cleaned_claims WHERE zone IS NOT NULL GROUP BY zone
UNION ALL
SELECT 'payment_mode', payment_mode, count(*) FROM cleaned_claims WHERE payment_mode IS NOT NULL GROUP BY payment_mode"""

_GROUP_RATES_SQL = """,
level_rates AS (
  SELECT 'pi_age' AS factor, CAST(pi_age AS VARCHAR) AS level, avg(claim_status) AS rate, count(*) AS n
  FROM binned_claims WHERE pi_age IS NOT NULL GROUP BY pi_age
  UNION ALL
  SELECT 'zone', zone, avg(claim_status), count(*) FROM binned_claims WHERE zone IS NOT NULL GROUP BY zone
  UNION ALL
  SELECT 'income_group', il.level, r.rate, coalesce(r.n, 0) FROM """ + _INCOME_LABELS + """
  LEFT JOIN (SELECT income_group, avg(claim_status) AS rate, count(*) AS n FROM binned_claims
             WHERE income_group IS NOT NULL GROUP BY income_group) r ON r.income_group = il.level
),
baseline AS (SELECT avg(claim_status) AS baseline FROM binned_claims)"""

GROUP_RATE_SQL = CLEANED_CLAIMS_SQL + _GROUP_RATES_SQL + """
SELECT factor, level, CAST(rate AS DOUBLE) AS rate, CAST(n AS BIGINT) AS n FROM level_rates"""

MIN_SUPPORT_SQL = CLEANED_CLAIMS_SQL + """
SELECT pi_age, CAST(avg(claim_status) AS DOUBLE) AS rate, count(*) AS n FROM cleaned_claims
WHERE pi_age IS NOT NULL GROUP BY pi_age HAVING count(*) >= 5"""

RATE_VS_BASELINE_SQL = CLEANED_CLAIMS_SQL + _GROUP_RATES_SQL + """
SELECT factor, level, CAST(rate AS DOUBLE) AS rate, CAST(n AS BIGINT) AS n,
       CAST(baseline AS DOUBLE) AS baseline, rate < baseline AS below
FROM level_rates, baseline WHERE factor IN ('income_group', 'zone')"""

SORT_BY_RATE_SQL = CLEANED_CLAIMS_SQL + """
SELECT zone, rate, n, CAST(row_number() OVER (ORDER BY rate, zone) AS INTEGER) AS position
FROM (SELECT zone, CAST(avg(claim_status) AS DOUBLE) AS rate, count(*) AS n FROM cleaned_claims
      WHERE zone IS NOT NULL GROUP BY zone)"""

_DISPARITY_FACTORS = ["income_group", "zone", "age_group", "pi_gender", "early_non"]

DISPARITY_RANGE_SQL = CLEANED_CLAIMS_SQL + ",\nlr AS (" + " UNION ALL ".join(
    f"\n  SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, CAST(avg(claim_status) AS DOUBLE) AS rate "
    f"FROM binned_claims WHERE {f} IS NOT NULL GROUP BY {f}" for f in _DISPARITY_FACTORS) + """
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY factor ORDER BY rate, level) AS lo_rank,
            row_number() OVER (PARTITION BY factor ORDER BY rate DESC, level) AS hi_rank FROM lr
)
SELECT l.factor, l.level AS low_level, l.rate AS low_rate, h.level AS high_level, h.rate AS high_rate,
       100.0 * (h.rate - l.rate) AS spread
FROM ranked l JOIN ranked h ON l.factor = h.factor AND l.lo_rank = 1 AND h.hi_rank = 1"""

INTERACTION_PIVOT_SQL = CLEANED_CLAIMS_SQL + """,
grid AS (SELECT al.age_group, il.level AS income_group FROM """ + _AGE_LABELS + ", " + _INCOME_LABELS + """),
cells AS (SELECT age_group, income_group, count(*) AS n, avg(claim_status) AS rate FROM binned_claims
          WHERE age_group IS NOT NULL AND income_group IS NOT NULL GROUP BY ALL)
SELECT g.age_group, g.income_group, CAST(coalesce(c.n, 0) AS BIGINT) AS n, CAST(c.rate AS DOUBLE) AS rate
FROM grid g LEFT JOIN cells c USING (age_group, income_group)"""

INCOME_AGE_INTERACTION_SQL = CLEANED_CLAIMS_SQL + """,
cells AS (SELECT age_group, income_group, CAST(avg(claim_status) AS DOUBLE) AS rate FROM binned_claims
          WHERE age_group IS NOT NULL AND income_group IS NOT NULL GROUP BY ALL)
SELECT al.age_group, al.age_order,
  max(rate) FILTER (WHERE income_group = '≤1L') AS income_le_1l,
  max(rate) FILTER (WHERE income_group = '1-2L') AS income_1_2l,
  max(rate) FILTER (WHERE income_group = '2-3L') AS income_2_3l,
  max(rate) FILTER (WHERE income_group = '3-5L') AS income_3_5l,
  max(rate) FILTER (WHERE income_group = '5L+') AS income_5l_plus
FROM """ + _AGE_LABELS + """ LEFT JOIN cells c ON c.age_group = al.age_group
GROUP BY al.age_group, al.age_order"""

_CROSSTAB_CELLS = (CLEANED_CLAIMS_SQL + ",\nct_long AS (\n  "
                   + unpivot_sql("binned_claims", screen.CROSSTAB_FACTORS) + "\n)"
                   + chi_square_sql("ct_long") + """,
pct_cells AS (
  SELECT factor, level, outcome, n, 100.0 * n / sum(n) OVER (PARTITION BY factor, level) AS pct_raw
  FROM cells
)""")

CROSSTAB_PERCENT_SQL = _CROSSTAB_CELLS + """
SELECT factor, level, outcome, CAST(round_even(pct_raw, 2) AS DOUBLE) AS pct FROM pct_cells"""

DESCRIPTIVE_CROSSTABS_SQL = _CROSSTAB_CELLS + """,
per_level AS (
  SELECT factor, level,
         coalesce(max(pct_raw) FILTER (WHERE outcome = 'Approved Death Claim'), 0.0) AS approved_pct
  FROM pct_cells GROUP BY factor, level
),
keyed AS (
  SELECT *, CASE WHEN factor = 'zone' THEN approved_pct
                 WHEN factor = 'age_group' THEN list_position(['≤40', '41-50', '51-60', '61-70', '70+'], level)
                 WHEN factor = 'income_group' THEN list_position(['≤1L', '1-2L', '2-3L', '3-5L', '5L+'], level)
                 WHEN factor = 'sa_group' THEN list_position(['≤1L', '1-3L', '3-5L', '5-10L', '10L+'], level)
            END AS sort_key FROM per_level
),
ordered AS (
  SELECT factor, level,
         row_number() OVER (PARTITION BY factor ORDER BY sort_key NULLS FIRST, level) AS level_order
  FROM keyed
)
SELECT factor, level, outcome, CAST(n AS BIGINT) AS n, CAST(round_even(pct_raw, 2) AS DOUBLE) AS pct,
       CAST(level_order AS INTEGER) AS level_order
FROM pct_cells JOIN ordered USING (factor, level)"""

DIAGNOSTIC_DRILLDOWN_SQL = CLEANED_CLAIMS_SQL + _GROUP_RATES_SQL + """,
kept AS (SELECT * FROM level_rates WHERE factor <> 'pi_age' OR n >= 5)
SELECT factor, level, CAST(rate AS DOUBLE) AS rate, CAST(n AS BIGINT) AS n,
       CAST(baseline AS DOUBLE) AS baseline, rate < baseline AS below,
       CAST(row_number() OVER (PARTITION BY factor ORDER BY
         CASE WHEN factor = 'pi_age' THEN CAST(level AS DOUBLE)
              WHEN factor = 'income_group' THEN list_position(['≤1L', '1-2L', '2-3L', '3-5L', '5L+'], level)
              ELSE rate END NULLS FIRST, level) AS INTEGER) AS position
FROM kept, baseline"""

EXECUTIVE_SUMMARY_SQL = CLEANED_CLAIMS_SQL + """,
s AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE policy_status = 'Approved Death Claim') AS approved,
         count(*) FILTER (WHERE policy_status = 'Repudiate Death') AS repudiated,
         100.0 * avg(claim_status) FILTER (WHERE pi_gender = 'F') AS f,
         100.0 * avg(claim_status) FILTER (WHERE pi_gender = 'M') AS m,
         100.0 * avg(claim_status) FILTER (WHERE early_non = 'EARLY') AS e,
         100.0 * avg(claim_status) FILTER (WHERE early_non = 'NON EARLY') AS ne,
         100.0 * avg(claim_status) FILTER (WHERE income_group = '≤1L') AS lo,
         100.0 * avg(claim_status) FILTER (WHERE income_group = '5L+') AS hi
  FROM binned_claims
)
SELECT total, approved, repudiated,
       CAST(round_even(100.0 * approved / total, 1) AS DOUBLE) AS approval_pct,
       CAST(round_even(f, 1) AS DOUBLE) AS female_pct, CAST(round_even(m, 1) AS DOUBLE) AS male_pct,
       CAST(round_even(abs(f - m), 1) AS DOUBLE) AS gender_gap,
       CAST(round_even(e, 1) AS DOUBLE) AS early_pct, CAST(round_even(ne, 1) AS DOUBLE) AS non_early_pct,
       CAST(round_even(abs(e - ne), 1) AS DOUBLE) AS timing_gap,
       CAST(round_even(lo, 1) AS DOUBLE) AS low_income_pct, CAST(round_even(hi, 1) AS DOUBLE) AS high_income_pct,
       CAST(round_even(abs(lo - hi), 1) AS DOUBLE) AS income_gap
FROM s"""

_CATEGORY_SQL = CLEANED_CLAIMS_SQL + """
SELECT {col}, count(*) AS n, CAST(sum(claim_status) AS BIGINT) AS approved,
       CAST(sum(claim_status) AS DOUBLE) / count(*) AS rate
FROM (SELECT *, {expr} AS {col} FROM cleaned_claims) GROUP BY {col}"""

REGION_APPROVAL_RATES_SQL = _CATEGORY_SQL.format(
    col="region", expr=map_sql("pi_state", STATE_REGIONS))
REASON_CATEGORY_RATES_SQL = _CATEGORY_SQL.format(
    col="reason_category", expr=reason_category_sql("reason_for_claim"))
OCCUPATION_GROUP_RATES_SQL = _CATEGORY_SQL.format(
    col="occupation_group", expr=map_sql("coalesce(pi_occupation, 'Unknown')", OCCUPATION_GROUPS))

KEY_FINDINGS_SQL = (
    CLEANED_CLAIMS_SQL + ",\nkf_long AS (\n  "
    + unpivot_sql("binned_claims", ["income_group", "zone", "pi_gender", "early_non"]) + "\n)"
    + chi_square_sql("kf_long") + ",\npairs AS (" + " UNION ALL ".join(
        _PAIR_SQL.format(f=f, a=a, b=b) for f, a, b in rates.GAP_PAIRS) + """
),
zone_rates AS (SELECT zone AS level, avg(claim_status) AS rate FROM binned_claims
               WHERE zone IS NOT NULL GROUP BY zone),
zone_pair AS (
  SELECT 'zone' AS factor,
         (SELECT level FROM zone_rates ORDER BY rate, level LIMIT 1) AS level_a,
         (SELECT level FROM zone_rates ORDER BY rate DESC, level LIMIT 1) AS level_b
),
zone_row AS (
  SELECT factor, level_a, level_b,
         100.0 * (SELECT rate FROM zone_rates WHERE level = level_a) AS rate_a,
         100.0 * (SELECT rate FROM zone_rates WHERE level = level_b) AS rate_b
  FROM zone_pair
),
all_pairs AS (
  SELECT factor, level_a, level_b, rate_a, rate_b FROM pairs
  UNION ALL SELECT factor, level_a, level_b, rate_a, rate_b FROM zone_row
)
SELECT CASE factor WHEN 'pi_gender' THEN 'gender' WHEN 'early_non' THEN 'timing'
                   WHEN 'income_group' THEN 'income' ELSE 'zone' END AS finding,
       level_a, CAST(round_even(rate_a, 1) AS DOUBLE) AS pct_a,
       level_b, CAST(round_even(rate_b, 1) AS DOUBLE) AS pct_b,
       CAST(round_even(abs(rate_a - rate_b), 1) AS DOUBLE) AS gap, c.p_value
FROM all_pairs LEFT JOIN chi_stats c USING (factor)""")
