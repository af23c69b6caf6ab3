"""Feature jobs: the single derived features, the encodings and the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.rules import OCCUPATION_GROUPS, STATE_REGIONS
from claimlens.operators import features as fe
from claimlens.plans.common import (CLEANED_CLAIMS_SQL, cleaned_claims, map_sql,
                                    reason_category_sql, table_location, write_table)


def _derived(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """policy_no and derived features, reading only the record columns behind them."""
    sources = dict.fromkeys(source for name in names for source in fe.SOURCES[name])
    return fe.derived_columns(cleaned_claims(spark, data_dir, list(sources))).select("policy_no", *names)


def power_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age squared per claim."""
    return _derived(spark, data_dir, "age_squared")


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior, very old, high-income and low-income 0/1 flags per claim."""
    return _derived(spark, data_dir, "is_senior", "is_very_old", "is_high_income", "is_low_income")


def smoothed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income per year of age and the income/cover ratios, each over denominator + 1."""
    return _derived(spark, data_dir, "income_per_age", "income_to_sa_ratio", "sa_to_income_ratio")


def cross_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timing x underwriting, gender x age group and zone x timing categories."""
    return _derived(spark, data_dir, "early_medical", "gender_age", "zone_early")


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the claim states a cause of death."""
    return _derived(spark, data_dir, "has_reason")


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause-of-death category by ordered keyword rules."""
    return _derived(spark, data_dir, "reason_category")


def lookup_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation group of each claim's job title."""
    return _derived(spark, data_dir, "occupation_group")


def lookup_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each claim's state."""
    return _derived(spark, data_dir, "region")


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims sharing the payment mode and the zone of each claim."""
    return fe.frequency_encode(cleaned_claims(spark, data_dir, fe.COUNTED), fe.COUNTED).select(
        "policy_no", "payment_mode_freq", "zone_freq")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the eleven text feature columns, in sorted value order."""
    cleaned = cleaned_claims(spark, data_dir, fe.FEATURE_SOURCES)
    wide = fe.label_encode(fe.unencoded_features(cleaned).select("policy_no", *fe.ENCODED), fe.ENCODED)
    return wide.select("policy_no", *[F.col(f"{c}_code") for c in fe.ENCODED])


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature columns, chosen by exclusion from the modelling table."""
    return fe.select_features(fe.derived_columns(cleaned_claims(spark, data_dir)))


def claim_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 26-feature numeric table with label and completeness flag, written for the
    model jobs."""
    table = fe.feature_table(cleaned_claims(spark, data_dir, fe.FEATURE_SOURCES))
    return write_table(table, table_location(spark, data_dir, "claim_features", out_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_FEATURES_SQL = CLEANED_CLAIMS_SQL + """,
derived AS (
  SELECT b.*,
         CAST(pi_age AS DOUBLE) * pi_age AS age_squared,
         CASE WHEN pi_age >= 60 THEN 1 ELSE 0 END AS is_senior,
         CASE WHEN pi_age >= 70 THEN 1 ELSE 0 END AS is_very_old,
         CASE WHEN pi_age + 1 <> 0 THEN pi_annual_income / (pi_age + 1.0) END AS income_per_age,
         CASE WHEN sum_assured + 1 <> 0 THEN pi_annual_income / (sum_assured + 1.0) END AS income_to_sa_ratio,
         CASE WHEN pi_annual_income >= 500000 THEN 1 ELSE 0 END AS is_high_income,
         CASE WHEN pi_annual_income <= 100000 THEN 1 ELSE 0 END AS is_low_income,
         CASE WHEN pi_annual_income + 1 <> 0 THEN sum_assured / (pi_annual_income + 1.0) END AS sa_to_income_ratio,
         early_non || '_' || medical_nonmed AS early_medical,
         pi_gender || '_' || coalesce(age_group, 'nan') AS gender_age,
         zone || '_' || early_non AS zone_early,
         CASE WHEN reason_for_claim = 'Unknown' THEN 0 ELSE 1 END AS has_reason,
         """ + reason_category_sql("reason_for_claim") + """ AS reason_category,
         """ + map_sql("coalesce(pi_occupation, 'Unknown')", OCCUPATION_GROUPS) + """ AS occupation_group,
         """ + map_sql("pi_state", STATE_REGIONS) + """ AS region,
         CASE WHEN payment_mode IS NOT NULL THEN count(*) OVER (PARTITION BY payment_mode) END AS payment_mode_freq,
         CASE WHEN zone IS NOT NULL THEN count(*) OVER (PARTITION BY zone) END AS zone_freq
  FROM binned_claims b
),
coded AS (
  SELECT *, """ + ",\n         ".join(
    f"CAST(dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS INTEGER) AS {c}_code"
    for c in fe.ENCODED) + """
  FROM derived
)"""

POWER_FEATURE_SQL = _FEATURES_SQL + "\nSELECT policy_no, age_squared FROM derived"
THRESHOLD_FLAGS_SQL = _FEATURES_SQL + (
    "\nSELECT policy_no, is_senior, is_very_old, is_high_income, is_low_income FROM derived")
SMOOTHED_RATIOS_SQL = _FEATURES_SQL + (
    "\nSELECT policy_no, income_per_age, income_to_sa_ratio, sa_to_income_ratio FROM derived")
CROSS_CATEGORIES_SQL = _FEATURES_SQL + (
    "\nSELECT policy_no, early_medical, gender_age, zone_early FROM derived")
PRESENCE_FLAG_SQL = _FEATURES_SQL + "\nSELECT policy_no, has_reason FROM derived"
CLASSIFY_KEYWORDS_SQL = _FEATURES_SQL + "\nSELECT policy_no, reason_category FROM derived"
LOOKUP_OCCUPATION_SQL = _FEATURES_SQL + "\nSELECT policy_no, occupation_group FROM derived"
LOOKUP_REGION_SQL = _FEATURES_SQL + "\nSELECT policy_no, region FROM derived"
FREQUENCY_ENCODE_SQL = _FEATURES_SQL + (
    "\nSELECT policy_no, payment_mode_freq, zone_freq FROM derived")
LABEL_ENCODE_SQL = _FEATURES_SQL + "\nSELECT policy_no, " + ", ".join(
    f"{c}_code" for c in fe.ENCODED) + " FROM coded"
SELECT_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{f}', {'true' if f in fe.ENCODED else 'false'})"
    for i, f in enumerate(fe.FEATURES)) + ") AS t(position, feature, encoded)"
CLAIM_FEATURE_TABLE_SQL = _FEATURES_SQL + "\nSELECT policy_no, " + ", ".join(
    f"CAST({f + '_code' if f in fe.ENCODED else f} AS DOUBLE) AS {f}" for f in fe.FEATURES) + (
    ", claim_status AS label, " + " AND ".join(
        f"{f + '_code' if f in fe.ENCODED else f} IS NOT NULL" for f in fe.FEATURES)
    + " AS complete FROM coded")
