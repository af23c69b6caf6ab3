"""Cleaning jobs: from landed claim records to the cleaned claims table, and the
single cleaning steps shown on their own for validation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount as parse_amount_col
from claimlens.functions.bins import AGE_BINS, INCOME_BINS, SUM_ASSURED_BINS
from claimlens.operators import intake
from claimlens.plans.common import (CLEANED_CLAIMS_SQL, cleaned_claims, current_claims,
                                    table_location, write_table)

AMOUNTS = ["pi_annual_income", "sum_assured"]


def claims_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the cleaned claims table every analysis reads and write it, replacing any
    earlier version.  One row per policy: its current record, parsed, imputed, labelled."""
    cleaned = cleaned_claims(spark, data_dir).select(*intake.CLEANED_COLUMNS)
    return write_table(cleaned, table_location(spark, data_dir, "cleaned_claims", out_dir))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both amounts of each current record parsed to numbers (zero and junk null)."""
    cur = current_claims(spark, data_dir, AMOUNTS)
    return cur.select("policy_no", parse_amount_col("sum_assured").alias("sum_assured"),
                      parse_amount_col("pi_annual_income").alias("pi_annual_income"))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cause of death and occupation filled with 'Unknown'."""
    cur = current_claims(spark, data_dir, ["reason_for_claim", "pi_occupation"]).select(
        "policy_no", "reason_for_claim", "pi_occupation")
    return intake.fill_constant(cur, ["reason_for_claim", "pi_occupation"], "Unknown")


def missing_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the annual income is missing after parsing, before imputation."""
    cur = current_claims(spark, data_dir, ["pi_annual_income"])
    return cur.select("policy_no",
                      parse_amount_col("pi_annual_income").isNull().cast("int").alias("income_missing"))


def _parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_amount(spark, data_dir).select("policy_no", *AMOUNTS)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts with nulls filled by the exact whole-table median, and both medians."""
    return intake.impute_median(
        _parsed_amounts(spark, data_dir), AMOUNTS, exact=True,
        median_names={"pi_annual_income": "income_median", "sum_assured": "sum_assured_median"})


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_median, with an approximate median of bounded memory (rank error
    below 1% of the count), for columns with too many distinct values for an exact one."""
    return intake.impute_median(
        _parsed_amounts(spark, data_dir), AMOUNTS, exact=False, accuracy=10000,
        median_names={"pi_annual_income": "income_fill", "sum_assured": "sum_assured_fill"})


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """claim_status 1 only for the exact approved status text."""
    cur = current_claims(spark, data_dir, ["policy_status"])
    return cur.select("policy_no", "policy_status",
                      intake.binary_label("policy_status").alias("claim_status"))


def filter_segment(spark: SparkSession, data_dir: str, column: str = "pi_gender",
                   value: str = "F") -> DataFrame:
    """Cleaned claims of one segment (by default female insured persons)."""
    return (cleaned_claims(spark, data_dir, [column, "policy_status"]).where(F.col(column) == F.lit(value))
            .select("policy_no", column, "claim_status"))


def bin_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age group and its order for each cleaned claim."""
    cc = cleaned_claims(spark, data_dir, ["pi_age"])
    return cc.select("policy_no", "pi_age", AGE_BINS.label("pi_age").alias("age_group"),
                     AGE_BINS.order("pi_age").alias("age_order"))


def bin_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income group (of the imputed income) and its order for each cleaned claim."""
    cc = cleaned_claims(spark, data_dir, ["pi_annual_income"])
    return cc.select("policy_no", "pi_annual_income",
                     INCOME_BINS.label("pi_annual_income").alias("income_group"),
                     INCOME_BINS.order("pi_annual_income").alias("income_order"))


def bin_sum_assured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover group (of the imputed cover) and its order for each cleaned claim."""
    cc = cleaned_claims(spark, data_dir, ["sum_assured"])
    return cc.select("policy_no", "sum_assured",
                     SUM_ASSURED_BINS.label("sum_assured").alias("sa_group"),
                     SUM_ASSURED_BINS.order("sum_assured").alias("sa_order"))


# Reference SQL (DuckDB) for each job above.
CLAIMS_INTAKE_SQL = CLEANED_CLAIMS_SQL + "\nSELECT * FROM cleaned_claims"
PARSE_AMOUNT_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, sa_num AS sum_assured, inc_num AS pi_annual_income FROM parsed")
FILL_CONSTANT_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, coalesce(reason_for_claim, 'Unknown') AS reason_for_claim, "
    "coalesce(pi_occupation, 'Unknown') AS pi_occupation FROM current_rows")
MISSING_INDICATOR_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, CASE WHEN inc_num IS NULL THEN 1 ELSE 0 END AS income_missing FROM parsed")
IMPUTE_MEDIAN_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, coalesce(inc_num, inc_median) AS pi_annual_income, "
    "coalesce(sa_num, sa_median) AS sum_assured, inc_median AS income_median, "
    "sa_median AS sum_assured_median FROM parsed, medians")
BINARY_LABEL_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, policy_status, "
    "CASE WHEN policy_status = 'Approved Death Claim' THEN 1 ELSE 0 END AS claim_status FROM current_rows")
FILTER_SEGMENT_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, pi_gender, claim_status FROM cleaned_claims WHERE pi_gender = 'F'")
BIN_AGE_SQL = CLEANED_CLAIMS_SQL + "\nSELECT policy_no, pi_age, age_group, age_order FROM binned_claims"
BIN_INCOME_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, pi_annual_income, income_group, income_order FROM binned_claims")
BIN_SUM_ASSURED_SQL = CLEANED_CLAIMS_SQL + (
    "\nSELECT policy_no, sum_assured, sa_group, sa_order FROM binned_claims")
