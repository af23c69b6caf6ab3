"""Delivery checks on the raw claim feed: duplicate deliveries and value quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount
from claimlens.sources.schemas import BUSINESS_COLUMNS
from claimlens.sources.tables import read_claim_feed


def duplicate_report(feed: DataFrame) -> DataFrame:
    """Policies delivered more than once: rows, distinct rows, exact repeats, distinct
    statuses and first and last landing.

    Rows equal in (feed_file, line_no) are identical copies and rows differing there
    differ as rows, so distinct rows are distinct (feed_file, line_no) pairs.  Both levels
    aggregate with map-side combining, so a policy re-delivered very often stays cheap.
    """
    per_record = feed.groupBy("policy_no", "feed_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("policy_status").alias("policy_status"),
        F.min("landed_at").alias("landed_at"))
    per_policy = per_record.groupBy("policy_no").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("policy_status").alias("n_statuses"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
    return (per_policy.where(F.col("n_rows") >= 2)
            .select("policy_no", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("exact_repeats"),
                    "n_statuses", "first_landed_at", "last_landed_at"))


def _blank(c: str) -> F.Column:
    return F.col(c).rlike(r"^\s*$")


def invalid_value(c: str) -> F.Column:
    """True for a present value of column ``c`` that fails its delivery rule."""
    col = F.col(c)
    if c in ("sum_assured", "pi_annual_income"):
        return parse_amount(col).isNull()
    if c == "pi_age":
        return (col < 1) | (col > 100)
    if c == "pi_gender":
        return ~col.isin("F", "M")
    if c == "early_non":
        return ~col.isin("EARLY", "NON EARLY")
    if c == "policy_status":
        return ~col.isin("Approved Death Claim", "Repudiate Death")
    return _blank(c)


def quality_report(feed: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Per business column: all rows, null values and present-but-invalid values, from
    one aggregate over the feed."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.count_if(F.col(c).isNotNull() & invalid_value(c)).alias(f"{c}__invalid")]
    wide = feed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("n_rows").alias("n_rows"),
                              F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__invalid").alias("n_invalid"))
                     for c in columns])
    return wide.select(F.inline(rows))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies delivered more than once, separating exact re-deliveries from versions."""
    return duplicate_report(read_claim_feed(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and invalid values per business column of the claim feed."""
    return quality_report(read_claim_feed(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.
FEED_DUPLICATE_REPORT_SQL = """
SELECT policy_no, count(*) AS n_rows, count(DISTINCT (feed_file, line_no)) AS n_distinct,
       count(*) - count(DISTINCT (feed_file, line_no)) AS exact_repeats,
       count(DISTINCT policy_status) AS n_statuses,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM claim_feed GROUP BY policy_no HAVING count(*) >= 2"""

_AMOUNT_BAD = ("NOT (regexp_full_match(regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g'), "
               "'-?[0-9]+(\\.[0-9]+)?') AND TRY_CAST(regexp_replace(replace({c}, ',', ''), "
               "'^\\s+|\\s+$', '', 'g') AS DOUBLE) <> 0)")
_RULES = {
    "sum_assured": _AMOUNT_BAD.format(c="sum_assured"),
    "pi_annual_income": _AMOUNT_BAD.format(c="pi_annual_income"),
    "pi_age": "(pi_age < 1 OR pi_age > 100)",
    "pi_gender": "pi_gender NOT IN ('F', 'M')",
    "early_non": "early_non NOT IN ('EARLY', 'NON EARLY')",
    "policy_status": "policy_status NOT IN ('Approved Death Claim', 'Repudiate Death')",
}

FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND "
    f"{_RULES.get(c, f'regexp_full_match({c}, ' + chr(39) + '[ \\t\\n\\r\\f\\v]*' + chr(39) + ')')}) AS n_invalid "
    f"FROM claim_feed" for c in BUSINESS_COLUMNS)
