"""The history of claims: every version of a record, so that past reports can be recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators.history import versions
from claimlens.plans.common import table_location, write_table
from claimlens.sources.tables import read_claim_feed


def claim_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each claim with its validity period.

    The versions with valid_from <= t and valid_to null or after t hold the records that were
    current at time t.
    """
    history = versions(read_claim_feed(spark, data_dir), "policy_no", "landed_at", ["feed_file", "line_no"])
    return write_table(history, table_location(spark, data_dir, "claim_history", out_dir))


_VALUES = ["pi_name", "pi_gender", "sum_assured", "zone", "payment_mode", "early_non", "pi_occupation", "medical_nonmed",
           "pi_state", "reason_for_claim", "pi_age", "pi_annual_income", "policy_status", "decided_at"]

# Reference SQL (DuckDB).
CLAIM_HISTORY_SQL = f"""WITH landed AS (
  SELECT * FROM claim_feed
  QUALIFY row_number() OVER (PARTITION BY policy_no, landed_at ORDER BY feed_file DESC, line_no DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place, list_filter([{", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(_VALUES))}], lambda c: c IS NOT NULL) AS differing
  FROM landed WINDOW w AS (PARTITION BY policy_no ORDER BY landed_at)
)
SELECT policy_no, CAST(row_number() OVER w AS INTEGER) AS version, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to,
       CASE WHEN place = 1 THEN [] ELSE differing END AS changed, {", ".join(_VALUES)}
FROM compared WHERE place = 1 OR len(differing) > 0 WINDOW w AS (PARTITION BY policy_no ORDER BY landed_at)"""
