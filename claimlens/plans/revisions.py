"""Review outcome jobs: latest status per claim and the bias screen on revised statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.bins import INCOME_BINS
from claimlens.operators import revisions as rv
from claimlens.operators import screen
from claimlens.operators.intake import CLEANED_COLUMNS, REPUDIATED
from claimlens.plans.common import CLEANED_CLAIMS_SQL, cleaned_claims, table_location, write_table
from claimlens.plans.common import chi_square_sql, unpivot_sql
from claimlens.plans.diagnosis import SCREEN_COLUMNS
from claimlens.session import ensure_checkpoint_dir
from claimlens.sources.tables import read_revisions


def revised_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned claims with the latest review outcome applied."""
    return rv.apply_revisions(cleaned_claims(spark, data_dir), read_revisions(spark, data_dir))


def revision_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge review outcomes by policy into the cleaned claims table that the intake job
    writes, so that it carries current statuses; orphan revisions are written to their own table.  The result
    depends only on the inputs, so a rerun rewrites the same rows."""
    claims = cleaned_claims(spark, data_dir)
    revisions = read_revisions(spark, data_dir)
    write_table(rv.orphan_revisions(revisions.dropDuplicates(["revision_id"]), claims),
                table_location(spark, data_dir, "orphan_revisions", out_dir))
    current = rv.apply_revisions(claims, revisions).select(
        *CLEANED_COLUMNS, "status_source", "last_revision_id", "status_changed_at")
    written = write_table(current, table_location(spark, data_dir, "cleaned_claims", out_dir))
    return written.select(*rv.STATUS_COLUMNS)


def revised_bias_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-factor bias screen on statuses after review outcomes."""
    claims = cleaned_claims(spark, data_dir, [*SCREEN_COLUMNS, "decided_at"])
    revised = rv.apply_revisions(claims, read_revisions(spark, data_dir))
    return screen.bias_screen(screen.with_bins(revised), screen.SCREEN_FACTORS)


PEER_FACTORS = [f for f in screen.SCREEN_FACTORS if f != "income_group"]


def low_income_repudiation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repudiated claim of the lowest income group after reviews, with its peers: the
    claims of other income groups that equal it in all other screened factors."""
    claims = cleaned_claims(spark, data_dir, [*SCREEN_COLUMNS, "sum_assured", "reason_for_claim", "decided_at"])
    return repudiated_with_peers(screen.with_bins(rv.apply_revisions(claims, read_revisions(spark, data_dir))))


def repudiated_with_peers(claims: DataFrame) -> DataFrame:
    """Repudiated low-income claims with the number of their peers, of those approved, and the
    approval rate; a claim with a null factor has no peers.

    Peers are counted per combination of factors before they meet the claims, and the counts
    are stored first, so that a combination with very many claims can be split over tasks.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    low = F.col("income_group") == INCOME_BINS.labels[0]
    peers = claims.where(~low).dropna(subset=PEER_FACTORS).groupBy(PEER_FACTORS).agg(
        F.count("*").alias("peers"), F.sum("claim_status").cast("long").alias("peers_approved")).checkpoint()
    audited = claims.where(low & (F.col("policy_status") == REPUDIATED))
    return audited.join(peers, PEER_FACTORS, "left").select(
        "policy_no", "zone", "sum_assured", "reason_for_claim", F.coalesce("peers", F.lit(0)).alias("peers"),
        F.coalesce("peers_approved", F.lit(0)).alias("peers_approved"),
        (F.col("peers_approved") / F.col("peers")).alias("peer_approval_rate"))


# Reference SQL (DuckDB) for the jobs above.
_REVISED_SQL = CLEANED_CLAIMS_SQL + """,
latest_rev AS (
  SELECT policy_no, revision_id, revised_at, new_status FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY revised_at DESC, revision_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM claim_revisions) WHERE new_status IS NOT NULL) WHERE rn = 1
),
revised AS (
  SELECT c.* EXCLUDE (policy_status, claim_status),
         CASE WHEN r.revision_id IS NOT NULL THEN r.new_status ELSE c.policy_status END AS policy_status,
         CASE WHEN (CASE WHEN r.revision_id IS NOT NULL THEN r.new_status ELSE c.policy_status END)
                   = 'Approved Death Claim' THEN 1 ELSE 0 END AS claim_status,
         CASE WHEN r.revision_id IS NOT NULL THEN 'revision' ELSE 'feed' END AS status_source,
         r.revision_id AS last_revision_id,
         CASE WHEN r.revision_id IS NOT NULL THEN r.revised_at ELSE c.decided_at END AS status_changed_at
  FROM binned_claims c LEFT JOIN latest_rev r USING (policy_no)
)"""

REVISION_UPSERT_SQL = _REVISED_SQL + """
SELECT policy_no, policy_status, claim_status, status_source, last_revision_id, status_changed_at FROM revised"""

REVISED_BIAS_SCREEN_SQL = (_REVISED_SQL + ",\nrev_long AS (\n  "
                           + unpivot_sql("revised", screen.SCREEN_FACTORS) + "\n)"
                           + chi_square_sql("rev_long") + """
SELECT factor, chi2, dof, p_value, p_value < 0.05 AS significant,
       CASE WHEN p_value < 0.01 THEN 'HIGH' WHEN p_value < 0.05 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM chi_stats""")

LOW_INCOME_REPUDIATION_AUDIT_SQL = _REVISED_SQL + """
SELECT c.policy_no, c.zone, c.sum_assured, c.reason_for_claim, count(p.policy_no) AS peers,
       coalesce(sum(p.claim_status), 0)::BIGINT AS peers_approved, avg(p.claim_status) AS peer_approval_rate
FROM revised c LEFT JOIN revised p
  ON p.income_group <> c.income_group AND """ + " AND ".join(f"p.{f} = c.{f}" for f in PEER_FACTORS) + """
WHERE c.income_group = '≤1L' AND c.policy_status = 'Repudiate Death'
GROUP BY ALL"""
