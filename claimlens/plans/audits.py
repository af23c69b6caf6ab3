"""Further audits of how claims are decided and delivered.

* ``reviewer_reversal_rates``: how often review outcomes reverse the feed decision, per
  review level and reviewer, so that reviews can be audited like first decisions.
* ``late_delivery_report``: first deliveries that land long after their decision, per
  zone and month of decision, with their approval rate, since late feeds can bias every
  screen computed before they arrive.

Both are single aggregates after at most one equi-join; skewed reviewer codes and zones
are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.bins import bin_income
from claimlens.functions.dates import utc_day
from claimlens.operators.intake import APPROVED, REPUDIATED, binary_label
from claimlens.operators.revisions import latest_revisions
from claimlens.plans.common import CLEANED_CLAIMS_SQL, cleaned_claims
from claimlens.sources.tables import read_claim_feed, read_revisions

# A first delivery landing this many days or more after its decision counts as late.
LATE_DAYS = 30


def reviewer_reversal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review level and reviewer: revisions of cleaned claims, and how many turned an
    approval into a repudiation or a repudiation into an approval (exact status texts)."""
    claims = cleaned_claims(spark, data_dir, ["policy_status"]).select(
        "policy_no", F.col("policy_status").alias("feed_status"))
    revs = (read_revisions(spark, data_dir).dropDuplicates(["revision_id"])
            .where(F.col("new_status").isNotNull())
            .select("policy_no", "review_level", "reviewer_code", "new_status"))
    joined = revs.join(claims, "policy_no")
    to_rep = (F.col("feed_status") == APPROVED) & (F.col("new_status") == REPUDIATED)
    to_app = (F.col("feed_status") == REPUDIATED) & (F.col("new_status") == APPROVED)
    agg = joined.groupBy("review_level", "reviewer_code").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(to_rep).alias("approved_to_repudiated"),
        F.count_if(to_app).alias("repudiated_to_approved"))
    return agg.withColumn(
        "reversal_rate",
        (F.col("approved_to_repudiated") + F.col("repudiated_to_approved")) / F.col("n_revisions"))


def late_delivery_report(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per zone and month of decision: decided first deliveries, those landing
    ``late_days`` or more after the decision, and the approval rates of both."""
    feed = read_claim_feed(spark, data_dir).where(F.col("decided_at").isNotNull())
    first = (feed.groupBy("policy_no")
             .agg(F.min_by(F.struct("zone", "decided_at", "landed_at", "policy_status"),
                           F.struct("landed_at", "feed_file", "line_no")).alias("r"))
             .select("policy_no", "r.*")
             .where(F.col("zone").isNotNull()))
    late = (F.unix_micros("landed_at") - F.unix_micros("decided_at")) >= late_days * 86400 * 1_000_000
    approved = binary_label("policy_status")
    return (first.groupBy("zone", F.trunc(utc_day("decided_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("decided"), F.count_if(late).alias("late"),
                 F.avg(approved).cast("double").alias("approval_rate"),
                 F.avg(F.when(late, approved)).cast("double").alias("late_approval_rate")))


def segment_reversal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether reviews correct or deepen the disparities of first decisions.

    Per gender, zone and income group, and over all claims: first decisions, how many of
    each were reviewed and reversed by their latest review, and the approval rate before
    and after.  A review outcome other than the opposite decision reverses nothing.
    """
    claims = cleaned_claims(spark, data_dir, ["policy_status", "pi_gender", "zone", "pi_annual_income"])
    return segment_reversals(claims, read_revisions(spark, data_dir))


def segment_reversals(claims: DataFrame, revisions: DataFrame) -> DataFrame:
    """The rates of ``segment_reversal_rates`` from cleaned claims and review outcomes."""
    latest = latest_revisions(revisions).select("policy_no", F.col("new_status").alias("outcome"))
    segments = F.array(*(F.struct(F.lit(factor).alias("factor"), level.alias("level")) for factor, level in (
        ("pi_gender", F.col("pi_gender")), ("zone", F.col("zone")), ("income_group", bin_income()),
        ("all", F.lit("all")))))
    rows = (claims.where(F.col("policy_status").isin(APPROVED, REPUDIATED)).join(latest, "policy_no", "left")
            .select("policy_status", "outcome", F.inline(segments)).where("level is not null"))
    counts = []
    for name, first, other in (("approved", APPROVED, REPUDIATED), ("repudiated", REPUDIATED, APPROVED)):
        is_first = F.col("policy_status") == first
        counts += [F.count_if(is_first).alias(name),
                   F.count_if(is_first & F.col("outcome").isNotNull()).alias(f"{name}_reviewed"),
                   F.count_if(is_first & (F.col("outcome") == other)).alias(f"{name}_reversed")]
    col, n = F.col, F.col("approved") + F.col("repudiated")
    after = col("approved") - col("approved_reversed") + col("repudiated_reversed")
    return rows.groupBy("factor", "level").agg(*counts).select(
        "factor", "level", "approved", "repudiated", "approved_reviewed", "approved_reversed",
        "repudiated_reviewed", "repudiated_reversed",
        F.try_divide("approved_reversed", "approved_reviewed").alias("approved_reversal_rate"),
        F.try_divide("repudiated_reversed", "repudiated_reviewed").alias("repudiated_reversal_rate"),
        (col("approved") / n).alias("rate_before"), (after / n).alias("rate_after"))


# Reference SQL (DuckDB) for the jobs above.
REVIEWER_REVERSAL_RATES_SQL = CLEANED_CLAIMS_SQL + """,
revs AS (SELECT DISTINCT * FROM claim_revisions),
joined AS (
  SELECT r.review_level, r.reviewer_code, r.new_status, c.policy_status AS feed_status
  FROM revs r JOIN cleaned_claims c USING (policy_no) WHERE r.new_status IS NOT NULL
)
SELECT review_level, reviewer_code, count(*) AS n_revisions,
       count(*) FILTER (WHERE feed_status = 'Approved Death Claim' AND new_status = 'Repudiate Death')
         AS approved_to_repudiated,
       count(*) FILTER (WHERE feed_status = 'Repudiate Death' AND new_status = 'Approved Death Claim')
         AS repudiated_to_approved,
       CAST(count(*) FILTER (WHERE (feed_status = 'Approved Death Claim' AND new_status = 'Repudiate Death')
                                OR (feed_status = 'Repudiate Death' AND new_status = 'Approved Death Claim'))
            AS DOUBLE) / count(*) AS reversal_rate
FROM joined GROUP BY ALL"""

LATE_DELIVERY_REPORT_SQL = f"""
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY landed_at, feed_file, line_no) AS rn
    FROM claim_feed WHERE decided_at IS NOT NULL) WHERE rn = 1 AND zone IS NOT NULL
)
SELECT zone, CAST(date_trunc('month', decided_at) AS DATE) AS month, count(*) AS decided,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(decided_at) >= {LATE_DAYS * 86400 * 1_000_000}) AS late,
       avg(CASE WHEN policy_status = 'Approved Death Claim' THEN 1 ELSE 0 END) AS approval_rate,
       avg(CASE WHEN policy_status = 'Approved Death Claim' THEN 1 ELSE 0 END)
         FILTER (WHERE epoch_us(landed_at) - epoch_us(decided_at) >= {LATE_DAYS * 86400 * 1_000_000}) AS late_approval_rate
FROM first_rows GROUP BY ALL"""
