"""Declared schemas of the landed tables.

Reading with a declared schema skips inference, fixes the column types the jobs rely
on, and lets a malformed delivery fail at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

CLAIM_FEED = T.StructType([
    T.StructField("policy_no", T.LongType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("pi_name", T.StringType()),
    T.StructField("pi_gender", T.StringType()),
    T.StructField("sum_assured", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("early_non", T.StringType()),
    T.StructField("pi_occupation", T.StringType()),
    T.StructField("medical_nonmed", T.StringType()),
    T.StructField("pi_state", T.StringType()),
    T.StructField("reason_for_claim", T.StringType()),
    T.StructField("pi_age", T.IntegerType()),
    T.StructField("pi_annual_income", T.StringType()),
    T.StructField("policy_status", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])

CLAIM_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("policy_no", T.LongType()),
    T.StructField("revised_at", T.TimestampType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("review_level", T.StringType()),
    T.StructField("reviewer_code", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRIAGE_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("policy_no", T.LongType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCHEMAS = {
    "claim_feed": CLAIM_FEED,
    "claim_revisions": CLAIM_REVISIONS,
    "upload_lines": UPLOAD_LINES,
    "triage_scores": TRIAGE_SCORES,
}

# The fourteen fields of a branch upload, in the order of the standard header.
UPLOAD_FIELDS = [
    "POLICY_NO", "PI_NAME", "PI_GENDER", "SUM_ASSURED", "ZONE", "PAYMENT_MODE", "EARLY_NON",
    "PI_OCCUPATION", "MEDICAL_NONMED", "PI_STATE", "REASON_FOR_CLAIM", "PI_AGE",
    "PI_ANNUAL_INCOME", "POLICY_STATUS",
]

# Business columns of a claim record (everything but delivery metadata).
BUSINESS_COLUMNS = [
    "pi_name", "pi_gender", "sum_assured", "zone", "payment_mode", "early_non",
    "pi_occupation", "medical_nonmed", "pi_state", "reason_for_claim", "pi_age",
    "pi_annual_income", "policy_status",
]
