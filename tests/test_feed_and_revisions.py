"""Revision upsert, revised screen and feed delivery reports against reference SQL."""

import pytest
from claimlens.plans import audits, feed_reports, revisions
from compare import assert_same_rows
from claim_tables import data_dir, duck

CASES = [
    ("revision_upsert", revisions.revision_upsert, revisions.REVISION_UPSERT_SQL, ["policy_no"]),
    ("revised_bias_screen", revisions.revised_bias_screen, revisions.REVISED_BIAS_SCREEN_SQL, ["factor"]),
    ("feed_duplicate_report", feed_reports.feed_duplicate_report, feed_reports.FEED_DUPLICATE_REPORT_SQL,
     ["policy_no"]),
    ("feed_quality_report", feed_reports.feed_quality_report, feed_reports.FEED_QUALITY_REPORT_SQL,
     ["column_name"]),
    ("reviewer_reversal_rates", audits.reviewer_reversal_rates, audits.REVIEWER_REVERSAL_RATES_SQL,
     ["review_level", "reviewer_code"]),
    ("late_delivery_report", audits.late_delivery_report, audits.LATE_DELIVERY_REPORT_SQL,
     ["zone", "month"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    exp = duck(d).sql(sql).df()
    assert_same_rows(got, exp, keys, rel=1e-9, tolerances={"p_value": 1e-12})
