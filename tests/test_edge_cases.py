"""Hand-worked cases at the edges of scaling, quotas, CSV quoting, days and reversals."""

from __future__ import annotations

import datetime as dt
from claimlens.operators.intake import APPROVED, REPUDIATED
from claimlens.plans.audits import segment_reversals


def test_segment_reversals(spark):
    claims = spark.createDataFrame(
        [(1, APPROVED, "M", "A", 1.0), (2, APPROVED, "F", None, 1.0), (3, REPUDIATED, "M", "A", 1.0), (4, "Pending", "M", "A", 1.0)],
        "policy_no long, policy_status string, pi_gender string, zone string, pi_annual_income double")
    day = lambda d: dt.datetime(2024, 1, d)
    reviews = [(1, 1, day(1), REPUDIATED), (1, 1, day(1), REPUDIATED), (2, 2, day(1), REPUDIATED), (3, 2, day(2), "Reopened"),
               (4, 3, day(1), APPROVED)]
    revisions = spark.createDataFrame(reviews, "revision_id long, policy_no long, revised_at timestamp, new_status string")
    found = {(r.factor, r.level): tuple(r)[2:] for r in segment_reversals(claims, revisions).collect()}
    assert found["all", "all"] == (2, 1, 2, 1, 1, 1, 0.5, 1.0, 2 / 3, 2 / 3)
    assert found["pi_gender", "F"] == (1, 0, 1, 0, 0, 0, 0.0, None, 1.0, 1.0)
    assert found["zone", "A"] == (1, 1, 1, 1, 1, 1, 1.0, 1.0, 0.5, 0.5) and ("zone", None) not in found
