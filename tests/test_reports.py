"""Cleaning and report jobs against their reference SQL on the regular and odd tables."""

import pytest

from claimlens.plans import cleaning, reports
from compare import assert_same_rows
from claim_tables import data_dir, duck

CASES = [
    ("claims_intake", cleaning.claims_intake, cleaning.CLAIMS_INTAKE_SQL, ["policy_no"]),
    ("parse_amount", cleaning.parse_amount, cleaning.PARSE_AMOUNT_SQL, ["policy_no"]),
    ("fill_constant", cleaning.fill_constant, cleaning.FILL_CONSTANT_SQL, ["policy_no"]),
    ("missing_indicator", cleaning.missing_indicator, cleaning.MISSING_INDICATOR_SQL, ["policy_no"]),
    ("impute_median", cleaning.impute_median, cleaning.IMPUTE_MEDIAN_SQL, ["policy_no"]),
    ("binary_label", cleaning.binary_label, cleaning.BINARY_LABEL_SQL, ["policy_no"]),
    ("filter_segment", cleaning.filter_segment, cleaning.FILTER_SEGMENT_SQL, ["policy_no"]),
    ("bin_age", cleaning.bin_age, cleaning.BIN_AGE_SQL, ["policy_no"]),
    ("bin_income", cleaning.bin_income, cleaning.BIN_INCOME_SQL, ["policy_no"]),
    ("bin_sum_assured", cleaning.bin_sum_assured, cleaning.BIN_SUM_ASSURED_SQL, ["policy_no"]),
    ("outcome_summary", reports.outcome_summary, reports.OUTCOME_SUMMARY_SQL, ["total"]),
    ("rate_gap", reports.rate_gap, reports.RATE_GAP_SQL, ["factor"]),
    ("value_counts", reports.value_counts, reports.VALUE_COUNTS_SQL, ["factor", "level"]),
    ("group_rate", reports.group_rate, reports.GROUP_RATE_SQL, ["factor", "level"]),
    ("min_support", reports.min_support, reports.MIN_SUPPORT_SQL, ["pi_age"]),
    ("rate_vs_baseline", reports.rate_vs_baseline, reports.RATE_VS_BASELINE_SQL, ["factor", "level"]),
    ("sort_by_rate", reports.sort_by_rate, reports.SORT_BY_RATE_SQL, ["zone"]),
    ("disparity_range", reports.disparity_range, reports.DISPARITY_RANGE_SQL, ["factor"]),
    ("interaction_pivot", reports.interaction_pivot, reports.INTERACTION_PIVOT_SQL,
     ["age_group", "income_group"]),
    ("income_age_interaction", reports.income_age_interaction, reports.INCOME_AGE_INTERACTION_SQL,
     ["age_group"]),
    ("crosstab_percent", reports.crosstab_percent, reports.CROSSTAB_PERCENT_SQL,
     ["factor", "level", "outcome"]),
    ("descriptive_crosstabs", reports.descriptive_crosstabs, reports.DESCRIPTIVE_CROSSTABS_SQL,
     ["factor", "level", "outcome"]),
    ("diagnostic_drilldown", reports.diagnostic_drilldown, reports.DIAGNOSTIC_DRILLDOWN_SQL,
     ["factor", "level"]),
    ("executive_summary", reports.executive_summary, reports.EXECUTIVE_SUMMARY_SQL, ["total"]),
    ("key_findings", reports.key_findings, reports.KEY_FINDINGS_SQL, ["finding"]),
    ("region_approval_rates", reports.region_approval_rates, reports.REGION_APPROVAL_RATES_SQL,
     ["region"]),
    ("reason_category_rates", reports.reason_category_rates, reports.REASON_CATEGORY_RATES_SQL,
     ["reason_category"]),
    ("occupation_group_rates", reports.occupation_group_rates, reports.OCCUPATION_GROUP_RATES_SQL,
     ["occupation_group"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    exp = duck(d).sql(sql).df()
    assert_same_rows(got, exp, keys, rel=1e-9, tolerances={"p_value": 1e-12})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_within_rank_window(spark, folder):
    import math
    d = data_dir(folder)
    got = cleaning.approx_median_impute(spark, d).toPandas()
    parsed = duck(d).sql(cleaning.PARSE_AMOUNT_SQL).df()
    for col, fill in (("pi_annual_income", "income_fill"), ("sum_assured", "sum_assured_fill")):
        values = sorted(v for v in parsed[col] if v == v and v is not None)
        n = len(values)
        lo, hi = math.floor(0.49 * n), math.ceil(0.51 * n)
        allowed = set(values[max(lo, 1) - 1:hi])
        fills = set(got[fill])
        assert len(fills) == 1 and fills.pop() in allowed
        # Non-null values are never changed; nulls take the fill.
        merged = got.merge(parsed, on="policy_no", suffixes=("", "_raw"))
        present = merged[f"{col}_raw"].notna()
        assert (merged.loc[present, col] == merged.loc[present, f"{col}_raw"]).all()
        assert (merged.loc[~present, col] == merged.loc[~present, fill]).all()
