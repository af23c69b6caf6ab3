"""Feature jobs against reference SQL, plus hand-worked feature vectors."""

import pytest
from pyspark.sql import functions as F

from claimlens.functions import features as fx
from claimlens.functions.rules import classify_keywords, lookup_occupation, lookup_region
from claimlens.operators import features as fe
from claimlens.plans import features
from compare import assert_same_rows
from claim_tables import data_dir, duck

CASES = [
    ("power_feature", features.power_feature, features.POWER_FEATURE_SQL),
    ("threshold_flags", features.threshold_flags, features.THRESHOLD_FLAGS_SQL),
    ("smoothed_ratios", features.smoothed_ratios, features.SMOOTHED_RATIOS_SQL),
    ("cross_categories", features.cross_categories, features.CROSS_CATEGORIES_SQL),
    ("presence_flag", features.presence_flag, features.PRESENCE_FLAG_SQL),
    ("classify_keywords", features.classify_keywords, features.CLASSIFY_KEYWORDS_SQL),
    ("lookup_occupation", features.lookup_occupation, features.LOOKUP_OCCUPATION_SQL),
    ("lookup_region", features.lookup_region, features.LOOKUP_REGION_SQL),
    ("frequency_encode", features.frequency_encode, features.FREQUENCY_ENCODE_SQL),
    ("label_encode", features.label_encode, features.LABEL_ENCODE_SQL),
    ("claim_feature_table", features.claim_feature_table, features.CLAIM_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    exp = duck(d).sql(sql).df()
    assert_same_rows(got, exp, ["policy_no"], rel=1e-12)


def test_select_features(spark, sf001):
    got = features.select_features(spark, sf001).toPandas()
    exp = duck(sf001).sql(features.SELECT_FEATURES_SQL).df()
    assert_same_rows(got, exp, ["position"])
    assert list(got.sort_values("position").feature) == fe.FEATURES


def test_hand_vectors(spark):
    df = spark.createDataFrame(
        [("Lung Cancer", "Farmer", "Kerala", 300000.0, 59),
         ("Covid Pneumonia", "farmer", "DELHI", 100000.0, 70),
         ("Unnatural", "NA", None, 500000.0, 60),
         ("Delivery", None, "Tamil Nadu", 500001.0, -1),
         ("UNKNOWN", "Teacher ", "Goa", None, None),
         ("unknown ", "Director -  Administration", "Orissa", 0.0, 0)],
        "reason string, occ string, state string, income double, age int")
    got = df.select(classify_keywords("reason").alias("cat"), lookup_occupation("occ").alias("occ"),
                    lookup_region("state").alias("region"),
                    fx.smoothed_ratio("income", "age").alias("ipa"),
                    *[v.alias(k) for k, v in fx.threshold_flags("age", "income").items()]).collect()
    assert [r.cat for r in got] == ["Cancer", "Respiratory", "Natural", "Liver", "Unknown", "Other"]
    assert [r.occ for r in got] == ["Agriculture", "Other", "Unknown", "Other", "Other", "Business"]
    assert [r.region for r in got] == ["South", "Other", "Other", "Other", "West", "East"]
    assert got[0].ipa == 5000.0 and got[3].ipa is None and got[4].ipa is None
    assert [(r.is_senior, r.is_very_old) for r in got[:3]] == [(0, 0), (1, 1), (1, 0)]
    assert [(r.is_high_income, r.is_low_income) for r in got[:4]] == [(0, 0), (0, 1), (1, 0), (1, 0)]


def test_encoders_hand_vectors(spark):
    df = spark.createDataFrame([(1, "b"), (2, "B"), (3, "a"), (4, None), (5, "a")], "id int, v string")
    codes = {r.id: r.v_code for r in fe.label_encode(df, ["v"]).collect()}
    assert codes == {1: 2, 2: 0, 3: 1, 4: 3, 5: 1}
    freq = {r.id: r.v_freq for r in fe.frequency_encode(df, ["v"]).collect()}
    assert freq == {1: 1, 2: 1, 3: 2, 4: None, 5: 2}


def test_label_codes_follow_code_point_order(spark):
    # Values share long prefixes and mix scripts, so ties on the byte-prefix key and
    # multi-byte characters are both exercised.
    values = ["Zone West-2", "Zone West-1", "Zone West", "zone", "Zone", "≤40", "सड़क",
              "Zone West-2 ", "", "Zonf", "Zone West-10", "ZoneWest"]
    rows = [(i, v) for i, v in enumerate(values)] + [(100, None)]
    df = spark.createDataFrame(rows, "id int, v string")
    got = {r.id: r.v_code for r in fe.label_encode(df, ["v"]).collect()}
    ordered = sorted(set(values) | {"nan"})
    expected = {i: ordered.index(v) for i, v in enumerate(values)}
    expected[100] = ordered.index("nan")
    assert got == expected


def test_small_dictionaries_do_not_shuffle_the_rows(spark):
    """Most rows share a few values, so a shuffle by value would send them to a few tasks."""
    rows = spark.range(1000).selectExpr("id", "if(id % 10 = 0, 'b', 'a') as kind")
    encodings = fe.fit_encodings(rows, ["kind"], ["kind"]).localCheckpoint()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        coded = fe.apply_encodings(rows, encodings, ["kind"], ["kind"])
        assert "SortMergeJoin" not in coded._jdf.queryExecution().executedPlan().toString()
        assert {(r.kind, r.kind_code, r.kind_freq) for r in coded.collect()} == {("a", 0, 900), ("b", 1, 100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
