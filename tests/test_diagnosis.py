"""Bias screen jobs against their reference SQL, plus hand-worked chi-square cases."""

import math

import pytest
from pyspark.sql import functions as F
from claimlens.operators import screen
from claimlens.plans import diagnosis
from compare import assert_same_rows
from claim_tables import duck

CASES = [
    ("chi_square", diagnosis.chi_square, diagnosis.CHI_SQUARE_SQL, ["factor"]),
    ("bias_screen", diagnosis.bias_screen, diagnosis.BIAS_SCREEN_SQL, ["factor"]),
    ("zone_bias_screen", diagnosis.zone_bias_screen, diagnosis.ZONE_BIAS_SCREEN_SQL, ["zone", "factor"]),
    ("contingency_table", diagnosis.contingency_table, diagnosis.CONTINGENCY_TABLE_SQL,
     ["factor", "level", "outcome"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    from claim_tables import data_dir
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    exp = duck(d).sql(sql).df()
    assert_same_rows(got, exp, keys, rel=1e-9, tolerances={"p_value": 1e-12})


def test_bias_diagnosis_writes_screen(spark, sf001):
    out = diagnosis.bias_diagnosis(spark, sf001)
    assert out.count() == 7
    assert set(out.columns) == {"factor", "chi2", "dof", "p_value", "significant", "risk"}


def _closed_form_sf(chi2, k):
    x = chi2 / 2
    if k % 2 == 0:
        s, t = 0.0, 1.0
        for i in range(k // 2):
            if i:
                t *= x / i
            s += t
        return math.exp(-x) * s
    p = math.erfc(math.sqrt(x))
    t = math.sqrt(x) * math.exp(-x) / math.gamma(1.5)
    for i in range(k // 2):
        p += t
        t *= x / (i + 1.5)
    return p


def _cells(spark, rows):
    # rows: list of count lists, one list per level; outcomes are "a", "b", ...
    data = [("f", f"L{i}", chr(97 + j), n) for i, row in enumerate(rows) for j, n in enumerate(row)]
    return spark.createDataFrame(data, "factor string, level string, outcome string, n long")


@pytest.mark.parametrize("rows,chi2,dof,p", [
    ([[30, 10], [20, 20]], 4.32, 1, 0.037667),
    ([[10, 10], [10, 11]], 0.0, 1, 1.0),
    ([[20, 10], [15, 15], [10, 20]], 6.666667, 2, 0.035674),
    ([[10, 0], [5, 5], [0, 10]], 20.0, 2, 0.000045),
    ([[7, 3]], 0.0, 0, 1.0),
])
def test_chi_square_hand_vectors(spark, rows, chi2, dof, p):
    r = screen.chi_square(_cells(spark, rows)).collect()[0]
    assert r.dof == dof
    assert r.chi2 == pytest.approx(chi2, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_chi_square_ignores_level_names(spark):
    a = screen.chi_square(_cells(spark, [[20, 10], [15, 15], [10, 20]])).collect()[0]
    renamed = _cells(spark, [[20, 10], [15, 15], [10, 20]]).withColumn(
        "level", F.concat(F.lit("x-"), "level"))
    b = screen.chi_square(renamed).collect()[0]
    assert a.chi2 == pytest.approx(b.chi2) and a.p_value == pytest.approx(b.p_value)


def test_grade_thresholds(spark):
    df = spark.createDataFrame([("a", 1.0, 1, 0.009), ("b", 1.0, 1, 0.01), ("c", 1.0, 1, 0.049),
                                ("d", 1.0, 1, 0.05)], "factor string, chi2 double, dof int, p_value double")
    got = {r.factor: (r.significant, r.risk) for r in screen.grade(df).collect()}
    assert got == {"a": (True, "HIGH"), "b": (True, "MEDIUM"), "c": (True, "MEDIUM"), "d": (False, "LOW")}
