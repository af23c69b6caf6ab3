"""Disadvantaged subgroups and the certainty of approval gaps."""

import itertools
import random

import numpy as np
import pytest

from claimlens.operators.intervals import gap_intervals
from claimlens.operators.subgroups import disadvantaged_subgroups, subgroup_counts
from claimlens.plans import diagnosis
from claim_tables import data_dir, duck
from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_disadvantaged_subgroups_match_sql(spark, folder):
    got = diagnosis.disadvantaged_subgroups(spark, data_dir(folder)).toPandas()
    expected = duck(data_dir(folder)).sql(diagnosis.DISADVANTAGED_SUBGROUPS_SQL).df()
    assert_same_rows(got, expected, diagnosis.screen.SCREEN_FACTORS, tolerances={"p_value": 1e-12})


def test_a_gap_of_three_factors_is_found(spark):
    """No factor and no pair of factors differs in its rate; one combination of three does."""
    rows = []
    for a, b, c in itertools.product("01", repeat=3):
        low = (int(a) + int(b) + int(c)) % 2
        rows += [(a, b, c, int(i < (100 if low else 300))) for i in range(400)]
    found = disadvantaged_subgroups(spark.createDataFrame(rows, "a string, b string, c string, y int"), ["a", "b", "c"], "y")
    assert {(r.a, r.b, r.c, r.n, r.gap) for r in found.collect()} == {
        (a, b, c, 400, 25.0) for a, b, c in itertools.product("01", repeat=3) if (int(a) + int(b) + int(c)) % 2}


def test_subgroup_counts_keep_nulls_apart_from_free_factors(spark):
    df = spark.createDataFrame([("x", None, 1), ("x", "p", 0), (None, "p", 1)], "a string, b string, y int")
    assert {(tuple(r.key), r.n, r.positive) for r in subgroup_counts(df, ["a", "b"], "y").collect()} == {
        ((None, None), 3, 2), (("x", None), 2, 1), ((None, "p"), 2, 1), (("x", "p"), 1, 0)}


def test_no_subgroups_in_equal_or_empty_tables(spark):
    df = spark.createDataFrame([("x", 1)] * 9, "a string, y int")
    assert disadvantaged_subgroups(df, ["a"], "y").count() == 0
    assert disadvantaged_subgroups(df.limit(0), ["a"], "y").count() == 0


def row_redraws(rows, level, times, rng):
    """Gaps and ranks of a level when whole rows are drawn again."""
    values, y = np.array([r[0] or "" for r in rows]), np.array([r[1] for r in rows])
    gaps, ranks = [], []
    for _ in range(times):
        at = rng.integers(0, len(rows), len(rows))
        v, o = values[at], y[at]
        rates = {x: o[v == x].mean() for x in "abc" if (v == x).any()}
        gaps.append(100 * (rates[level] - o[(v != level) & (v != "") & (v != "d")].mean()))
        ranks.append(1 + sum(r < rates[level] for r in rates.values()))
    return gaps, ranks


def test_intervals_agree_with_redrawing_rows(spark):
    rng = random.Random(5)
    rows = [(v, int(rng.random() < p)) for v, p, n in (("a", 0.5, 400), ("b", 0.55, 150), ("c", 0.7, 120), (None, 0.1, 80)) for _ in range(n)]
    rows += [("d", 0)] * 4                                      # too few to be listed
    df = spark.createDataFrame(rows, "f string, y int")
    found = {r.level: r for r in gap_intervals(df, ["f"], "y").collect()}
    assert set(found) == set("abc")
    again = {r.level: r for r in gap_intervals(df.repartition(5), ["f"], "y").collect()}
    assert found == again
    for level, r in found.items():
        gaps, ranks = row_redraws(rows, level, 3000, np.random.default_rng(1))
        for low, high, values in ((r.gap_low, r.gap_high, gaps), (r.rank_low, r.rank_high, ranks)):
            cuts = np.quantile(values, [0.005, 0.05, 0.95, 0.995], method="inverted_cdf")
            assert cuts[0] <= low <= cuts[1] and cuts[2] <= high <= cuts[3]
        assert r.gap_low <= r.gap <= r.gap_high and r.rank_low <= r.rank <= r.rank_high


def test_intervals_cover_a_known_gap(spark):
    """Nineteen of twenty intervals hold the gap that the outcomes were drawn with."""
    rng = random.Random(8)
    factors = [f"f{i}" for i in range(60)]
    rows = []
    for i in range(600):
        group = [rng.random() < 0.5 for _ in factors]
        rows.append(tuple("x" if g else "y" for g in group) + (int(rng.random() < 0.5),))
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in factors) + ", y int")
    found = [r for r in gap_intervals(df, factors, "y", redraws=1000).collect() if r.level == "x"]
    assert 52 <= sum(r.gap_low <= 0 <= r.gap_high for r in found) <= 60


def test_intervals_of_a_single_level(spark):
    df = spark.createDataFrame([("x", 1)] * 6, "f string, y int")
    r = gap_intervals(df, ["f"], "y").first()
    assert (r.gap, r.gap_low, r.rank, r.rank_high, r.approval_rate) == (None, None, 1, 1, 1.0)
    assert gap_intervals(df.limit(0), ["f"], "y").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approval_gaps_of_all_factors(spark, folder):
    found = diagnosis.approval_gap_intervals(spark, data_dir(folder)).toPandas()
    assert found.factor.nunique() == 7 and (found.n >= 5).all() and not found.duplicated(["factor", "level"]).any()
    assert (found.rank_low <= found.rank_high).all()
