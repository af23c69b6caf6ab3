"""Claim versions, adjusted rates and low-income audit against SQL and direct solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators.adjusted import adjusted_rates
from claimlens.operators.history import versions
from claimlens.plans import common, diagnosis, history, revisions
from claimlens.sources.tables import read_claim_feed
from claim_tables import data_dir, duck
from compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_claim_history_matches_sql(spark, folder):
    got = history.claim_history(spark, data_dir(folder)).withColumn("changed", F.array_join("changed", ",")).toPandas()
    exp = duck(data_dir(folder)).sql(history.CLAIM_HISTORY_SQL).df()
    exp["changed"] = exp["changed"].map(",".join)
    assert_same_rows(got, exp, ["policy_no", "version"])


def test_history_gives_back_past_records(spark):
    """At any time the valid versions are the current rows of what had landed by then."""
    feed = read_claim_feed(spark, data_dir("sf0.001"))
    kept = versions(feed, "policy_no", "landed_at", ["feed_file", "line_no"]).cache()
    for at in ("2022-03-01", "2024-06-15 12:00:00", "2030-01-01"):
        then = kept.where(F.lit(at).cast("timestamp").between(F.col("valid_from"), F.coalesce("valid_to", F.lit("9999-01-01").cast("timestamp"))))
        then = then.where(F.col("valid_to").isNull() | (F.col("valid_to") > at)).drop("version", "valid_from", "valid_to", "changed")
        current = common.current_rows(feed.where(F.col("landed_at") <= at)).select(then.columns)
        assert then.exceptAll(current).count() == 0 and current.exceptAll(then).count() == 0


def test_history_of_a_key_with_many_rows(spark):
    """Versions are numbered across months; equal neighbours start none."""
    rows = spark.range(5000).select(F.lit(1).alias("k"), F.timestamp_seconds(F.col("id") * 40_000).alias("at"),
                                    F.lit(0).alias("line"), F.floor(F.col("id") / 3).alias("v"))
    found = versions(rows.union(rows), "k", "at", ["line"]).orderBy("version").collect()
    assert [r.version for r in found] == list(range(1, 1668))
    assert [r.v for r in found] == list(range(1667))
    assert all(a.valid_to == b.valid_from for a, b in zip(found, found[1:])) and found[-1].valid_to is None


def records(spark):
    """Made-up records of 40 keys: some repeated, some equal to the one before, some without a value or a key."""
    rng = np.random.default_rng(8)
    rows = [(None if k == 0 else int(k), int(at) * 500_000, int(line), None if v == 0 else f"v{v}", int(w))
            for k, at, line, v, w in rng.integers(0, [40, 300, 3, 3, 2], (1500, 5))]
    rows = list({r[:3]: r for r in rows}.values())
    return (spark.createDataFrame(rows + rows[:200], "k int, s long, line int, v string, w int")
            .select("k", F.timestamp_seconds("s").alias("at"), "line", "v", "w"))


def test_history_shuffles_whole_records_once(spark, capsys):
    versions(records(spark), "k", "at", ["line"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_history_does_not_depend_on_how_keys_are_spread(spark):
    """Keys with many rows, taken month by month, get the same versions as all others."""
    rows = records(spark).where("k is not null")
    whole, spread = (versions(rows, "k", "at", ["line"], many_rows=n) for n in (10_000, 35))
    assert whole.exceptAll(spread).count() == 0 and spread.exceptAll(whole).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_low_income_audit_matches_sql(spark, folder):
    got = revisions.low_income_repudiation_audit(spark, data_dir(folder)).toPandas()
    exp = duck(data_dir(folder)).sql(revisions.LOW_INCOME_REPUDIATION_AUDIT_SQL).df()
    assert_same_rows(got, exp, ["policy_no"])


def direct_rates(rows, factors):
    """Gradient descent-free check: Newton steps on the full design matrix."""
    levels = [(f, v) for f in range(factors) for v in sorted({r[f] for r in rows})]
    x = np.array([[1.0] + [float(r[f] == v) for f, v in levels] for r in rows])
    y, b, ridge = np.array([r[-1] for r in rows], float), np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * len(levels))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b = b - np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ b)
    out = {}
    for f, v in levels:
        turned = x.copy()
        for i, (g, w) in enumerate(levels, 1):
            if g == f:
                turned[:, i] = w == v
        out[f"f{f}", v] = (1 / (1 + np.exp(-turned @ b))).mean()
    return out


def test_adjusted_rates_match_a_direct_solver(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(900):
        a, b, c = rng.choice(["x", "y", "Y ", ""]), rng.choice(["p", "q"]), rng.choice(["1", "2", "3"], p=[0.7, 0.29, 0.01])
        rows.append((str(a), str(b), str(c), int(rng.random() < 0.2 + 0.5 * (a == "x") + 0.2 * (b == "q"))))
    df = spark.createDataFrame(rows + [(None, "p", "1", 1)] * 50, "f0 string, f1 string, f2 string, y int")
    found = {(r.factor, r.level): r for r in adjusted_rates(df, ["f0", "f1", "f2"], "y").collect()}
    expected = direct_rates(rows, 3)
    assert set(found) == set(expected)
    for key, rate in expected.items():
        own = [r[-1] for r in rows if r[int(key[0][1])] == key[1]]
        assert found[key].adjusted_rate == pytest.approx(rate, abs=1e-9)
        assert (found[key].n, found[key].raw_rate) == (len(own), pytest.approx(np.mean(own)))


@pytest.mark.parametrize("outcome", [0, 1])
def test_adjusted_rates_of_one_outcome(spark, outcome):
    df = spark.createDataFrame([("a", "b", outcome), ("c", "b", outcome)], "f0 string, f1 string, y int")
    assert {r.adjusted_rate for r in adjusted_rates(df, ["f0", "f1"], "y").collect()} == {float(outcome)}


def test_adjusted_approval_rates_cover_all_levels(spark):
    found = diagnosis.adjusted_approval_rates(spark, data_dir("sf0.001")).toPandas()
    claims = common.binned_claims(spark, data_dir("sf0.001")).dropna(subset=diagnosis.screen.SCREEN_FACTORS).count()
    assert (found.groupby("factor").n.sum() == claims).all() and found.factor.nunique() == 7
    assert found.adjusted_rate.between(0, 1).all()
