"""Calibrated scores against the direct solution of the regression."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimlens.operators.calibration import calibrate, calibration_curve
from claimlens.plans import evaluation
from claim_tables import data_dir


def direct(rows):
    """Value of each score by the min-max formula: the highest over lower starts of the lowest
    mean over higher ends."""
    counts = defaultdict(lambda: [0, 0])
    for score, actual in rows:
        counts[score][0] += 1
        counts[score][1] += actual
    scores = sorted(counts)
    mean = lambda i, j: sum(counts[s][1] for s in scores[i:j + 1]) / sum(counts[s][0] for s in scores[i:j + 1])
    return {s: max(min(mean(i, j) for j in range(at, len(scores))) for i in range(at + 1)) for at, s in enumerate(scores)}


@pytest.mark.parametrize("buckets", [1, 5])
def test_calibration_equals_the_direct_solution(spark, buckets):
    rng = random.Random(1)
    rows = {g: [(rng.randrange(30) / 30, int(rng.random() < 0.3 + 0.4 * rng.random())) for _ in range(n)] for g, n in (("a", 300), ("b", 7))}
    rows["c"] = [(0.2, 1), (0.4, 0), (0.4, 1), (0.9, 1)]
    df = spark.createDataFrame([(g, s, y) for g, own in rows.items() for s, y in own] + [("a", None, 1), ("c", float("nan"), 0)],
                               "g string, score double, actual int")
    found = calibrate(df, calibration_curve(df, ["g"], buckets), ["g"]).collect()
    assert len(found) == sum(map(len, rows.values()))
    expected = {g: direct(own) for g, own in rows.items()}
    assert [round(expected["c"][s], 9) for s in (0.2, 0.4, 0.9)] == [round(2 / 3, 9), round(2 / 3, 9), 1]
    for r in found:
        assert r.calibrated == pytest.approx(expected[r.g][r.score], abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calibrated_means_are_the_shares_approved(spark, folder):
    found = evaluation.calibrated_triage_scores(spark, data_dir(folder))
    scores = spark.read.parquet(f"{data_dir(folder)}/triage_scores.parquet").where("score is not null and not isnan(score)")
    group = ["run_name", "model_name"]
    shares = {(r.run_name, r.model_name): r for r in scores.groupBy(group).agg(F.avg("actual").alias("share"), F.count("*").alias("n")).collect()}
    means = found.groupBy(group).agg(F.avg("calibrated").alias("share"), F.count("*").alias("n")).collect()
    assert len(means) == len(shares)
    for r in means:
        assert r.n == shares[r.run_name, r.model_name].n
        assert r.share == pytest.approx(shares[r.run_name, r.model_name].share, abs=1e-9)
