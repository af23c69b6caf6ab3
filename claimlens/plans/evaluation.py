"""Evaluation jobs over the triage scores of earlier holdout runs, per run and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import evaluation as ev
from claimlens.operators.calibration import calibrate, calibration_curve
from claimlens.plans.common import (CLEANED_CLAIMS_SQL, cleaned_claims, table_location,
                                    write_table)
from claimlens.sources.tables import read_triage_scores

GROUP = ["run_name", "model_name"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_rows(read_triage_scores(spark, data_dir), label="actual", score="score")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the approved class per run and model."""
    return ev.classification_metrics(_scored(spark, data_dir), GROUP)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts per run and model, all four cells."""
    return ev.confusion_matrix(_scored(spark, data_dir), GROUP)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of both classes per run and model."""
    return ev.per_class_report(_scored(spark, data_dir), GROUP)


def positive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of approved claims among scored rows per run and model."""
    return ev.positive_baseline(_scored(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per run and model."""
    return ev.roc_auc(_scored(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC points per run and model."""
    return ev.roc_curve(_scored(spark, data_dir), GROUP)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points at every distinct score per run and model."""
    return ev.precision_recall_curve(_scored(spark, data_dir), GROUP)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded metrics and AUC as (run, model, metric, value) rows."""
    scored = _scored(spark, data_dir)
    return ev.metric_rows(ev.classification_metrics(scored, GROUP), ev.roc_auc(scored, GROUP), GROUP)


def model_evaluation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row of rounded metrics per run and model, written as a report table."""
    scored = _scored(spark, data_dir)
    m = ev.classification_metrics(scored, GROUP).join(ev.roc_auc(scored, GROUP), GROUP, "left")
    report = m.select(*GROUP, "n", *[F.bround(c, 4).alias(c) for c in ev.METRICS],
                      F.bround("auc", 3).alias("auc"))
    return write_table(report.coalesce(1),
                       table_location(spark, data_dir, "model_evaluation_report", out_dir))


def roc_confusion_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion cells, AUC and positive baseline per run and model, written as a report."""
    scored = _scored(spark, data_dir)
    counts = ev.confusion_counts(scored, GROUP)
    report = (counts.join(ev.roc_auc(scored, GROUP), GROUP, "left")
              .select(*GROUP, "tn", "fp", "fn", "tp", F.bround("auc", 3).alias("auc"),
                      F.bround((F.col("tp") + F.col("fn")) / F.col("n"), 4).alias("baseline")))
    return write_table(report.coalesce(1),
                       table_location(spark, data_dir, "roc_confusion_report", out_dir))


def model_metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error rates of each run and model per gender and per zone of the scored claims."""
    claims = cleaned_claims(spark, data_dir, ["pi_gender", "zone"]).select("policy_no", "pi_gender", "zone")
    scored = _scored(spark, data_dir).join(claims, "policy_no")
    return ev.segment_error_rates(scored, GROUP, ["pi_gender", "zone"])


def calibrated_triage_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The approval probability that each triage score stands for, per run and model; writes the
    calibration curves for use on later scores."""
    scores = read_triage_scores(spark, data_dir).select("score_id", *GROUP, "policy_no", "score", "actual")
    curve = write_table(calibration_curve(scores, GROUP), table_location(spark, data_dir, "calibration_curves", out_dir))
    return calibrate(scores, curve, GROUP).select("score_id", *GROUP, "policy_no", "score", "calibrated")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_SCORED = """WITH scored AS (
  SELECT run_name, model_name, policy_no, CAST(actual AS INTEGER) AS label, score,
         CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM triage_scores WHERE score IS NOT NULL
),
counts AS (
  SELECT run_name, model_name,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) AS n
  FROM scored GROUP BY ALL
),
metrics AS (
  SELECT run_name, model_name, n,
         coalesce(CAST(tp + tn AS DOUBLE) / nullif(n, 0), 0.0) AS accuracy,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
         coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
  FROM counts
),
per_score AS (
  SELECT run_name, model_name, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY ALL
),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY run_name, model_name) AS P,
         sum(neg) OVER (PARTITION BY run_name, model_name) AS N,
         lead(pos) OVER (PARTITION BY run_name, model_name ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (PARTITION BY run_name, model_name ORDER BY score DESC) AS next_neg
  FROM per_score
  WINDOW w AS (PARTITION BY run_name, model_name ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
auc AS (
  SELECT run_name, model_name,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN
           sum(CAST(neg AS DOUBLE) * ((cum_pos - pos) + pos / 2.0)) / (CAST(any_value(P) AS DOUBLE) * any_value(N))
         END AS auc
  FROM cum GROUP BY ALL
)"""

CLASSIFICATION_METRICS_SQL = _SCORED + "\nSELECT run_name, model_name, n, accuracy, precision, recall, f1 FROM metrics"

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT run_name, model_name, 0 AS actual, 0 AS predicted, tn AS n FROM counts
UNION ALL SELECT run_name, model_name, 0, 1, fp FROM counts
UNION ALL SELECT run_name, model_name, 1, 0, fn FROM counts
UNION ALL SELECT run_name, model_name, 1, 1, tp FROM counts"""

PER_CLASS_REPORT_SQL = _SCORED + """
SELECT run_name, model_name, 0 AS class,
       coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS precision,
       coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS recall,
       coalesce(CAST(2 * tn AS DOUBLE) / nullif(2 * tn + fn + fp, 0), 0.0) AS f1,
       tn + fp AS support FROM counts
UNION ALL
SELECT run_name, model_name, 1,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0),
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0),
       coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0),
       tp + fn FROM counts"""

POSITIVE_BASELINE_SQL = _SCORED + """
SELECT run_name, model_name, count(*) AS n, avg(CAST(label AS DOUBLE)) AS baseline FROM scored GROUP BY ALL"""

ROC_AUC_SQL = _SCORED + "\nSELECT run_name, model_name, auc FROM auc"

ROC_CURVE_SQL = _SCORED + """,
kept AS (
  SELECT * FROM cum
  WHERE (cum_pos = pos AND cum_neg = neg) OR next_pos IS NULL
        OR NOT (pos = next_pos AND neg = next_neg)
)
SELECT run_name, model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN any_value(N) > 0 THEN 0.0 END AS fpr, CASE WHEN any_value(P) > 0 THEN 0.0 END AS tpr
FROM cum GROUP BY ALL
UNION ALL
SELECT run_name, model_name,
       CAST(row_number() OVER (PARTITION BY run_name, model_name ORDER BY score DESC) AS INTEGER),
       score, CAST(cum_neg AS DOUBLE) / nullif(N, 0), CAST(cum_pos AS DOUBLE) / nullif(P, 0)
FROM kept"""

PRECISION_RECALL_CURVE_SQL = _SCORED + """
SELECT run_name, model_name, score AS threshold,
       CAST(cum_pos AS DOUBLE) / (cum_pos + cum_neg) AS precision,
       CASE WHEN P > 0 THEN CAST(cum_pos AS DOUBLE) / P ELSE 1.0 END AS recall
FROM cum
UNION ALL
SELECT DISTINCT run_name, model_name, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM scored"""

MODEL_COMPARISON_SQL = _SCORED + """
SELECT run_name, model_name, 'accuracy' AS metric, round_even(accuracy, 4) AS value FROM metrics
UNION ALL SELECT run_name, model_name, 'precision', round_even(precision, 4) FROM metrics
UNION ALL SELECT run_name, model_name, 'recall', round_even(recall, 4) FROM metrics
UNION ALL SELECT run_name, model_name, 'f1', round_even(f1, 4) FROM metrics
UNION ALL SELECT run_name, model_name, 'auc', round_even(auc, 3) FROM auc"""

MODEL_EVALUATION_REPORT_SQL = _SCORED + """
SELECT run_name, model_name, n, round_even(accuracy, 4) AS accuracy, round_even(precision, 4) AS precision,
       round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, round_even(auc, 3) AS auc
FROM metrics LEFT JOIN auc USING (run_name, model_name)"""

ROC_CONFUSION_REPORT_SQL = _SCORED + """
SELECT run_name, model_name, tn, fp, fn, tp, round_even(auc, 3) AS auc,
       round_even(CAST(tp + fn AS DOUBLE) / n, 4) AS baseline
FROM counts LEFT JOIN auc USING (run_name, model_name)"""

MODEL_METRICS_BY_SEGMENT_SQL = CLEANED_CLAIMS_SQL + """,
scored AS (
  SELECT run_name, model_name, policy_no, CAST(actual AS INTEGER) AS label,
         CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM triage_scores WHERE score IS NOT NULL
),
joined AS (SELECT s.*, c.pi_gender, c.zone FROM scored s JOIN cleaned_claims c USING (policy_no)),
long AS (
  SELECT run_name, model_name, 'pi_gender' AS factor, pi_gender AS level, label, prediction
  FROM joined WHERE pi_gender IS NOT NULL
  UNION ALL
  SELECT run_name, model_name, 'zone', zone, label, prediction FROM joined WHERE zone IS NOT NULL
)
SELECT run_name, model_name, factor, level, count(*) AS n,
       avg(CAST(label AS DOUBLE)) AS actual_rate, avg(CAST(prediction AS DOUBLE)) AS predicted_rate,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE label = 1), 0) AS tpr,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE label = 0), 0) AS fpr,
       CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
FROM long GROUP BY ALL"""
