"""Evaluation jobs against reference SQL, and the hand-worked scored example."""

import pytest
from claimlens.plans import evaluation
from compare import assert_same_rows
from claim_tables import data_dir, duck

G = ["run_name", "model_name"]
CASES = [
    ("classification_metrics", evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL, G),
    ("confusion_matrix", evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL, G + ["actual", "predicted"]),
    ("per_class_report", evaluation.per_class_report, evaluation.PER_CLASS_REPORT_SQL, G + ["class"]),
    ("positive_baseline", evaluation.positive_baseline, evaluation.POSITIVE_BASELINE_SQL, G),
    ("roc_auc", evaluation.roc_auc, evaluation.ROC_AUC_SQL, G),
    ("roc_curve", evaluation.roc_curve, evaluation.ROC_CURVE_SQL, G + ["point"]),
    ("precision_recall_curve", evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL,
     G + ["threshold"]),
    ("model_comparison", evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL, G + ["metric"]),
    ("model_evaluation_report", evaluation.model_evaluation_report, evaluation.MODEL_EVALUATION_REPORT_SQL, G),
    ("roc_confusion_report", evaluation.roc_confusion_report, evaluation.ROC_CONFUSION_REPORT_SQL, G),
    ("model_metrics_by_segment", evaluation.model_metrics_by_segment,
     evaluation.MODEL_METRICS_BY_SEGMENT_SQL, G + ["factor", "level"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    d = data_dir(folder)
    got = job(spark, d).toPandas()
    exp = duck(d).sql(sql).df()
    assert_same_rows(got, exp, keys, rel=1e-9)
