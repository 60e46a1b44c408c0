"""Confusion matrix, report, exact AUC, ROC curve and class weights."""

from __future__ import annotations

import pytest

from contrail.ml import metrics as M
from contrail.ml.models import class_weights


@pytest.fixture(scope="module")
def scored(spark):
    labels = [0, 0, 0, 1, 1, 1]
    scores = [0.1, 0.4, 0.5, 0.4, 0.8, 0.9]
    rows = [(a, s, 1 if s > 0.5 else 0) for a, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "actual int, score double, predicted int")


def test_confusion_matrix(scored):
    cells = {(r.actual, r.predicted): r.flights for r in M.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 3, (0, 1): 0, (1, 0): 1, (1, 1): 2}


def test_classification_report(scored):
    rep = {r.label: r for r in M.classification_report(scored).collect()}
    assert rep["0"].precision == pytest.approx(3 / 4) and rep["0"].recall == 1.0 and rep["0"].f1 == pytest.approx(6 / 7)
    assert rep["1"].precision == 1.0 and rep["1"].recall == pytest.approx(2 / 3) and rep["1"].f1 == pytest.approx(4 / 5)
    assert rep["accuracy"].f1 == pytest.approx(5 / 6) and rep["accuracy"].precision is None
    assert rep["macro avg"].support == 6


def test_exact_auc_and_roc_curve_agree(scored):
    auc = M.roc_auc(scored, "actual", "score").first()
    assert (auc.positives, auc.negatives) == (3, 3) and auc.auc == pytest.approx(7.5 / 9)
    curve = M.roc_curve(scored, "actual", "score").collect()
    pts = [(0.0, 0.0)] + sorted((r.fpr, r.tpr) for r in curve if r.threshold is not None)
    area = sum((x1 - x0) * (y0 + y1) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert area == pytest.approx(7.5 / 9)
    assert len(curve) == 6  # five distinct scores plus the start point


def test_auc_per_group_and_empty_class(spark, scored):
    two = scored.selectExpr("'a' AS g", "*").unionByName(scored.selectExpr("'b' AS g", "*").where("actual = 1"))
    got = {r.g: r.auc for r in M.roc_auc(two, "actual", "score", groups=["g"]).collect()}
    assert got["a"] == pytest.approx(7.5 / 9) and got["b"] is None


def test_balanced_class_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "delay_flag int")
    w = {r.delay_flag: r.weight for r in class_weights(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)
