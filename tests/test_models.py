"""Model fits against their objectives, planted signals and the PCA laws."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.sql import functions as F

from contrail.ml import models as MM


def _dataset(spark, n=600, seed=0, signal=2.0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logits = signal * x[:, 0] - 1.0 * x[:, 1] - 0.5
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(i, "train", int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "flight_id long, split string, delay_flag int, features array<double>")
    return df, x, y


def _objective_minimiser(x, y, w, c, iters=60):
    """Newton's method on C * sum(w l) + ||b||^2 / 2 with a free intercept."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xb.shape[1])
    penal = np.eye(xb.shape[1])
    penal[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = c * xb.T @ (w * (p - y)) + penal @ beta
        hess = c * (xb * (w * p * (1 - p))[:, None]).T @ xb + penal
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.mark.parametrize("c", [0.01, 1.0])
def test_logistic_matches_the_weighted_l2_objective(spark, c):
    df, x, y = _dataset(spark)
    weights = MM.balanced_weights(df)
    model = MM.fit_logistic(df, c, weights, max_iter=500, tol=1e-10)
    w = np.array([weights[int(v)] for v in y])
    beta = _objective_minimiser(x, y, w, c)
    assert np.allclose(model.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert model.intercept == pytest.approx(beta[-1], abs=1e-4)


def test_forest_learns_a_planted_signal(spark):
    df, _, _ = _dataset(spark, n=800, signal=4.0)
    model = MM.fit_forest(df, trees=20, depth=5, min_leaf=5, weights=MM.balanced_weights(df))
    report = MM.split_metrics(MM.score(model, df)).first()
    assert report.auc > 0.85 and 0.0 <= report.accuracy <= 1.0


def test_metrics_score_each_row_once(spark):
    df, _, _ = _dataset(spark, n=200)
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(features):
        scored.add(1)
        return features[0]

    rows = df.withColumn("score", score("features")).select("split", "delay_flag", "score", F.lit(1).alias("predicted"))
    assert MM.split_metrics(rows).first()["rows"] == 200
    assert scored.value == 200


def test_coefficient_importance_orders_by_magnitude(spark):
    df, _, _ = _dataset(spark)
    model = MM.fit_logistic(df, 1.0, MM.balanced_weights(df))
    rows = MM.coefficient_importance(spark, model, ["a", "b", "c"], top=2).collect()
    assert [r.rank for r in rows] == [1, 2] and rows[0].feature == "a"
    assert rows[0].importance >= rows[1].importance and rows[0].importance == abs(rows[0].coefficient)


def test_pca_laws_on_training_rows(spark):
    df, _, _ = _dataset(spark, n=400)
    proj = MM.pca_projection(df, k=3)
    stats = proj.agg(*[F.avg(f"pc{i}").alias(f"m{i}") for i in (1, 2, 3)],
                     *[F.var_pop(f"pc{i}").alias(f"v{i}") for i in (1, 2, 3)],
                     F.corr("pc1", "pc2").alias("c12")).first()
    assert all(abs(stats[f"m{i}"]) < 1e-9 for i in (1, 2, 3))
    assert stats.v1 >= stats.v2 >= stats.v3
    assert abs(stats.c12) < 1e-6
    cells = MM.class_overlap_cells(proj).collect()
    assert sum(r.rows for r in cells) == 400 and all(0.5 <= r.purity <= 1.0 for r in cells)


def test_first_strict_best_prefers_earlier_ties():
    assert MM.first_strict_best([0.5, 0.7, 0.7, 0.6]) == 1
    assert MM.first_strict_best([None, 0.2]) == 1


def test_logistic_rows_keep_one_entry_per_category_column(spark):
    n, width = 600, 300  # standardised dummies of one column, none of which is 0
    rng = np.random.default_rng(3)
    kind, number = rng.integers(0, width, n), rng.normal(size=n)
    x = np.hstack([number[:, None], np.eye(width)[kind]])
    deviation = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    y = (rng.random(n) < 1 / (1 + np.exp(-2 * number - (kind % 3 - 1)))).astype(int)
    df = spark.createDataFrame([(int(v), row.tolist()) for v, row in zip(y, x)], "delay_flag int, features array<double>")
    inputs = MM.SparseInputs.fit(df)
    assert max(r.vector.numNonzeros() for r in inputs.apply(df).collect()) <= 2
    model = MM.fit_logistic(df, 0.1, max_iter=500, tol=1e-10)
    beta = _objective_minimiser(x, y, np.ones(n), 0.1)
    assert np.allclose(model.coefficients.toArray(), beta[:-1], atol=1e-4)
    assert model.intercept == pytest.approx(beta[-1], abs=1e-4)


def test_searches_return_the_model_of_the_given_features(spark):
    df, _, _ = _dataset(spark)
    for search in (MM.logistic_cv_search(spark, df, cs=[0.1], ws=[2], folds=2), MM.logistic_holdout_search(spark, df, df, cs=[0.1], ws=[2])):
        model = MM.fit_logistic(df, 0.1, {0: 1.0, 1: 2.0})
        assert np.allclose(search.model.coefficients.toArray(), model.coefficients.toArray(), atol=1e-4)
        assert search.model.intercept == pytest.approx(model.intercept, abs=1e-4)


def test_coefficients_that_differ_by_rounding_tie(spark):
    fitted = SimpleNamespace(coefficients=DenseVector([-0.25000000001, 0.25]))
    assert [r.feature for r in MM.coefficient_importance(spark, fitted, ["b", "a"]).collect()] == ["a", "b"]


def test_a_search_reads_its_rows_a_few_times_for_all_fits(spark):
    df, _, _ = _dataset(spark)

    def last_job():
        spark.range(1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    before = last_job()
    table = MM.logistic_cv_search(spark, df).table
    assert last_job() - before < 200  # for 101 fits
    assert table.count() == 20 and table.where("is_best").count() == 1
