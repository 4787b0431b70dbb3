import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from weft.plans import classify

TRAIN = [(1.0, [0.0, 1.1, 0.1]), (0.0, [2.0, 1.0, -1.0]), (0.0, [2.0, 1.3, 1.0]), (1.0, [0.0, 1.2, -0.5])]
TEST = [(1.0, [-1.0, 1.5, 1.3]), (0.0, [3.0, 2.0, -0.1]), (1.0, [0.0, 2.2, -1.5])]


def frame(spark, rows, start=0):
    return spark.createDataFrame(
        [(start + i, y, Vectors.dense(x)) for i, (y, x) in enumerate(rows)], ["point_id", "label", "features"])


def objective(X, y, w, b, reg):
    """Mean log-loss plus reg/2 * |w scaled by feature stddev|^2."""
    z = X @ w + b
    loss = np.mean(np.logaddexp(0, z) - y * z)
    scale = X.std(axis=0, ddof=1)
    return loss + 0.5 * reg * np.sum((w * scale) ** 2)


def best_objective(X, y, reg, steps=20000):
    scale = X.std(axis=0, ddof=1)
    Z = X / scale
    w, b = np.zeros(X.shape[1]), 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(Z @ w + b)))
        w -= 0.5 * (Z.T @ (p - y) / len(y) + reg * w)
        b -= 0.5 * np.mean(p - y)
    return objective(X, y, w / scale, b, reg)


def test_fixture_models_and_scores(spark):
    train = frame(spark, TRAIN)
    base = classify.fit(train)
    assert np.allclose(base.coefficients.toArray(), [-3.1194, 0.9239, -0.2284], atol=1e-3)
    assert abs(base.intercept - 2.0352) < 1e-3
    lr = classify.base_estimator()
    tuned = classify.fit(train, lr, classify.OVERRIDES)
    assert lr.getMaxIter() == 10 and lr.getRegParam() == 0.01
    assert np.allclose(tuned.coefficients.toArray(), [-1.4314, 0.4321, -0.1492], atol=1e-3)
    scores = {r.point_id: (r.myProbability, r.prediction) for r in classify.score(tuned, frame(spark, TEST, 10)).collect()}
    expected = {10: (0.9429, 1.0), 11: (0.0761, 0.0), 12: (0.8903, 1.0)}
    for k, (p, c) in expected.items():
        assert abs(scores[k][0] - p) < 1e-3 and scores[k][1] == c


def test_fit_is_near_the_optimum(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    points = spark.read.parquet(os.path.join(data_dir, "points.parquet"))
    rows = points.filter("split = 'train'").select("label", "features").collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    for overrides, reg, tol in [(None, 0.01, 0.01), (classify.OVERRIDES, 0.1, 0.001)]:
        model = classify.fit(classify.labeled_vectors(points), classify.base_estimator(), overrides)
        got = objective(X, y, model.coefficients.toArray(), model.intercept, reg)
        assert got <= best_objective(X, y, reg) * (1 + tol)


def test_prediction_threshold_law(spark, data_root):
    scores = classify.logreg_predict(spark, os.path.join(data_root, "sf0.001")).collect()
    assert scores and all((r.myProbability > 0.55) == (r.prediction == 1.0) for r in scores)


@pytest.mark.parametrize("query", [classify.logreg_fit, classify.logreg_fit_overrides, classify.logreg_train_and_score])
def test_queries_run(spark, data_root, query):
    assert query(spark, os.path.join(data_root, "sf0.001")).count() >= 1


def test_model_selection_keeps_the_better_model(spark, data_root, tmp_dir):
    from pyspark.ml.classification import LogisticRegressionModel

    points = spark.read.parquet(os.path.join(data_root, "sf0.001", "points.parquet"))
    rows = classify.select_regularization(points, os.path.join(tmp_dir, "model")).collect()
    assert [r.reg_param for r in rows if r.chosen] == [min(rows, key=lambda r: r.cv_log_loss).reg_param]
    chosen = next(r for r in rows if r.chosen)
    model = LogisticRegressionModel.load(os.path.join(tmp_dir, "model"))
    test = points.filter("split = 'test'").toPandas()
    margin = np.stack(test.features) @ model.coefficients.toArray() + model.intercept
    label = test.label.to_numpy()
    assert abs(np.mean(np.log1p(np.exp(np.where(label == 1, -margin, margin)))) - chosen.test_log_loss) < 1e-9
    ahead = margin[label == 1][:, None] - margin[label == 0][None, :]
    assert abs(np.mean((ahead > 0) + 0.5 * (ahead == 0)) - chosen.test_auc) < 0.01
