"""Binary logistic regression on labelled feature vectors.

Training uses ``pyspark.ml`` (L-BFGS with standardized features, an
intercept and an L2 penalty), which aggregates gradients across partitions;
nothing is collected except the fitted coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.storage import Scratch
from weft.tables import load

# Base model settings and the per-call overrides of the second model.
BASE_PARAMS = {"maxIter": 10, "regParam": 0.01}
OVERRIDES = {"maxIter": 30, "regParam": 0.1, "threshold": 0.55, "probabilityCol": "myProbability"}
REGULARIZATIONS = (0.01, 0.1)
FOLDS = 5


def labeled_vectors(points: DataFrame, split: str = "train") -> DataFrame:
    """``point_id, label, features`` (dense vector) for one split."""
    return points.filter(F.col("split") == split).select(
        "point_id", "label", array_to_vector("features").alias("features")
    )


def base_estimator() -> LogisticRegression:
    return LogisticRegression(**BASE_PARAMS)


def fit(train: DataFrame, estimator: LogisticRegression | None = None,
        overrides: dict[str, object] | None = None) -> LogisticRegressionModel:
    """Fit, optionally with per-call overrides that leave the estimator as it is."""
    lr = estimator or base_estimator()
    if not overrides:
        return lr.fit(train)
    return lr.fit(train, {lr.getParam(name): value for name, value in overrides.items()})


def model_summary(spark: SparkSession, model: LogisticRegressionModel, with_params: bool = False) -> DataFrame:
    """One row with the coefficients (original units) and intercept."""
    row = [list(map(float, model.coefficients.toArray())), float(model.intercept)]
    fields = [T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType())]
    if with_params:
        row += [float(model.getRegParam()), int(model.getMaxIter()), float(model.getThreshold())]
        fields += [
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("max_iter", T.IntegerType()),
            T.StructField("threshold", T.DoubleType()),
        ]
    return spark.createDataFrame([tuple(row)], T.StructType(fields))


def score(model: LogisticRegressionModel, points: DataFrame) -> DataFrame:
    """``point_id, label, <probability column>, prediction`` with P(class 1)."""
    prob_col = model.getProbabilityCol()
    scored = model.transform(points)
    return scored.select(
        "point_id", "label", vector_to_array(prob_col).getItem(1).alias(prob_col), "prediction"
    )


@dataclass(frozen=True)
class TrainingRun:
    base: LogisticRegressionModel
    tuned: LogisticRegressionModel
    scores: DataFrame


def train_and_score(points: DataFrame) -> TrainingRun:
    train = labeled_vectors(points, "train").cache()
    lr = base_estimator()
    base = fit(train, lr)
    tuned = fit(train, lr, OVERRIDES)
    train.unpersist()
    return TrainingRun(base, tuned, score(tuned, labeled_vectors(points, "test")))


def _log_loss(scored: DataFrame) -> float:
    """Mean log-loss, from margins so that sure predictions stay finite."""
    margin = vector_to_array("rawPrediction").getItem(1) * F.when(F.col("label") == 1, -1.0).otherwise(1.0)
    loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    return scored.agg(F.avg(loss)).first()[0]


def select_regularization(points: DataFrame, model_path: str, candidates: tuple[float, ...] = REGULARIZATIONS) -> DataFrame:
    """Cross-validate each regularization on the ``train`` rows (folds by
    ``point_id``) and save the best model, fitted on all of them, to
    ``model_path``.

    Returns ``reg_param, cv_log_loss, test_log_loss, test_auc, chosen``; the
    test measures do not take part in the choice, and ties go to the stronger
    regularization.
    """
    train, test = labeled_vectors(points, "train").persist(), labeled_vectors(points, "test").persist()
    in_fold = F.pmod(F.col("point_id"), F.lit(FOLDS))
    models, measured = {}, []
    for reg in candidates:
        lr = LogisticRegression(maxIter=100, regParam=reg)
        losses = [_log_loss(lr.fit(train.filter(in_fold != k)).transform(train.filter(in_fold == k))) for k in range(FOLDS)]
        models[reg] = lr.fit(train)
        scored = models[reg].transform(test)
        measured.append((reg, sum(losses) / FOLDS, _log_loss(scored), BinaryClassificationEvaluator().evaluate(scored)))
    train.unpersist()
    test.unpersist()
    best = min(measured, key=lambda m: (m[1], -m[0]))[0]
    models[best].write().save(model_path)
    return points.sparkSession.createDataFrame(
        [(*m, m[0] == best) for m in measured],
        "reg_param double, cv_log_loss double, test_log_loss double, test_auc double, chosen boolean")


# ---------------------------------------------------------------------------
# Query functions over a folder of input tables.

def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "points")


def labeled_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return labeled_vectors(_points(spark, data_dir))


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_summary(spark, fit(labeled_vectors(_points(spark, data_dir))))


def logreg_fit_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit(labeled_vectors(_points(spark, data_dir)), base_estimator(), OVERRIDES)
    return model_summary(spark, model, with_params=True)


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    model = fit(labeled_vectors(points), base_estimator(), OVERRIDES)
    return score(model, labeled_vectors(points, "test"))


def logreg_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_score(_points(spark, data_dir)).scores


def logreg_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_regularization(_points(spark, data_dir), Scratch(spark, "model-selection").path("model"))
