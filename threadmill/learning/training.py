"""Training and evaluation helpers for linear models that tolerate little or no training data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.sources.scratch import materialize


def feature_vector(expressions: Iterable[str]) -> Column:
    """Build an MLlib vector from SQL expressions, replacing nulls with 0."""
    values = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in expressions
    )
    return array_to_vector(F.expr(f"array({values})"))


def fit_classifier(
    examples: DataFrame, zero_features: DataFrame, reg_param: float, max_iter: int
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression of the boolean ``label`` on ``features``.

    ``zero_features`` holds one all-zero feature row. It is added once per class, as in Laplace
    smoothing, so single-class or empty training data still gives finite odds.
    """
    prior = zero_features.selectExpr("features", "explode(array(0D, 1D)) AS label")
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=max_iter, standardization=False
    )
    labeled = examples.selectExpr("features", "double(label) AS label")
    return estimator.fit(materialize(labeled.union(prior)))


def with_probability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted ``probability`` of the positive class."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.drop("features").columns, probability)


def evaluate_ranking(
    df: DataFrame, label_col: str, score_col: str
) -> dict[str, float | None]:
    """Return the class counts and the ROC ``auc``, which is ``None`` if either class is empty."""
    positives, negatives = df.select(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    evaluator = BinaryClassificationEvaluator(
        labelCol=label_col, rawPredictionCol=score_col
    )
    eval_df = df.withColumn(label_col, F.col(label_col).cast("double"))
    return {
        "true_rows": positives,
        "false_rows": negatives,
        "auc": evaluator.evaluate(eval_df) if positives and negatives else None,
    }
