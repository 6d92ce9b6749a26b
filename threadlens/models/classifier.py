"""Three-class sentiment classifier based on MLlib's multinomial logistic regression."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.sentiment import CLASSES, class_index, predicted_class

MAX_ITERATIONS = 15
# Declare all three classes, even if one is missing from the training data.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}


def fit_classifier(
    train_df: DataFrame, penalty: float, passes: int = MAX_ITERATIONS
) -> LogisticRegressionModel:
    """Fit a model of ``actual`` given ``features``, using cross-entropy with an L2 ``penalty``.

    No seed is needed because the objective is convex and the coefficients start at zero.
    """
    estimator = LogisticRegression(
        family="multinomial", maxIter=passes, regParam=penalty
    )
    return estimator.fit(select_features_and_label(train_df))


def select_features_and_label(train_df: DataFrame) -> DataFrame:
    """Select ``features`` and encode the ``actual`` class as MLlib's ``label`` column."""
    label = (
        class_index(F.col("actual"))
        .cast("double")
        .alias("label", metadata=_LABEL_METADATA)
    )
    return train_df.select("features", label)


def classify(model: Transformer, df: DataFrame) -> DataFrame:
    """Score ``features``, adding the class probabilities ``probs`` and the ``predicted`` class."""
    probs = vector_to_array("probability").alias("probs")
    scored_df = model.transform(df).select(*df.columns, probs)
    return scored_df.withColumn("predicted", predicted_class(F.col("probs")))
