"""Jobs that evaluate sentiment models from their logged class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.numbers import argmax
from threadlens.functions.sentiment import (
    CLASSES,
    is_valid_probability_vector,
    predicted_class,
)
from threadlens.operators import curves, evaluation, sketches
from threadlens.sources.tables import TableCatalog

_MODEL_KEY = ["model_name"]


def predicted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted class from logged probabilities; invalid probabilities yield nulls.

    The most probable class is chosen, with ties broken in the order negative, neutral, positive.
    """
    model_scores = TableCatalog(spark, data_dir).read("model_scores")
    probs = F.col("probs")
    validated = model_scores.withColumn(
        "probs", F.when(is_valid_probability_vector(probs), probs)
    )
    return validated.select(
        "example_id",
        "model_name",
        argmax(probs).alias("class_index"),
        predicted_class(probs).alias("predicted"),
        F.array_max(probs).alias("confidence"),
    ).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, including zero-count cells."""
    return evaluation.confusion_matrix(
        _load_valid_predictions(spark, data_dir), CLASSES, _MODEL_KEY
    )


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and support-weighted F1."""
    metrics = evaluation.compute_classification_metrics(
        _load_valid_predictions(spark, data_dir), CLASSES, _MODEL_KEY
    )
    return metrics.select(*_MODEL_KEY, "n_rows", "accuracy", "weighted_f1")


def classification_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cross-entropy and mean squared error.

    Unlike accuracy, these metrics also reflect how well the probabilities are calibrated.
    """
    metrics = evaluation.compute_classification_metrics(
        _load_valid_predictions(spark, data_dir), CLASSES, _MODEL_KEY
    )
    return metrics.select(*_MODEL_KEY, "n_rows", "cross_entropy", "squared_error")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve for each model and class.

    Every distinct score is used as a ``threshold``, with no downsampling.
    """
    scored = curves.expand_one_vs_rest(
        _load_valid_predictions(spark, data_dir), CLASSES, CLASSES, _MODEL_KEY
    )
    return curves.roc_curve(scored, [*_MODEL_KEY, "target"])


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the one-vs-rest ROC AUC for each model and class without sorting the scores.

    The estimate is within 0.002 of the true AUC, and both row counts are exact.
    """
    scored = curves.expand_one_vs_rest(
        _load_valid_predictions(spark, data_dir), CLASSES, CLASSES, _MODEL_KEY
    )
    return sketches.roc_area(scored, [*_MODEL_KEY, "target"])


def compare_models(
    spark: SparkSession, data_dir: str, target: str = "positive"
) -> DataFrame:
    """Compare the models on accuracy, and on ROC and precision-recall AUC for the target class.

    The ``hard_`` metrics rank rows by the binary prediction instead of the class probability.
    """
    score = F.col("probs")[CLASSES.index(target)]
    return curves.compute_comparison_metrics(
        _load_valid_predictions(spark, data_dir), target, score, _MODEL_KEY
    ).select(
        *_MODEL_KEY, "accuracy", "roc_area", "pr_area", "hard_roc_area", "hard_pr_area"
    )


def _load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated predictions that have a valid true label and valid probabilities."""
    model_scores = TableCatalog(spark, data_dir).read("model_scores")
    valid = model_scores.filter(
        F.col("actual").isin(*CLASSES) & is_valid_probability_vector(F.col("probs"))
    )
    return valid.distinct().withColumn("predicted", predicted_class(F.col("probs")))
