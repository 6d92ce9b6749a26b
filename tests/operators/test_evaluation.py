"""Compare evaluation metrics and curves with hand-computed values and MLlib's evaluators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadlens.operators import curves, evaluation


def test_metrics_for_hard_predictions(table):
    pairs = (
        [("up", "up")] * 3
        + [("up", "down")]
        + [("down", "up")] * 2
        + [("down", "down")] * 4
    )
    predictions_df = table("actual string, predicted string", pairs).withColumn(
        "probs", F.lit([0.5, 0.5])
    )
    metrics_df = evaluation.compute_classification_metrics(
        predictions_df, ["down", "up"]
    )
    assert_same_rows(
        metrics_df, [(10, 0.7, 0.4 * 6 / 9 + 0.6 * 8 / 11, math.log(2), 0.25)]
    )

    areas = curves.compute_comparison_metrics(
        predictions_df, "up", F.col("probs")[1], []
    ).first()
    assert (areas.hard_roc_area, areas.hard_pr_area) == pytest.approx((17 / 24, 0.575))


def test_auc_matches_mllib_on_tied_scores(table):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 500)
    scores = np.round(rng.normal(labels), 1)
    df = table("label bigint, p double", zip(labels.tolist(), (scores + 9).tolist()))
    predictions_df = df.withColumns(
        {"actual": F.col("label").cast("string"), "predicted": F.lit("0")}
    )
    areas = curves.compute_comparison_metrics(
        predictions_df, "1", F.col("p"), []
    ).first()
    for area, metric in (
        (areas.roc_area, "areaUnderROC"),
        (areas.pr_area, "areaUnderPR"),
    ):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p", metricName=metric, numBins=0
        )
        assert area == pytest.approx(evaluator.evaluate(df))


def test_r2_is_null_for_constant_series(table):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 4), *[("flat", 1, 3)] * 3]
    predictions_df = table("name string, actual int, predicted int", rows)
    metrics_df = evaluation.compute_regression_metrics(
        predictions_df, "actual", "predicted", ["name"]
    )
    assert_same_rows(
        metrics_df, [("a", 3, 1 / 3, 3**-0.5, 0.5), ("flat", 3, 4.0, 2.0, None)]
    )


def test_correlations_match_numpy_and_are_null_for_constant_column(table):
    x, y = [1.0, 2.0, 4.0, 8.0], [3.0, 1.0, 2.0, -5.0]
    df = table("x double, y double, flat double", zip(x, y, [0.1] * 4))
    matrix = {
        (a, b): r for a, b, r in evaluation.correlation_matrix(df, df.columns).collect()
    }
    assert (
        matrix["x", "y"] == matrix["y", "x"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    )
    assert matrix["x", "x"] == matrix["y", "y"] == 1
    assert [r for pair, r in matrix.items() if "flat" in pair] == [None] * 5
