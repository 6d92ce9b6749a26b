"""Test that sparse network training produces the same weights as MLlib's dense training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from threadlens.functions.sentiment import CLASSES
from threadlens.models import networks
from threadlens.models.classifier import classify, select_features_and_label
from threadlens.models.descent import minimise
from threadlens.models.partitions import repartition_deterministically

N_SLOTS = 40


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with up to six nonzero, class-correlated features; some are empty or dense."""
    rng, records = np.random.default_rng(1), []
    for n in range(3000):
        indices = rng.integers(8 * (n % 3), 8 * (n % 3) + 24, n % 7).tolist()
        vector = Vectors.sparse(N_SLOTS, {index: 1 + index % 2 for index in indices})
        records.append(
            (n, vector if n % 50 else Vectors.dense(vector.toArray()), CLASSES[n % 3])
        )
    return spark.createDataFrame(records, ["id", "features", "actual"])


def test_weights_match_mllib_without_densifying_training_data(rows, monkeypatch):
    layers = [N_SLOTS, 12, 5, 3]
    initial_weights = Vectors.dense(networks._initialize_weights(layers, networks.SEED))
    mlp = MultilayerPerceptronClassifier(
        layers=layers, initialWeights=initial_weights, maxIter=15
    )
    expected = mlp.fit(
        select_features_and_label(repartition_deterministically(rows, ["id"], 3))
    ).weights.toArray()

    fit_row_counts = []
    original_fit = MultilayerPerceptronClassifier.fit

    def counting_fit(classifier, df):
        fit_row_counts.append(df.count())
        return original_fit(classifier, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", counting_fit)
    model = networks.fit_networks(rows, "id", N_SLOTS, {"small": (12, 5)})["small"]
    assert model.weights.toArray() == pytest.approx(expected, abs=1e-8)
    assert sum(fit_row_counts) <= 1


def test_sparse_scorer_matches_network_probabilities(rows):
    network = networks.fit_networks(rows, "id", N_SLOTS, {"small": (12, 5)}, passes=2)[
        "small"
    ]
    network_results, sparse_results = (
        sorted(classify(model, rows).collect())
        for model in (network, networks.SparseScorer(network))
    )
    expected = np.array([row.probs for row in network_results])
    assert np.array([row.probs for row in sparse_results]) == pytest.approx(
        expected, abs=1e-12
    )
    distinct_predictions = {(repr(row.features), *row.probs) for row in sparse_results}
    assert len(distinct_predictions) == len(
        {repr(row.features) for row in sparse_results}
    )


def test_minimise_converges_and_stops_early_on_rosenbrock():
    evaluated_points = []

    def rosenbrock(point):
        evaluated_points.append(point)
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimise(rosenbrock, np.array([-1.2, 1.0]), steps=1000) == pytest.approx(
        [1, 1]
    )
    assert len(evaluated_points) < 100
