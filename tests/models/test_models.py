"""Test that each model recovers known structure from synthetic training data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadlens.functions.sentiment import CLASSES
from threadlens.models.classifier import classify, fit_classifier
from threadlens.models.forests import TrendCategoryEncoding
from threadlens.models.networks import fit_networks
from threadlens.models.pretrained import PretrainedSentiment
from threadlens.models.prices import fit_price_model
from threadlens.models.training_history import fit_coefficient_history
from threadlens.models.vectors import cache_vectors
from threadlens.models.word_vectors import WordVectors, count_cooccurrences
from threadlens.operators.trend import AVERAGES, DAILY_COUNTS
from threadlens.sources.schemas import INPUT_SCHEMAS

TEXTS_SCHEMA = "id int, copies bigint, terms array<string>"
TOPIC_VOCABULARIES = [[f"{topic}{n}" for n in range(10)] for topic in "abc"]


@pytest.fixture(scope="module")
def themed_texts(table):
    """Return single-topic texts, with the first weighted as a third of all documents."""
    rng = np.random.default_rng(1)
    rows = [
        (n, 1 if n else 150, rng.choice(TOPIC_VOCABULARIES[n % 3], 30).tolist())
        for n in range(300)
    ]
    return table(TEXTS_SCHEMA, [*rows, (-1, 5, [])])


def get_top_terms(models, k, n):
    rows = models.top_terms(n).filter(F.col("k") == k).collect()
    return sorted(
        sorted(row.term for row in rows if row.topic == topic) for topic in range(k)
    )


def test_cooccurrences_are_counted_symmetrically_within_window(table):
    texts = [(0, 3, list("abcab")), (1, 1, list("ca")), (2, 5, ["z"]), (3, 2, [])]
    expected = Counter()
    for _, copies, terms in texts:
        for position, term in enumerate(terms):
            for context_term in terms[max(position - 2, 0) : position + 3]:
                expected[term, context_term] += copies * (term != context_term)
    counts_df = count_cooccurrences(table(TEXTS_SCHEMA, texts), window=2)
    assert_same_rows(
        counts_df, [(*pair, weight) for pair, weight in (+expected).items()]
    )


def test_rare_terms_get_distinct_vectors_near_topic_centroid(table):
    rng = np.random.default_rng(1)
    rows = [
        (n, 1, [f"rare{n}", *rng.choice(TOPIC_VOCABULARIES[n % 3], 9).tolist()])
        for n in range(300)
    ]
    texts_df = table(
        TEXTS_SCHEMA, [*rows, (-1, 1, ["alone"]), (-2, 999, ["odd", "couple"])]
    )
    partial_model = WordVectors.untrained(texts_df).train(3)
    vectors = {
        row.term: np.array(row.vector)
        for row in partial_model.train(2).vectors().collect()
    }
    assert (
        len({tuple(vector) for vector in vectors.values()})
        == partial_model.vectors().count()
        == 333
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)
    centroids = np.array(
        [
            np.mean([vectors[term] for term in vocab], axis=0)
            for vocab in TOPIC_VOCABULARIES
        ]
    )
    for n in range(300):
        assert np.linalg.norm(centroids - vectors[f"rare{n}"], axis=1).argmin() == n % 3


def test_network_learns_xor_regardless_of_parallelism(spark, monkeypatch):
    classes = {(): "neutral", (0,): "positive", (1,): "positive", (0, 1): "neutral"}
    cases = [
        (Vectors.sparse(2, dict.fromkeys(indices, 1)), name)
        for indices, name in classes.items()
    ]
    df = spark.createDataFrame([(n, *cases[n % 4]) for n in range(1500)])
    df = df.toDF("id", "features", "actual")
    networks = []
    for parallelism in (1, 40):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        networks += fit_networks(
            df.repartition(parallelism), "id", 2, {"small": (16, 8)}
        ).values()
    assert networks[0].weights.toArray() == pytest.approx(networks[1].weights.toArray())
    assert classify(networks[0], df).filter("predicted <> actual").isEmpty()


def test_coefficient_history_matches_classifier_per_iteration(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=300)
    feature_indices = [
        {0, *rng.integers(3 * label, 3 * label + 6, 3).tolist()} for label in labels
    ]
    vectors = [
        Vectors.sparse(14, dict.fromkeys(indices, 1)) for indices in feature_indices
    ]
    class_names = [CLASSES[label] for label in labels]
    df = spark.createDataFrame(zip(vectors, class_names), ["features", "actual"])
    first, *_, last = history = fit_coefficient_history(df, penalty=0.3, passes=12)
    expected = fit_classifier(df, penalty=0.3, passes=50).coefficientMatrix.toArray().T
    assert last[:-1] == pytest.approx(expected, abs=1e-3) != first[:-1]
    for passes in (1, 2, 5):
        model = fit_classifier(df, penalty=0.3, passes=passes)
        assert history[passes - 1][:-1] == pytest.approx(
            model.coefficientMatrix.toArray().T
        )
        assert history[passes - 1][-1] == pytest.approx(model.interceptVector.toArray())


@pytest.mark.parametrize("max_broadcast_grams", [0, 100])
def test_pretrained_network_matches_hand_computed_probabilities(
    table, max_broadcast_grams
):
    ngrams = [
        ("a", [1.0, 0.0]),
        ("b", [0.0, 4.0]),
        ("a a", [1.0, 0.0]),
        ("anti", [-1.0, 0.0]),
    ]
    hidden_units = [
        (1, 0.2, [1.0, 0.0], [0.0, 0.0, 5.0]),
        (2, -1.0, [0.0, 1.0], [9.0, 0.0, 0.0]),
    ]
    model = PretrainedSentiment.load(
        table(INPUT_SCHEMAS["encoder_vectors"].toDDL(), ngrams),
        table(INPUT_SCHEMAS["sentiment_network"].toDDL(), hidden_units),
        size=2,
    )
    words = [["a", "a", "b", "unknown"], ["a", "anti"], ["unknown"], []]
    texts_df = table("id int, words array<string>", enumerate(words))
    (_, first_probs), *other_rows = sorted(
        model.probabilities(texts_df, ["id"], max_broadcast_grams).collect()
    )
    assert first_probs == pytest.approx(np.exp([0, 0, 4]) / (2 + math.exp(4)))
    assert [probs for _, probs in other_rows] == [[0, 1, 0]] * 3


def test_unseen_categories_map_to_next_index(table):
    training_rows = [("up", day, "neutral") for day in ("Mon", "Mon", "Tue", "Wed")]
    other_columns = ["trade_date", "comment_score", "volume", *DAILY_COUNTS, *AVERAGES]
    placeholders = dict.fromkeys(other_columns, F.lit(9))
    training_df, unseen_df = (
        table(
            "stock_trend string, submission_weekday string, comment_sentiment string",
            rows,
        )
        for rows in (training_rows, [("down", "Sun", "positive")])
    )
    encoded = (
        TrendCategoryEncoding.fit(training_df)
        .encode(unseen_df.withColumns(placeholders))
        .first()
    )
    assert encoded.label_index == 1
    assert encoded.features.toArray().tolist() == [9, 0, 0, 9, 9, 9, 9, 1, 9, 9]


def test_price_model_minimises_huber_loss_despite_outliers(table):
    x = np.linspace(0, 1, 201)
    y = np.where(np.arange(201) % 50 == 0, 500, 0.1 + 0.8 * x)
    windows_df = table("lag_1 double, y double", zip(x.tolist(), y.tolist()))
    intercept, slope = fit_price_model(windows_df, ["lag_1"], "y").coefficients
    clipped_residuals = np.clip(y - intercept - slope * x, -1, 1)
    assert (clipped_residuals.sum(), clipped_residuals @ x) == pytest.approx(
        (0, 0), abs=1e-4
    )
    assert slope == pytest.approx(0.8, abs=0.01)


def test_recovers_synthetic_clusters_with_elbow_at_true_k(table):
    centres = [[0, 0], [50, 0], [0, 50]]
    rng = np.random.default_rng(1)
    points = [(n % 3, rng.normal(centres[n % 3]).tolist()) for n in range(150)]
    df = table("planted int, vector array<double>", points)
    with cache_vectors(df, 2) as vectors:
        assignments = (
            vectors.cluster(3)
            .assign(df)
            .select("planted", "cluster")
            .distinct()
            .collect()
        )
        costs = {row.k: row.cost for row in vectors.elbow_curve(4).collect()}
    assert sorted(row.cluster for row in assignments) == [0, 1, 2]
    assert costs[3] < costs[2] / 100 and costs[4] > costs[3] / 2


def test_cluster_count_is_capped_at_distinct_vector_count(table):
    df = table(
        "vector array<double>", zip([[0.0, 0.0]] * 500 + [[1.0, 0.0], [900.0, 0.0]])
    )
    with cache_vectors(df, 2) as vectors:
        assert sorted(vectors.cluster(6).centres) == [[0, 0], [1, 0], [900, 0]]
