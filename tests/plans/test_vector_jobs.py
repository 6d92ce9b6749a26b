"""Tests for the vector training, projection and clustering jobs against NumPy reference results."""

from __future__ import annotations

from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.compare import load_document_terms, read_output_table, run_sql
from threadlens.plans import vectors

VALID_VECTORS_SQL = """
    SELECT embedding FROM post_embeddings
    WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
    ORDER BY submission_id
"""


def load_post_vectors(data_dir: str) -> np.ndarray:
    return np.array([vector for (vector,) in run_sql(VALID_VECTORS_SQL, data_dir)[1]])


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    costs = []
    for seed in range(10):
        centres = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), k, replace=False
        )
        for _ in range(15):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def assert_neighbours_are_closer_than_chance(
    words: pd.DataFrame, data_dir: str
) -> None:
    documents = load_document_terms(data_dir).values()
    counts = Counter(chain.from_iterable(documents))
    del counts[min(counts, key=lambda term: (-counts[term], term))]
    words = words.set_index("term")
    assert words.n_occurrences.to_dict() == counts

    frequent = words[words.n_occurrences >= 20]
    points = frequent[["v1", "v2", "v3"]].to_numpy()
    term_index = {term: index for index, term in enumerate(frequent.index)}
    distances = squared_distances(points, points)
    bigrams = ((a, b) for terms in documents for a, b in pairwise(terms) if a != b)
    mean_bigram_distance = np.mean(
        [
            distances[term_index[a], term_index[b]]
            for a, b in bigrams
            if {a, b} <= term_index.keys()
        ]
    )
    weights = np.outer(frequent.n_occurrences, frequent.n_occurrences) * (
        1 - np.eye(len(frequent))
    )
    assert mean_bigram_distance < 0.9 * np.average(distances, weights=weights)


def test_adjacent_word_vectors_are_closer_than_random_pairs(spark, medium_dir):
    words = vectors.word_vectors(spark, medium_dir).toPandas()
    assert_neighbours_are_closer_than_chance(words, medium_dir)


def test_continued_training_updates_existing_vectors(spark, medium_dir, tmp_path):
    snapshots = (
        vectors.continue_word_vectors(spark, medium_dir, tmp_path)
        .toPandas()
        .sort_values("term")
    )
    centred = {}
    for epoch, words in snapshots.groupby("epoch"):
        assert_neighbours_are_closer_than_chance(words, medium_dir)
        assert len(
            read_output_table(spark, tmp_path, f"word_vectors_epoch_{epoch}")
        ) == len(words)
        points = words[words.n_occurrences >= 20][["v1", "v2", "v3"]].to_numpy()
        centred[epoch] = (points - points.mean(axis=0)).ravel()
    assert 0.5 < np.corrcoef(centred[5], centred[10])[0, 1] < 0.9999


def test_word_projection_is_centred_and_clustered(spark, small_dir, tmp_path):
    words = vectors.cluster_words(spark, small_dir, tmp_path).toPandas()
    points = words[["x", "y"]].to_numpy()
    x_std = words.x.std()
    assert points.mean(axis=0) == pytest.approx([0, 0], abs=1e-6 * x_std)
    assert (
        words.x.corr(words.y) == pytest.approx(0, abs=1e-6) and words.y.std() <= x_std
    )

    clusters = words.drop(columns="term").groupby("cluster").mean()
    centres = clusters[["centre_x", "centre_y"]].to_numpy()
    assert list(clusters.index) == list(range(6))
    assert (squared_distances(points, centres).argmin(axis=1) == words.cluster).all()
    assert np.linalg.norm(centres - clusters[["x", "y"]], axis=1).max() < 0.05 * x_std

    assert len(read_output_table(spark, tmp_path, "word_vectors")) == len(words)
    assert sorted(read_output_table(spark, tmp_path, "word_elbow_curve").k) == list(
        range(1, 15)
    )


def test_projection_matches_numpy_svd(spark, awkward_dir):
    centred = load_post_vectors(awkward_dir) - load_post_vectors(awkward_dir).mean(
        axis=0
    )
    components = [
        v * np.sign(v[np.abs(v).argmax()]) for v in np.linalg.svd(centred)[2][:2]
    ]
    projected = np.array(sorted(vectors.project_vectors(spark, awkward_dir).collect()))[
        :, 1:
    ]
    assert projected == pytest.approx(centred @ np.transpose(components))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_posts_are_assigned_to_nearest_saved_cluster_centre(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    posts = (
        vectors.cluster_vectors(spark, data_dir, tmp_path)
        .toPandas()
        .sort_values("submission_id")
    )
    centres = np.stack(
        read_output_table(spark, tmp_path, "cluster_centres")
        .sort_values("cluster")
        .centre
    )
    points = load_post_vectors(data_dir)
    labels = posts.cluster.to_numpy()
    distances = squared_distances(points, centres)
    assert (distances.argmin(axis=1) == labels).all()
    assert posts.squared_distance.to_numpy() == pytest.approx(distances.min(axis=1))

    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(6)])
    cost = posts.squared_distance.sum()
    assert cost == pytest.approx(((points - means[labels]) ** 2).sum(), rel=0.01)
    assert cost < 1.2 * best_kmeans_cost(points, 6)


def test_elbow_curve_is_close_to_reference_kmeans_costs(spark, medium_dir):
    points = load_post_vectors(medium_dir)
    rows = sorted(vectors.vector_elbow_curve(spark, medium_dir).collect())
    assert [(row.k, row.n_vectors) for row in rows] == [
        (k, len(points)) for k in range(1, 15)
    ]
    assert (
        rows[0].cost == rows[0].total_cost == pytest.approx(best_kmeans_cost(points, 1))
    )
    assert all(0.8 < row.cost / best_kmeans_cost(points, row.k) < 1.4 for row in rows)
