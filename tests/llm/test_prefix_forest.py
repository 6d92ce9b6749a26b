"""Compare prefix forest nearest-neighbour search with brute-force search."""

import numpy as np
import pytest

from tests.llm.samples import with_conflicting_columns
from threadlens.llm.prefix_forest import PrefixForest

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_across_multiple_segments_and_blocks(table, clustered):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((3000, 24))
    if clustered:
        points = (
            0.3 * points + rng.standard_normal((30, 24))[rng.integers(30, size=3000)]
        )
    points *= rng.uniform(0.5, 2, (3000, 1))
    vectors_df = table(VECTORS_SCHEMA, enumerate(points.tolist()))
    forest = PrefixForest.build(vectors_df, segment_rows=1000)
    results = sorted(
        forest.search(
            vectors_df.filter("vec_id % 20 = 0"), 10, block_rows=100
        ).collect()
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    queries = range(0, 3000, 20)
    expected = {
        (query, vec_id)
        for query in queries
        for vec_id in np.argsort(-scores[query])[:10]
    }
    assert forest.entries.count() == 3000
    assert [row[:2] for row in results] == [
        (q, rank) for q in queries for rank in range(1, 11)
    ]
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert [row.score for row in results] == pytest.approx(
        [scores[r[0], r[2]] for r in results]
    )


@pytest.mark.parametrize("segment_rows", [300, 1200])
def test_near_duplicate_queries_each_return_k_neighbours(table, segment_rows):
    rng = np.random.default_rng(7)
    # Clusters of 30 unit vectors with pairwise cosine similarity of about 0.93.
    centres = np.repeat(rng.standard_normal((40, 64)), 30, axis=0)
    points = 0.93**0.5 * centres + 0.07**0.5 * rng.standard_normal(centres.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = table(VECTORS_SCHEMA, enumerate(points.tolist()))
    results = (
        PrefixForest.build(vectors_df, segment_rows=segment_rows)
        .search(vectors_df, 20)
        .collect()
    )

    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query, vec_id)
        for query in range(1200)
        for vec_id in np.argsort(-scores[query])[:20]
    }
    pairs = {(row.query_id, row.vec_id) for row in results}
    assert len(results) == len(pairs) == len(expected)
    assert {row[:2] for row in results} == {
        (q, rank) for q in range(1200) for rank in range(1, 21)
    }
    assert len(expected & pairs) >= 0.95 * len(expected)


def test_ties_between_duplicates_are_broken_by_lowest_id(table):
    vectors_df = table(VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(500)])
    results_df = PrefixForest.build(vectors_df, segment_rows=100).search(
        vectors_df.filter("vec_id = 2"), 4
    )
    assert [row.vec_id for row in sorted(results_df.collect())] == [0, 1, 3, 4]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 0.0]), (1, [-2.0, 0.0]), (2, [3.0, 4.0])]
    rows = [
        *valid_rows,
        (3, [9.0] * 5000),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        table(VECTORS_SCHEMA, rows), "segment", "floor", "score"
    )
    results_df = PrefixForest.build(vectors_df).search(
        vectors_df.filter("vec_id not in (1, 2)"), 20
    )
    assert sorted(results_df.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


def test_empty_input(table):
    empty_df = table(VECTORS_SCHEMA, [])
    assert (
        PrefixForest.build(empty_df)
        .search(table(VECTORS_SCHEMA, [(0, [1.0])]), 5)
        .collect()
        == []
    )
    assert PrefixForest.build(empty_df).search(empty_df, 5).collect() == []
