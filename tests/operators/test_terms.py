"""Tests for term weights, n-gram features and topic metrics against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.compare import assert_same_rows, get_physical_plan
from threadlens.operators import phrases, terms, topic_stats
from threadlens.operators.ngrams import NgramVocabulary

TEXTS_SCHEMA = "id int, copies bigint, terms array<string>"
TOPIC_TERMS_SCHEMA = "topic string, term string, n_occurrences bigint"


def test_term_counts_does_not_shuffle(table):
    counts = terms.term_counts(
        table(TEXTS_SCHEMA, [(1, 5, list("cabcac")), (2, 1, [])]), ["id"]
    )
    assert "Exchange" not in get_physical_plan(counts)
    assert_same_rows(counts, [(1, 5, "a", 2), (1, 5, "b", 1), (1, 5, "c", 3)])


@pytest.mark.parametrize("max_broadcast_terms", [1, 2])
def test_tfidf_matches_for_broadcast_and_salted_joins(table, max_broadcast_terms):
    texts = table(TEXTS_SCHEMA, [(1, 1, ["a", "a", "b"]), (2, 1, ["b"]), (3, 1, [])])
    counts = terms.term_counts(texts, ["id"])
    vocabulary = terms.vocabulary(counts, terms.count_documents(texts))
    weights = terms.compute_tfidf_weights(
        counts, vocabulary, ["id"], max_broadcast_terms
    )
    assert ("_salt" in get_physical_plan(weights)) == (max_broadcast_terms == 1)

    a = 2 * (math.log(4 / 2) + 1)
    b = math.log(4 / 3) + 1
    l2_norm = math.hypot(a, b)
    expected = [(1, "a", 2, a / l2_norm), (1, "b", 1, b / l2_norm), (2, "b", 1, 1.0)]
    assert_same_rows(terms.l2_normalize_weights(weights, ["id"]), expected)
    assert_same_rows(terms.l2_normalize_pooled_weights(weights, ["id"]), expected)


def test_collocations_are_scored_on_distinct_texts(table):
    frequent = [(n, 2, ["black", "widow"]) for n in range(20)]
    background = [(100 + n, 1, [f"a{n}", f"b{n}"]) for n in range(20)]
    edge_cases = [(-1, 10**6, ["much", "copied"]), (-2, 1, ["black"]), (-3, 1, [])]
    score = 2 * (20 * math.log(41 / 20) + 21 * math.log(41 / 21))
    collocations = phrases.find_collocations(
        table(TEXTS_SCHEMA, frequent + background + edge_cases)
    )
    assert_same_rows(collocations, [("black widow", 40, score)])


def test_ngrams_beyond_vocabulary_size_count_as_unknown(spark, table):
    train_df = table("words array<string>", [(["a", "b", "a", "b"],), (["c"],), ([],)])
    vocabulary = NgramVocabulary.fit(train_df, "words", n_slots=4)
    assert vocabulary == NgramVocabulary(("[UNK]", "a", "a b", "b"), (2, 2, 2, 2))
    assert NgramVocabulary.from_table(vocabulary.to_table(spark)) == vocabulary


def test_ngram_features_are_binary_and_do_not_span_documents(table):
    vocabulary = NgramVocabulary(("[UNK]", "a", "a b", "b"), (0, 1, 1, 1))
    texts = table(
        "words array<string>", zip([["a"], ["b"], [], ["a", "b"], ["a", "a"]])
    )
    vectors = texts.coalesce(1).select(vocabulary.features(F.col("words"))).collect()
    expected = [[0, 1, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0], [0, 1, 1, 1], [1, 1, 0, 0]]
    assert [vector.toArray().tolist() for (vector,) in vectors] == expected


def test_coherence_weights_texts_by_duplicate_count(table):
    weighted = [(1, 3, ["a", "b", "a"]), (2, 2, ["a", "z"]), (3, 1, ["c"]), (4, 4, [])]
    documents = [tokens for _, copies, tokens in weighted for _ in range(copies)]
    ranked = [(0, 1, "a"), (0, 2, "c"), (0, 3, "b"), (1, 1, "z")]
    top_terms = table("topic int, rank int, term string", ranked)
    scores = topic_stats.compute_umass_coherence(
        top_terms, table(TEXTS_SCHEMA, weighted).repartition(3), ["topic"]
    )
    assert_same_rows(
        scores, [(0, 3, by_hand.coherence("acb", documents)), (1, 1, None)]
    )


def test_js_divergence_ranges_from_0_to_ln_2_and_skips_empty_topics(table):
    counts = table(TOPIC_TERMS_SCHEMA, [("p", "a", 1), ("q", "a", 7), ("r", "b", 2)])
    expected = [("p", "q", 0.0), ("p", "r", math.log(2)), ("q", "r", math.log(2))]
    assert_same_rows(
        topic_stats.compute_js_divergences(counts, ["r", "q", "p", "silent"]), expected
    )
