"""Tests for the quality classifier and its underlying additive model."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    words,
)
from threadlens.llm.additive_model import AdditiveModel, BoostingConfig
from threadlens.llm.quality import QualityClassifier
from threadlens.llm.text_features import FEATURES, extract_features

LABELS_SCHEMA = "doc_id long, quality int"


def generate_spam(rng):
    """Generate synthetic spam text."""
    tokens = words(rng, rng.randint(20, 90))
    return rng.choice(
        ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:2] * 30)]
    )


def test_features_match_hand_computed_values():
    features = extract_features(
        pa.array(["Go go go 42%.\nGo go go 42%.\nSTOP", None, " "])
    )
    expected = {
        "words": 9,
        "word_length": 24 / 9,
        "short_words": 6 / 9,
        "upper_case_words": 1 / 9,
        "capitalised_words": 2 / 9,
        "words_without_letters": 2 / 9,
        "digits": 4 / 24,
        "symbols": 2 / 24,
        "sentence_marks": 2 / 24,
        "distinct_words": 4 / 9,
        "commonest_word": 4 / 9,
        "doubled_words": 2 / 9,
        "distinct_trigrams": 5 / 7,
        "words_per_line": 3,
        "distinct_lines": 2 / 3,
        "closed_lines": 2 / 3,
    }
    assert dict(zip(FEATURES, features[0])) == pytest.approx(expected)
    assert not features[1:].any()


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs):
        model = AdditiveModel.fit(
            features[:3000], labels[:3000], BoostingConfig(pairs=n_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    model, accuracy = fit_and_evaluate(n_pairs=1)
    assert (1, 3) in model.tables and accuracy > 0.95
    assert fit_and_evaluate(n_pairs=0)[1] < 0.6


@pytest.fixture(scope="module")
def classifier(table):
    rng = random.Random(2)
    docs = [
        (n, generate_prose(rng, rng.randint(2, 12)) if n % 2 else generate_spam(rng))
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(400)] + [
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
        (5, 1),
    ]
    docs = with_conflicting_columns(table(DOCS_SCHEMA, docs + docs[:5]), "quality")
    return QualityClassifier.fit(
        docs, table(LABELS_SCHEMA, labels), max_training_rows=300
    )


def test_keeps_prose_and_drops_spam_on_held_out_data(table, classifier):
    rng = random.Random(3)
    docs_df = table(
        DOCS_SCHEMA,
        [
            (n, generate_prose(rng, 6) if n % 2 else generate_spam(rng))
            for n in range(100)
        ],
    )
    result = classifier.keep_good(with_conflicting_columns(docs_df, "score")).collect()
    assert sorted(row.doc_id for row in result) == list(range(1, 100, 2))
    assert preserves_conflicting_columns(result) and ("symbols",) in classifier.tables()


def test_scores_null_empty_and_long_texts_without_truncation(table, classifier):
    prose = generate_prose(random.Random(4), 10)
    prose_with_spam = prose + " buy now" * 10**6
    docs_df = table(
        DOCS_SCHEMA,
        [(0, None), (1, ""), (2, prose), (None, prose), (4, prose_with_spam)],
    )
    scores = dict(docs_df.select("doc_id", classifier.score(F.col("text"))).collect())
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[4] < 0.3 < scores[2] == scores[None]


def test_empty_tables(table, classifier):
    docs_df = table(DOCS_SCHEMA, [(1, "word")])
    untrained = QualityClassifier.fit(docs_df, table(LABELS_SCHEMA, []))
    assert docs_df.select(untrained.score(F.col("text"))).collect() == [(0.5,)]
    assert classifier.keep_good(table(DOCS_SCHEMA, [])).collect() == []
