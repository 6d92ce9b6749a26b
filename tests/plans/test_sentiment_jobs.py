"""Tests that trained sentiment models beat the majority-class baseline on held-out posts."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import by_hand
from tests.compare import read_output_table, run_sql
from threadlens.functions.sentiment import CLASSES
from threadlens.plans import sentiment
from threadlens.plans.sql import statement, prepend_dependencies
from threadlens.sources.outputs import OutputStore

HELD_OUT_SCORES_SQL = statement("held_out_labeller_scores")
COMMENT_SENTIMENTS_SQL = prepend_dependencies("""
-- uses: latest_comments, text_labels
SELECT comment_id, coalesce(cleaned, '') AS cleaned, coalesce(sentiment, 'neutral') AS by_lexicon
FROM latest_comments LEFT JOIN text_labels ON text = body
""")


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(query, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def split(medium_dir):
    return query_to_pandas(statement("stratified_post_split"), medium_dir).set_index(
        "submission_id"
    )


def accuracy_over_majority_baseline(results: pd.DataFrame) -> float:
    baseline_accuracy = results.actual.value_counts(normalize=True).max()
    return (results.actual == results.predicted).mean() - baseline_accuracy


def expected_roc_auc(results: pd.DataFrame, score_col: str) -> float:
    is_target = results.actual == "positive"
    return pytest.approx(
        by_hand.roc_area(results[score_col][is_target], results[score_col][~is_target])
    )


def assert_valid_test_predictions(results: pd.DataFrame, split: pd.DataFrame) -> None:
    test_labels = split[split.side == "test"].label.to_dict()
    assert sorted(zip(results.submission_id, results.actual)) == sorted(
        test_labels.items()
    )
    probs = results[[f"p_{name}" for name in CLASSES]].to_numpy()
    assert probs.min() >= 0 and probs.sum(axis=1) == pytest.approx(1)
    assert list(results.predicted) == [CLASSES[index] for index in probs.argmax(axis=1)]


def assert_agrees_with_lexicon(
    model_labels: pd.Series, lexicon_labels: pd.Series
) -> None:
    counts = pd.crosstab(lexicon_labels, model_labels)
    assert counts.positive["positive"] > counts.positive["negative"]
    assert counts.negative["negative"] > counts.negative["positive"]


def test_classifier_beats_baseline_and_matches_final_epoch_accuracy(
    spark, medium_dir, split, tmp_path
):
    results = sentiment.train_sentiment_classifier(
        spark, medium_dir, tmp_path
    ).toPandas()
    assert_valid_test_predictions(results, split)
    assert accuracy_over_majority_baseline(results) >= 0.05

    accuracy = pytest.approx((results.actual == results.predicted).mean())
    assert (
        read_output_table(spark, tmp_path, "classifier_scores").accuracy[0] == accuracy
    )
    assert read_output_table(
        spark, tmp_path, "classifier_confusion"
    ).n_rows.sum() == len(results)
    curve = read_output_table(spark, tmp_path, "classifier_roc_curve")
    assert curve.tpr.max() == 1 and curve.roc_area.to_numpy() == expected_roc_auc(
        results, "p_positive"
    )

    epochs = sorted(sentiment.sentiment_learning_curve(spark, medium_dir).collect())
    split_sizes = (len(split) - len(results), len(results))
    assert [row[:3] for row in epochs] == [
        (epoch, *split_sizes) for epoch in range(1, 16)
    ]
    assert epochs[-1].train_accuracy > epochs[-1].test_accuracy
    assert epochs[-1].test_accuracy == accuracy
    assert epochs[-1].train_accuracy > epochs[0].train_accuracy


def test_both_networks_beat_baseline_and_are_saved(spark, medium_dir, split, tmp_path):
    results = sentiment.compare_sentiment_networks(
        spark, medium_dir, tmp_path
    ).toPandas()
    assert set(results.network) == {"narrow", "wide"}
    for _, network_results in results.groupby("network"):
        assert_valid_test_predictions(network_results, split)
        assert accuracy_over_majority_baseline(network_results) > 0
    assert len(read_output_table(spark, tmp_path, "network_confusion")) == 18
    roc_aucs = (
        read_output_table(spark, tmp_path, "network_roc_curve")
        .groupby("network")
        .roc_area.first()
    )
    assert roc_aucs["wide"] == expected_roc_auc(
        results[results.network == "wide"], "p_positive"
    )
    network, vocabulary = OutputStore(spark, tmp_path).load_model("narrow_network")
    assert network.stages[0].getLayers() == [vocabulary.count(), 128, 32, 8, 3]


def test_labellers_are_evaluated_on_same_test_set(spark, medium_dir, split, tmp_path):
    results = sentiment.compare_sentiment_labellers(
        spark, medium_dir, tmp_path
    ).toPandas()
    expected = (
        query_to_pandas(HELD_OUT_SCORES_SQL, medium_dir)
        .set_index("submission_id")
        .sort_index()
    )
    scores = results.pivot(index="submission_id", columns="labeller", values="score")
    assert list(scores.index) == sorted(split[split.side == "test"].index)
    assert scores[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(float)
    )

    curves = read_output_table(spark, tmp_path, "labeller_roc_curves")
    points = results[["labeller", "score", "fpr", "tpr", "roc_area"]].drop_duplicates()
    assert sorted(curves.to_numpy().tolist()) == sorted(points.to_numpy().tolist())
    for _, group in results.groupby("labeller"):
        meets_threshold = group.score.to_numpy() >= group.score.to_numpy()[:, None]
        is_target = (group.actual == "positive").to_numpy()
        assert group.tpr.to_numpy() == pytest.approx(
            meets_threshold[:, is_target].mean(axis=1)
        )
        assert group.fpr.to_numpy() == pytest.approx(
            meets_threshold[:, ~is_target].mean(axis=1)
        )
        assert group.roc_area.to_numpy() == expected_roc_auc(group, "score")
    assert results[results.labeller == "trained"].roc_area.min() > 0.65


def test_comments_with_same_cleaned_text_get_same_label(spark, medium_dir):
    labels = sentiment.label_comments_with_model(spark, medium_dir).toPandas()
    joined = labels.merge(
        query_to_pandas(COMMENT_SENTIMENTS_SQL, medium_dir), how="outer", validate="1:1"
    )
    assert (joined.n_words == joined.cleaned.str.split().str.len()).all()
    assert joined.groupby("cleaned").confidence.nunique().max() == 1
    assert (joined.confidence.isna() == (joined.cleaned == "")).all()
    assert set(joined[joined.cleaned == ""].sentiment) == {"neutral"}
    assert_agrees_with_lexicon(joined.sentiment, joined.by_lexicon)


def test_embedding_classifier_beats_baseline(spark, medium_dir, split):
    posts = (
        sentiment.classify_embeddings(spark, medium_dir)
        .toPandas()
        .set_index("submission_id")
    )
    assert (
        posts.side == split.side.reindex(posts.index, fill_value="unlabelled")
    ).all()
    assert posts.confidence.between(1 / 3, 1).all()
    assert accuracy_over_majority_baseline(posts[posts.side == "test"]) >= 0.05
