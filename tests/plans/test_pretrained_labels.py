"""Tests for edge cases and shuffle size when labelling threads with the pretrained network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, force_shuffle_partitions
from tests.folders import write_tables
from tests.traffic import collect_stage_metrics
from threadlens.functions.text import split_words
from threadlens.models.pretrained import VECTOR_SIZE
from threadlens.plans.sentiment import label_with_pretrained_network
from threadlens.plans.sql import statement

# The words, texts and weights are synthetic test data.
WORDS = [f"w{a}{b}" for a in "abcdefgh" for b in "ijklmnop"]


def write_tables_with_texts(data_dir, rows):
    """Write input tables with thread rows built from the given IDs, post texts and comment texts."""
    normal = np.random.default_rng(0).normal
    ngrams = [*WORDS, "wai waj", ""]
    return write_tables(
        data_dir,
        threads=[
            (*ids, post, 1, None, None, None, comment) for *ids, post, comment in rows
        ],
        encoder_vectors=[(ngram, normal(size=VECTOR_SIZE)) for ngram in ngrams],
        sentiment_network=[
            (n, 0.1, normal(size=VECTOR_SIZE), normal(size=3)) for n in range(8)
        ],
    )


def generate_random_texts(n_texts, n_words):
    return list(
        map(" ".join, np.random.default_rng(1).choice(WORDS, (n_texts, n_words)))
    )


def measure_shuffle_bytes(spark, data_dir):
    with force_shuffle_partitions(spark, 4):
        metrics = collect_stage_metrics(
            spark, lambda: label_with_pretrained_network(spark, data_dir).collect()
        )
    return sorted(stage.bytes_shuffled for stage in metrics)


def test_comment_vectors_are_not_shuffled(spark, tmp_path):
    rows = [
        (n, 1, "wai", comment)
        for n, comment in enumerate(generate_random_texts(2000, 5))
    ]
    vector_bytes = len(rows) * VECTOR_SIZE * 8
    assert (
        sum(measure_shuffle_bytes(spark, write_tables_with_texts(tmp_path, rows)))
        < vector_bytes / 2
    )


def test_post_texts_are_shuffled_once(spark, tmp_path):
    rows = [
        (n, n, post, "wai") for n, post in enumerate(generate_random_texts(20, 5000))
    ]
    *others, largest = measure_shuffle_bytes(
        spark, write_tables_with_texts(tmp_path, rows)
    )
    assert sum(others) < largest / 2


def test_labels_match_reference_sql_for_duplicate_rows_and_empty_texts(spark, tmp_path):
    texts = [
        None,
        "",
        " \t",
        "?! 42",
        "unknown",
        "wai waj",
        "WAI,\n waj!",
        "waj wai wai",
    ]
    rows = [(n, n % 3, texts[n % 8], texts[n // 8]) for n in range(64)]
    data_dir = write_tables_with_texts(tmp_path, rows + rows[::3] + rows[-1:] * 50)
    labels = label_with_pretrained_network(spark, data_dir)
    assert_matches_sql(labels, statement("label_with_pretrained_network"), data_dir)


def test_drops_null_ids_and_returns_one_label_per_id(spark, tmp_path):
    rows = [
        (None, 1, "wai"),
        (1, None, "wai"),
        (2, 1, "wak"),
        (2, 1, "wal"),
        (3, 1, "wak wal"),
    ]
    data_dir = write_tables_with_texts(
        tmp_path, [(*ids, "wai", comment) for *ids, comment in rows]
    )
    multi_row_label, single_row_label = sorted(
        label_with_pretrained_network(spark, data_dir).collect()
    )
    assert_same_rows([multi_row_label], [(2, *single_row_label[1:])])


def test_split_words_returns_empty_array_for_empty_text(table):
    texts = table("text string", [("",), ("one",), ("one twö",)])
    assert_same_rows(
        texts.select(split_words(F.col("text"))), zip([[], ["one"], ["one", "twö"]])
    )
