"""Tests that training and estimation jobs return well-formed results on minimal input."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.folders import write_tables
from threadlens.cli import discover_jobs

FOREST_JOBS = (
    "train_trend_forests",
    "trend_feature_importance",
    "score_with_saved_forest",
)
# Days in March that the date-based split assigns to the training and validation sets, respectively.
TRAINING_DAY, VALIDATION_DAY = 8, 7


def write_uniform_tables(data_dir: Path, labelled_day: int) -> str:
    """Write input tables for three synthetic posts with the same word, class, vector and price."""
    timestamps = [
        f"2023-03-{day:02d} 10:00:00" for day in (6, labelled_day, labelled_day)
    ]
    return write_tables(
        data_dir,
        threads=[
            (n, n, "word", 1, ts, "Mon", 4, None, 1, ts, 0)
            for n, ts in enumerate(timestamps)
        ],
        post_comments=[(1, 1, None, None, None, None, None, datetime(2023, 4, 1))],
        post_labels=[(n, "neutral", None) for n in range(3)],
        post_embeddings=[(n, [0.0] * 32) for n in range(3)],
        model_scores=[(1, "model", "neutral", [0.0, 0.0, 0.0])],
        price_history=[("flat", date(2023, 3, day), 5.0) for day in (6, 7, 8)],
        daily_quotes=[(f"3/{day}/23", 5.0, 5.0, 1) for day in (6, labelled_day)],
    )


@pytest.fixture(scope="module")
def uniform_dir(tmp_path_factory):
    return write_uniform_tables(tmp_path_factory.mktemp("uniform"), TRAINING_DAY)


@pytest.mark.parametrize("name", FOREST_JOBS)
def test_forests_are_not_trained_on_validation_data(spark, tmp_path, name):
    assert (
        discover_jobs()[name](
            spark, write_uniform_tables(tmp_path, VALIDATION_DAY)
        ).collect()
        == []
    )
