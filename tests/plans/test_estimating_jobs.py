"""Tests that approximate jobs stay within their documented error bounds on the sample tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_sql
from threadlens.functions.sentiment import CLASSES
from threadlens.plans import activity, scores
from threadlens.plans.sql import statement


def test_approx_quantiles_are_within_error_bound(spark, medium_dir):
    threads = pd.read_parquet(f"{medium_dir}/threads.parquet").drop_duplicates(
        "comment_id"
    )
    rows = activity.approx_length_quantiles(spark, medium_dir).collect()
    assert len(rows) == 20
    for measure, percentile, n_values, estimate in rows:
        values = threads[measure].dropna()
        assert n_values == len(values) and (values == estimate).any()
        assert (values < estimate).mean() - 0.001 <= percentile / 100
        assert (values <= estimate).mean() + 0.001 >= percentile / 100


def test_approx_roc_auc_is_within_error_bound(spark, medium_dir):
    columns, score_rows = run_sql(statement("rated_scores"), medium_dir)
    rated_scores = pd.DataFrame(score_rows, columns=columns)
    rows = scores.approx_roc_area(spark, medium_dir).collect()
    assert len(rows) == 3 * rated_scores.model_name.nunique()
    for model, target, n_target, n_other, estimate in rows:
        model_df = rated_scores[rated_scores.model_name == model]
        score = np.stack(model_df.probs)[:, CLASSES.index(target)]
        margins = np.subtract.outer(
            score[model_df.actual == target], score[model_df.actual != target]
        )
        assert margins.shape == (n_target, n_other)
        assert estimate == pytest.approx((np.sign(margins).mean() + 1) / 2, abs=0.005)
