"""Tests for the stock trend classification and price forecasting jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.compare import assert_same_rows, read_output_table, run_sql
from threadlens.models import forests
from threadlens.plans import direction, market
from threadlens.plans.sql import statement, prepend_dependencies
from threadlens.sources.outputs import OutputStore

SPLIT_COUNTS_SQL = prepend_dependencies("""
-- uses: trend_features, split_trend_dates
SELECT side, count(*), count(*) FILTER (stock_trend = 'up')
FROM trend_features JOIN split_trend_dates USING (trade_date) GROUP BY side
""")
TEST_DAYS_SQL = prepend_dependencies("""
-- uses: usable_opens
SELECT symbol, trade_date, open_price, lead(open_price) OVER latest_first FROM usable_opens
WINDOW whole AS (PARTITION BY symbol), latest_first AS (whole ORDER BY trade_date DESC)
QUALIFY count(*) OVER whole >= 3 AND row_number() OVER latest_first <= ceil(count(*) OVER whole / 5)
""")


def rmse(df, forecast_col: str) -> float:
    return math.sqrt(((df.open_price - df[forecast_col]) ** 2).mean())


def test_three_forests_fit_training_data_and_are_saved(spark, awkward_dir, tmp_path):
    scores = direction.train_trend_forests(spark, awkward_dir, tmp_path).collect()
    split_counts = run_sql(SPLIT_COUNTS_SQL, awkward_dir)[1]
    expected = [
        (name, *counts) for name in forests.FOREST_PARAMS for counts in split_counts
    ]
    assert_same_rows((row[:4] for row in scores), expected)
    for row in scores:
        assert row.accuracy == (row.true_up + row.true_down) / row.n_rows
        if row.side == "train":
            assert row.accuracy >= max(row.n_up, row.n_rows - row.n_up) / row.n_rows
            assert row.roc_area > 0.6

    largest_forest = forests.TrendForestModel.load(
        OutputStore(spark, tmp_path), "rf3"
    ).pipeline.stages[-2]
    assert (largest_forest.getNumTrees, largest_forest.getMaxDepth()) == (500, 10)
    assert len(read_output_table(spark, tmp_path, "validation_confusion")) == 3 * 4
    assert sorted(read_output_table(spark, tmp_path, "top_features")["rank"]) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert len(read_output_table(spark, tmp_path, "feature_correlation")) == 64


def test_feature_importances_map_vector_indices_to_names(spark, small_dir):
    rows = sorted(direction.trend_feature_importance(spark, small_dir).collect())
    features_sql = (
        f"SELECT DISTINCT slot, feature FROM ({statement('encode_trend_features')})"
    )
    assert_same_rows((row[:2] for row in rows), run_sql(features_sql, small_dir)[1])
    assert sum(row.importance for row in rows) == pytest.approx(1)
    ranks = [row.rank for row in sorted(rows, key=lambda row: -row.importance)]
    assert ranks == list(range(1, len(rows) + 1))


def test_saved_forest_overwrites_previous_model_and_preserves_predictions(
    spark, small_dir, awkward_dir, tmp_path
):
    direction.score_with_saved_forest(spark, small_dir, tmp_path)
    scored = direction.score_with_saved_forest(spark, awkward_dir, tmp_path).toPandas()
    assert len(scored) == sum(
        n_rows for _, n_rows, _ in run_sql(SPLIT_COUNTS_SQL, awkward_dir)[1]
    )
    assert (scored.p_up == scored.p_up_before_save).all()
    assert ((scored.p_up > 0.5) == (scored.predicted_trend == "up")).all()
    means = scored[scored.side == "train"].groupby("stock_trend").p_up.mean()
    assert means["up"] > means["down"]


def test_share_price_rmse_is_comparable_to_naive_baseline(spark, medium_dir, tmp_path):
    forecasts = market.predict_share_price(spark, medium_dir, tmp_path).toPandas()
    expected = run_sql(statement("discussed_price_trend"), medium_dir)[1]
    assert_same_rows(
        forecasts.iloc[:, :3].itertuples(index=False), (row[:3] for row in expected)
    )

    model_rmse = rmse(forecasts, "predicted_price")
    baseline_rmse = rmse(forecasts, "previous_open")
    assert model_rmse < 1.2 * baseline_rmse
    reported = (
        read_output_table(spark, tmp_path, "price_errors")
        .set_index("forecast")
        .rmse.to_dict()
    )
    assert reported == pytest.approx(
        {"model": model_rmse, "previous_value": baseline_rmse}
    )


def test_backtest_rmse_is_comparable_to_naive_baseline(spark, medium_dir):
    by_symbol = (
        market.backtest_price_model(spark, medium_dir).toPandas().groupby("symbol")
    )
    within_tolerance = [
        rmse(df, "predicted_price") <= 1.2 * rmse(df, "previous_open")
        for _, df in by_symbol
    ]
    assert np.mean(within_tolerance) >= 0.5


def test_backtest_covers_last_fifth_of_short_and_constant_series(spark, awkward_dir):
    forecasts = market.backtest_price_model(spark, awkward_dir).collect()
    assert_same_rows(
        (row[:4] for row in forecasts), run_sql(TEST_DAYS_SQL, awkward_dir)[1]
    )
    assert all(math.isfinite(row.predicted_price) for row in forecasts)
