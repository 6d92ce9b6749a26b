"""Test price time series operators against hand-computed values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadlens.operators import series
from threadlens.operators.splits import chronological_split


@pytest.fixture
def opens(table):
    """Return a factory that builds an opening price series on non-consecutive dates."""
    return lambda *prices: table(
        "trade_date date, open_price double",
        [(date(2024, 1, 2 * n + 1), float(price)) for n, price in enumerate(prices)][
            ::-1
        ],
    )


def test_unchanged_price_is_labelled_up(opens):
    trend_df = series.compute_price_trend(opens(10, 12, 12, 9)).select(
        "stock_change", "stock_trend"
    )
    assert_same_rows(trend_df, [(2.0, "up"), (0.0, "up"), (-3.0, "down")])


def test_lookback_windows_contain_only_prior_days(opens):
    windows_df = series.build_lookback_windows(opens(1, 2, 3, 4), "open_price", 2)
    expected = [(1.0, 2.0, 3.0), (2.0, 3.0, 4.0)]
    assert_same_rows(windows_df.select("lag_2", "lag_1", "open_price"), expected)
    with pytest.raises(ValueError, match="at least one day"):
        series.build_lookback_windows(opens(1), "open_price", 0)


def test_scaling_fit_on_training_split_avoids_data_leakage(opens):
    split_df = chronological_split(opens(10, 15, 20, 10, 30), [], min_training_days=2)
    scaled_df = series.scale(split_df, fit_on=F.col("side") == "train").select(
        "side", "scaled"
    )
    assert_same_rows(
        scaled_df, [*(("train", x) for x in (0.0, 0.5, 1.0, 0.0)), ("test", 2.0)]
    )
