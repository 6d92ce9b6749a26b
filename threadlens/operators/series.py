"""Daily opening prices as ``(trade_date, open_price)`` rows, with one time series per ``by`` key.

A series has one row per date, which bounds each window partition regardless of table size.
``get_daily_open_prices`` guarantees this with an aggregate that handles any number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadlens.functions.numbers import is_finite, min_max_scale


def get_daily_open_prices(history_df: DataFrame) -> DataFrame:
    """Return finite opening prices, deduplicated by symbol and trade date."""
    prices_df = history_df.select("symbol", "trade_date", "open_price")
    return prices_df.filter(is_finite(F.col("open_price"))).dropDuplicates(
        ["symbol", "trade_date"]
    )


def trade_date_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("trade_date")


def label_price_direction(change: Column) -> Column:
    """Label a price change as ``down`` or ``up``. An unchanged price counts as ``up``."""
    return F.when(change < 0, "down").when(change >= 0, "up")


def compute_price_trend(series_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the price change and trend since the last available date, dropping each series' first row."""
    window = trade_date_window(by)
    lag_exprs = {
        "previous_date": F.lag("trade_date").over(window),
        "previous_open": F.lag("open_price").over(window),
    }
    change = F.col("open_price") - F.col("previous_open")
    return (
        series_df.withColumns(lag_exprs)
        .filter(F.col("previous_date").isNotNull())
        .withColumns(
            {"stock_change": change, "stock_trend": label_price_direction(change)}
        )
    )


def lag_column_names(lookback: int) -> list[str]:
    """Return the names of the columns added by ``build_lookback_windows``, oldest first."""
    return [f"lag_{offset}" for offset in range(lookback, 0, -1)]


def build_lookback_windows(
    series_df: DataFrame, value_col: str, lookback: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``lookback`` lag columns (``lag_1`` is the latest), dropping rows with too little history."""
    if lookback < 1:
        raise ValueError("A window must look back at least one day")
    lag_cols = lag_column_names(lookback)
    window = trade_date_window(by)
    lag_exprs = {
        name: F.lag(value_col, lookback - n).over(window)
        for n, name in enumerate(lag_cols)
    }
    return series_df.withColumns(lag_exprs).filter(F.col(lag_cols[0]).isNotNull())


def scale(
    series_df: DataFrame, by: Sequence[str] = (), fit_on: Column | None = None
) -> DataFrame:
    """Min-max scale each series' opening prices, adding ``low``, ``high`` and ``scaled``.

    With ``fit_on``, only matching rows set the bounds, so other rows may fall outside [0, 1].
    """
    window = Window.partitionBy(*by)
    open_price = F.col("open_price")
    fit_price = open_price if fit_on is None else F.when(fit_on, open_price)
    bounds_df = series_df.withColumns(
        {"low": F.min(fit_price).over(window), "high": F.max(fit_price).over(window)}
    )
    return bounds_df.withColumn(
        "scaled", min_max_scale(open_price, F.col("low"), F.col("high"))
    )
