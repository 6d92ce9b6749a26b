"""Stock price jobs: trends, scaling, forecasting and correlation with post sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.numbers import correlation, inverse_min_max_scale
from threadlens.models.prices import fit_price_model
from threadlens.operators import evaluation, series
from threadlens.operators.rows import union_projections
from threadlens.operators.splits import TEST, TRAIN, chronological_split
from threadlens.plans.activity import daily_sentiment
from threadlens.plans.inputs import load_quotes_on_post_dates
from threadlens.session import cached
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize

_SYMBOL_KEY = ["symbol"]


def discussed_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studio's opening price for each trading day with posts, ordered by date."""
    prices = load_quotes_on_post_dates(TableCatalog(spark, data_dir))
    return prices.select("trade_date", "open_price").orderBy("trade_date")


def discussed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day with posts as up or down relative to the previous such day.

    An unchanged price counts as up. The first day has no previous price and is dropped.
    """
    trend = series.compute_price_trend(
        load_quotes_on_post_dates(TableCatalog(spark, data_dir))
    )
    return trend.drop("volume", "previous_date")


def price_trend_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change and direction of the opening price per symbol.

    Days without a finite opening price are skipped, and each symbol's first day is dropped.
    """
    return series.compute_price_trend(
        _load_open_prices(spark, data_dir), _SYMBOL_KEY
    ).select(
        "symbol",
        "trade_date",
        "previous_date",
        "open_price",
        "stock_change",
        "stock_trend",
    )


def price_lookback_windows(
    spark: SparkSession, data_dir: str, lookback: int = 5
) -> DataFrame:
    """Build training examples with the opening price as ``target`` and its lags as features."""
    windows = series.build_lookback_windows(
        _load_open_prices(spark, data_dir), "open_price", lookback, _SYMBOL_KEY
    )
    target = F.col("open_price").alias("target")
    return windows.select(
        "symbol", "trade_date", *series.lag_column_names(lookback), target
    )


def scale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each symbol's opening prices to [0, 1] and add the inverse transform.

    ``low`` and ``high`` are computed per symbol, so one model can train on stocks at different
    price levels. A constant price scales to 0.
    """
    scaled = series.scale(_load_open_prices(spark, data_dir), _SYMBOL_KEY)
    restored = inverse_min_max_scale(F.col("scaled"), F.col("low"), F.col("high"))
    return scaled.withColumn("restored", restored).drop("open_price")


def price_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive forecast (the previous day's open) as a baseline for price models.

    Returns one row per symbol with MSE, RMSE and R squared.
    """
    trend = series.compute_price_trend(_load_open_prices(spark, data_dir), _SYMBOL_KEY)
    metrics = evaluation.compute_regression_metrics(
        trend, "open_price", "previous_open", _SYMBOL_KEY
    )
    return metrics.withColumnRenamed("n_rows", "n_days")


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's daily price change with that day's fraction of positive posts.

    ``r`` is the Pearson correlation over days with both values, or null if either is constant.
    """
    changes = series.compute_price_trend(
        _load_open_prices(spark, data_dir), _SYMBOL_KEY
    )
    # One row per day is small enough to broadcast, which keeps the prices partitioned by symbol.
    rates = F.broadcast(
        daily_sentiment(spark, data_dir).select("post_date", "pos_rate")
    )
    joined = changes.join(rates, F.col("trade_date") == F.col("post_date"))
    r = correlation(F.col("pos_rate"), F.col("stock_change"))
    return joined.groupBy("symbol").agg(F.count("*").alias("n_days"), r.alias("r"))


def predict_share_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, lookback: int = 1
) -> DataFrame:
    """Train a next-day model on the other stocks and predict the studio's open on days with posts.

    Writes error metrics for both the model and the previous-value baseline.
    """
    outputs = OutputStore(spark, out_dir)
    history = series.scale(_load_open_prices(spark, data_dir), _SYMBOL_KEY)
    with cached(_build_scaled_windows(history, lookback, _SYMBOL_KEY)) as train_df:
        model = fit_price_model(train_df, series.lag_column_names(lookback), "scaled")

    windows = _build_scaled_windows(
        series.scale(load_quotes_on_post_dates(TableCatalog(spark, data_dir))),
        lookback,
        [],
    )
    price = model.predicted_price().alias("predicted_price")
    predictions = outputs.write(
        "price_predictions",
        windows.select("trade_date", "open_price", "previous_open", price),
    )
    forecasts = {"model": "predicted_price", "previous_value": "previous_open"}
    projections = (
        {"forecast": F.lit(name), "price": F.col(forecasts[name])} for name in forecasts
    )
    stacked = union_projections(predictions, ["open_price"], projections)
    outputs.write(
        "price_errors",
        evaluation.compute_regression_metrics(
            stacked, "open_price", "price", ["forecast"]
        ),
    )
    return predictions


def backtest_price_model(
    spark: SparkSession, data_dir: str, lookback: int = 1
) -> DataFrame:
    """Backtest the price model on a chronological split, fitting the scaler on the training set.

    The last 20% of each symbol's days are held out to avoid look-ahead bias.
    """
    split = chronological_split(
        _load_open_prices(spark, data_dir), _SYMBOL_KEY, min_training_days=lookback + 1
    )
    scaled = series.scale(split, _SYMBOL_KEY, fit_on=F.col("side") == TRAIN)
    windows = materialize(_build_scaled_windows(scaled, lookback, _SYMBOL_KEY))
    train_df, test_df = (
        windows.filter(F.col("side") == side) for side in (TRAIN, TEST)
    )
    model = fit_price_model(train_df, series.lag_column_names(lookback), "scaled")
    price = model.predicted_price().alias("predicted_price")
    return test_df.select("symbol", "trade_date", "open_price", "previous_open", price)


def _load_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.get_daily_open_prices(
        TableCatalog(spark, data_dir).read("price_history")
    )


def _build_scaled_windows(scaled: DataFrame, lookback: int, by: list[str]) -> DataFrame:
    """Build lookback windows of the scaled opening price, with the unscaled ``previous_open``."""
    lagged = scaled.withColumn(
        "previous_open", F.lag("open_price").over(series.trade_date_window(by))
    )
    return series.build_lookback_windows(lagged, "scaled", lookback, by)
