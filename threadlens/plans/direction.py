"""Jobs that relate each day's discussion to the same day's stock price direction."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.models import forests
from threadlens.models.forests import (
    FOREST_PARAMS,
    SEED,
    TrendCategoryEncoding,
    TrendForestModel,
)
from threadlens.operators import curves, evaluation, quotes, series, trend
from threadlens.operators.joins import lookup_join
from threadlens.operators.splits import TRAIN, VALIDATION, split_by_key
from threadlens.operators.threads import label_threads
from threadlens.operators.trend import AVERAGES, DAILY_COUNTS, GRAIN
from threadlens.plans.inputs import load_quotes_on_post_dates, build_sentiment_cleaner
from threadlens.session import run_concurrently
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog, create_local_dataframe
from threadlens.workspace import materialize

_RESULT_SCHEMA = (
    "model string, side string, actual string, predicted string, p_up double"
)
# Rows with the same key values are assigned to the same split.
SPLIT_KEYS = {"date": ["trade_date"], "row": GRAIN}


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytical table of daily sentiment, scores, volume and stock price direction.

    Returns one row per trading day, comment score, weekday and comment sentiment. Thread rows with
    missing values are dropped. The label is the same day's direction, so the table supports
    explanation rather than forecasting.
    """
    tables = TableCatalog(spark, data_dir)
    trading_days = series.compute_price_trend(load_quotes_on_post_dates(tables)).select(
        "trade_date", "volume", "stock_trend"
    )
    joined = trend.join_complete_rows_to_days(
        quotes.with_post_date(tables.read("threads")), trading_days
    )
    return trend.build_analytical_table(
        label_threads(joined, build_sentiment_cleaner(tables))
    )


def split_trend_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's split. Splitting by date prevents label leakage into validation."""
    return (
        _split_trend_features(spark, data_dir)
        .groupBy("trade_date", "side")
        .agg(F.count("*").alias("n_rows"))
    )


def split_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the analytical table by row, and count each date's training and validation rows.

    A date with rows in both splits leaks its label, so scores on this split are overly optimistic.
    """
    by_date = _split_trend_features(spark, data_dir, "row").groupBy("trade_date")
    split_counts = (
        F.count_if(F.col("side") == split).alias(f"n_{split}")
        for split in (TRAIN, VALIDATION)
    )
    return by_date.agg(*split_counts)


def encode_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each analytical row's feature vector into one row per slot, with the label index.

    This shows the exact input to the random forests. Categories are indexed by their frequency in
    the training set, and the weekday is one-hot encoded.
    """
    features_df = _split_trend_features(spark, data_dir)
    encoding = TrendCategoryEncoding.fit(_filter_training_rows(features_df))
    slots = F.posexplode(vector_to_array("features")).alias("slot", "feature_value")
    exploded = encoding.encode(features_df).select(
        *GRAIN, "side", F.col("label_index").cast("int"), slots
    )
    with_names = lookup_join(exploded, encoding.feature_names(), "slot", GRAIN)
    return with_names.select(
        *GRAIN, "slot", "side", "label_index", "feature", "feature_value"
    )


def trend_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the numeric features and the indexed label on the training set.

    Returns one row per ordered pair with Pearson's ``r``, which is null for a constant feature.
    """
    return _compute_correlations(
        _filter_training_rows(_split_trend_features(spark, data_dir))
    )


def train_trend_forests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_by: str = "date",
) -> DataFrame:
    """Fit the three random forests and evaluate them on the training and validation sets.

    The data is split by ``date`` or by ``row``. Saves the models and writes their metrics, their
    validation confusion matrices, the five most important features of the largest forest, and the
    feature correlations.
    """
    outputs = OutputStore(spark, out_dir)
    features_df = _split_trend_features(spark, data_dir, split_by)
    train_df = _filter_training_rows(features_df)
    encoding = TrendCategoryEncoding.fit(train_df)
    models = forests.fit_forests(train_df, encoding, list(FOREST_PARAMS))

    def save_and_score(name: str) -> DataFrame:
        models[name].save(outputs, name)
        scored = (
            models[name]
            .score(encoding.spread(features_df))
            .withColumn("model", F.lit(name))
        )
        return materialize(
            scored.select("model", "side", "stock_trend", "predicted_trend", "p_up")
        )

    empty_df = create_local_dataframe(spark, [], _RESULT_SCHEMA)
    predictions = reduce(
        DataFrame.union, run_concurrently(spark, save_and_score, models), empty_df
    )
    importances = forests.feature_importances(models.get("rf3"), encoding)
    written_tables = outputs.write_all(
        forest_scores=curves.compute_comparison_metrics(
            predictions, "up", F.col("p_up"), ["model", "side"]
        ),
        validation_confusion=evaluation.confusion_matrix(
            predictions.filter(F.col("side") == VALIDATION), ["down", "up"], ["model"]
        ),
        top_features=importances.filter(F.col("rank") <= 5),
        feature_correlation=_compute_correlations(train_df),
    )
    return written_tables["forest_scores"].select(
        "model",
        "side",
        "n_rows",
        F.col("n_target").alias("n_up"),
        F.col("n_hits").alias("true_up"),
        (F.col("n_correct") - F.col("n_hits")).alias("true_down"),
        "accuracy",
        "roc_area",
        "pr_area",
    )


def trend_feature_importance(
    spark: SparkSession, data_dir: str, forest: str = "rf3"
) -> DataFrame:
    """Rank all features by their normalised impurity-based importance in a random forest."""
    train_df = _filter_training_rows(_split_trend_features(spark, data_dir))
    encoding = TrendCategoryEncoding.fit(train_df)
    model = forests.fit_forests(train_df, encoding, [forest]).get(forest)
    return forests.feature_importances(model, encoding)


def score_with_saved_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, forest: str = "rf1"
) -> DataFrame:
    """Save and reload a random forest, and score every analytical row with both copies.

    The saved model includes the encoding and the label names, so it can score unencoded analytical
    rows. ``p_up_before_save`` shows that predictions are unchanged by the save/load round trip.
    """
    outputs = OutputStore(spark, out_dir)
    features_df = _split_trend_features(spark, data_dir)
    passthrough_cols = [*GRAIN, "side", "stock_trend"]
    encoding = TrendCategoryEncoding.fit(_filter_training_rows(features_df))
    model = forests.fit_forests(
        _filter_training_rows(features_df), encoding, [forest]
    ).get(forest)
    if model is None:
        prediction_ddl = "predicted_trend string, p_up double, p_up_before_save double"
        return create_local_dataframe(
            spark,
            [],
            f"{features_df.select(*passthrough_cols).schema.toDDL()}, {prediction_ddl}",
        )

    model.save(outputs, forest)
    original_scores = model.score(encoding.spread(features_df)).drop("predicted_trend")
    original_scores = original_scores.withColumnRenamed("p_up", "p_up_before_save")
    scored = TrendForestModel.load(outputs, forest).score(original_scores)
    predictions = scored.select(
        *passthrough_cols, "predicted_trend", "p_up", "p_up_before_save"
    )
    return outputs.write("forest_predictions", predictions)


def _split_trend_features(
    spark: SparkSession, data_dir: str, by: str = "date"
) -> DataFrame:
    if by not in SPLIT_KEYS:
        raise ValueError(
            f"The analytical table is split by date or by row, not by {by}"
        )
    return split_by_key(trend_features(spark, data_dir), SPLIT_KEYS[by], SEED)


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("side") == TRAIN)


def _compute_correlations(train_df: DataFrame) -> DataFrame:
    majority_label = train_df.agg(F.mode("stock_trend", deterministic=True)).scalar()
    is_minority_label = F.col("stock_trend") != majority_label
    indexed = train_df.withColumn("stock_trend_ix", is_minority_label.cast("int"))
    columns = ["comment_score", "volume", *DAILY_COUNTS, *AVERAGES, "stock_trend_ix"]
    return evaluation.correlation_matrix(indexed, columns)
