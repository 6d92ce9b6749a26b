"""Build the analytical table that links each day's discussion to the stock price direction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.threads import deduplicate_comments
from threadlens.workspace import materialize

GRAIN = ("trade_date", "comment_score", "submission_weekday", "comment_sentiment")
DAILY_COUNTS = {
    "neg_sentiment_count": "negative",
    "neu_sentiment_count": "neutral",
    "pos_sentiment_count": "positive",
}
AVERAGES = {
    "average_submission_length": "submission_length",
    "average_submission_score": "score",
}

_REQUIRED_COLUMNS = (
    "content",
    "score",
    "comment_score",
    "submission_weekday",
    "submission_length",
    "comment_length",
)


def join_complete_rows_to_days(
    threads: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Drop rows with missing required values and inner-join ``trading_days`` on ``new_date``.

    ``trading_days`` has one row per ``trade_date`` of the typed quotes, which bounds the size of
    the broadcast.
    """
    complete_rows = threads.na.drop(subset=_REQUIRED_COLUMNS).withColumnRenamed(
        "new_date", "trade_date"
    )
    return complete_rows.join(F.broadcast(trading_days.na.drop()), "trade_date")


def build_analytical_table(labelled_threads: DataFrame) -> DataFrame:
    """Aggregate labelled rows by ``GRAIN``, with daily volume, trend and post sentiment counts.

    The daily counts are summed from the aggregated rows and joined back, so a single task never
    has to process all the rows of a high-traffic day.
    """
    keys = [*GRAIN, "volume", "stock_trend"]
    deduplicated = deduplicate_comments(
        labelled_threads, *keys, "submission_sentiment", *AVERAGES.values()
    )
    sentiment = F.col("submission_sentiment")
    aggregated = materialize(
        deduplicated.groupBy(*keys).agg(
            *(
                F.count_if(sentiment == label).alias(name)
                for name, label in DAILY_COUNTS.items()
            ),
            *(F.avg(source_col).alias(name) for name, source_col in AVERAGES.items()),
        )
    )
    daily_counts = aggregated.groupBy("trade_date").agg(
        *(F.sum(name).alias(name) for name in DAILY_COUNTS)
    )
    with_counts = aggregated.drop(*DAILY_COUNTS).join(
        F.broadcast(daily_counts), "trade_date"
    )
    return with_counts.select(*keys, *DAILY_COUNTS, *AVERAGES)
