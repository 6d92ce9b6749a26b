"""Jobs that summarise discussion activity: posts, text lengths and sentiment over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import keyword_flag
from threadlens.functions.times import parse_event_date, parse_event_time, weekday_name
from threadlens.operators import sketches, summaries
from threadlens.operators.rows import deduplicate_keep_first, union_projections
from threadlens.operators.threads import deduplicate_comments
from threadlens.plans.inputs import load_labelled_threads, build_word_cleaner
from threadlens.presets import MOVIE_KEYWORDS
from threadlens.sources.tables import TableCatalog


def first_row_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the row with the smallest ``comment_id`` for each distinct post text.

    Use this for metrics that should count each post once. Deduplication is by exact text, so
    different posts with identical text collapse into one row.
    """
    threads = TableCatalog(spark, data_dir).read("threads")
    posts = threads.select(
        "comment_id", "submission_id", "content", "score", "timestamp_init"
    )
    return deduplicate_keep_first(posts, ["content"], "comment_id")


def movie_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct post texts that do and do not mention a movie.

    A text matches if its cleaned form contains a movie keyword. Both rows are always returned.
    """
    tables = TableCatalog(spark, data_dir)
    texts = tables.read("threads").select("content").distinct()
    cleaned = build_word_cleaner(tables).annotate(texts, "content", cleaned="cleaned")
    flags = cleaned.select(keyword_flag(F.col("cleaned"), MOVIE_KEYWORDS).alias("flag"))
    counts = flags.agg(
        *(F.count_if(F.col("flag") == flag).alias(f"n_{flag}") for flag in (0, 1))
    )
    projections = (
        {"is_movie": F.lit(flag), "n_posts": F.col(f"n_{flag}")} for flag in (0, 1)
    )
    return union_projections(counts, [], projections)


def length_distribution(
    spark: SparkSession, data_dir: str, bin_width: int = 1
) -> DataFrame:
    """Compute histograms of stored post length and comment length.

    Returns one row per ``kind`` and non-empty bin. A post is counted once per comment.
    """
    threads = TableCatalog(spark, data_dir).read("threads")
    lengths = deduplicate_comments(threads, "submission_length", "comment_length")
    return summaries.length_distribution(lengths, bin_width)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of text lengths and scores.

    Each estimate is an observed value, with a relative rank error of at most 0.02 percent.
    """
    measures = ["submission_length", "comment_length", "score", "comment_score"]
    deduplicated = deduplicate_comments(
        TableCatalog(spark, data_dir).read("threads"), *measures
    )
    return sketches.quantiles(deduplicated, measures, percents=[25, 50, 75, 90, 99])


def sentiment_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post and comment sentiment by day of the week. A post is counted once per comment."""
    deduplicated = deduplicate_comments(
        load_labelled_threads(TableCatalog(spark, data_dir)),
        "submission_weekday",
        "submission_sentiment",
        weekday_name(parse_event_time(F.col("timestamp_comment"))).alias(
            "comment_weekday"
        ),
        "comment_sentiment",
    )
    return summaries.sentiment_by_weekday(deduplicated)


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment by hour of the day, across all dates.

    Returns one row per hour that has comments, with the three class counts and the positive rate,
    ``pos_rate``. Comments with unparseable timestamps are excluded.
    """
    hour = F.hour(parse_event_time(F.col("timestamp_comment"))).alias("comment_hour")
    deduplicated = deduplicate_comments(
        load_labelled_threads(TableCatalog(spark, data_dir)), hour, "comment_sentiment"
    )
    return summaries.aggregate_sentiment(
        deduplicated, "comment_hour", "comment_sentiment"
    )


def sentiment_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly comment sentiment to night, morning, afternoon and evening.

    ``pos_rate`` is the mean of the hourly rates, not weighted by comment volume.
    """
    return summaries.sentiment_by_daypart(sentiment_by_hour(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post sentiment by calendar day. A post is counted once per comment."""
    post_date = parse_event_date(F.col("timestamp_init")).alias("post_date")
    deduplicated = deduplicate_comments(
        load_labelled_threads(TableCatalog(spark, data_dir)),
        post_date,
        "submission_sentiment",
    )
    return summaries.aggregate_sentiment(
        deduplicated, "post_date", "submission_sentiment"
    )
