"""Structured Streaming jobs.

Each job streams Parquet files from the table folders in ``data_dir``, processes all available
data, and returns its output table. Rerunning with the same ``out_dir`` resumes from the
checkpoint. Static lookup tables (dictionaries and quotes) are read from ``lookup_dir`` if given.
If ``keep_superseded`` is set, a run retains only that many of the superseded versions it wrote.

No watermarks are used: late rows are always included, and duplicates are never double-counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.folders import Folder
from threadlens.functions.times import (
    parse_event_date,
    parse_event_time,
    truncate_to_hour,
    year_month,
)
from threadlens.operators import quotes, summaries
from threadlens.operators.rows import deduplicate_within_batches
from threadlens.plans.inputs import build_sentiment_cleaner, load_studio_quotes
from threadlens.sources.outputs import OutputStore
from threadlens.sources.stored import KeyedTable
from threadlens.sources.tables import TableCatalog
from threadlens.streaming.latest_prices import LatestPricesTable
from threadlens.streaming.pairs import CommentPairsTable, union_posts_and_comments
from threadlens.streaming.sinks import append_batches, read_batches, upsert_into
from threadlens.workspace import materialize

FILES_PER_BATCH = 1000

_CLEANED_COMMENTS_SCHEMA = (
    "comment_id bigint, retrieved_at timestamp_ntz, "
    "cleaned_comment string, comment_sentiment string"
)


def stream_clean_comments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean each fetched comment, label its sentiment, and append it exactly once."""
    cleaner = build_sentiment_cleaner(TableCatalog(spark, lookup_dir or data_dir))
    folder = OutputStore(spark, out_dir).folder / "cleaned_comments"

    def label_sentiment(batch_df: DataFrame) -> DataFrame:
        texts = batch_df.select("comment_id", "retrieved_at", "body")
        output_cols = {"cleaned": "cleaned_comment", "sentiment": "comment_sentiment"}
        return cleaner.annotate(texts, "body", **output_cols).drop("body")

    comments = TableCatalog(spark, data_dir).stream("post_comments", files_per_batch)
    append_batches(comments, label_sentiment, folder)
    return read_batches(spark.read, folder, _CLEANED_COMMENTS_SCHEMA)


def stream_hourly_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Incrementally aggregate comment sentiment by hour from the threads stream.

    Comments are deduplicated across all micro-batches, with no time limit.
    """
    threads = TableCatalog(spark, data_dir).stream("threads", files_per_batch)
    hour = truncate_to_hour(parse_event_time(F.col("timestamp_comment")))
    lookups = TableCatalog(spark, lookup_dir or data_dir)
    folder = OutputStore(spark, out_dir).folder / "hourly_sentiment"
    counts = _stream_sentiment_counts(threads, lookups, "comment_body", hour, folder)
    hourly_counts = counts.withColumnRenamed("period", "hour_start")
    table = _monthly_partitioned_table(folder, ["hour_start"], keep_superseded)
    return upsert_into(
        hourly_counts.withColumn("pos_rate", summaries.positive_rate()), table
    )


def stream_daily_sentiment_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookup_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Incrementally aggregate post sentiment by day and join it to daily share prices.

    Late rows update the counts for their event date. Non-trading days have counts and a null price.
    """
    lookups = TableCatalog(spark, lookup_dir or data_dir)
    threads = TableCatalog(spark, data_dir).stream("threads", files_per_batch)
    folder = OutputStore(spark, out_dir).folder / "daily_sentiment_prices"
    post_date = parse_event_date(F.col("timestamp_init"))
    counts = _stream_sentiment_counts(threads, lookups, "content", post_date, folder)
    daily_counts = counts.withColumnRenamed("period", "post_date")
    counts_with_prices = quotes.join_quotes(
        daily_counts, materialize(load_studio_quotes(lookups)), "post_date"
    )
    table = _monthly_partitioned_table(folder, ["post_date"], keep_superseded)
    return upsert_into(counts_with_prices.drop("trade_date"), table)


def stream_community_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Incrementally count fetched posts per subreddit and day.

    Rows are grouped by post creation date and are not deduplicated.
    """
    posts = TableCatalog(spark, data_dir).stream("submissions", files_per_batch)
    posts_with_date = posts.withColumn("post_date", F.col("created_utc").cast("date"))
    keys = ["subreddit", "post_date"]
    counts = (
        posts_with_date.na.drop(subset=["post_date"])
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
    )
    folder = OutputStore(spark, out_dir).folder / "community_counts"
    return upsert_into(
        counts, _monthly_partitioned_table(folder, keys, keep_superseded)
    )


def stream_pair_comments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Incrementally join each comment to the latest version of its post.

    A comment that arrives before its post is buffered until the post arrives. A newer version of
    a post updates all of its joined rows.
    """
    tables = TableCatalog(spark, data_dir)
    posts_and_comments = union_posts_and_comments(
        *(
            tables.stream(name, files_per_batch)
            for name in ("submissions", "post_comments")
        )
    )
    folder = OutputStore(spark, out_dir).folder / "comment_pairs"
    return upsert_into(posts_and_comments, CommentPairsTable(folder, keep_superseded))


def stream_price_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    keep_superseded: int | None = None,
) -> DataFrame:
    """Incrementally update each symbol's latest trend and scaled price from daily prices.

    The latest price is chosen by trade date, not arrival order. Late prices still update the
    min-max scaling range.
    """
    prices = TableCatalog(spark, data_dir).stream("price_history", files_per_batch)
    folder = OutputStore(spark, out_dir).folder / "latest_prices"
    return upsert_into(prices, LatestPricesTable(folder, keep_superseded))


def _monthly_partitioned_table(
    folder: Folder, keys: list[str], keep_superseded: int | None
) -> KeyedTable:
    """Return a table partitioned by the month of its last key, which must be a date or timestamp.

    This limits each micro-batch to the partitions for the months it contains.
    """
    return KeyedTable(
        folder, keys, year_month(F.col(keys[-1])), keep_superseded=keep_superseded
    )


def _stream_sentiment_counts(
    threads: DataFrame, lookups: TableCatalog, text: str, period: Column, folder: Folder
) -> DataFrame:
    """Return running sentiment counts per ``period``.

    Text is labelled first to keep it out of the state store. If labelling requires a dictionary
    join, labels are written per micro-batch and a second stream aggregates them.
    """
    cleaner = build_sentiment_cleaner(lookups)
    texts = threads.select("comment_id", period.alias("period"), text).na.drop(
        subset=["period"]
    )

    def label_sentiment(df: DataFrame) -> DataFrame:
        return cleaner.annotate(df, text, sentiment="sentiment").drop(text)

    if cleaner.works_row_by_row:
        labels = label_sentiment(texts)
    else:
        append_batches(texts, label_sentiment, folder / "labels")
        schema = f"{texts.drop(text).schema.toDDL()}, sentiment string"
        labels = read_batches(folder.spark.readStream, folder / "labels", schema)
    deduplicated = deduplicate_within_batches(labels).dropDuplicates(["comment_id"])
    return deduplicated.groupBy("period").agg(*summaries.sentiment_counts("sentiment"))
