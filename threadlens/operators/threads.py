"""Build, clean and enrich the thread table: one row per comment, denormalised with its post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import concat_non_empty, keyword_flag, split_words
from threadlens.functions.times import parse_event_time, time_text, weekday_name
from threadlens.operators.cleaning import TextCleaner
from threadlens.operators.joins import ROWS_PER_SALT, salted_join
from threadlens.operators.rows import deduplicate_keep_first, last_per_key
from threadlens.sources.schemas import THREADS_SCHEMA
from threadlens.workspace import materialize

# Maps the column prefix of each entity in a thread row to its text column.
TEXT_COLUMNS = {"submission": "content", "comment": "comment_body"}
# A post's text can change over time. The hash only needs to distinguish those few versions.
TEXT_KEY = ("submission_id", "text_hash")


def get_latest_records(raw_df: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each post or comment in the raw dump."""
    return last_per_key(raw_df, [key], ["retrieved_at"])


def build_threads(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Join the latest record of each comment to the latest record of its post."""
    return join_latest_comments(get_latest_posts(submissions), comments)


def get_latest_posts(submissions: DataFrame) -> DataFrame:
    """Build the thread table's post columns from the latest record of each post."""
    posts = get_latest_records(submissions.drop("author_id"), "submission_id").select(
        "submission_id",
        "subreddit",
        concat_non_empty(F.col("title"), F.col("selftext")).alias("content"),
        "score",
        F.col("created_utc").alias("timestamp_init"),
        weekday_name(F.col("created_utc")).alias("submission_weekday"),
    )
    return posts.withColumn("submission_length", F.length("content"))


def join_latest_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Inner-join the latest record of each comment to ``posts`` from ``get_latest_posts``."""
    latest_comments = get_latest_records(
        comments.drop("subreddit", "author_id"), "comment_id"
    ).select(
        "comment_id",
        "submission_id",
        F.col("body").alias("comment_body"),
        F.col("score").alias("comment_score"),
        F.col("created_utc").alias("timestamp_comment"),
        F.length("body").alias("comment_length"),
    )
    records_per_post = comments.groupBy("submission_id").count()
    joined = salted_join(
        latest_comments,
        posts,
        ["submission_id"],
        spread_by=["comment_id"],
        key_counts=records_per_post,
    )
    return joined.select("comment_id", *posts.columns, *latest_comments.columns[2:])


def to_thread_schema(df: DataFrame) -> DataFrame:
    """Convert the output of ``build_threads`` to the schema that the text jobs read."""
    formatted_times = {
        name: time_text(F.col(name)) for name in ("timestamp_init", "timestamp_comment")
    }
    return df.withColumns(formatted_times).select(*THREADS_SCHEMA.names)


def text_hash() -> Column:
    return F.xxhash64("content").alias("text_hash")


def deduplicate_comments(threads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``comment_id`` and ``columns``, and drop duplicate rows.

    Rows with the same ID are exact duplicates, so columns can be derived first and only those
    need to be shuffled.
    """
    return threads.select("comment_id", *columns).distinct()


def get_post_texts(threads: DataFrame) -> DataFrame:
    """Return each post's ``content`` from the row of its earliest comment."""
    texts = threads.select("submission_id", "comment_id", "content")
    return deduplicate_keep_first(texts, ["submission_id"], "comment_id").drop(
        "comment_id"
    )


def clean_threads(threads: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Deduplicate rows and add the cleaned text, words and sentiment of the post and comment.

    A post's text is shuffled and cleaned once, not once per comment, and joined back at the end.
    Its words are split from the cleaned text after the join, since the array is much larger.
    Eagerly scans ``threads`` to materialise the distinct posts and their row counts.
    """
    post_counts = materialize(threads.groupBy("submission_id", "content").count())
    skewed_posts = post_counts.filter(F.col("count") > ROWS_PER_SALT)
    posts = post_counts.select("submission_id", "content", text_hash())
    posts = cleaner.annotate(
        posts, "content", cleaned="cleaned_submission", sentiment="submission_sentiment"
    )
    comments = threads.select(*threads.drop("content").columns, text_hash()).distinct()
    joined = salted_join(
        comments,
        posts,
        TEXT_KEY,
        spread_by=["comment_id"],
        key_counts=skewed_posts.groupBy("submission_id").agg(
            F.max("count").alias("count")
        ),
    )
    joined = cleaner.annotate(
        joined, "comment_body", **_cleaned_column_names("comment")
    )
    joined = joined.withColumn(
        "submission_words", split_words(F.col("cleaned_submission"))
    )
    added_cols = (
        name for kind in TEXT_COLUMNS for name in _cleaned_column_names(kind).values()
    )
    return joined.select(*threads.columns, *added_cols)


def label_threads(threads: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Add only the post and comment sentiment columns. Spark prunes either one if it is unused."""
    output_cols = {
        text_col: {"sentiment": f"{kind}_sentiment"}
        for kind, text_col in TEXT_COLUMNS.items()
    }
    return cleaner.annotate_all(threads, output_cols)


def enrich(
    cleaned_threads: DataFrame,
    movie_keywords: Sequence[str],
    topic_keywords: Sequence[str],
) -> DataFrame:
    """Flag movie posts and on-topic comments, and add the comment's weekday and hour."""
    comment_time = parse_event_time(F.col("timestamp_comment"))
    return cleaned_threads.withColumns(
        {
            "is_movie": keyword_flag(F.col("cleaned_submission"), movie_keywords),
            "in_topic": keyword_flag(F.col("cleaned_comment"), topic_keywords),
            "comment_weekday": weekday_name(comment_time),
            "comment_hour": F.hour(comment_time),
        }
    )


def _cleaned_column_names(kind: str) -> dict[str, str]:
    return dict(
        cleaned=f"cleaned_{kind}", words=f"{kind}_words", sentiment=f"{kind}_sentiment"
    )
