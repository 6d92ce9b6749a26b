"""Thread enrichment stages, run individually or as one resumable pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import quotes, summaries
from threadlens.operators.tagging import tag_topics
from threadlens.operators.threads import (
    to_thread_schema,
    clean_threads,
    enrich,
    get_latest_posts,
    join_latest_comments,
)
from threadlens.plans.inputs import (
    build_sentiment_cleaner,
    load_studio_quotes,
    build_word_cleaner,
)
from threadlens.presets import CHARACTERS, FRANCHISE_KEYWORDS, MOVIE_KEYWORDS
from threadlens.sources.csv_files import read_quotes_csv
from threadlens.sources.export_records import get_valid_threads, read_thread_files
from threadlens.sources.outputs import OutputStore
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize, scratch_scope

_LOOKUP_TABLES = ("stop_words", "lemmas", "lexicon")
# Grouping sets for the summary tables. None includes an id column, so the aggregate stays small.
_SUMMARY_GROUPS = (
    ("submission_length",),
    ("comment_length",),
    ("trade_date", "open_price", "submission_weekday", "submission_sentiment"),
    ("comment_weekday", "comment_hour", "comment_sentiment"),
)


def clean_and_label_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated thread rows with cleaned text, words and sentiment for posts and comments.

    The output table keeps all thread columns and both word arrays. Returns the ids, the cleaned
    texts and the sentiments.
    """
    cleaned = OutputStore(spark, out_dir).write(
        "cleaned", _load_cleaned_threads(TableCatalog(spark, data_dir))
    )
    return cleaned.select(
        "comment_id",
        "submission_id",
        "cleaned_submission",
        "submission_sentiment",
        "cleaned_comment",
        "comment_sentiment",
    )


def attach_share_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated thread rows with the stock's opening price and volume on the post date.

    This is a left join: rows without a matching quote have null ``trade_date``, price and volume.
    """
    tables = TableCatalog(spark, data_dir)
    priced = _join_post_date_quotes(
        tables.read("threads").distinct(), load_studio_quotes(tables)
    )
    written = OutputStore(spark, out_dir).write("priced", priced)
    return written.select(
        "comment_id", "submission_id", "new_date", *quotes.QUOTE_COLUMNS
    )


def enrich_threads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean thread rows, join quotes and add keyword flags in one pass, then write summary tables.

    ``is_movie`` and ``in_topic`` flag keywords in the cleaned post and the cleaned comment. The
    summaries are the length histograms, the price series and sentiment by weekday, hour and
    daypart.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    with scratch_scope():
        priced = _join_post_date_quotes(
            _load_cleaned_threads(tables), load_studio_quotes(tables)
        )
        enriched = outputs.write("enriched", _add_keyword_flags(priced))
        group_counts = materialize(
            summaries.count_by_grouping_sets(enriched, _SUMMARY_GROUPS)
        )
        hourly = outputs.write_all(**_build_summary_tables(group_counts))[
            "sentiment_by_hour"
        ]
    outputs.write("sentiment_by_daypart", summaries.sentiment_by_daypart(hourly))
    return enriched.select(
        "comment_id",
        "is_movie",
        "in_topic",
        "comment_weekday",
        "comment_hour",
        "trade_date",
        "open_price",
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run each stage on the previous stage's output table and return the daily totals.

    A rerun with the same ``out_dir`` skips completed tables and rewrites the rest, so new input
    requires a new ``out_dir``.
    """
    tables = TableCatalog(spark, data_dir)
    tables.check("threads", *_LOOKUP_TABLES, "daily_quotes")
    return _run_stages(tables.read("threads"), tables, OutputStore(spark, out_dir))[
        "daily_totals"
    ]


def study_franchise_from_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the franchise's threads from the raw dump and run every stage on them.

    A post and all its comments are included if the post's latest snapshot mentions one of the
    characters. They are written to the ``threads`` table, which the text jobs read from
    ``out_dir``. Returns each comment's sentiments, flags and price. An interrupted run resumes in
    the same way as ``run_all_stages``.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    tables.check("submissions", "post_comments", *_LOOKUP_TABLES, "daily_quotes")

    posts = get_latest_posts(tables.read("submissions"))
    cleaned = build_word_cleaner(tables).annotate(posts, "content", cleaned="cleaned")
    franchise_posts = tag_topics(cleaned, "cleaned", CHARACTERS).na.drop(
        subset=["topic"]
    )
    joined = join_latest_comments(
        franchise_posts.select(*posts.columns), tables.read("post_comments")
    )
    threads = outputs.write_missing(threads=to_thread_schema(joined))["threads"]
    return _run_stages(threads, tables, outputs)["enriched"].select(
        "comment_id",
        "submission_id",
        "timestamp_init",
        "timestamp_comment",
        "submission_sentiment",
        "comment_sentiment",
        "is_movie",
        "in_topic",
        "comment_hour",
        "trade_date",
        "open_price",
    )


def label_and_price_csv_files(
    spark: SparkSession,
    data_dir: str,
    threads_csv: str,
    quotes_csv: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Build one table with sentiment and prices from a directory of thread CSVs and a quotes CSV.

    Only the lookup tables come from ``data_dir``. A thread file has a header, an unnamed index and
    the columns of ``threads``; the quotes file has ``Date``, ``Open``, ``Close`` and ``Volume``.
    Thread records are deduplicated, and those that fail to parse go to the ``quarantine`` table.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    tables.check(*_LOOKUP_TABLES)
    records = materialize(read_thread_files(spark, threads_csv))
    cleaned = clean_threads(get_valid_threads(records), build_sentiment_cleaner(tables))
    written = outputs.write_all(
        priced=_join_post_date_quotes(
            cleaned, quotes.parse_quotes(read_quotes_csv(spark, quotes_csv))
        ),
        quarantine=records.select("file_name", "record", "reason").na.drop(
            subset=["reason"]
        ),
    )
    return written["priced"].select(
        "comment_id",
        "submission_id",
        "content",
        "comment_body",
        "comment_score",
        "submission_sentiment",
        "comment_sentiment",
        *quotes.QUOTE_COLUMNS,
    )


def _run_stages(
    threads: DataFrame, tables: TableCatalog, outputs: OutputStore
) -> dict[str, DataFrame]:
    cleaned_table = outputs.table("cleaned")
    cleaner = build_sentiment_cleaner(tables)
    with scratch_scope():
        written = outputs.write_missing(
            cleaned=(
                cleaned_table.read()
                if cleaned_table.exists()
                else clean_threads(threads, cleaner)
            ),
            quotes=load_studio_quotes(tables),
            quote_problems=quotes.count_invalid_dates(tables.read("daily_quotes")),
        )
    priced = outputs.write_missing(
        priced=_join_post_date_quotes(written["cleaned"], written["quotes"])
    )["priced"]
    enriched = outputs.write_missing(enriched=_add_keyword_flags(priced))["enriched"]
    with scratch_scope():
        group_counts = summaries.count_by_grouping_sets(enriched, _SUMMARY_GROUPS)
        if not all(
            outputs.table(name).exists() for name in _build_summary_tables(group_counts)
        ):
            group_counts = materialize(group_counts)
        reports = {
            "daily_totals": _daily_totals(enriched),
            **_build_summary_tables(group_counts),
        }
        reports = outputs.write_missing(**reports)
    dayparts = summaries.sentiment_by_daypart(reports["sentiment_by_hour"])
    return {
        "enriched": enriched,
        **reports,
        **outputs.write_missing(sentiment_by_daypart=dayparts),
    }


def _load_cleaned_threads(tables: TableCatalog) -> DataFrame:
    return clean_threads(tables.read("threads"), build_sentiment_cleaner(tables))


def _join_post_date_quotes(threads: DataFrame, parsed_quotes: DataFrame) -> DataFrame:
    return quotes.join_quotes(quotes.with_post_date(threads), parsed_quotes)


def _add_keyword_flags(priced: DataFrame) -> DataFrame:
    return enrich(priced, MOVIE_KEYWORDS, FRANCHISE_KEYWORDS)


def _daily_totals(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("new_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("submission_id").alias("n_posts"),
        F.sum("is_movie").alias("n_movie"),
        F.sum("in_topic").alias("n_in_topic"),
        F.count_if(F.col("comment_sentiment") == "positive").alias(
            "n_positive_comments"
        ),
        F.max("open_price").alias("open_price"),
    )


def _build_summary_tables(group_counts: DataFrame) -> dict[str, DataFrame]:
    """Build the summary tables. Each drops null keys, which excludes the other grouping sets."""
    hourly = summaries.aggregate_sentiment(
        group_counts, "comment_hour", "comment_sentiment", weight="n_rows"
    )
    return {
        "length_distribution": summaries.length_distribution(
            group_counts, weight="n_rows"
        ),
        "price_series": quotes.price_series(group_counts),
        "sentiment_by_weekday": summaries.sentiment_by_weekday(
            group_counts, weight="n_rows"
        ),
        "sentiment_by_hour": hourly,
    }
