"""Jobs that analyse topics defined by film characters. A post is counted once per comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import keyword_flag
from threadlens.operators import quotes, summaries, terms, topic_stats
from threadlens.operators.cleaning import TextCleaner
from threadlens.operators.tagging import tag_topics
from threadlens.operators.threads import deduplicate_comments
from threadlens.plans.inputs import (
    load_post_corpus,
    build_sentiment_cleaner,
    load_studio_quotes,
    build_word_cleaner,
)
from threadlens.presets import CHARACTERS, FRANCHISE_KEYWORDS
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize


def tag_character_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each thread row whose post mentions a character with the first character mentioned.

    Names match whole words in the cleaned text, and ``word_no`` is the word position of the match.
    """
    tables = TableCatalog(spark, data_dir)
    tagged = _tag_thread_rows(tables.read("threads"), build_word_cleaner(tables))
    return deduplicate_comments(tagged, "submission_id", "topic", "word_no")


def character_topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, scores and comment lengths across characters and post sentiment.

    Returns one row per observed combination of character and sentiment, with the min, max and
    mean of each measure.
    """
    tables = TableCatalog(spark, data_dir)
    keys = ["topic", "submission_sentiment"]
    measures = ["submission_score", "comment_score", "comment_length"]
    threads = tables.read("threads").withColumnRenamed("score", "submission_score")
    tagged = _tag_thread_rows(
        threads, build_sentiment_cleaner(tables), sentiment="submission_sentiment"
    )
    return summaries.describe_groups(
        deduplicate_comments(tagged, *keys, *measures), keys, measures
    )


def character_topic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily activity and comment sentiment per character, and join the stock price.

    Rows are grouped by post date. Non-trading days are kept, with a null price.
    """
    tables = TableCatalog(spark, data_dir)
    cleaner = build_sentiment_cleaner(tables)
    dated_threads = quotes.with_post_date(tables.read("threads")).na.drop(
        subset=["new_date"]
    )
    comments = cleaner.annotate(
        _tag_thread_rows(dated_threads, cleaner),
        "comment_body",
        cleaned="comment",
        sentiment="sentiment",
    )
    deduplicated = deduplicate_comments(
        comments,
        "topic",
        "new_date",
        "submission_id",
        (F.col("sentiment") == "positive").cast("int").alias("is_positive"),
        keyword_flag(F.col("comment"), FRANCHISE_KEYWORDS).alias("in_topic"),
    )
    daily_stats = deduplicated.groupBy("topic", "new_date").agg(
        F.count_distinct("submission_id").alias("n_posts"),
        F.count("*").alias("n_comments"),
        F.avg("is_positive").alias("pos_rate"),
        F.avg("in_topic").alias("in_topic_rate"),
    )
    return quotes.join_quotes(daily_stats, load_studio_quotes(tables)).select(
        *daily_stats.columns, "open_price"
    )


def character_topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UMass coherence over the 20 most frequent terms in each character's posts.

    Higher scores mean the terms co-occur in more documents. This serves as a baseline for learned
    topics.
    """
    texts = materialize(_load_tagged_texts(TableCatalog(spark, data_dir)))
    top_terms = terms.get_top_terms_by_frequency(
        _count_topic_terms(texts), topic_stats.TOP_TERMS, per=["topic"]
    )
    scores = topic_stats.compute_umass_coherence(top_terms, texts, ["topic"])
    tagged = texts.na.drop(subset=["topic"])
    doc_counts = tagged.groupBy("topic").agg(F.sum("copies").alias("n_documents"))
    return doc_counts.join(scores, "topic", "left").na.fill(0, ["n_top_terms"])


def character_topic_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's prevalence and most relevant terms, as shown in a topic explorer.

    At a ``lambda_percent`` of 100, terms are ranked by frequency; at 60, terms specific to the
    character rank higher.
    """
    topic_terms = materialize(
        _count_topic_terms(_load_tagged_texts(TableCatalog(spark, data_dir)))
    )
    return topic_stats.rank_relevant_terms(topic_terms)


def character_topic_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise divergence between the term distributions of the characters' posts.

    The Jensen-Shannon divergence is 0 for identical distributions and ln 2 for disjoint ones.
    """
    topic_terms = materialize(
        _count_topic_terms(_load_tagged_texts(TableCatalog(spark, data_dir)))
    )
    return topic_stats.compute_js_divergences(topic_terms, CHARACTERS)


def _tag_thread_rows(
    threads: DataFrame, cleaner: TextCleaner, sentiment: str | None = None
) -> DataFrame:
    cleaned = cleaner.annotate(
        threads, "content", cleaned="cleaned", sentiment=sentiment
    )
    return tag_topics(cleaned, "cleaned", CHARACTERS).na.drop(subset=["topic"])


def _load_tagged_texts(tables: TableCatalog) -> DataFrame:
    """Load all distinct post texts with their terms and topic (null if none matches)."""
    texts = load_post_corpus(tables).texts()
    cleaned = build_word_cleaner(tables).annotate(
        texts, "content", cleaned="cleaned", terms="terms"
    )
    return tag_topics(cleaned, "cleaned", CHARACTERS).drop(
        "content", "cleaned", "word_no"
    )


def _count_topic_terms(texts: DataFrame) -> DataFrame:
    return terms.count_occurrences(texts.na.drop(subset=["topic"]), per=["topic"])
