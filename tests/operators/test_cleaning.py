"""Tests for text cleaning with broadcast and join-based dictionary lookups."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import awkward, by_hand
from tests.compare import assert_same_rows, force_shuffle_partitions, get_physical_plan
from threadlens.operators import cleaning
from threadlens.operators.cleaning import TextCleaner
from threadlens.operators.tagging import tag_topics
from threadlens.operators.threads import clean_threads
from threadlens.sources.tables import TableCatalog

REFERENCE_CLEANER = by_hand.ReferenceCleaner(
    awkward.STOP_WORDS, awkward.LEMMAS, awkward.LEXICON
)
FRAGMENTS = (*awkward.WORDS, *" \t\n  ​\x1f.-'7٣²é́電𝒜🎬")


@pytest.fixture(scope="module")
def dictionaries(spark, awkward_dir):
    return [
        TableCatalog(spark, awkward_dir).read(name)
        for name in ("stop_words", "lemmas", "lexicon")
    ]


def assert_matches_reference_cleaner(cleaner, df, texts):
    output_columns = {name: name for name in ("cleaned", "words", "terms", "sentiment")}
    expected = [
        (
            t,
            " ".join(REFERENCE_CLEANER.words(t)),
            REFERENCE_CLEANER.words(t),
            REFERENCE_CLEANER.terms(t),
            REFERENCE_CLEANER.sentiment(t),
        )
        for t in texts
    ]
    assert_same_rows(cleaner.annotate(df, "text", **output_columns), expected)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=3).map("".join), min_size=20)
)
@example(list(awkward.EDGE_CASE_TEXTS))
@example([None])
def test_broadcast_dictionaries_match_reference_cleaner(table, dictionaries, texts):
    assert_matches_reference_cleaner(
        TextCleaner(*dictionaries), table("text string", zip(texts)), texts
    )


def test_join_fallback_for_large_dictionaries_matches_reference_cleaner(
    table, dictionaries
):
    cleaner = TextCleaner(*dictionaries, max_shipped_entries=5)
    texts = awkward.EDGE_CASE_TEXTS * 2
    df = table("text string", zip(texts))
    assert "Python" not in get_physical_plan(
        cleaner.annotate(df, "text", words="words")
    )
    assert_matches_reference_cleaner(cleaner, df, texts)


def test_long_text_is_not_truncated(table, dictionaries):
    df = table("text string", [("plot " * 200_000 + "great",)])
    annotated_df = TextCleaner(*dictionaries).annotate(
        df, "text", words="words", sentiment="mood"
    )
    assert_same_rows(
        annotated_df.selectExpr("size(words)", "mood"), [(200_001, "positive")]
    )


def test_cleans_each_post_once_and_spreads_hot_key_across_partitions(
    spark, dictionaries, monkeypatch
):
    post_id = F.when(F.col("id") < 70_000, 0).otherwise(F.col("id") % 50 + 1)
    threads_df = spark.range(80_000).select(
        F.col("id").alias("comment_id"),
        post_id.alias("submission_id"),
        F.concat(F.lit("post "), post_id).alias("content"),
        F.lit("good").alias("comment_body"),
    )
    n_posts = spark.sparkContext.accumulator(0)
    original_apply = cleaning._ArrowRules.apply

    class CountingRules(cleaning._ArrowRules):
        def apply(self, texts, parts):
            n_posts.add(sum(text.startswith("post") for text in texts.to_pylist()))
            return original_apply(self, texts, parts)

    monkeypatch.setattr(cleaning, "_ArrowRules", CountingRules)
    with force_shuffle_partitions(spark, 200):
        cleaned_df = clean_threads(threads_df, TextCleaner(*dictionaries))
        partition_ids = (
            cleaned_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
    assert n_posts.value == 51
    assert (
        len(partition_ids) == 80_000 and max(Counter(partition_ids).values()) < 25_000
    )


@pytest.mark.parametrize("max_shipped_entries", [5, cleaning.MAX_BROADCAST_ENTRIES])
def test_clean_threads_deduplicates_and_annotates_posts_and_comments(
    table, dictionaries, max_shipped_entries
):
    texts = [None, "", "?!", *awkward.EDGE_CASE_TEXTS]
    rows = [(n, n % 3, text, texts[-n]) for n, text in enumerate(texts)]
    rows += [
        (None, 1, "great plot", "bad"),
        (0, 0, None, "the same id with another text"),
    ]
    schema = (
        "comment_id bigint, submission_id bigint, content string, comment_body string"
    )
    threads_df = table(schema, [*rows, *rows[::2], (1, None, "of no post", "good")])

    def annotate(text):
        return (
            " ".join(REFERENCE_CLEANER.words(text)),
            REFERENCE_CLEANER.words(text),
            REFERENCE_CLEANER.sentiment(text),
        )

    cleaned_df = clean_threads(
        threads_df, TextCleaner(*dictionaries, max_shipped_entries)
    )
    assert_same_rows(
        cleaned_df, [(*row, *annotate(row[2]), *annotate(row[3])) for row in rows]
    )


def test_sentiment_requires_lexicon(table, dictionaries):
    with pytest.raises(ValueError, match="lexicon"):
        TextCleaner(*dictionaries[:2]).annotate(
            table("text string", []), "text", sentiment="mood"
        )


def test_tag_topics_uses_leftmost_whole_word_match(table):
    expected = [
        ("then beta ray then alpha", "Beta Ray", 2),
        ("alphabet xmen", "x-men", 2),
        ("alphabet beta", None, None),
        ("", None, None),
    ]
    texts_df = table("text string", [row[:1] for row in expected])
    assert_same_rows(
        tag_topics(texts_df, "text", ["alpha", "Beta Ray", "x-men"]), expected
    )
