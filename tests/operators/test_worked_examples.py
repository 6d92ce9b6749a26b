"""Tests for operators against hand-computed results. All posts and records are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, get_physical_plan
from threadlens.operators import quotes, topic_stats, trend
from threadlens.operators.rows import deduplicate_keep_first
from threadlens.operators.threads import to_thread_schema, build_threads
from threadlens.sources.export_records import parse_records
from threadlens.sources.schemas import INPUT_SCHEMAS, THREADS_SCHEMA


def test_parse_records_reports_first_matching_rejection_reason(table):
    expected = [
        ('0,7.0," a ""b"",\n"', 7, ' a "b",\n', None),
        ('0,-7,""', -7, None, None),
        ("0,,NA", None, "NA", "missing_id"),
    ]
    rejected = {
        "": "empty",
        '0,x,"cut': "quoting",
        "0,x": "field_count",
        "0,7.5,a": "integer",
    }
    texts = [*(text for text, *_ in expected), *rejected]
    records = table("name string, text string", zip(texts, texts))
    parsed = parse_records(
        records, "text", StructType.fromDDL("id int, body string"), ["id"]
    )
    rows = parsed.collect()
    assert_same_rows([row for row in rows if row.name not in rejected], expected)
    assert {row.name: row.reason for row in rows if row.name in rejected} == rejected


def test_parse_quotes_keeps_highest_volume_quote_per_day(table):
    rows = [
        ("3/7/23", 5.0, 6.0, 10),
        ("03/07/23", 1.0, math.nan, 20),
        ("3/7/23", 9.0, 9.0, None),
        ("2/30/23", 1.0, 1.0, 1),
        ("12/1/24", math.inf, 2.0, None),
    ]
    parsed = quotes.parse_quotes(table(INPUT_SCHEMAS["daily_quotes"].toDDL(), rows))
    expected = [(date(2023, 3, 7), 1.0, None, 20), (date(2024, 12, 1), None, 2.0, None)]
    assert_same_rows(parsed, expected)


def test_build_threads_joins_latest_post_and_comment_records(spark):
    early = datetime(2023, 3, 12, 2, 30, 5, 999_999)
    late = datetime(2023, 3, 14)
    posts = [
        (1, "films", None, "old", "text", 1, early, early),
        (1, "films", None, "Né", "", 2, early, late),
        (2, "films", None, "no comments", None, 3, early, early),
    ]
    comments = [
        (7, 1, "other", None, "first", 4, None, early),
        *[(7, 1, "other", None, "🎬!", 5, None, late)] * 2,
        (8, 9, "films", None, "no post", 6, late, late),
    ]
    joined = build_threads(
        spark.createDataFrame(posts, INPUT_SCHEMAS["submissions"]),
        spark.createDataFrame(comments, INPUT_SCHEMAS["post_comments"]),
    )
    assert_same_rows(
        joined, [(7, 1, "films", "Né", 2, early, "Sun", 2, "🎬!", 5, None, 2)]
    )
    threads = to_thread_schema(joined)
    assert threads.schema.simpleString() == THREADS_SCHEMA.simpleString()
    assert_same_rows(
        threads, [(7, 1, "Né", 2, "2023-03-12 02:30:05", "Sun", 2, "🎬!", 5, None, 2)]
    )


def test_deduplicate_keep_first_aggregates_before_sorting(table):
    rows = [
        (5, "a", 1),
        (3, "a", 1),
        (4, "a", 2),
        (9, None, 3),
        (2, "A", 4),
        (2, "A", 4),
    ]
    deduplicated = deduplicate_keep_first(
        table("id int, text string, score int", rows), ["text"], "id"
    )
    plan = get_physical_plan(deduplicated)
    assert plan.rindex("Sort") < plan.index("HashAggregate")
    assert_same_rows(deduplicated, [(3, "a", 1), (9, None, 3), (2, "A", 4)])


def test_analytical_table_combines_group_averages_with_daily_counts(table):
    schema = (
        "comment_id int, trade_date int, comment_score int, submission_weekday string, "
        "comment_sentiment string, volume int, stock_trend string, "
        "submission_sentiment string, submission_length int, score int"
    )
    group, same_day = ((7, score, "Tue", "neutral", 100, "up") for score in (1, 2))
    next_day = (8, 1, "Wed", "neutral", 50, "down")
    rows = [
        *[(1, *group, "positive", 10, 1)] * 2,
        (2, *group, "negative", 20, 4),
        (3, *same_day, "positive", 5, 0),
        (4, *next_day, "neutral", 6, 3),
    ]
    assert_same_rows(
        trend.build_analytical_table(table(schema, rows)),
        [
            (*group, 1, 0, 2, 15, 2.5),
            (*same_day, 1, 0, 2, 5, 0),
            (*next_day, 0, 1, 0, 6, 3),
        ],
    )


def test_relevance_balances_term_probability_and_lift(table):
    counts = [("x", "common", 3), ("x", "own", 2), ("y", "common", 15)]
    topic_terms = table("topic string, term string, n_occurrences int", counts)
    top_terms = topic_stats.rank_relevant_terms(topic_terms, n=1).filter("topic = 'x'")
    assert_same_rows(
        top_terms.select("lambda_percent", "term", "phi", "relevance", "prevalence"),
        [
            (100, "common", 0.6, math.log(0.6), 0.25),
            (60, "own", 0.4, 0.6 * math.log(0.4) + 0.4 * math.log(4), 0.25),
        ],
    )
