"""Test column expressions against hand-computed values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_TIMESTAMPS, DST_GAP_TIME
from threadlens.functions import numbers, sentiment, text, times


@pytest.fixture
def applied(table):
    """Return a helper that evaluates a single-column expression, preserving input order."""

    def evaluate(expression, data_type, values):
        df = table(f"n int, x {data_type}", enumerate(values)).select(
            "n", expression(F.col("x"))
        )
        return [value for _, value in sorted(df.collect())]

    return evaluate


def test_sentences_split_only_on_punctuation_followed_by_whitespace(applied):
    texts = ["Dr. No! Why?Because\nof it. ", "3.5 stars", " \n", None]
    expected = [["Dr.", "No!", "Why?Because\nof it."], ["3.5 stars"], [], None]
    assert applied(text.sentences, "string", texts) == expected


def test_long_sentence_is_not_split(applied):
    sentence = " ".join(["word"] * 100_000)
    assert applied(text.sentences, "string", [sentence]) == [[sentence]]


def test_keyword_flag_matches_substrings_ignoring_ascii_case(applied):
    texts = ["TeleVISION", "radio", None, "c++ rules", "vİsion"]
    flags = applied(lambda x: text.keyword_flag(x, ["vision", "c++"]), "string", texts)
    assert flags == [1, 0, 0, 1, 0]


def test_bigrams_pair_adjacent_tokens_in_order(applied):
    token_lists = [["a", "b", "c"], ["a"], []]
    assert applied(text.bigrams, "array<string>", token_lists) == [
        ["a b", "b c"],
        [],
        [],
    ]


def test_parse_event_time_accepts_only_valid_timestamps_in_exact_format(applied):
    parsed = applied(
        times.parse_event_time, "string", [str(DST_GAP_TIME), *INVALID_TIMESTAMPS]
    )
    assert parsed == [DST_GAP_TIME] + [None] * len(INVALID_TIMESTAMPS)


def test_truncate_to_hour_ignores_session_time_zone(applied):
    assert applied(times.truncate_to_hour, "timestamp_ntz", [DST_GAP_TIME]) == [
        datetime(2023, 3, 12, 2)
    ]


def test_parse_quote_date_maps_two_digit_years_to_2000s(applied):
    texts = ["1/4/21", "01/04/21", "12/31/99", "2/29/23", "Total"]
    expected = [date(2021, 1, 4), date(2021, 1, 4), date(2099, 12, 31), None, None]
    assert applied(times.parse_quote_date, "string", texts) == expected


def test_daypart_changes_after_hours_6_12_and_18(applied):
    expected = [
        "night",
        "morning",
        "morning",
        "afternoon",
        "afternoon",
        "evening",
        None,
    ]
    assert applied(times.daypart, "int", [6, 7, 12, 13, 18, 19, None]) == expected


def test_null_nan_and_infinity_are_not_finite(applied):
    values = [1e308, None, math.nan, -math.inf]
    assert applied(numbers.is_finite, "double", values) == [True, False, False, False]


def test_predicted_class_returns_first_class_on_tie(applied):
    probs = [[0.4, 0.4, 0.2], [0.2, 0.4, 0.4], [0.0, 0.0, 0.1]]
    assert applied(sentiment.predicted_class, "array<double>", probs) == list(
        sentiment.CLASSES
    )
