"""Tests for CSV read/write round trips."""

from __future__ import annotations

import csv

import pytest
from pyspark.errors import AnalysisException

from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import assert_same_rows
from threadlens.sources import csv_files


@pytest.mark.parametrize("header", [True, False])
def test_round_trip_preserves_edge_case_text(spark, table, tmp_path, header):
    texts, path = [
        *EDGE_CASE_TEXTS,
        "\r",
        "\n\n",
        '""',
        "# no comment",
        "x" * 100_000,
    ], str(tmp_path / "csv")
    df = table("a string, b string", zip(texts, texts))
    csv_files.write_csv(df.repartition(len(texts)), path, header)
    expected = [(text or None, text or None) for text in texts]
    assert_same_rows(csv_files.read_csv(spark, path, df.schema, header), expected)


def test_indexed_layout_writes_unnamed_index_and_list_literals(table, tmp_path):
    df = table(
        "text string, words array<string>", [('a "b"\nc', ["one", "two"]), (None, [])]
    )
    csv_files.write_csv(
        csv_files.to_indexed_layout(df.coalesce(1)), str(tmp_path / "csv")
    )
    with next(tmp_path.glob("csv/*.csv")).open(newline="") as file:
        records = list(csv.reader(file))
    assert records == [
        ["", "text", "words"],
        ["0", 'a "b"\nc', "['one', 'two']"],
        ["1", "", "[]"],
    ]


def test_csv_to_parquet_parses_arrays_and_fails_if_target_exists(
    spark, table, tmp_path
):
    source = tmp_path / "export.csv"
    target = str(tmp_path / "typed")
    source.write_text(",n,words\n0,7,\"['café', 'null']\"\n1,,[]\n", encoding="utf-8")
    schema = table("n int, words array<string>", []).schema
    converted = csv_files.csv_to_parquet(spark, str(source), target, schema)
    assert_same_rows(converted, [(7, ["café", "null"]), (None, [])])
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.csv_to_parquet(spark, str(source), target, schema)


def test_read_csv_supports_crlf_line_endings(spark, tmp_path):
    source = tmp_path / "quotes.csv"
    source.write_bytes(b"day,volume\r\n1/4/21,13\r\n")
    quotes = csv_files.read_csv(
        spark, str(source), "day string, volume int", line_end="\r\n"
    )
    assert_same_rows(quotes, [("1/4/21", 13)])


def test_read_csv_infers_schema_only_with_header(spark, tmp_path):
    source = tmp_path / "scores.csv"
    source.write_text('text,score\n"two\nlines",7\n', encoding="utf-8")
    assert_same_rows(csv_files.read_csv(spark, str(source)), [("two\nlines", 7)])
    untyped_df = csv_files.read_csv(spark, str(source), header=False)
    assert_same_rows(untyped_df, [("text", "score"), ("two\nlines", "7")])


def test_drops_index_columns_from_repeated_exports(table):
    df = table("_c0 int, `Unnamed: 0` int, `Unnamed: 0.1` int, score int", [])
    assert csv_files.drop_index_columns(df).columns == ["score"]
