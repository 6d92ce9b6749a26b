"""Tests for running jobs from the CLI, resuming failed runs and updating outputs incrementally."""

from __future__ import annotations

import csv
import gzip
import logging
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_output_table,
    run_sql,
)
from tests.folders import write_tables
from tests.traffic import get_shuffle_file_sizes, collect_stage_metrics
from threadlens import cli
from threadlens.operators.quotes import QUOTE_COLUMNS
from threadlens.plans import direction, ingest, stages, updates
from threadlens.plans.sql import statement
from threadlens.sources.outputs import OutputStore
from threadlens.sources.schemas import THREADS_SCHEMA


def test_failed_run_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch, caplog
):
    command = ["run_all_stages", awkward_dir, str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        failing_col = F.raise_error("power cut").cast("int")
        patch.setattr(
            stages, "enrich", lambda df, *_: df.withColumn("is_movie", failing_col)
        )
        cli.main(command)

    with caplog.at_level(logging.INFO, "threadlens"):
        cli.main(command)
    skipped = {
        record.args[0] for record in caplog.records if record.msg.startswith("Skipping")
    }
    assert skipped == {"cleaned", "quotes", "quote_problems", "priced"}
    outputs = OutputStore(spark, tmp_path)
    totals = outputs.table("daily_totals").read()
    assert_matches_sql(totals, statement("run_all_stages"), awkward_dir)
    for name in ("length_distribution", "sentiment_by_weekday"):
        assert_matches_sql(outputs.table(name).read(), statement(name), awkward_dir)
    series = outputs.table("price_series").read()
    assert_matches_sql(series, statement("discussed_price_series"), awkward_dir)


@pytest.mark.parametrize("loader", ["ingest_thread_exports"])
def test_pipeline_runs_on_loader_output(spark, awkward_dir, tmp_path, loader):
    ingest_dir = str(tmp_path / "loaded")
    out_dir = tmp_path / "results"
    cli.main([loader, awkward_dir, ingest_dir])
    cli.main(["run_all_stages", awkward_dir, str(out_dir), "--prefer", ingest_dir])
    daily_counts = (
        OutputStore(spark, out_dir)
        .table("daily_totals")
        .read()
        .select("new_date", "n_rows")
    )
    dates_sql = f"SELECT try_cast(timestamp_init AS DATE) FROM ({statement(loader)})"
    _, rows = run_sql(dates_sql, awkward_dir)
    assert rows and dict(daily_counts.collect()) == Counter(day for (day,) in rows)


def test_user_csv_files_are_labelled_and_joined_to_prices(spark, awkward_dir, tmp_path):
    threads_dir = tmp_path / "threads"
    quotes_path = tmp_path / "quotes.csv"
    header = ",".join(["", *THREADS_SCHEMA.names])
    # These posts and the malformed records are synthetic test data.
    record = '1,2," Loved ""it"",\r\nso \\",3.0,2023-03-07 10:00:00,Tue,4,bad,-5,,6'
    contents = {
        threads_dir / "a.csv": f"{header}\n0,{record}\n1,3,4\n",
        threads_dir
        / "b.csv": f"{header}\n9,{record}\n1,1,5,,,,,,,,,\n2,x,5,,,,,,,,,\n",
        quotes_path: "Date,High,Open,Close,Volume\r\n3/7/23,9,7.5,8,100\r\nTotal,,,,\r\n",
    }
    threads_dir.mkdir()
    for path, content in contents.items():
        path.write_bytes(content.encode())

    options = ["--threads-csv", str(threads_dir), "--quotes-csv", str(quotes_path)]
    cli.main(
        ["label_and_price_csv_files", awkward_dir, str(tmp_path / "out"), *options]
    )
    priced = OutputStore(spark, tmp_path / "out").table("priced").read()
    assert_same_rows(
        priced.select(
            "submission_id", "content", "score", "submission_sentiment", "open_price"
        ),
        [
            (2, ' Loved "it",\r\nso \\', 3, "positive", 7.5),
            (5, None, None, "neutral", None),
        ],
    )
    rejected = read_output_table(spark, tmp_path / "out", "quarantine").sort_values(
        "reason"
    )
    assert rejected[["record", "reason"]].to_numpy().tolist() == [
        ["1,3,4", "field_count"],
        ["x,5,,,,,,,,,", "integer"],
    ]


@pytest.mark.parametrize(
    ("job", "name", "stated_by"),
    [
        ("ingest_thread_exports", "quarantine", "rejected_export_records"),
        ("top_words_report", "top_tfidf_terms", "top_tfidf_terms"),
        ("top_words_report", "term_statistics", "term_vocabulary"),
    ],
)
def test_side_outputs_match_reference_sql(
    spark, awkward_dir, tmp_path, job, name, stated_by
):
    cli.discover_jobs()[job](spark, awkward_dir, tmp_path)
    output_df = OutputStore(spark, tmp_path).table(name).read().drop("n_texts")
    expected_sql = (
        f"SELECT {', '.join(output_df.columns)} FROM ({statement(stated_by)})"
    )
    assert_matches_sql(output_df, expected_sql, awkward_dir)


def test_one_hot_encoding_handles_high_cardinality_invalid_weekdays(spark, tmp_path):
    days = [7, *[8, 9] * 1000, 10]
    timestamps = (f"2023-03-{day:02d} 10:00:00" for day in days)
    rows = [
        (n, n, "good", 1, ts, f"junk{n}", 4, "bad", n % 7, ts, 3)
        for n, ts in enumerate(timestamps)
    ]
    quotes = [(f"3/{day}/23", 5.0 + day % 2, 5.0, day) for day in set(days)]
    data_dir = write_tables(tmp_path, threads=rows, daily_quotes=quotes)
    correlations = direction.trend_feature_correlation(spark, data_dir)
    assert_matches_sql(correlations, statement("trend_feature_correlation"), data_dir)

    scored = direction.score_with_saved_forest(spark, data_dir).toPandas()
    assert len(scored) == 2001 and (scored.p_up == scored.p_up_before_save).all()
    train_weekdays = sorted(scored[scored.side == "train"].submission_weekday)
    nonzero_features = direction.encode_trend_features(spark, data_dir).where(
        "feature_value <> 0"
    )
    days = nonzero_features.where("feature LIKE 'weekday%'").select(
        "slot", "submission_weekday", "feature"
    )
    assert len(train_weekdays) == 2000
    assert_same_rows(
        days,
        [(n, day, f"weekday_{day}") for n, day in enumerate(train_weekdays[:-1], 1)],
    )


def test_invalid_input_schema_fails_before_any_write(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "in")
    out_dir = tmp_path / "out"
    pq.write_table(
        pa.table({"word": [1]}), next(Path(data_dir).glob("lexicon.parquet/*"))
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(["run_all_stages", data_dir, str(out_dir)])
    assert "lexicon.weight should be int but is missing" in capsys.readouterr().err
    assert not out_dir.exists()


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_documentation_lists_every_job():
    text = (Path(__file__).parents[2] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(
        cli.discover_jobs()
    )


def test_invalid_quote_dates_are_reported(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", daily_quotes=[("3/7/23",), ("Total",), (None,)]
    )
    ingest.load_daily_quotes(spark, data_dir, tmp_path)
    assert read_output_table(spark, tmp_path, "quote_problems").to_numpy().tolist() == [
        [3, 2]
    ]


def test_conversion_does_not_overwrite_existing_corpus(spark, empty_dir, tmp_path):
    ingest.convert_cleaned_corpus(spark, empty_dir, tmp_path)
    with pytest.raises(FileExistsError):
        ingest.convert_cleaned_corpus(spark, empty_dir, tmp_path)


def test_csv_export_compresses_repeated_post_text(spark, tmp_path):
    post = " ".join(f"word{a}{b}" for a in "abcdefghij" for b in "klmnopqrst")
    data_dir = write_tables(tmp_path / "in", threads=[(n, 1, post) for n in range(500)])
    converted = ingest.convert_cleaned_corpus(spark, data_dir, tmp_path / "out")
    restored = converted.select("comment_id", "content", "n_submission_words")
    assert_same_rows(restored, [(n, post, 100) for n in range(500)])

    part_files = list((tmp_path / "out" / "cleaned_csv").rglob("part-*"))
    contents = []
    assert sum(path.stat().st_size for path in part_files) < 500 * len(post) / 5
    for path in part_files:
        with gzip.open(path, "rt", newline="") as file:
            contents += [record["content"] for record in csv.DictReader(file)]
    assert contents == [post] * 500


def test_conversion_scans_threads_once_for_posts_and_once_for_comments(spark, tmp_path):
    rows = [(n, n % 5, "good") for n in range(200)] * 2
    data_dir = write_tables(tmp_path / "in", threads=rows)
    metrics = collect_stage_metrics(
        spark, lambda: ingest.convert_cleaned_corpus(spark, data_dir, tmp_path / "out")
    )
    assert sum(stage.rows_read == len(rows) for stage in metrics) == 2
    assert sum(stage.bytes_fetched for stage in metrics) <= sum(
        stage.bytes_shuffled for stage in metrics
    )


def test_conversion_cleans_up_shuffle_files(spark, awkward_dir, tmp_path):
    sizes_before = get_shuffle_file_sizes(spark)
    assert ingest.convert_cleaned_corpus(spark, awkward_dir, tmp_path).collect()
    assert get_shuffle_file_sizes(spark).keys() <= sizes_before.keys()


def test_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    rows = awkward.tables()["submissions"]
    batch_dirs = [
        write_tables(tmp_path / f"in{n}", submissions=rows[n::3]) for n in range(3)
    ]
    for batch_index in (2, 0, 1, 2):
        posts = updates.upsert_submissions(
            spark, batch_dirs[batch_index], tmp_path / "out"
        )
    assert_matches_sql(posts, statement("latest_submissions"), awkward_dir)


def test_late_quote_backfill_matches_full_run(spark, awkward_dir, tmp_path):
    tables = awkward.tables()
    march_quotes = [
        row for row in tables["daily_quotes"] if str(row[0]).startswith(("3/", "03/"))
    ]
    other_quotes = [row for row in tables["daily_quotes"] if row not in march_quotes]
    initial_dir = write_tables(
        tmp_path / "early", threads=tables["threads"], daily_quotes=other_quotes
    )
    late_dir = write_tables(tmp_path / "late", daily_quotes=march_quotes)
    for data_dir in (initial_dir, late_dir, late_dir):
        priced = updates.backfill_late_quotes(spark, data_dir, tmp_path / "out")

    prices = priced.select("comment_id", "submission_id", "new_date", *QUOTE_COLUMNS)
    assert_matches_sql(prices, statement("attach_share_prices"), awkward_dir)
    for day, backfilled in priced.select("trade_date", "backfilled").collect():
        assert backfilled == (day is not None and day.month == 3)
