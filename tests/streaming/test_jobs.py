"""Streaming jobs match the batch result after incremental input, failures and restarts."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.compare import assert_matches_sql
from tests.folders import add_file, write_tables
from threadlens.folders import Folder, ManagedFolder
from threadlens.operators.cleaning import TextCleaner
from threadlens.plans import inputs
from threadlens.sources.schemas import INPUT_SCHEMAS
from threadlens.sources.stored import KeyedTable
from threadlens.streaming import jobs, sql
from threadlens.streaming.pairs import CommentPairsTable, union_posts_and_comments

EXPECTED_SQL_BY_JOB = {
    jobs.stream_clean_comments: sql.CLEANED_COMMENTS_SQL,
    jobs.stream_hourly_sentiment: sql.HOURLY_SENTIMENT_SQL,
    jobs.stream_daily_sentiment_prices: sql.DAILY_SENTIMENT_PRICES_SQL,
    jobs.stream_community_counts: sql.COMMUNITY_COUNTS_SQL,
    jobs.stream_pair_comments: sql.COMMENT_PAIRS_SQL,
    jobs.stream_price_trend: sql.LATEST_PRICES_SQL,
}
STREAMING_TABLES = ("threads", "submissions", "post_comments", "price_history")


@pytest.fixture
def landing(tmp_path):
    """Landing directory of edge-case data, with every other row of each streaming table."""
    rows = awkward.tables()
    return write_tables(
        tmp_path / "in", **rows | {name: rows[name][::2] for name in STREAMING_TABLES}
    )


def add_remaining_files(landing: str) -> None:
    rows = awkward.tables()
    for name in STREAMING_TABLES:
        add_file(landing, name, rows[name][1::4])
        add_file(landing, name, rows[name][3::4])


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_restarted_stream_handles_late_and_duplicate_rows(
    spark, landing, tmp_path, job
):
    initial_df = job(spark, landing, tmp_path / "out")
    assert_matches_sql(initial_df, EXPECTED_SQL_BY_JOB[job], landing)
    add_remaining_files(landing)
    final_df = job(spark, landing, tmp_path / "out", files_per_batch=1)
    assert_matches_sql(final_df, EXPECTED_SQL_BY_JOB[job], landing)


@pytest.mark.parametrize(
    "job",
    [jobs.stream_community_counts, jobs.stream_pair_comments, jobs.stream_price_trend],
)
def test_replay_is_idempotent_after_upsert_crash(
    spark, landing, tmp_path, monkeypatch, job
):
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, df):
        original_upsert(table, df)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        job(spark, landing, tmp_path / "out")
    add_remaining_files(landing)
    assert_matches_sql(
        job(spark, landing, tmp_path / "out"), EXPECTED_SQL_BY_JOB[job], landing
    )


@pytest.mark.parametrize("renamed", [False, True])
def test_replay_is_idempotent_after_append_crash(
    spark, landing, tmp_path, monkeypatch, renamed
):
    job = jobs.stream_clean_comments
    original_rename = ManagedFolder.rename

    def crash_on_rename(source, target):
        if renamed:
            original_rename(source, target)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(ManagedFolder, "rename", crash_on_rename)
        job(spark, landing, tmp_path / "out")
    add_remaining_files(landing)
    assert_matches_sql(
        job(spark, landing, tmp_path / "out"), EXPECTED_SQL_BY_JOB[job], landing
    )


@pytest.mark.parametrize("job", list(EXPECTED_SQL_BY_JOB)[:3])
def test_streams_fall_back_to_join_for_large_dictionaries(
    spark, landing, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        inputs, "TextCleaner", partial(TextCleaner, max_shipped_entries=5)
    )
    job(spark, landing, tmp_path / "out")
    add_remaining_files(landing)
    assert_matches_sql(
        job(spark, landing, tmp_path / "out"), EXPECTED_SQL_BY_JOB[job], landing
    )


def test_pairs_upsert_prunes_unaffected_partitions(spark, tmp_path):
    def make_batch(post_ids, comment_ids, day):
        timestamp = datetime(2023, 4, day)
        posts = [
            (n, "films", None, None, None, day, timestamp, timestamp) for n in post_ids
        ]
        comments = [
            (n, n, "films", None, None, 0, timestamp, timestamp) for n in comment_ids
        ]
        return union_posts_and_comments(
            spark.createDataFrame(posts, INPUT_SCHEMAS["submissions"]),
            spark.createDataFrame(comments, INPUT_SCHEMAS["post_comments"]),
        )

    pairs = CommentPairsTable(Folder(spark, str(tmp_path)))
    old_id = 1
    recent_id = 5_000_000
    pairs.upsert(make_batch([old_id, recent_id], [old_id, recent_id], day=1))
    contents = {
        path: path.read_bytes() for path in tmp_path.glob("*/*/part=0/*.parquet")
    }
    for path in contents:
        path.write_bytes(b"deliberately corrupted, so that reading it would fail")
    pairs.upsert(make_batch([recent_id], [], day=2))
    for path, content in contents.items():
        path.write_bytes(content)
    assert len(contents) == 2
    assert sorted(pairs.read().select("comment_id", "score").collect()) == [
        (old_id, 1),
        (recent_id, 2),
    ]


def test_supports_single_file_input_table(spark, small_dir):
    assert_matches_sql(
        jobs.stream_price_trend(spark, small_dir), sql.LATEST_PRICES_SQL, small_dir
    )


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_empty_input_returns_empty_table(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
