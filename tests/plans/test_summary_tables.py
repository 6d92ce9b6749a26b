"""Tests for summary table contents and the number of scans of the enriched table."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.folders import write_tables
from tests.traffic import collect_stage_metrics
from threadlens.operators import quotes, summaries
from threadlens.plans import stages
from threadlens.sources.outputs import OutputStore
from threadlens.workspace import get_shared_folder


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (stages.run_all_stages, "awkward_dir"),
        (stages.run_all_stages, "empty_dir"),
        (stages.enrich_threads, "awkward_dir"),
    ],
)
def test_summaries_match_enriched_table(spark, request, tmp_path, job, tables):
    scratch_entries = get_shared_folder(spark).names()
    job(spark, request.getfixturevalue(tables), tmp_path)
    assert get_shared_folder(spark).names() == scratch_entries

    outputs = OutputStore(spark, tmp_path)
    enriched = outputs.table("enriched").read()
    hourly = summaries.aggregate_sentiment(
        enriched, "comment_hour", "comment_sentiment"
    )
    expected = {
        "length_distribution": summaries.length_distribution(enriched),
        "price_series": quotes.price_series(enriched),
        "sentiment_by_weekday": summaries.sentiment_by_weekday(enriched),
        "sentiment_by_hour": hourly,
        "sentiment_by_daypart": summaries.sentiment_by_daypart(hourly),
    }
    for name, expected_df in expected.items():
        output_df = outputs.table(name).read()
        assert output_df.dtypes == expected_df.dtypes
        assert_same_rows(output_df, expected_df.collect())


def test_summaries_share_one_scan_and_are_skipped_on_rerun(
    spark, tmp_path, monkeypatch
):
    n_rows, ts = 500, "2023-03-07 10:00:00"
    rows = [(n, n % 5, "good", 1, ts, "Tue", 4, "bad", 1, ts, 3) for n in range(n_rows)]
    data_dir = write_tables(
        tmp_path / "in", threads=rows, daily_quotes=[("3/7/23", 5.0, 6.0, 7)]
    )

    def run_pipeline():
        stages.run_all_stages(spark, data_dir, tmp_path / "out")

    def fail_stage(_):
        raise RuntimeError("stopped before the reports")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(stages, "_daily_totals", fail_stage)
        run_pipeline()

    # One scan computes the daily totals; the other computes all the summaries.
    assert (
        sum(
            stage.rows_read == n_rows
            for stage in collect_stage_metrics(spark, run_pipeline)
        )
        == 2
    )
    assert (
        sum(
            stage.rows_read == n_rows
            for stage in collect_stage_metrics(spark, run_pipeline)
        )
        == 0
    )
