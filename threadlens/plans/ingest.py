"""Ingestion jobs that parse raw exports and downloads into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import quotes
from threadlens.operators.rows import unnest
from threadlens.operators.threads import clean_threads
from threadlens.plans.inputs import build_sentiment_cleaner
from threadlens.sources.csv_files import csv_to_parquet, to_indexed_layout
from threadlens.sources.export_records import (
    THREAD_ID_COLUMNS,
    get_valid_threads,
    parse_records,
)
from threadlens.sources.outputs import OutputStore
from threadlens.sources.schemas import CLEANED_THREADS_SCHEMA, THREADS_SCHEMA
from threadlens.sources.tables import TableCatalog
from threadlens.workspace import materialize, drop_materialized


def ingest_thread_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid, deduplicated export records to ``threads`` and quarantine invalid ones.

    A record is rejected, never repaired, if it is empty or has malformed quoting, the wrong field
    count, an invalid integer or a missing id. The text jobs read the result from ``out_dir``.
    """
    records = materialize(_parse_exports(TableCatalog(spark, data_dir)))
    written = OutputStore(spark, out_dir).write_all(
        threads=get_valid_threads(records).distinct(),
        quarantine=_get_rejected_records(records),
    )
    drop_materialized(records)
    return written["threads"]


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records that fail validation, with the rejection reason."""
    return _get_rejected_records(_parse_exports(TableCatalog(spark, data_dir)))


def load_daily_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the studio's stock quotes, one row per trading day, and report invalid dates.

    Dates are parsed as month/day/two-digit year. Each day is deduplicated to the row with the
    highest volume, and non-finite prices become null.
    """
    raw_quotes = TableCatalog(spark, data_dir).read("daily_quotes")
    written = OutputStore(spark, out_dir).write_all(
        quotes=quotes.parse_quotes(raw_quotes),
        quote_problems=quotes.count_invalid_dates(raw_quotes),
    )
    return written["quotes"]


def convert_cleaned_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned corpus as indexed CSV and convert the export to typed Parquet.

    Returns the main columns of the Parquet table and the sizes of its parsed word arrays. Raises
    ``FileExistsError`` if ``out_dir`` already contains a conversion. The CSV files are gzipped
    because every comment row includes three versions of the post text.
    """
    tables = TableCatalog(spark, data_dir)
    outputs = OutputStore(spark, out_dir)
    target = outputs.folder / "cleaned.parquet"
    if target.exists():
        raise FileExistsError(target.path)
    cleaned = clean_threads(tables.read("threads"), build_sentiment_cleaner(tables))
    csv_path = outputs.write_csv(
        "cleaned_csv", to_indexed_layout(cleaned), compressed=True
    )
    return csv_to_parquet(spark, csv_path, target.path, CLEANED_THREADS_SCHEMA).select(
        "comment_id",
        "content",
        "score",
        "comment_body",
        "comment_length",
        "cleaned_comment",
        "submission_sentiment",
        F.size("submission_words").alias("n_submission_words"),
        F.size("comment_words").alias("n_comment_words"),
    )


def unnest_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode rater annotations into one row each, keeping unannotated posts.

    ``annotation_no`` starts at 1. A post without annotations gets one row, numbered 0.
    """
    labels = (
        TableCatalog(spark, data_dir)
        .read("post_labels")
        .select("submission_id", "annotations")
    )
    return unnest(labels, "annotations", "annotation_no")


def _parse_exports(tables: TableCatalog) -> DataFrame:
    records = tables.read("thread_exports").filter(F.col("record_no") != 0)
    return parse_records(
        records, "csv_text", THREADS_SCHEMA, required=THREAD_ID_COLUMNS
    )


def _get_rejected_records(records: DataFrame) -> DataFrame:
    rejected = records.filter(F.col("reason").isNotNull())
    return rejected.select("record_id", "file_name", "record_no", "reason")
