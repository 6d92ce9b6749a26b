"""Incremental jobs that upsert new batches and backfill late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.times import year_month
from threadlens.operators import quotes
from threadlens.operators.quotes import QUOTE_COLUMNS
from threadlens.plans.inputs import load_studio_quotes
from threadlens.sources.outputs import OutputStore
from threadlens.sources.stored import KeyedTable, PartitionedTable, id_range_partition
from threadlens.sources.tables import TableCatalog


def upsert_submissions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert the batch in ``data_dir`` into the current posts table in ``out_dir``.

    The latest snapshot of each post is kept, so batches can arrive out of order or be replayed.
    """
    posts = current_posts(OutputStore(spark, out_dir))
    posts.upsert(TableCatalog(spark, data_dir).read("submissions"))
    return posts.read()


def backfill_late_quotes(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge quotes from ``data_dir`` into the priced table in ``out_dir``, creating it if needed."""
    tables = TableCatalog(spark, data_dir)
    priced_table = PricedThreadsTable(OutputStore(spark, out_dir))
    if priced_table.exists():
        priced_table.backfill(load_studio_quotes(tables))
    else:
        priced_table.start(tables.read("threads"), load_studio_quotes(tables))
    return priced_table.read()


def current_posts(outputs: OutputStore) -> KeyedTable:
    """Return the table that holds the latest snapshot of each post."""
    folder = outputs.folder / "current_posts"
    partition_expr = id_range_partition(F.col("submission_id"))
    return KeyedTable(folder, ["submission_id"], partition_expr, ["retrieved_at"])


class PricedThreadsTable(PartitionedTable):
    """Thread rows joined to daily quotes, partitioned by month to limit backfill rewrites."""

    def __init__(self, outputs: OutputStore) -> None:
        super().__init__(
            outputs.folder / "priced_by_month", year_month(F.col("new_date"))
        )

    def start(self, threads: DataFrame, parsed_quotes: DataFrame) -> None:
        """Initialise the table with deduplicated thread rows joined to the available quotes."""
        priced = quotes.join_quotes(
            quotes.with_post_date(threads.distinct()), parsed_quotes
        )
        self.replace(priced.withColumn("backfilled", F.lit(False)))

    def backfill(self, late_quotes: DataFrame) -> None:
        """Apply late-arriving quotes to rows with a matching date and set ``backfilled``."""
        # Parsed quote dates span at most a century, so this collects at most 1,200 months.
        months = late_quotes.agg(
            F.collect_set(year_month(F.col("trade_date")))
        ).first()[0]
        existing = self.read(partitions=months)
        with_old_quotes = existing.withColumn("_known", F.struct(*QUOTE_COLUMNS)).drop(
            *QUOTE_COLUMNS
        )
        has_late_quote = F.col("trade_date").isNotNull()
        merged_cols = {
            c: F.when(has_late_quote, F.col(c)).otherwise(F.col("_known")[c])
            for c in QUOTE_COLUMNS
        }
        merged_cols["backfilled"] = has_late_quote | F.col("backfilled")
        updated = quotes.join_quotes(with_old_quotes, late_quotes).withColumns(
            merged_cols
        )
        self.replace_partitions(updated.select(*existing.columns))
