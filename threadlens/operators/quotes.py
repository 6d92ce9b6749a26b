"""Parse daily quotes for a single stock and join them to discussion threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.numbers import finite_or_null
from threadlens.functions.times import parse_event_date, parse_quote_date
from threadlens.operators.rows import last_per_key

QUOTE_COLUMNS = ("trade_date", "open_price", "volume")


def parse_quotes(raw_df: DataFrame) -> DataFrame:
    """Parse quotes, keeping one row per valid date: highest volume, then open, then close."""
    parsed_df = raw_df.select(
        parse_quote_date(F.col("quote_date")).alias("trade_date"),
        finite_or_null(F.col("open_price")).alias("open_price"),
        finite_or_null(F.col("close_price")).alias("close_price"),
        "volume",
    )
    valid_df = parsed_df.filter(F.col("trade_date").isNotNull())
    return last_per_key(
        valid_df, ["trade_date"], ["volume", "open_price", "close_price"]
    )


def count_invalid_dates(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the number of rows with an invalid date."""
    n_invalid = F.count_if(parse_quote_date(F.col("quote_date")).isNull())
    return raw_df.agg(F.count("*").alias("n_rows"), n_invalid.alias("n_invalid_dates"))


def with_post_date(threads_df: DataFrame) -> DataFrame:
    """Add the post date as ``new_date``, or null if the timestamp cannot be parsed."""
    return threads_df.withColumn("new_date", parse_event_date(F.col("timestamp_init")))


def join_quotes(
    df: DataFrame, quotes_df: DataFrame, date_col: str = "new_date"
) -> DataFrame:
    """Left join the ``QUOTE_COLUMNS`` on ``date_col``. They are null for dates without a quote.

    ``quotes_df`` comes from ``parse_quotes``, so it has at most one row per day over a century:
    36,525 small rows, regardless of input size. Broadcasting it avoids shuffling ``df``, so dates
    with many posts do not cause skew.
    """
    broadcast_df = F.broadcast(quotes_df.select(*QUOTE_COLUMNS))
    return df.join(broadcast_df, F.col(date_col) == F.col("trade_date"), "left")


def price_series(joined_df: DataFrame) -> DataFrame:
    """Return the trading days that have both a post and an opening price."""
    return joined_df.select("trade_date", "open_price").na.drop().distinct()
