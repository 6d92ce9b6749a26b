"""Latest trend and scaled price per symbol, from daily prices that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.folders import Folder
from threadlens.functions.numbers import min_max_scale
from threadlens.operators import series
from threadlens.sources.stored import KeyedTable

SYMBOL_BUCKETS = 4


class LatestPricesTable:
    """Stores one row per symbol with its two latest trading days and its min and max open price.

    No other history is needed, and merging a previously processed day is idempotent.
    """

    def __init__(self, folder: Folder, keep_superseded: int | None = None) -> None:
        self.folder = folder
        bucket = F.pmod(F.hash("symbol"), F.lit(SYMBOL_BUCKETS))
        self._table = KeyedTable(
            folder, ["symbol"], bucket, keep_superseded=keep_superseded
        )

    def exists(self) -> bool:
        return self._table.exists()

    def upsert(self, prices: DataFrame) -> None:
        """Merge price history rows into the stored state for each symbol."""
        partial_aggs = series.get_daily_open_prices(prices).select(
            "symbol",
            F.array(F.struct("trade_date", "open_price")).alias("latest_days"),
            F.col("open_price").alias("low"),
            F.col("open_price").alias("high"),
        )
        if self._table.exists():
            partial_aggs = partial_aggs.unionByName(
                self._table.look_up(prices).select(*partial_aggs.columns)
            )
        # The collected list has one entry per date, so its size is bounded by the date range.
        sorted_days = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("latest_days"))), asc=False
        )
        merged = partial_aggs.groupBy("symbol").agg(
            F.slice(sorted_days, 1, 2).alias("latest_days"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        latest = F.get("latest_days", 0)
        previous = F.get("latest_days", 1)
        change = latest["open_price"] - previous["open_price"]
        derived_cols = {
            "trade_date": latest["trade_date"],
            "open_price": latest["open_price"],
            "stock_change": change,
            "stock_trend": series.label_price_direction(change),
            "scaled": min_max_scale(latest["open_price"], F.col("low"), F.col("high")),
        }
        self._table.upsert(merged.withColumns(derived_cols))

    def read(self) -> DataFrame:
        return self._table.read().drop("latest_days", "low", "high")
