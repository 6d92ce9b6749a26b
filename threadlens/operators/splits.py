"""Deterministic train/holdout splits that do not depend on row order or partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.numbers import seeded_digest
from threadlens.operators.series import trade_date_window

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT_FRACTION = 0.2
# Length of the hex digest prefix that divides each class into 4,096 evenly sized buckets.
_RANGE_DIGITS = 3


def split_by_key(
    df: DataFrame, keys: Sequence[str], seed: int, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add ``side``, assigning about ``fraction`` of the keys to validation. No key spans both splits."""
    digest = seeded_digest(F.concat_ws(":", *keys), seed)
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return df.withColumn(
        "side", F.when(hash_value < fraction * 2**32, VALIDATION).otherwise(TRAIN)
    )


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    seed: int,
    fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add ``side``, assigning exactly ``fraction`` of each non-null label's rows (rounded up) to test.

    The test rows are those with the smallest digests. To avoid sorting a whole class, rows are
    bucketed by digest prefix, and the bucket sizes determine each bucket's quota of test rows.
    """
    digest = seeded_digest(F.col(key_col), seed)
    bucket_keys = [label_col, "_range"]
    bucketed_df = df.withColumn("_range", F.substring(digest, 1, _RANGE_DIGITS))

    class_window = Window.partitionBy(label_col)
    n_preceding = F.sum("count").over(class_window.orderBy("_range")) - F.col("count")
    quota = _holdout_size(F.sum("count").over(class_window), fraction) - n_preceding
    quotas_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, quota.alias("_quota"))
    )

    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(digest, key_col)
    )
    split = F.when(row_number <= F.col("_quota"), TEST).otherwise(TRAIN)
    return bucketed_df.join(quotas_df, bucket_keys, "left").select(
        *df.columns, split.alias("side")
    )


def chronological_split(
    series_df: DataFrame,
    by: Sequence[str],
    min_training_days: int,
    fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add ``side``, assigning the latest ``fraction`` of each series' days (rounded up) to test.

    Series with fewer than ``min_training_days`` left for training are dropped.
    """
    n_days = F.count("*").over(Window.partitionBy(*by))
    ranked_df = series_df.withColumns(
        {
            "_place": F.row_number().over(trade_date_window(by)),
            "_n_train": n_days - _holdout_size(n_days, fraction),
        }
    )
    split = (
        F.when(F.col("_place") <= F.col("_n_train"), TRAIN)
        .otherwise(TEST)
        .alias("side")
    )
    return ranked_df.filter(F.col("_n_train") >= min_training_days).select(
        *series_df.columns, split
    )


def _holdout_size(n_rows: Column, fraction: float) -> Column:
    # Use Decimal because a floating-point product can land just above an integer and round up.
    return F.ceil(n_rows * F.lit(Decimal(str(fraction)))).cast("bigint")
