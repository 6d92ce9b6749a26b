"""Ranks and running totals that never sort a whole table or a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.workspace import materialize


def get_top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, overall or per group, with a 1-based ``rank``.

    Spark limits each task to ``n`` rows per group before the shuffle, so a large group does not
    cause skew.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in per]
    return df.select(*per, rank.alias("rank"), *other_cols).filter(F.col("rank") <= n)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``values``.

    ``order_by`` must be unique within a group. Rows are range-partitioned and each partition is
    summed independently; only the partition subtotals are accumulated in a single task.
    """
    # Spark resamples range boundaries on each action, so materialize to keep partition IDs stable.
    partitioned_df = df.repartitionByRange(*per, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df).withColumn(
        "_piece", F.struct(*per, "_range")
    )

    group_window = Window.partitionBy(*(F.col("_piece")[name] for name in per)).orderBy(
        "_piece._range"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy("_piece").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    offsets_df = subtotals_df.select(
        "_piece",
        F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        ).alias("_earlier"),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in values),
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.coalesce(F.col("_earlier")[name], F.lit(0))
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    totals_df = partitioned_df.join(offsets_df, "_piece").withColumns(running_totals)
    return totals_df.select(*df.columns, *values, *(f"{name}_total" for name in values))
