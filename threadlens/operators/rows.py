"""Operators for deduplicating, reshaping and profiling DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the first row per key, optimized for duplicates that differ only in ``order_col``.

    A hash aggregate removes those duplicates first, so ``first_per_key`` sorts only the remaining rows.
    """
    aggregated_df = df.groupBy(*df.drop(order_col).columns).agg(
        F.min(order_col).alias(order_col)
    )
    return first_per_key(aggregated_df.select(*df.columns), keys, [order_col])


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key. Nulls sort first."""
    return _select_row_per_key(df, keys, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Use an aggregate rather than a window so each task shuffles one row per key, even for hot keys.
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return selected_df.select(*keys, "_row.*").select(*df.columns)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so it would send every copy of a
    heavily duplicated row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def union_projections(
    df: DataFrame, id_cols: Sequence[str], projections: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return the union of several projections of ``df``, computed in a single pass."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in projection.items()))
        for projection in projections
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def unnest(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    """Explode an array of structs into one row per element, with the fields as columns.

    ``position_col`` is 1-based. A null or empty array produces one row with position 0.
    """
    other_cols = [name for name in df.columns if name != array_col]
    exploded_df = df.select(
        *other_cols, F.posexplode_outer(array_col).alias("_place", "_element")
    )
    position = F.coalesce(F.col("_place") + 1, F.lit(0))
    return exploded_df.select(*other_cols, position.alias(position_col), "_element.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, plus the table's shape."""
    non_null_counts = F.array(*map(F.count, df.columns)).alias("filled")
    counts_df = df.agg(F.count("*").alias("n_rows"), non_null_counts)
    projections = (
        {
            "column_name": F.lit(name),
            "position": F.lit(index + 1),
            "data_type": F.lit(data_type),
            "n_rows": F.col("n_rows"),
            "n_columns": F.lit(len(df.columns)),
            "n_null": F.col("n_rows") - F.col("filled")[index],
        }
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return union_projections(counts_df, [], projections)
