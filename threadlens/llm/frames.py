"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.batches import SLICE_BYTES
from threadlens.operators.joins import salted_join
from threadlens.session import default_settings
from threadlens.workspace import materialize

# With one or two numeric columns, this many rows take a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000
ROWS_PER_SALT = 200


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct, then add ``columns`` without name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``columns`` replace fields of the same name or are appended."""
    row_columns = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    return (
        unique_column_name(df, f"{name}_")
        if name in map(str.lower, df.columns)
        else name
    )


def stored(
    df: DataFrame, compression: str = "snappy", batch_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Materialize ``df`` in the shared folder, clean up its shuffle files, and read it back."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": compression,
        # Texts and hashes rarely repeat within a file, so dictionary encoding does not help.
        "parquet.enable.dictionary": "false",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    with default_settings(df.sparkSession, settings):
        return materialize(df)


def broadcast_if_small(keys: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a DataFrame of numeric keys if its row count is small enough.

    If the keys are collected into arrays, pass ``counted`` with one row per key to count instead.
    """
    num_keys = (keys if counted is None else counted).count()
    return F.broadcast(keys) if num_keys <= MAX_BROADCAST_KEYS else keys


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, so executors need not install the package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@dataclass(frozen=True)
class _PickleByValue:
    """Wrapper that unpickles as ``value``. A plain broadcast pickles classes only by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    key_counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join`` on a ``lookup`` with unique keys, where fine-grained salting is cheap."""
    return salted_join(
        df, lookup, [join_key], [salt_by], how, key_counts, ROWS_PER_SALT
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Integer-divide non-negative numbers, staying exact beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))
