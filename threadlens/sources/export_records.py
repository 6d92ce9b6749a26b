"""Strict validation of exported CSV records, read from a string column or from files.

Spark's CSV parser silently repairs stray quotes and pads short records. Ingestion must reject
these with a reason, so records in a string column are matched directly against the quoting rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from threadlens.operators.rows import union_projections
from threadlens.sources.csv_files import drop_index_columns, read_fields
from threadlens.sources.schemas import THREADS_SCHEMA

THREAD_ID_COLUMNS = ("comment_id", "submission_id")

# A field is either quoted, with inner quotes doubled, or has no quotes, commas or line breaks.
# Possessive quantifiers match text of any length without backtracking or recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Some exporters write integers as 12.0.
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"


def parse_records(
    records: DataFrame, text_col: str, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Replace ``text_col`` with the parsed ``schema`` columns and a rejection ``reason``.

    A record has an index, which is ignored, followed by one field per column. ``reason`` is null
    for a valid record, and otherwise the first of ``empty``, ``quoting``, ``field_count``,
    ``integer`` and ``missing_id`` (a ``required`` column is empty) that applies.
    """
    record = F.col(text_col)
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    split_df = records.withColumn(
        "_fields", F.when(record.rlike(_RECORD_PATTERN), fields)
    )
    unquoted_df = split_df.withColumns(
        {
            name: _unquote(F.get("_fields", index))
            for index, name in enumerate(schema.names, 1)
        }
    )
    format_error = (
        F.when(record.isNull() | (record == ""), "empty")
        .when(F.col("_fields").isNull(), "quoting")
        .when(F.size("_fields") != len(schema) + 1, "field_count")
    )
    # With a plain projection, predicate pushdown of a filter on reason would duplicate the split
    # expression for every field that the filter references.
    return union_projections(
        unquoted_df,
        records.drop(text_col).columns,
        [_cast_and_validate(schema, required, format_error)],
    )


def read_thread_files(spark: SparkSession, path: str) -> DataFrame:
    """Read thread CSV files with headers, and validate the records as ``parse_records`` does.

    Every row includes its ``file_name``. Rejected rows also include their CSV text as ``record``.
    """
    raw_df = drop_index_columns(
        read_fields(spark, path, ["_c0", *THREADS_SCHEMA.names], "_misfit")
    )
    validated_cols = _cast_and_validate(
        THREADS_SCHEMA,
        THREAD_ID_COLUMNS,
        F.when(F.col("_misfit").isNotNull(), "field_count"),
    )
    csv_text = F.coalesce(
        "_misfit", F.to_csv(F.struct(*THREADS_SCHEMA.names), {"escape": '"'})
    )
    rejected_record = F.when(validated_cols["reason"].isNotNull(), csv_text)
    source_cols = {"file_name": F.input_file_name(), "record": rejected_record}
    return raw_df.select(
        *(column.alias(name) for name, column in (source_cols | validated_cols).items())
    )


def get_valid_threads(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull()).select(*THREADS_SCHEMA.names)


def _cast_and_validate(
    schema: StructType, required: Sequence[str], format_error: Column
) -> dict[str, Column]:
    """Return expressions that cast string columns to ``schema``, plus the rejection ``reason``."""
    typed_cols = {field.name: _cast_field(field) for field in schema}
    cast_failures = [
        F.col(name).isNotNull() & column.isNull() for name, column in typed_cols.items()
    ]
    missing_required = reduce(or_, map(F.isnull, required), F.lit(False))
    reason = format_error.when(reduce(or_, cast_failures), "integer").when(
        missing_required, "missing_id"
    )
    return {**typed_cols, "reason": reason}


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return F.regexp_extract(field.name, _INTEGER_PATTERN, 1).try_cast(
            field.dataType
        )
    return F.col(field.name)
