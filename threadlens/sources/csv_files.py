"""CSV I/O that preserves free text and supports the indexed layout analysts use to share tables."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Escape quotes by doubling them and preserve whitespace. An explicit line separator stops the
# parser from auto-detecting one and rewriting carriage returns inside quoted text.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task per file), so keep them small.
RECORDS_PER_FILE = 250_000

# Names that CSV readers assign to columns with an empty header.
_INDEX_COLUMN_PATTERN = re.compile(r"|_c0|Unnamed: \d+(\.\d+)*")
# Cleaned words contain only letters, so no escaping is needed.
_QUOTED_WORD_PATTERN = "'([^']*+)'"


def write_csv(
    df: DataFrame, path: str, header: bool = True, compressed: bool = False
) -> None:
    """Write a new CSV folder. Nulls and empty strings both become empty fields.

    ``compressed`` files are gzipped and end in ``.csv.gz``, so readers can detect the codec.
    """
    writer = df.write.options(
        **_DIALECT, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, header=header, compression="gzip" if compressed else None)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    line_end: str = "\n",
) -> DataFrame:
    """Read multiline CSV files, failing on malformed records. Empty fields become null.

    Without a ``schema``, files with a header are read twice to infer one, and files without a
    header are read as string columns.
    """
    options = {**_DIALECT, "lineSep": line_end, "multiLine": True, "mode": "FAILFAST"}
    return spark.read.options(**options).csv(
        path, schema, header=header, inferSchema=header
    )


def read_fields(
    spark: SparkSession, path: str, columns: Sequence[str], corrupt_record_col: str
) -> DataFrame:
    """Read all CSV files under ``path`` as strings, mapping fields to ``columns`` by position.

    The raw text of a record with the wrong field count is kept in ``corrupt_record_col``.
    Files must have a header and LF line endings.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*columns, corrupt_record_col)]
    )
    reader = spark.read.options(**_DIALECT, multiLine=True, recursiveFileLookup=True)
    return reader.csv(
        path, schema, header=True, columnNameOfCorruptRecord=corrupt_record_col
    )


def read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded stock quotes, with any line endings, into the ``daily_quotes`` schema.

    Columns are matched by header name, and unparseable numbers become null.
    """
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    return raw_df.select(
        F.col("Date").alias("quote_date"),
        F.col("Open").try_cast("double").alias("open_price"),
        F.col("Close").try_cast("double").alias("close_price"),
        F.col("Volume").try_cast("bigint").alias("volume"),
    )


def drop_index_columns(df: DataFrame) -> DataFrame:
    """Drop the unnamed index columns that DataFrame exports prepend."""
    return df.drop(*filter(_INDEX_COLUMN_PATTERN.fullmatch, df.columns))


def to_indexed_layout(df: DataFrame) -> DataFrame:
    """Put an unnamed index in front and spell word lists like ``['one', 'two']``."""

    def serialize_field(field: StructField) -> Column:
        column = F.col(field.name)
        if not isinstance(field.dataType, ArrayType):
            return column
        list_literal = F.concat(F.lit("['"), F.array_join(column, "', '"), F.lit("']"))
        return (
            F.when(F.size(column) == 0, "[]").otherwise(list_literal).alias(field.name)
        )

    return df.select(
        F.monotonically_increasing_id().alias(""), *map(serialize_field, df.schema)
    )


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV in the ``to_indexed_layout`` format, with a header, back into ``schema``."""
    array_cols = [
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    ]
    csv_fields = [
        StructField(f.name, StringType()) if f.name in array_cols else f for f in schema
    ]
    df = read_csv(
        spark, path, StructType([StructField("_c0", StringType()), *csv_fields])
    )
    parsed_arrays = {
        name: F.regexp_extract_all(name, F.lit(_QUOTED_WORD_PATTERN))
        for name in array_cols
    }
    return drop_index_columns(df).withColumns(parsed_arrays)


def csv_to_parquet(
    spark: SparkSession, source: str, target: str, schema: StructType
) -> DataFrame:
    """Convert indexed CSV to typed Parquet and read it back. Fails if ``target`` already exists."""
    read_indexed_csv(spark, source, schema).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schema).parquet(target)
