"""The input table catalog, and a helper that builds small DataFrames from fitted values."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadlens.folders import Folder
from threadlens.sources.schemas import INPUT_SCHEMAS
from threadlens.sources.stored import VersionStore


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


@dataclass(frozen=True)
class TableCatalog:
    """Resolves table names against one or more ``folders``, using the first match.

    A table is a Parquet file or folder named ``<table>.parquet``, or a versioned job output stored
    under the table's name. This lets one job's output folder serve as the next job's input.
    """

    spark: SparkSession
    folders: str | list[str]

    def path(self, name: str) -> str:
        for path in self.folders if isinstance(self.folders, list) else [self.folders]:
            unversioned, versioned = (
                Folder(self.spark, f"{path}/{name}{suffix}")
                for suffix in (".parquet", "")
            )
            if unversioned.exists():
                break
            if VersionStore(versioned).exists():
                return VersionStore(versioned).current()[0].path
        return unversioned.path

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream, picking up new files as they arrive."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # Use a glob so the table can be a single file; a plain path would have to be a directory.
        parent, _, basename = self.path(name).rpartition("/")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{parent}/{{{basename}}}"
        )

    def check(self, *names: str) -> None:
        """Raise ``SchemaMismatchError`` if any declared column is missing or has the wrong type.

        Reading alone would not detect a missing column, because Spark fills it with nulls.
        """
        mismatches = []
        for name in names:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for field in INPUT_SCHEMAS[name]:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    mismatches.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as model parameters, and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, map(list, columns)))), schema
    )
