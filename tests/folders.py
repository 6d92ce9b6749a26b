"""Helpers for writing Python rows to Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from threadlens.sources.schemas import INPUT_SCHEMAS


def write_tables(input_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every input table to ``input_dir``; unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        add_file(input_dir, name, rows_by_table.get(name, ()))
    return str(input_dir)


def add_file(input_dir: Path | str, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet part file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    table_dir = Path(input_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
