"""Helpers for comparing job output with expected rows or a reference SQL query."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlens.plans.sql import statement
from threadlens.session import default_settings
from threadlens.sources.outputs import OutputStore
from threadlens.sources.schemas import INPUT_SCHEMAS


def run_sql(query: str, input_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def load_document_terms(input_dir: str) -> dict[int, list[str]]:
    """Return each document's terms from the reference SQL query, keyed by ``comment_id``."""
    _, rows = run_sql(statement("analysis_terms"), input_dir)
    return {comment_id: terms.split() for comment_id, terms, _ in rows}


def read_output_table(spark: SparkSession, out_dir: Path, name: str) -> pd.DataFrame:
    """Read a job's output table from ``out_dir`` into a pandas DataFrame."""
    return OutputStore(spark, str(out_dir)).table(name).read().toPandas()


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, input_dir: str
) -> None:
    columns, expected = run_sql(query, input_dir)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == columns
    assert_same_rows(zip(*actual.to_pydict().values()), expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    collected = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, collected), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def force_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Simulate large-table plans by disabling auto broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_count = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        with default_settings(spark, settings):
            yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_count)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]
