"""Shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from threadlens.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_current_scope_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "scratch folders of the innermost scope"
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size
    statistics. It persists until it is dropped or the application ends.
    """
    spark = df.sparkSession
    folder = get_shared_folder(spark).temporary_child(f"scratch-{uuid4().hex}")
    _current_scope_folders.get([]).append(folder)
    df.write.parquet((folder / "rows").path)
    table = spark.read.schema(df.schema).parquet((folder / "rows").path)
    _scratch_folders[table] = folder
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. DataFrames derived from them become unreadable."""
    for table in tables:
        _scratch_folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, drop the tables that the current thread materialized within the block.

    Yields a function that retains a table, such as the block's result, by moving it to the
    enclosing scope, and returns that table.
    """
    parent_folders = _current_scope_folders.get([])
    scope_folders = []

    def retain(table: DataFrame) -> DataFrame:
        scope_folders.remove(_scratch_folders[table])
        parent_folders.append(_scratch_folders[table])
        return table

    token = _current_scope_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _current_scope_folders.reset(token)
        for folder in scope_folders:
            folder.remove()
