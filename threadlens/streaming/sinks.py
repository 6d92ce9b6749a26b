"""Streaming sinks that process all available data and then stop."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from threadlens.folders import Folder
from threadlens.session import default_settings

_STATE_STORE = "spark.sql.streaming.stateStore"
# Keep state off-heap in RocksDB, and checkpoint a changelog per batch instead of a full snapshot.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class UpsertTarget(Protocol):
    """A target table for ``upsert_into``. Upserts must be idempotent."""

    folder: Folder

    def exists(self) -> bool: ...

    def upsert(self, df: DataFrame, /) -> object: ...

    def read(self) -> DataFrame: ...


def append_batches(
    stream: DataFrame, transform: Callable[[DataFrame], DataFrame], table_folder: Folder
) -> None:
    """Apply ``transform`` to each micro-batch and append it to a Parquet folder exactly once.

    Each batch is written to a staging folder that readers ignore, then committed by renaming it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_folder = table_folder / f"batch-{batch_id:08d}"
        if not batch_folder.exists():
            staging_folder = table_folder.new_child(f"_unfinished-{uuid4().hex}")
            transform(batch_df).write.parquet(staging_folder.path)
            staging_folder.rename(batch_folder)

    _process_available_batches(
        stream.writeStream.foreachBatch(write_batch), table_folder
    )


def read_batches(
    reader: DataFrameReader | DataStreamReader, table_folder: Folder, schema: str
) -> DataFrame:
    """Read the output of ``append_batches`` as a batch or streaming DataFrame."""
    return (
        reader.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(table_folder.path)
    )


def upsert_into(stream: DataFrame, table: UpsertTarget) -> DataFrame:
    """Upsert each micro-batch's new or changed rows, and return the table.

    On restart Spark replays the uncommitted batch, which is safe because upserts are idempotent.
    """
    writer = stream.writeStream.outputMode("update")
    _process_available_batches(
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)), table.folder
    )
    if not table.exists():
        table.upsert(stream.sparkSession.createDataFrame([], stream.schema))
    return table.read()


def _process_available_batches(writer: DataStreamWriter, table_folder: Folder) -> None:
    """Resume from the table's checkpoint, process all available data in micro-batches, and stop."""
    writer = writer.option("checkpointLocation", (table_folder / "_checkpoint").path)
    with default_settings(table_folder.spark, _STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
