"""Stored tables stay consistent across failed, repeated and partial writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from threadlens.folders import Folder
from threadlens.sources.stored import KeyedTable, PartitionedTable, StoredTable
from threadlens.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    drop_materialized,
    scratch_scope,
    get_shared_folder,
)

SCHEMA = "key int, at int, text string"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def test_failed_write_leaves_previous_version_readable(spark, folder):
    stored = StoredTable(folder)
    stored.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        stored.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull())
        )
    assert_same_rows(StoredTable(folder).read(), [(0,), (1,)])

    stored.replace(spark.range(1))
    assert_same_rows(StoredTable(folder).read(), [(0,)])


def test_ignores_files_without_commit_marker(spark, folder):
    spark.range(2).write.parquet((folder / "00000001-full").path)
    assert not StoredTable(folder).exists()
    with pytest.raises(FileNotFoundError):
        StoredTable(folder).read()


def test_keeps_latest_row_across_out_of_order_upserts_and_compaction(table, folder):
    stored = KeyedTable(folder, ["key"], F.lit(0), ["at"], max_versions=2)
    late_rows = [(1, 1, "old"), (None, 2, "new")]
    for batch in (
        [(1, 3, None), (1, 2, "older")],
        late_rows,
        [(None, 1, "old"), (2, 1, "x")],
        late_rows,
    ):
        stored.upsert(table(SCHEMA, batch))
    assert_same_rows(stored.read(), [(1, 3, None), (None, 2, "new"), (2, 1, "x")])
    assert_same_rows(stored.look_up(table("key int", [(2,), (2,)])), [(2, 1, "x")])
    assert not [path for path in stored.read().inputFiles() if "00000001" in path]


def test_last_write_wins_without_ordering_columns(table, folder):
    stored = KeyedTable(folder, ["key"], F.col("key"))
    stored.upsert(table(SCHEMA, [(1, 9, "first"), (2, 9, "first")]))
    assert_same_rows(
        stored.upsert(table(SCHEMA, [(1, 0, "second")])), [(1, 0, "second")]
    )
    assert_same_rows(stored.read(), [(1, 0, "second"), (2, 9, "first")])


def test_compacts_only_partitions_over_limit_and_deletes_only_own_versions(
    table, folder
):
    def make_writer():
        return KeyedTable(
            folder, ["key"], F.col("key"), max_versions=2, keep_superseded=0
        )

    make_writer().upsert(table(SCHEMA, [(1, 0, "busy"), (2, 0, "quiet")]))
    make_writer().upsert(table(SCHEMA, [(1, 1, "busy")]))
    stored = make_writer()
    original_files = stored.read([2]).inputFiles()
    for timestamp in range(2, 6):
        stored.upsert(table(SCHEMA, [(1, timestamp, "busy")]))
    assert_same_rows(stored.read(), [(1, 5, "busy"), (2, 0, "quiet")])
    assert stored.look_up(table("key int", [(2,)])).inputFiles() == original_files
    assert [int(name[:8]) for name in folder.names()] == [1, 2, 7, 8]


def test_partition_overwrite_preserves_other_partition_files(table, folder):
    stored = PartitionedTable(folder, F.col("at"))
    stored.replace(
        table(SCHEMA, [(1, 1, "a"), (2, 2, "b"), (3, 2, "c"), (4, None, "d")])
    )
    original_files = stored.read([1]).inputFiles()
    stored.replace_partitions(table(SCHEMA, [(2, 2, "new")]))
    assert_same_rows(stored.read(), [(1, 1, "a"), (2, 2, "new"), (4, None, "d")])
    assert stored.read([1]).inputFiles() == original_files
    assert stored.read([7]).isEmpty()


def test_empty_partitioned_table_preserves_columns_when_reopened(table, folder):
    PartitionedTable(folder, F.col("at")).replace(table(SCHEMA, []))
    assert PartitionedTable(folder, F.col("at")).read().columns == ["key", "at", "text"]


def test_materialize_writes_to_shared_folder(spark):
    (path, *_), shared_path = (
        materialize(spark.range(3)).inputFiles(),
        get_shared_folder(spark).path,
    )
    assert shared_path == spark.conf.get(SHARED_FOLDER_SETTING, shared_path)
    assert shared_path.removeprefix("file:") in path


def test_only_materialized_tables_can_be_dropped(spark, folder):
    scratch_df = materialize(spark.range(3))
    path, *_ = scratch_df.inputFiles()
    drop_materialized(scratch_df)
    assert not Folder(spark, path).exists()

    spark.range(3).write.parquet(folder.path)
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(folder.path))


def test_scratch_scope_drops_tables_unless_kept(spark):
    with scratch_scope():
        with scratch_scope() as keep:
            scratch_df = materialize(spark.range(3))
            result_df = keep(materialize(scratch_df))
        files = [Folder(spark, df.inputFiles()[0]) for df in (scratch_df, result_df)]
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()
