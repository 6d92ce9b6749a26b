"""Versioned Parquet tables that remain readable after an interrupted write.

Nothing is overwritten in place. Each write goes to a new numbered subfolder, which becomes visible
to readers once it has a ``_FINISHED`` commit marker. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.folders import Folder, ManagedFolder
from threadlens.operators.rows import last_per_key

COMMIT_MARKER = "_FINISHED"
# A version is a full snapshot, an overwrite of the partitions it contains, or an append to them.
FULL, PARTS, CHANGES = "full", "parts", "changes"
_VERSION_NAME_PATTERN = re.compile(rf"(\d{{8}})-({FULL}|{PARTS}|{CHANGES})")


class VersionStore:
    """Manages the numbered version folders of a table or saved model."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def add(
        self, write_fn: Callable[[str], None], version_type: str = FULL
    ) -> ManagedFolder:
        """Call ``write_fn`` with the next version's path, then commit that version."""
        version_number = max((int(match[1]) for match in self._names()), default=0) + 1
        version = self.folder.new_child(f"{version_number:08d}-{version_type}")
        write_fn(version.path)
        version.touch(COMMIT_MARKER)
        return version

    def current(self) -> list[Folder]:
        """Return the committed versions from the latest full snapshot onward, oldest first."""
        versions = list(self._finished_back_to_full())
        if not versions:
            raise FileNotFoundError(f"{self.folder.path} has no finished version")
        return versions[::-1]

    def exists(self) -> bool:
        return any(self._finished_back_to_full())

    def _finished_back_to_full(self) -> Iterator[Folder]:
        for match in reversed(self._names()):
            version = self.folder / match[0]
            if (version / COMMIT_MARKER).exists():
                yield version
                if match[2] == FULL:
                    return

    def _names(self) -> list[re.Match]:
        return [
            match
            for match in map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        ]


class StoredTable:
    """A versioned table where each write is a full snapshot."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._versions = VersionStore(folder)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.exists()

    def replace(self, df: DataFrame) -> None:
        self._write(df, FULL)

    def read(self) -> DataFrame:
        return self._scan(self._versions.current())

    def _write(self, df: DataFrame, version_type: str) -> ManagedFolder:
        version = self._versions.add(lambda path: self._save(df, path), version_type)
        self._schema = df.schema
        return version

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.folder.spark.read
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(*(folder.path for folder in folders))


class PartitionedTable(StoredTable):
    """A table whose partitions can be read and overwritten independently.

    ``partition`` must be a low-cardinality expression that evaluates to an integer or null.
    """

    def __init__(self, folder: Folder, partition: Column) -> None:
        super().__init__(folder)
        self._partition = partition

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write(df, PARTS)

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        folders = self._partition_folders()
        names = folders if partitions is None else map("part={}".format, partitions)
        selected = [folder for name in names for folder in folders.get(name, ())]
        return (
            self._scan(selected)
            if selected
            else self._scan(next(iter(folders.values()))).limit(0)
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct non-null partition values for the rows in ``df``."""
        return df.agg(F.collect_set(self._partition)).first()[0]

    def _partition_folders(self) -> dict[str, list[Folder]]:
        folders: dict[str, list[Folder]] = {}
        for version in self._versions.current():
            for name in _list_partitions(version):
                previous_folders = (
                    folders.get(name, []) if version.path.endswith(CHANGES) else []
                )
                folders[name] = [*previous_folders, version / name]
        return folders

    def _save(self, df: DataFrame, path: str) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        rebalanced_df = df.withColumn("part", self._partition).hint("rebalance", "part")
        rebalanced_df.write.partitionBy("part").parquet(path)
        if not _list_partitions(Folder(self.folder.spark, path)):
            # Write an empty file to preserve the schema when there are no rows.
            df.limit(0).write.parquet(f"{path}/part=none")


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per key. Upsert cost scales with the size of the change.

    An upsert writes only the incoming rows. Reads deduplicate by key, keeping the row with the
    highest ``newest_by`` values, then the latest version. A partition with more than
    ``max_versions`` versions is compacted to limit read amplification.

    If ``keep_superseded`` is set, a long-running writer deletes its own fully superseded versions,
    retaining that many of the most recent because a slow reader may still be scanning them.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        partition: Column,
        newest_by: Sequence[str] = (),
        max_versions: int = 16,
        keep_superseded: int | None = None,
    ) -> None:
        super().__init__(folder, partition)
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._max_versions = max_versions
        self._keep_superseded = keep_superseded
        self._own_versions: list[ManagedFolder] = []

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return a scan of the written rows, valid until the next upsert.

        Without ``newest_by``, the keys in ``df`` must be unique.
        """
        self._remove_superseded()
        if self._newest_by:
            df = last_per_key(df, self._keys, self._newest_by)
        version = self._write(df, CHANGES if self.exists() else FULL)
        to_compact = [
            f for f in self._partition_folders().values() if len(f) > self._max_versions
        ]
        if to_compact:
            self.replace_partitions(self._merged(self._scan(list(chain(*to_compact)))))
        return self._scan([version / name for name in _list_partitions(version)])

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the latest row per key from the whole table, or from the given partitions."""
        return self._merged(super().read(partitions))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row per non-null key in ``keys_df``, reading only its partitions."""
        return self._merged(super().read(self.partitions_of(keys_df)), only=keys_df)

    def read_unmerged(self, partitions: Sequence[int]) -> DataFrame:
        """Read partitions without deduplicating. Avoids a shuffle, but may include stale rows."""
        return super().read(partitions)

    def _merged(self, df: DataFrame, only: DataFrame | None = None) -> DataFrame:
        version = F.substring(F.substring_index("_metadata.file_path", "/", -3), 1, 8)
        versioned_df = df.withColumn("_version", version)
        if only is not None:
            versioned_df = versioned_df.join(
                only.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        return last_per_key(
            versioned_df, self._keys, [*self._newest_by, "_version"]
        ).select(*df.columns)

    def _write(self, df: DataFrame, version_type: str) -> ManagedFolder:
        self._own_versions.append(super()._write(df, version_type))
        return self._own_versions[-1]

    def _remove_superseded(self) -> None:
        if self._keep_superseded is None or not self._own_versions:
            return
        active_paths = {
            f.path.rpartition("/")[0]
            for f in chain(*self._partition_folders().values())
        }
        # Retain the full snapshot, because readers use it as the base version.
        candidates = (
            v for v in reversed(self._own_versions) if not v.path.endswith(FULL)
        )
        for version in [v for v in candidates if v.path not in active_paths][
            self._keep_superseded :
        ]:
            version.remove()
            self._own_versions.remove(version)


def id_range_partition(
    id_col: Column, ids_per_range: int = 1 << 20, partitions: int = 1024
) -> Column:
    """Partition increasing ids by range, so a batch of recent ids touches only a few partitions."""
    return F.pmod(
        F.call_function("div", id_col, F.lit(ids_per_range)), F.lit(partitions)
    )


def _list_partitions(version: Folder) -> list[str]:
    return [name for name in version.names() if name.startswith("part=")]
