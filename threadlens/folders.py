"""Folder operations on any file system Spark can write to: local, HDFS or an object store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """Path wrapper for Hadoop FileSystem operations that the DataFrame API does not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, for use by other libraries and hosts."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        fs, path = (self / name)._resolve()
        fs.create(path, False).close()

    def new_child(self, name: str) -> ManagedFolder:
        """Return a managed subfolder without creating it. The path must not already exist."""
        child = ManagedFolder(self.spark, (self / name).path)
        if child.exists():
            raise FileExistsError(child.path)
        return child

    def temporary_child(self, name: str) -> ManagedFolder:
        """Create a new subfolder that is deleted when the application exits."""
        child = self.new_child(name)
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.path))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by this application. Only managed folders can be renamed or deleted."""

    def rename(self, target: Folder) -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
