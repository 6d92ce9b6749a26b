"""Versioned storage for a job's output tables, reports and models."""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from threadlens.folders import Folder
from threadlens.session import run_concurrently, eager_shuffle_cleanup
from threadlens.sources.csv_files import write_csv
from threadlens.sources.stored import StoredTable, VersionStore
from threadlens.workspace import get_shared_folder

log = logging.getLogger(__name__)


class OutputStore:
    """Named outputs under ``out_dir``, which defaults to a new subfolder of the shared folder.

    Writing to an existing name creates a new current version; earlier files are not deleted.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        if out_dir is None:
            self.folder = get_shared_folder(spark) / f"output-{uuid4().hex}"
        else:
            self.folder = Folder(spark, str(out_dir))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        table = self.table(name)
        table.replace(df)
        log.info("Wrote %s to %s", name, self.folder.path)
        return table.read()

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read each one back."""
        written_dfs = run_concurrently(
            self.folder.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def write_missing(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Like ``write_all``, but read already committed tables instead of recomputing them."""
        existing = {
            name: self.table(name).read()
            for name in tables
            if self.table(name).exists()
        }
        for name in existing:
            log.info("Skipping %s, which an earlier run finished", name)
        missing = {name: df for name, df in tables.items() if name not in existing}
        return existing | self.write_all(**missing)

    def write_csv(
        self, name: str, df: DataFrame, header: bool = True, compressed: bool = False
    ) -> str:
        """Write a CSV folder and return its path, cleaning up the write's shuffle files."""
        versions = VersionStore(self.folder / name)
        with eager_shuffle_cleanup(self.folder.spark):
            return versions.add(
                lambda path: write_csv(df, path, header, compressed)
            ).path

    def save_model(self, name: str, model: PipelineModel, encoding: DataFrame) -> None:
        """Save a model together with its input encoding table."""

        def save(path: str) -> None:
            model.save(f"{path}/model")
            encoding.write.parquet(f"{path}/encoding")

        VersionStore(self.folder / name).add(save)

    def load_model(self, name: str) -> tuple[PipelineModel, DataFrame]:
        path = VersionStore(self.folder / name).current()[-1].path
        encoding = self.folder.spark.read.parquet(f"{path}/encoding")
        return PipelineModel.load(f"{path}/model"), encoding
