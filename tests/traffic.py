"""Helpers for collecting input and shuffle metrics from Spark stages."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from glob import glob
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    rows_read: int
    bytes_shuffled: int
    bytes_fetched: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the metrics for each stage of the jobs it triggered."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = map(
        store.lastStageAttempt, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        StageMetrics(s.inputRecords(), s.shuffleWriteBytes(), s.shuffleReadBytes())
        for s in stages
    ]


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file currently on disk, keyed by path."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for local_dir in disk_manager.localDirs():
        for path in glob(f"{local_dir.getPath()}/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
    return sizes
