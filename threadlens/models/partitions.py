"""Deterministic partitioning of training data, so seeded fits are reproducible on any cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_task_count(n_items: int, least: int, most: int) -> int:
    """Return the task count: one for up to ``least`` items, with at most ``most`` items per task.

    In between, task count and task size both grow with the square root of ``n_items``, because
    every task also has to fetch the model and return its results on each iteration.
    """
    return max(1, math.ceil(math.sqrt(n_items / least)), math.ceil(n_items / most))


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Hash-partition rows evenly by their unique ``keys`` and sort each partition by key hash.

    This makes a fit independent of the input partitioning and of executor failures.
    """
    return df.repartition(n_partitions, *keys).sortWithinPartitions(
        F.xxhash64(*keys), *keys
    )
