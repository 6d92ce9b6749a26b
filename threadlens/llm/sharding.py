"""Sorted, size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Sample-based range partitioning balances row counts, and only approximately. Here each pass uses a
keys-only table to count the exact bytes between splitters (candidate boundaries), then adds
splitters where a shard boundary is still too far from its target. Full rows are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.frames import nest_columns, stored, unnest_columns
from threadlens.sources.tables import create_local_dataframe

Splitter = tuple[int, int]

INT64_MIN = -(1 << 63)
SPLITTERS_PER_BOUNDARY = 64
SPLITTERS_PER_TASK = 8


@dataclass(frozen=True)
class _Bin:
    """Statistics for the rows between two adjacent splitters."""

    size: int
    rows: int
    low_key: int
    high_key: int
    low_tie: int
    high_tie: int

    def inner_probes(self, n_parts: int) -> set[Splitter]:
        """Return evenly spaced splitters over the keys, or over the tiebreakers of a single key."""
        if self.low_key < self.high_key:
            return {
                (key, INT64_MIN)
                for key in _split_points(self.low_key, self.high_key, n_parts)
            }
        return {
            (self.low_key, tiebreaker)
            for tiebreaker in _split_points(self.low_tie, self.high_tie, n_parts)
        }


def shard_by_bytes(
    df: DataFrame,
    key: Column,
    tiebreaker: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.01,
) -> DataFrame:
    """Sort ``df`` by integer ``key`` and ``tiebreaker`` and split it into shards of equal ``size``.

    Adds ``shard`` and ``slot``, the consecutive row number within the shard, both zero-based. Each
    shard's size is within ``tolerance`` of the mean, unless individual rows are too large. Rows
    with the same key stay together unless the tolerance requires a split, so a hot key spans
    several shards. Each shard is sorted by several tasks, whose starting slots are derived from
    the exact row counts.

    Null keys and tiebreakers sort first, and a null or negative size counts as 0. Rows with the
    same key and tiebreaker, such as duplicates, get adjacent slots. With fewer rows than shards,
    some shards are empty, and empty input returns an empty result. Existing ``shard`` and ``slot``
    columns are overwritten; all other columns are preserved.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    spark = df.sparkSession
    keyed = nest_columns(
        df,
        key=F.coalesce(key.cast("long"), F.lit(INT64_MIN)),
        tie=F.coalesce(tiebreaker.cast("long"), F.lit(INT64_MIN)),
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    histogram = _build_refined_histogram(
        stored(keyed.drop("row")), shards, tolerance, n_tasks
    )
    lower_bounds, partitions = _plan_range_partitions(histogram, shards, n_tasks)

    with_range = keyed.select(
        "row", "key", "tie", _bin_index(lower_bounds[1:]).alias("range")
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "tie")) - 1
    )
    numbered = (
        with_range.repartitionById(max(len(partitions), 1), "range")
        .withColumn("place", index_in_range)
        .join(
            F.broadcast(
                create_local_dataframe(
                    spark, partitions, "range int, shard int, first long"
                )
            ),
            "range",
        )
    )
    return unnest_columns(
        numbered, shard=F.col("shard"), slot=F.col("first") + F.col("place")
    )


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """Shard documents in pseudo-random order by text hash; see ``shard_by_bytes``.

    Sources are therefore mixed evenly across shards, and identical texts are adjacent. Documents
    are sized with ``stored_size``, so null and empty texts count as 1. Long texts are never split.
    """
    text = F.col("text")
    key, size = F.xxhash64(text), stored_size(text)
    return shard_by_bytes(docs, key, F.col("doc_id"), size, shards, tolerance)


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text, plus one byte for a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _build_refined_histogram(
    keys: DataFrame, shards: int, tolerance: float, n_tasks: int
) -> dict[Splitter, _Bin]:
    """Add splitters until every boundary is within tolerance and every bin fits in one task.

    Stops early if the bins cannot be split further. Each pass adds a bounded number of splitters
    per shard and task, regardless of row count.
    """
    splitters: set[Splitter] = set()
    while True:
        histogram = _build_histogram(keys, sorted(splitters))
        bins = list(histogram.values())
        total_size = sum(bin_.size for bin_ in bins)
        new_splitters: set[Splitter] = set()
        for bin_index, _, error in _find_shard_boundaries(bins, shards):
            if error > tolerance * total_size / shards / 2:
                new_splitters |= bins[bin_index].inner_probes(SPLITTERS_PER_BOUNDARY)
        for bin_ in bins:
            if bin_.size * n_tasks > total_size:
                new_splitters |= bin_.inner_probes(
                    SPLITTERS_PER_TASK * bin_.size * n_tasks // total_size
                )
        if not new_splitters:
            return histogram
        splitters = new_splitters | set(histogram)


def _build_histogram(
    keys: DataFrame, splitters: Sequence[Splitter]
) -> dict[Splitter, _Bin]:
    """Return the non-empty bins in sort order, keyed by their lower-bound splitter."""
    min_max_aggs = [
        agg_fn(name) for name in ("key", "tie") for agg_fn in (F.min, F.max)
    ]
    bin_stats = keys.withColumn("bin", _bin_index(splitters)).groupBy("bin")
    bin_stats = bin_stats.agg(F.sum("size"), F.count("*"), *min_max_aggs)
    lower_bounds = [(INT64_MIN, INT64_MIN), *splitters]
    return {
        lower_bounds[index]: _Bin(*stats)
        for index, *stats in sorted(bin_stats.collect())
    }


def _find_shard_boundaries(
    bins: Sequence[_Bin], shards: int
) -> list[tuple[int, int, float]]:
    """Return (containing bin, bin with the nearest start, error) for each ideal shard boundary."""
    offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    boundaries = []
    for shard in range(1, shards if offsets[-1] else 1):
        target = offsets[-1] * shard / shards
        bin_index = bisect_right(offsets, target) - 1
        error, nearest = min(
            (abs(offsets[i] - target), i) for i in (bin_index, bin_index + 1)
        )
        boundaries.append((bin_index, nearest, error))
    return boundaries


def _plan_range_partitions(
    histogram: dict[Splitter, _Bin], shards: int, n_tasks: int
) -> tuple[list[Splitter], list[tuple[int, int, int]]]:
    """Merge bins into one range per task; return their lower bounds and (id, shard, first slot)."""
    bins = list(histogram.values())
    boundaries = [nearest for _, nearest, _ in _find_shard_boundaries(bins, shards)]
    target_size = sum(bin_.size for bin_ in bins) / n_tasks
    lower_bounds = []
    partitions = []
    shard = -1
    slot = 0
    partition_size = 0
    for bin_index, (lower_bound, bin_) in enumerate(histogram.items()):
        if (bin_shard := bisect_right(boundaries, bin_index)) != shard:
            shard, slot = bin_shard, 0
        if slot == 0 or partition_size + bin_.size > target_size:
            partitions.append((len(lower_bounds), shard, slot))
            lower_bounds.append(lower_bound)
            partition_size = 0
        slot = slot + bin_.rows
        partition_size = partition_size + bin_.size
    return lower_bounds, partitions


def _split_points(low: int, high: int, n_parts: int) -> set[int]:
    return {low + (high - low + 1) * part // n_parts for part in range(1, n_parts)} - {
        low
    }


def _bin_index(splitters: Sequence[Splitter]) -> Column:
    """Return the number of sorted ``splitters`` at or below the row's (``key``, ``tie``) pair."""
    boundaries = _encode_sort_keys(*np.array(splitters, np.int64).reshape(-1, 2).T)

    @F.arrow_udf("int")
    def find_bin(keys: pa.Array, tiebreakers: pa.Array) -> pa.Array:
        sort_keys = _encode_sort_keys(keys.to_numpy(), tiebreakers.to_numpy())
        return pa.array(
            np.searchsorted(boundaries, sort_keys, side="right"), pa.int32()
        )

    return find_bin("key", "tie")


def _encode_sort_keys(keys: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
    """Encode pairs of signed integers as order-preserving 16-byte strings."""
    return (
        (np.column_stack([keys, tiebreakers]) ^ INT64_MIN)
        .astype(">i8", order="C")
        .view("S16")
        .ravel()
    )
