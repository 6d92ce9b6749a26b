"""Maximum inner product search using an LSH forest (Bawa et al., 2005).

Each tree hashes every vector with random hyperplanes and stores the hashes in a sorted array, where
those sharing a prefix form a contiguous range. A search starts at the longest prefix the query
shares with any vector, then shortens it one bit at a time across all trees and scores the new
candidates. It stops once a better vector would have been found with the target probability
(Aumüller et al., 2019), so recall holds for any data size or distribution without tuning.

Vectors are hash-partitioned into segments of bounded size, each with its own sorted arrays, and
queries are run against the segments in blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.matrices import to_matrix
from threadlens.llm.batches import binary_to_matrix, matrix_to_binary, concat_ranges
from threadlens.llm.frames import stored
from threadlens.models.partitions import compute_task_count
from threadlens.operators.ranking import get_top_n

STRING_BITS = 32
# The index is replicated for every query block, so the block size grows with the block count.
MAX_BLOCK_ROWS = 32_768

_CELLS_PER_STEP = 1 << 22
_SCORES_PER_STEP = 512


@dataclass(frozen=True)
class PrefixForest:
    """A vector index stored as a DataFrame.

    The row at ``place`` i of a segment holds the segment's i-th vector and the i-th entry of every
    tree's sorted array: the hash in ``strings`` and the position of its vector in ``members``.
    """

    entries: DataFrame
    segments: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_trees: int = 64,
        segment_rows: int = 32_768,
        seed: int = 0,
    ) -> PrefixForest:
        """Build an index from the valid rows of ``vectors`` (``vec_id``, ``embedding``).

        A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a
        null or non-finite value. Rows are deduplicated and other columns are ignored. Segments are
        hash-partitioned by id, so identical vectors are spread across all segments.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        num_segments = max(math.ceil(valid_vectors.count() / segment_rows), 1)

        def build_segment(rows: pa.Table) -> pa.Table:
            points = _augment_to_unit_norm(to_matrix(rows["embedding"]))
            hashes = _hyperplane_hashes(points, num_trees, seed)
            sort_order = np.argsort(hashes, axis=0).astype("<u4")
            index_columns = {
                "place": pa.array(np.arange(len(rows)), pa.int32()),
                "strings": matrix_to_binary(
                    np.take_along_axis(hashes, sort_order, axis=0)
                ),
                "members": matrix_to_binary(sort_order),
            }
            return pa.table(dict(zip(rows.column_names, rows.columns)) | index_columns)

        partitioned = valid_vectors.distinct().withColumn(
            "segment", _hash_partition_id("vec_id", num_segments)
        )
        entries = partitioned.groupBy("dimension", "segment").applyInArrow(
            build_segment,
            f"{partitioned.schema.toDDL()}, place int, strings binary, members binary",
        )
        return cls(stored(entries), num_segments, seed)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, block_rows: int = 1024
    ) -> DataFrame:
        """Find the ``k`` indexed vectors with the largest inner product for each query.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, breaking ties
        by smallest id. Each true neighbour is found with probability at least ``recall``. Results
        exclude the query's own id and vectors of a different dimension. If there are fewer than
        ``k`` candidates, all are returned. Queries are validated like indexed rows, and the result
        is empty if none are valid.

        A shallow first pass gives each query a lower bound on its k-th best score. This lets every
        segment stop as early as a single global forest would, even though few segments contain a
        near neighbour. The second pass may stop before it rediscovers the first pass's results, so
        the results of both are merged and ranked.
        """
        valid_queries = stored(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumnRenamed("vec_id", "query_id")
        )
        num_blocks = compute_task_count(
            valid_queries.count(), block_rows, MAX_BLOCK_ROWS
        )
        no_bound = F.lit(-math.inf)
        first_pass = stored(
            self._sweep(
                valid_queries.withColumn("floor", no_bound), num_blocks, k, recall=0
            )
        )
        lower_bounds = first_pass.filter(F.col("rank") == k).select("query_id", "score")
        bounded = valid_queries.join(lower_bounds, "query_id", "left")
        bounded = bounded.withColumn("floor", F.coalesce("score", no_bound)).drop(
            "score"
        )
        results = first_pass.unionByName(self._sweep(bounded, num_blocks, k, recall))
        return _top_k_per_query(
            results.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
        )

    def _sweep(
        self, queries: DataFrame, num_blocks: int, k: int, recall: float
    ) -> DataFrame:
        seed = self.seed

        def search_segment(entries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(entries) or not len(block):
                return _neighbour_table([], [], [])
            return _Segment(entries, seed).search(block, k, recall)

        group_keys = ("dimension", "segment", "block")
        entries = self.entries.withColumn("block", _explode_partition_ids(num_blocks))
        queries = queries.withColumn(
            "block", _hash_partition_id("query_id", num_blocks)
        )
        queries = queries.withColumn("segment", _explode_partition_ids(self.segments))
        results = entries.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))
        results = results.applyInArrow(
            search_segment, "query_id long, vec_id long, score double"
        )
        return _top_k_per_query(results, k)


class _Segment:
    """An index segment loaded in a task. The trees' sorted arrays are concatenated in ``keys``."""

    def __init__(self, entries: pa.Table, seed: int) -> None:
        entries = entries.sort_by("place")
        hashes = binary_to_matrix(entries["strings"], "<u4")
        self.seed, self.trees = seed, hashes.shape[1]
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = to_matrix(entries["embedding"])
        self.largest_norm = np.linalg.norm(self.vectors, axis=1).max()
        self.keys = self._keys(hashes).T.ravel()
        self.members = binary_to_matrix(entries["members"], "<u4").T.ravel()

    def search(self, block: pa.Table, k: int, recall: float) -> pa.Table:
        batch_size = max(_CELLS_PER_STEP // len(self.ids), 1)
        batches = (
            block.slice(start, batch_size) for start in range(0, len(block), batch_size)
        )
        return pa.concat_tables(self._ascend(batch, k, recall) for batch in batches)

    def _ascend(self, batch: pa.Table, k: int, recall: float) -> pa.Table:
        """Search progressively shorter prefixes until each query reaches the target recall."""
        query_ids = batch["query_id"].to_numpy()
        queries = to_matrix(batch["embedding"])
        keys = self._keys(
            _hyperplane_hashes(np.pad(queries, [(0, 0), (0, 1)]), self.trees, self.seed)
        ).T
        upper_bounds = self.largest_norm * np.linalg.norm(queries, axis=1)
        lower_bounds = batch["floor"].to_numpy().copy()
        seen = query_ids[:, None] == self.ids
        ranges = np.searchsorted(self.keys, [keys, keys])
        top_k = _Neighbours(*np.empty((2, 0), np.int64), np.empty(0))
        active = np.arange(len(batch))
        for depth in range(self._longest_match(keys, ranges[0]), -1, -1):
            span = 1 << STRING_BITS - depth
            prefixes = keys[:, active] & -span
            new_ranges = np.searchsorted(self.keys, [prefixes, prefixes + span])
            query_idx, vector_idx = self._newly_met(
                active, ranges[:, :, active], new_ranges, seen
            )
            ranges[:, :, active] = new_ranges

            scores = _inner_products(queries, query_idx, self.vectors, vector_idx)
            mask = scores >= lower_bounds[query_idx]
            candidates = _Neighbours(
                query_idx[mask], self.ids[vector_idx[mask]], scores[mask]
            )
            top_k, ranks = top_k.merged(candidates, k)
            lower_bounds[top_k.owners[ranks == k]] = top_k.scores[ranks == k]
            collision_prob = self._chance_met(
                lower_bounds[active] / upper_bounds[active], depth
            )
            active = active[np.isinf(lower_bounds[active]) | (collision_prob < recall)]
            if not len(active):
                break
        return _neighbour_table(query_ids[top_k.owners], top_k.ids, top_k.scores)

    def _newly_met(
        self,
        active: np.ndarray,
        old_ranges: np.ndarray,
        new_ranges: np.ndarray,
        seen: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and vector indices of unseen pairs in the new ranges, and mark them seen."""
        starts = np.hstack([new_ranges[0], old_ranges[1]])
        sizes = np.hstack([old_ranges[0], new_ranges[1]]) - starts
        row_offsets = np.tile(active, 2) * len(self.ids)
        new_pairs = [np.empty(0, np.int64)]
        for tree in np.flatnonzero(sizes.any(axis=1)):
            vector_idx = self.members[concat_ranges(starts[tree], sizes[tree])]
            pair_idx = np.repeat(row_offsets, sizes[tree]) + vector_idx
            new_pairs.append(pair_idx[~seen.take(pair_idx)])
            seen.put(new_pairs[-1], True)
        return np.divmod(np.concatenate(new_pairs), len(self.ids))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes | np.arange(self.trees) << STRING_BITS

    def _longest_match(self, keys: np.ndarray, positions: np.ndarray) -> int:
        """Return the longest common prefix length in any tree. Only adjacent keys need checking."""
        adjacent_keys = self.keys.take([positions - 1, positions], mode="clip")
        return STRING_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _chance_met(self, cosines: np.ndarray, depth: int) -> np.ndarray:
        """Return the probability of a ``depth``-bit prefix collision in any tree, per cosine."""
        bit_match_prob = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi
        return 1 - (1 - bit_match_prob**depth) ** self.trees


class _Neighbours(NamedTuple):
    """Parallel arrays of query indices (``owners``), vector ``ids`` and ``scores``."""

    owners: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def merged(self, other: _Neighbours, k: int) -> tuple[_Neighbours, np.ndarray]:
        """Merge with ``other`` and return each query's top ``k`` with their 1-based ranks."""
        query_idx, ids, scores = map(np.concatenate, zip(self, other))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[ranks <= k]
        return (
            _Neighbours(query_idx[top_idx], ids[top_idx], scores[top_idx]),
            ranks[ranks <= k],
        )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return get_top_n(candidates, k, [F.desc("score"), "vec_id"], per=["query_id"])


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Score pairs in small chunks so that the gathered vectors stay in the CPU cache."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _SCORES_PER_STEP):
        chunk = slice(start, start + _SCORES_PER_STEP)
        left = queries.take(query_idx[chunk], axis=0)
        right = vectors.take(vector_idx[chunk], axis=0)
        scores[chunk] = np.einsum("ij,ij->i", left, right)
    return scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    rows = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda v: v != 0)
    )
    return rows.select(
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        F.size(vector).alias("dimension"),
    )


def _hash_partition_id(id_column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale and append a coordinate to give unit norms, so cosine ranks like inner product."""
    scaled = vectors / np.linalg.norm(vectors, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _hyperplane_hashes(points: np.ndarray, num_trees: int, seed: int) -> np.ndarray:
    """Compute a hash for each point and tree, with one sign bit per random hyperplane."""
    planes = np.random.default_rng(seed).standard_normal(
        (num_trees, points.shape[1], STRING_BITS)
    )
    return np.hstack(
        [np.packbits(points @ tree > 0, axis=1).view("<u4") for tree in planes]
    )


def _neighbour_table(query_ids, vec_ids, scores) -> pa.Table:
    fields = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    return pa.table([query_ids, vec_ids, scores], schema=pa.schema(fields))
