"""Group near-duplicate documents by their word shingles, using HyperMinHash sketches.

1. Sketch every document and deduplicate identical shingle sets.
2. Assign the sets to buckets by LSH banding. Each bucket's hub is the member whose buckets have the
   largest total size, and all buckets with the same hub form that hub's neighbourhood.
3. Compare members with their hub, which links a group of any size at linear cost, and with members
   of the same block that they are not yet connected to.
4. In multi-block neighbourhoods, compare members still disconnected from their hub with all other
   members, so no pair that shares a bucket and could merge two groups is skipped. Documents with
   too many unique shingles to match anything, such as filled-in templates, are pruned first.

Comparisons run in tiles of bounded size. Each tile estimates similarities from the sketches,
verifies candidates against the full sets, and returns only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from statistics import NormalDist
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.matrices import to_lists
from threadlens.llm import hyperminhash
from threadlens.llm.batches import slice_text_batches
from threadlens.llm.components import connected_components
from threadlens.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    salted_lookup_join,
    stored,
)
from threadlens.llm.hyperminhash import OverlapCounter, ShingleSets
from threadlens.workspace import scratch_scope

Sizes = TypeVar("Sizes", Column, np.ndarray)

_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and task-size settings for near-duplicate detection.

    Two documents are linked if their sets of shingles (``shingle_words`` consecutive words) have a
    Jaccard similarity of at least ``similarity``. Banding and sketch estimates each have a false
    negative rate of about ``max_miss`` at that threshold, and a lower one above it. Each side of a
    tile holds about ``block_rows`` documents, or fewer if they exceed ``block_shingles`` in total.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    max_miss: float = 1e-5
    block_rows: int = 128
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"{self} needs a similarity above 0 and up to 1, and a word"
            )

    def links(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numer, denom = (
            Fraction(self.similarity).limit_denominator(10_000).as_integer_ratio()
        )
        return denom * intersection_size >= numer * union_size


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and only that document is kept.
    Words are split on ASCII whitespace and A to Z are lowercased. Texts are never truncated, and a
    text shorter than one shingle is treated as a single shingle.

    Null or blank texts never match. Rows with a null id never match either, and are kept with a
    null component. Duplicate rows get the same result. Empty input returns an empty result. Other
    columns are ignored.
    """
    with scratch_scope() as keep:
        return keep(stored(_assign_components(select_id_and_text(docs), rule)))


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    duplicates = stored(
        find_near_duplicate_groups(docs, rule).filter(~F.col("kept")).select("doc_id")
    )
    duplicates = broadcast_if_small(duplicates)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _assign_components(texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    sketches = stored(_compute_sketches(texts, rule))
    rows = sketches.drop("buckets")
    by_fingerprint = rows.dropna().groupBy("fingerprint")
    sets = stored(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("count"))
    )

    deduplicated = sketches.join(
        broadcast_if_small(sets.select("doc_id")), "doc_id", "left_semi"
    )
    members = stored(_build_neighbourhoods(deduplicated.dropna()))
    candidates = members.select(
        F.explode(F.array("hub", "doc_id")).alias("doc_id")
    ).distinct()
    candidates = stored(
        texts.join(broadcast_if_small(stored(candidates)), "doc_id", "left_semi")
    )
    roots = connected_components(
        _links(_build_hub_tiles(members, rule), candidates, rule)
    )
    unresolved = stored(_find_unresolved_members(members, roots, rule))
    if not unresolved.isEmpty():
        linkable = unresolved.join(
            _find_isolated_docs(unresolved, candidates, rule), "doc_id", "left_anti"
        )
        remaining_tiles = stored(_build_remaining_tiles(stored(linkable), rule))
        roots = connected_components(
            roots.union(_links(remaining_tiles, candidates, rule))
        )

    groups = _with_root(sets, roots).select("fingerprint", "root")
    has_null_key = F.col("fingerprint").isNull() | F.col("doc_id").isNull()
    linked = salted_lookup_join(
        rows.filter(~has_null_key), groups, "fingerprint", "doc_id", sets
    )
    component = F.coalesce("root", "doc_id")
    return linked.unionByName(
        rows.filter(has_null_key), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Sketch each text. The fingerprint is a 128-bit hash of its shingle set, or null if empty."""
    band_width = hyperminhash.registers_per_band(rule.similarity, rule.max_miss)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], rule.shingle_words)
            fingerprints = [
                (
                    xxhash.xxh3_128_digest(sets.hashes[start:stop])
                    if start < stop
                    else None
                )
                for start, stop in pairwise(sets.offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes(),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "buckets": to_lists(
                        hyperminhash.band_keys(sets.registers(), band_width)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return each ``hub`` with the ``doc_id`` and ``n_shingles`` of its buckets' other members."""
    banded = sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    bucket_sizes = stored(banded.groupBy("bucket").count().filter(F.col("count") > 1))
    members = stored(
        salted_lookup_join(banded, bucket_sizes, "bucket", "doc_id", bucket_sizes)
    )
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    hub = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id"))
    hubs = scored.groupBy("bucket").agg(hub.alias("hub"))
    with_hub = salted_lookup_join(members, hubs, "bucket", "doc_id", bucket_sizes)
    return (
        with_hub.filter("doc_id <> hub")
        .select("hub", "doc_id", "n_shingles")
        .distinct()
    )


def _build_hub_tiles(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Build tiles that each contain a hub and one block of its neighbourhood."""
    with_counts = _with_block_counts(members, rule, blocks=F.lit(True))
    assigned = with_counts.select(
        "hub", _assign_block(F.col("blocks")).alias("tile"), "doc_id"
    )
    hubs = assigned.select("hub", "tile", F.col("hub").alias("doc_id")).distinct()
    initial_state = {
        "root": F.col("doc_id"),
        "probes": F.lit(True),
        "is_probed": F.lit(True),
    }
    return stored(assigned.unionByName(hubs)).withColumns(initial_state)


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return multi-block neighbourhoods that have a member ``outside`` the hub's component."""
    hub_roots = roots.toDF("hub", "hub_root")
    joined = salted_lookup_join(
        _with_root(members, roots), hub_roots, "hub", "doc_id", how="left"
    )
    labelled = stored(
        joined.withColumn("outside", F.col("root") != F.coalesce("hub_root", "hub"))
    )
    with_counts = _with_block_counts(
        labelled, rule, blocks=F.lit(True), outer=F.col("outside")
    )
    return with_counts.filter("blocks > 1 AND outer > 0").select(*labelled.columns)


def _find_isolated_docs(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return each ``doc_id`` that shares too few shingles with all other members to match any."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], rule.shingle_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes())
            # Pre-aggregate so template shingles, found in every text, are emitted once per batch.
            exploded = pa.table({"shingle": sets.hashes.view(np.int64), "id": doc_ids})
            by_shingle = exploded.group_by("shingle", use_threads=False)
            yield from by_shingle.aggregate([("id", "min"), ("id", "max")]).to_batches()

    sizes = stored(members.select("doc_id", "n_shingles").distinct())
    member_texts = texts.join(broadcast_if_small(sizes), "doc_id", "left_semi")
    shingles = member_texts.mapInArrow(
        extract_shingles, "shingle long, id_min long, id_max long"
    )
    id_bounds = F.min("id_min").alias("doc_id"), F.max("id_max").alias("last")
    by_shingle = shingles.groupBy("shingle").agg(*id_bounds)
    unique_counts = (
        by_shingle.filter("doc_id = last")
        .groupBy("doc_id")
        .count()
        .join(sizes, "doc_id")
    )
    size = F.col("n_shingles")
    return unique_counts.filter(~rule.links(size - F.col("count"), size)).select(
        "doc_id"
    )


def _build_remaining_tiles(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Build tiles pairing each block of ``outside`` members with itself and every later block."""
    outside = F.col("outside")
    with_counts = _with_block_counts(members, rule, outer=outside, inner=~outside)
    outer, inner = F.col("outer"), F.col("inner")
    block_id = F.when(outside, _assign_block(outer)).otherwise(
        outer + _assign_block(inner)
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(outside, outer + inner).otherwise(outer) - 1
    )
    paired = (
        with_counts.filter(outer > 0)
        .withColumn("own", block_id)
        .withColumn("partner", F.explode(partner_ids))
    )
    return paired.select(
        "hub",
        (
            F.least("own", "partner") * (outer + inner) + F.greatest("own", "partner")
        ).alias("tile"),
        "doc_id",
        "root",
        (F.col("own") <= F.col("partner")).alias("probes"),
        (F.col("own") >= F.col("partner")).alias("is_probed"),
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "doc_id"))


def _with_block_counts(
    members: DataFrame, rule: NearDedupConfig, **conditions: Column
) -> DataFrame:
    """Add a column per condition with the number of blocks each hub's matching members need."""
    load = F.greatest(
        F.lit(1 / rule.block_rows), F.col("n_shingles") / rule.block_shingles
    )
    blocks = (
        F.ceil(F.sum(load * cond.cast("int"))).alias(name)
        for name, cond in conditions.items()
    )
    totals = stored(members.groupBy("hub").agg(F.count("*").alias("count"), *blocks))
    return salted_lookup_join(members, totals, "hub", "doc_id", totals)


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.greatest(blocks, F.lit(1)))


def _links(tiles: DataFrame, texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Compare the documents in each tile and return the edges that merge components.

    Raw texts are shuffled because their shingle sets and sketches are three times the size.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return _merge_tile_components(tile, rule)

    tile_texts = texts.join(
        broadcast_if_small(tiles.select("doc_id")), "doc_id", "left_semi"
    )
    by_tile = tiles.join(tile_texts, "doc_id").groupBy("hub", "tile")
    return by_tile.applyInArrow(find_edges, "node long, root long")


def _merge_tile_components(tile: pa.Table, rule: NearDedupConfig) -> pa.Table:
    """Merge the components linked within a tile and map each changed root to its new root."""
    sets = ShingleSets.of(tile["text"].combine_chunks(), rule.shingle_words)
    registers = sets.registers()
    sizes = sets.sizes()
    overlap_counter = OverlapCounter(sets)
    margin = NormalDist().inv_cdf(1 - rule.max_miss) / 2

    old_roots = tile["root"].to_numpy()
    is_probed = tile["is_probed"].to_numpy() & (sizes > 0)
    roots = old_roots.copy()
    is_probe = tile["probes"].to_numpy() & (sizes > 0)
    hub_first_order = np.argsort(tile["doc_id"].to_numpy() != tile["hub"].to_numpy())
    for probe in hub_first_order[is_probe[hub_first_order]]:
        is_probed[probe] = False
        candidates = np.flatnonzero(is_probed & (roots != roots[probe]))
        if len(candidates):
            estimates, buckets = hyperminhash.estimate_jaccard(
                registers[probe], registers[candidates], sizes[probe], sizes[candidates]
            )
            candidates = candidates[
                estimates >= rule.similarity - margin / np.sqrt(buckets)
            ]
        if len(candidates):
            overlaps = overlap_counter.between(probe, candidates)
            matches = candidates[
                rule.links(overlaps, sizes[probe] + sizes[candidates] - overlaps)
            ]
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table(
        {"node": old_roots[roots != old_roots], "root": roots[roots != old_roots]}
    )
