"""Compare histogram sort sharding with an in-memory sort."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCS_SCHEMA,
    get_final_plan,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from threadlens.llm.sharding import shard_by_bytes, shard_documents


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_shards_are_sorted_and_balanced_despite_key_skew(table):
    rng = random.Random(1)
    keys = (
        [7] * 2000
        + [rng.randrange(-50, 50) ** 9 for _ in range(4000)]
        + [-(2**63), 2**63 - 1]
    )
    rows = [
        (key, tiebreaker - 3000, rng.randint(1, 9))
        for tiebreaker, key in enumerate(keys)
    ]
    df = table("k long, t long, s long", rows)
    sharded_df = shard_by_bytes(df, F.col("k"), F.col("t"), F.col("s"), shards=8)
    result = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))

    assert [row[:3] for row in result] == sorted(rows)
    assert_contiguous_slots(result)
    sizes = [sum(row.s for row in result if row.shard == shard) for shard in range(8)]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert get_final_plan(sharded_df).count("ShuffleQueryStage") == 1


def test_small_duplicate_groups_share_a_shard_regardless_of_partitioning(table):
    docs_df = table(DOCS_SCHEMA, [(n, f"text {n % 1500}") for n in range(3000)])
    result = shard_documents(docs_df, 4).collect()
    assert len({(row.text, row.shard) for row in result}) == 1500
    assert sorted(shard_documents(docs_df.repartition(5), 4).collect()) == sorted(
        result
    )


def test_assigns_unique_slots_to_edge_case_rows(table):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "é" * 10**6),
    ]
    result = shard_documents(
        with_conflicting_columns(table(DOCS_SCHEMA, rows), "shard"), 16
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert all(0 <= row.shard < 16 for row in result) and preserves_conflicting_columns(
        result
    )
    assert_contiguous_slots(result)


def test_empty_input(table):
    assert shard_documents(table(DOCS_SCHEMA, []), 16).collect() == []
