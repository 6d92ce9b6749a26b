"""Test that skew-handling operators return exact results for hot keys and large groups."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from threadlens.operators.joins import salted_join
from threadlens.operators.ranking import with_running_totals, get_top_n
from threadlens.operators.rows import (
    deduplicate_within_batches,
    first_per_key,
    last_per_key,
)
from threadlens.operators.splits import split_by_key, stratified_split


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark):
    """Disable auto-broadcast and partition coalescing so small inputs get large-table plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def skewed(table):
    keys = [0] * 1000 + list(range(1, 1991)) + [None] * 10
    return table("id int, key int", enumerate(keys))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(table, skewed, how):
    lookup_df = table(
        "key int, name string", [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")]
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], how, rows_per_salt=50)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(2000).select(F.col("id").cast("int").alias("key"))
    joined_df = salted_join(skewed, lookup_df, ["key"], ["id"], rows_per_salt=20)
    partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < 600


def test_salted_join_rejects_right_join_to_avoid_duplicate_unmatched_rows(skewed):
    with pytest.raises(ValueError, match="inner or left"):
        salted_join(skewed, skewed, ["key"], ["id"], "right")


def test_running_totals_accumulate_across_partitions(table):
    groups = {"large": range(900), "small": range(3), None: range(200)}
    df = table(
        "name string, n int", [(name, n) for name in groups for n in groups[name]]
    )
    expected = [
        (name, n, running_total, sum(values))
        for name, values in groups.items()
        for n, running_total in zip(values[::-1], accumulate(values[::-1]))
    ]
    assert_same_rows(
        with_running_totals(df, [F.desc("n")], {"sum": F.col("n")}, ["name"]), expected
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = get_top_n(skewed, 2, [F.desc("id")], per=["key"])
    assert "2, Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df.filter("key = 0"), [(0, 1, 999), (0, 2, 998)])


def test_deduplicates_within_batches_without_shuffle(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id"))
    deduplicated_df = deduplicate_within_batches(
        spark.range(3000, numPartitions=2).select(key.alias("key"))
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert_same_rows(
        deduplicated_df, [(None,), (None,), *((n,) for n in range(3000) if n % 3)]
    )


def test_first_and_last_per_key_preserve_nulls(table):
    df = table(
        "key int, at int, text string",
        [(1, 2, None), (1, 1, "old"), (1, None, "oldest")],
    )
    assert_same_rows(last_per_key(df, ["key"], ["at"]), [(1, 2, None)])
    assert_same_rows(first_per_key(df, ["key"], ["at"]), [(1, None, "oldest")])


def test_stratified_split_holds_out_lowest_hashes_per_class(table):
    class_sizes, expected = {"huge": 20_000, "fifteen": 15, "eleven": 11, "lone": 1}, []
    for label, size in class_sizes.items():
        ids = sorted(
            range(size), key=lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()
        )
        n_test = math.ceil(size / 5)
        expected += [
            (n, label, "test" if rank < n_test else "train")
            for rank, n in enumerate(ids)
        ]
    df = table("id int, label string", sorted(row[:2] for row in expected))
    assert_same_rows(stratified_split(df, "id", "label", seed=42), expected)


def test_split_by_key_keeps_keys_together_and_holds_out_20_percent(skewed):
    assignments = (
        split_by_key(skewed.repartition(5), ["key"], seed=1)
        .drop("id")
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.key for row in assignments})
    assert (
        0.17
        < sum(row.side == "validation" for row in assignments) / len(assignments)
        < 0.23
    )
