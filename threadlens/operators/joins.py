"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 20_000
MAX_SALTS = 20_000
# Limits the broadcast size. Any key beyond the limit holds under 1 / MAX_HOT_KEYS of the rows and
# is joined unsalted.
MAX_HOT_KEYS = 50_000
# Roughly tens of megabytes, assuming each row holds one short word and a few numbers.
MAX_BROADCAST_ROWS = 1_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``df.join(lookup_df, on, how)`` for an inner or left join, salting the hot keys.

    Rows with a hot key are salted by a hash of their ``spread_by`` columns, and only that key's
    ``lookup_df`` rows are replicated for each salt. Salts are deterministic, so a retried task
    sends every row to the same partition. If the row counts per key are already known, pass
    ``key_counts`` (some or all of the ``on`` columns, plus ``count``) to skip the counting pass.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    on = list(on)
    counts_df = df.groupBy(*on).count() if key_counts is None else key_counts
    count_keys = [name for name in on if name in counts_df.columns]
    required_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys_df = F.broadcast(
        counts_df.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *count_keys)
        .limit(MAX_HOT_KEYS)
        .select(*count_keys, required_salts.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, count_keys, "left").select(
        *df.columns, F.pmod(F.xxhash64(*spread_by), n_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys_df, count_keys, "left").select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table, such as a vocabulary, that has one row per ``join_key``.

    Uses a broadcast join if the table is small enough, and a salted join otherwise. An optional
    ``count`` column in ``lookup_df``, holding each key's row count in ``df``, skips the counting pass.
    """
    values_df = lookup_df.drop("count")
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(values_df), join_key, how)
    counts_df = lookup_df if "count" in lookup_df.columns else None
    return salted_join(df, values_df, [join_key], spread_by, how, key_counts=counts_df)
