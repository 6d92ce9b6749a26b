"""Assign texts to topics defined by seed phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_topics(df: DataFrame, cleaned_col: str, seeds: Sequence[str]) -> DataFrame:
    """Add the leftmost seed in ``cleaned_col`` as ``topic`` and its word position as ``word_no``.

    Seeds are normalised like the cleaned text and match whole words: ``shang-chi`` matches the
    word ``shangchi``. Both columns are null where no seed matches.
    """
    normalized_seeds = {_normalize_seed(seed): seed for seed in seeds}
    if not normalized_seeds or "" in normalized_seeds:
        raise ValueError("Give at least one seed, and letters in every seed")
    pattern = F.lit(f" ({'|'.join(normalized_seeds)}) ")
    seed_lookup = F.map_from_arrays(
        F.lit(list(normalized_seeds)), F.lit(list(normalized_seeds.values()))
    )

    padded = F.concat(F.lit(" "), F.col(cleaned_col), F.lit(" "))
    match = F.col("_match")
    prefix = F.left(padded, F.position(match, padded))
    return df.withColumn("_match", F.regexp_substr(padded, pattern)).select(
        *df.columns,
        seed_lookup[F.trim(match)].alias("topic"),
        F.regexp_count(prefix, F.lit(" ")).alias("word_no"),
    )


def _normalize_seed(seed: str) -> str:
    filtered = "".join(
        char for char in seed.lower() if char.isalpha() or char.isspace()
    )
    return " ".join(filtered.split())
