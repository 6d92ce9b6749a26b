"""Summary tables of labelled thread rows. Every input row is counted, so deduplicate first.

If a ``weight`` column is given, such as ``n_rows`` from ``count_by_grouping_sets``, each row is
counted that many times.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.sentiment import CLASSES
from threadlens.functions.times import daypart, weekday_number
from threadlens.operators.rows import union_projections
from threadlens.operators.threads import TEXT_COLUMNS


def count_by_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``n_rows`` for several disjoint ``grouping_sets`` in a single pass.

    Each output row belongs to one grouping set and is null in the columns of the others.
    """
    return df.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        F.count("*").alias("n_rows")
    )


def sentiment_counts(sentiment_col: str, weight: str | None = None) -> list[Column]:
    """Return aggregates that pivot a sentiment column into one count per class (0 if absent)."""

    def count_if(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col(weight)).otherwise(0))
            if weight
            else F.count_if(condition)
        )

    return [count_if(F.col(sentiment_col) == label).alias(label) for label in CLASSES]


def total_sentiment_count() -> Column:
    """Return the sum of the ``sentiment_counts`` columns."""
    return sum(map(F.col, CLASSES[1:]), F.col(CLASSES[0]))


def positive_rate() -> Column:
    """Return the positive count as a fraction of all ``sentiment_counts`` columns."""
    return F.try_divide(F.col("positive"), total_sentiment_count())


def aggregate_sentiment(
    df: DataFrame, key: str, sentiment_col: str, weight: str | None = None
) -> DataFrame:
    """Compute class counts and ``pos_rate`` for each non-null value of ``key``."""
    grouped = df.filter(F.col(key).isNotNull()).groupBy(key)
    return grouped.agg(*sentiment_counts(sentiment_col, weight)).withColumn(
        "pos_rate", positive_rate()
    )


def sentiment_by_weekday(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count sentiment classes for posts by post weekday and for comments by comment weekday."""
    projections = (
        {
            "kind": F.lit(kind),
            "weekday": F.col(f"{kind}_weekday"),
            "sentiment": F.col(f"{kind}_sentiment"),
        }
        for kind in TEXT_COLUMNS
    )
    unpivoted = union_projections(df, [weight] if weight else [], projections)
    counts = unpivoted.groupBy("kind", "weekday").agg(
        *sentiment_counts("sentiment", weight)
    )
    return counts.select(
        "kind",
        "weekday",
        weekday_number(F.col("weekday")).alias("weekday_no"),
        *CLASSES,
        total_sentiment_count().alias("total"),
    ).filter(F.col("weekday_no").isNotNull())


def sentiment_by_daypart(hourly_counts: DataFrame) -> DataFrame:
    """Roll up ``comment_hour`` counts to dayparts. ``pos_rate`` is the unweighted hourly mean."""
    by_daypart = hourly_counts.groupBy(
        daypart(F.col("comment_hour")).alias("time_interval")
    )
    return by_daypart.agg(
        *(F.sum(label).alias(label) for label in CLASSES),
        F.sum(total_sentiment_count()).alias("total"),
        F.avg("pos_rate").alias("pos_rate"),
    )


def length_distribution(
    df: DataFrame, bin_width: int = 1, weight: str | None = None
) -> DataFrame:
    """Count rows by stored post and comment length. ``text_length`` is the bin's lower edge."""
    projections = (
        {"kind": F.lit(kind), "length": F.col(f"{kind}_length")}
        for kind in TEXT_COLUMNS
    )
    lengths = union_projections(df, [weight] if weight else [], projections).filter(
        F.col("length").isNotNull()
    )
    lower_edge = (F.col("length") - F.pmod("length", F.lit(bin_width))).alias(
        "text_length"
    )
    n_rows = F.sum(weight) if weight else F.count("*")
    return lengths.groupBy("kind", lower_edge).agg(n_rows.alias("n_rows"))


def describe_groups(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``_min``, ``_max`` and ``_mean`` of each measure per group."""
    agg_funcs = {"min": F.min, "max": F.max, "mean": F.avg}
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(
            func(name).alias(f"{name}_{stat}")
            for name in measures
            for stat, func in agg_funcs.items()
        ),
    )
