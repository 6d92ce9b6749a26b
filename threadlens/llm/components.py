"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import salted_lookup_join, stored


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, the ``root``.

    Roots themselves are omitted. Even long chains converge in few iterations. Each iteration is
    materialized, and a node's neighbours are never collected in one place.
    """
    endpoints = F.greatest(*df.columns).alias("node"), F.least(*df.columns).alias(
        "root"
    )
    edges_df = stored(
        df.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star_step(stored(_large_star_step(edges_df))))
    return edges_df


def _large_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots_df = _min_root_per_node(edges_df).withColumnRenamed("node", "root")
    joined_df = salted_lookup_join(edges_df, min_roots_df, "root", "node", how="left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star_step(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = salted_lookup_join(
        edges_df, _min_root_per_node(edges_df), "node", "root"
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_root_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("end", "id")
    )
    is_unconverged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("id")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
