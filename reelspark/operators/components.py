"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never
increases the edge count, converges in few iterations even on long chains, and only takes the
minimum of a node's neighbours instead of collecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from reelspark.operators.joins import skew_safe_join
from reelspark.sources.scratch import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Given an edge list, return each `node` with its `component`, the lowest reachable node.

    The lowest node of each component is omitted from the result.
    """
    edges_df = materialize(
        df.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("lower"))
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("lower", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lower")
    joined_df = skew_safe_join(edges_df, min_neighbours_df, "lower", "left")
    return joined_df.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    node = when(col("lower") == col("lowest"), col("node")).otherwise(col("lower"))
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(node.alias("node"), col("lowest").alias("lower")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints_df = edges_df.select("node", lit(True).alias("downwards")).union(
        edges_df.select("lower", lit(False))
    )
    unconverged = bool_or("downwards") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
