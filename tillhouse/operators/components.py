"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration connects nodes to the minimum of their neighbourhood, roughly halving every path,
until each component is a star. Neighbours are only aggregated to their minimum and never
collected into a list, so nodes may have any degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import allow_skew_join
from tillhouse.session import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return allow_skew_join(edges.groupBy("high").agg(F.min("low").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(node.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    edges = materialize(
        input_edges.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")
