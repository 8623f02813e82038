"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a few iterations rather than one per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabpulse.operators.lookup import LookupTable
from fabpulse.storage.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    Expects ``edge_list`` to be a materialized two-column DataFrame.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.union(edges.select("root", "root").toDF("node", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = LookupTable.of(
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .toDF("root", "smallest")
    )
    joined = min_neighbours.join(edges, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(child, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    roles = edges.unpivot([], ["node", "root"], "role", "id")
    is_unresolved = (F.count_if(F.col("role") == "node") > 0) & (F.count("*") > 1)
    return (
        roles.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
