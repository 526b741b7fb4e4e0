"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and a chain of n nodes converges in about log n iterations. Neighbourhoods are only aggregated
to their minimum node, so even a hub with a third of all edges does not cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import lookup_join
from rollcall.storage.scratch import materialize, materialize_compactly


def edges_from_shared_values(
    df: DataFrame, node_col: str, shared_cols: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with the same values, giving n - 1 edges for n nodes instead of all pairs."""
    hubs = (
        df.groupBy(*shared_cols)
        .agg(F.min(node_col).alias("parent"), F.max(node_col).alias("greatest"))
        .filter("parent < greatest")
        .drop("greatest")
    )
    return (
        lookup_join(df, hubs, shared_cols)
        .selectExpr(f"{node_col} AS node", "parent")
        .filter("parent < node")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it is smaller."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame, skew_from: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    return (
        lookup_join(edges, _min_parents(edges), "node", skew_from=skew_from)
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (member, is_child)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.count_if("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter("parents > 0 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame, stored: bool = False) -> DataFrame:
    """Label each node with its smallest reachable node, given (node, parent) edges with parent < node.

    Returns (node, component) for every node except the smallest in each component. Set ``stored``
    if the edges are already deduplicated and materialized.
    """
    edges = edges if stored else materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_compactly(
            _small_star(_large_star(edges), skew_from=edges), like=edges
        )
    return edges.withColumnRenamed("parent", "component")
