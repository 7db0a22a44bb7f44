"""Distributed connected components using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwether.operators.skew import salted_join
from bellwether.runtime import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to one ``parent``, its component's minimum node. Input edges must have ``parent < child``.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) shorten paths geometrically without increasing the edge count.
    """
    while True:
        edges = checkpoint_rows(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint_rows(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_join(edges, min_parents, ["parent"], "left", salt_by=["child"])
    return joined.selectExpr("child", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    joined = salted_join(edges, min_parents, ["child"], salt_by=["parent"])
    return joined.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
