"""Compute the connected components of a graph of any size in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sources.tables import write_table
from wickline.workspace import materialize, create_scratch_dir


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node reachable through the edges (``a``, ``b``).

    The smallest node of each component is omitted from the output. Each iteration links every node to
    its smallest neighbour's smallest neighbour and reassigns its other edges to its smallest neighbour
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Both sides of
    the joins are plain shuffles, so adaptive query execution can split partitions skewed by a large component.
    """
    oriented_df = materialize(_orient_edges(edges_df))
    while True:
        min_parents_df = materialize(
            oriented_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents_df = min_parents_df.selectExpr(
            "node AS parent", "lowest AS grandparent"
        )
        joined_df = (
            oriented_df.distinct()
            .join(min_parents_df, "node")
            .join(grandparents_df, "parent", "left")
        )
        # A checkpoint would keep the plan's size estimate, which each iteration cubes until planning takes minutes.
        joined_df = write_table(
            joined_df, create_scratch_dir(edges_df.sparkSession, "components")
        )
        if not joined_df.filter("parent != lowest OR grandparent IS NOT NULL").count():
            return joined_df.selectExpr("node", "parent AS component")
        oriented_df = _orient_edges(
            joined_df.selectExpr(
                "IF(parent = lowest, node, lowest) AS a",
                "coalesce(grandparent, parent) AS b",
            )
        )


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
