"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scripflow.llm.frames import count_materialized, lookup_join
from scripflow.session import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest ID in its component.

    Root nodes are omitted from the result. In each iteration, every node keeps the edge to its
    smallest neighbor and reassigns its other edges to that neighbor, and pointer jumping moves all
    edges one step closer to the root. The edge count never grows, and path lengths halve.
    """
    edges_df = _distinct_edges(
        input_edges_df.toDF("node", "parent"), F.col("node"), F.col("parent")
    )
    while True:
        nodes_df = materialize(
            edges_df.unionByName(
                edges_df.select(F.col("parent").alias("node")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("parent").alias("least"), F.count("*").alias("degree"))
        )
        # Converged once the graph is a star forest: every node with a smaller neighbor has degree 1.
        if not count_materialized(nodes_df.filter("least IS NOT NULL AND degree > 1")):
            return edges_df.toDF("node", "root")
        edges_df = lookup_join(edges_df, nodes_df, "node", "degree").drop("degree")
        edges_df = lookup_join(
            edges_df, nodes_df.toDF("parent", "above", "degree"), "parent", "degree"
        )
        new_src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
            F.col("least")
        )
        edges_df = _distinct_edges(edges_df, new_src, F.coalesce("above", "parent"))


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    oriented_df = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return materialize(oriented_df.filter("node != parent").distinct())
