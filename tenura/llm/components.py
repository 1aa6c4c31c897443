"""Connected components for distributed edge tables and for small edge lists within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.sources.scratch import materialize


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each `left[i]` and `right[i]`, and return the smallest member of each node's set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Contract (node, root) edges, each with `root < node`, until every component is a star graph.

    The result maps every node to the smallest node in its component, which has no row itself. In each
    iteration, a node takes its smallest neighbour as parent. That edge is redirected to the grandparent,
    and every other edge to the parents of its endpoints. Paths shrink geometrically and the edge count
    never grows. High-degree nodes only need a min with map-side aggregation and skew joins Spark can split.
    """
    while True:
        # Materialize first: Spark only splits a skewed join key if the join is not fused with the aggregation.
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents_df = parents_df.select(
            F.col("node").alias("root"), F.col("parent").alias("above")
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        edges_df = materialize(
            edges_df.join(parents_df, "node")
            .join(root_parents_df, "root", "left")
            .filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
            )
            .agg(F.expr("bool_or(root != parent OR above IS NOT NULL)").alias("moved"))
        )
        if edges_df.filter("moved").count() == 0:
            return edges_df.drop("moved")
