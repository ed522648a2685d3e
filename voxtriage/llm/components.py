"""Connected components of a graph whose edges are integer pairs ``(high, low)`` with ``high > low``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtriage.runtime import materialize


def contract_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace a task's edges with one edge from each non-root node to the minimum node of its local component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root[is_leaf]]


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    # Materialize because Spark only optimizes a skewed join if neither side is an aggregate in the same query plan.
    return materialize(
        edges.groupBy(F.col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_col, "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.where((F.col("degree") > 1) & (F.col("is_high") == 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never grows, long chains
    shrink geometrically, and no step collects a whole component or a node's neighbours in a single task.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        large_star = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
        edges = materialize(
            large_star.select("high", F.coalesce("lowest", "low").alias("low"))
        )
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        small_star = edges.join(_find_min_neighbours(edges, "high"), "high").select(
            new_high, "lowest"
        )
        edges = materialize(small_star.toDF("high", "low").distinct())
    return edges.toDF("node", "root")
