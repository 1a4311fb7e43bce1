"""Connected components: in-memory union-find within a task, and a distributed algorithm for graphs of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import join_skewed_aggregate
from foldcast.session import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find forest where every node points to the smallest node in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two integer columns.

    Root nodes are omitted from the output. This alternates the large-star and small-star steps of Kiveris et al.
    (2014), which never increase the edge count and converge in few iterations even on long chains. Each step is an
    aggregation and a join, so a node's adjacency list is never collected.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = materialize(
        input_edges.select(*endpoints).filter("node != root").distinct()
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    joined_df = join_skewed_aggregate(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    rewired_edges = join_skewed_aggregate(
        edges, _min_neighbours(edges), "node"
    ).selectExpr(
        "IF(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )
    return rewired_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
