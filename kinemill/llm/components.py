"""Connected components: local union-find on arrays, and distributed graph contraction in Spark."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemill.functions.sql import columns
from kinemill.sources.storage import stage


def find_local_roots(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node in each node's component, processing edges one batch at a time."""
    roots = np.arange(n_nodes)
    for left, right in edge_batches:
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots get no row.

    Each row of `edges` has a `node` and a smaller `neighbour`. In each iteration, every node takes
    its smallest neighbour as its parent. The edge to the parent is redirected to the grandparent,
    and every other edge is redirected to the parents of its endpoints. Path lengths halve and the
    edge count never grows (Liu and Tarjan, 2019). High-degree nodes only cause skew in join keys,
    which adaptive query execution handles by splitting the skewed partitions.
    """
    edges = stage(edges.select("node", "neighbour").distinct())
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("neighbour").alias("root")))
        endpoints = edges.join(parents.toDF("node", "parent"), "node")
        endpoints = endpoints.join(
            parents.toDF("neighbour", "beyond"), "neighbour", "left"
        ).selectExpr(
            "if(neighbour = parent, node, parent) AS near",
            "coalesce(beyond, neighbour) AS far",
            "beyond IS NOT NULL OR neighbour != parent AS moved",
        )
        edge_key_cols = columns(
            node="greatest(near, far)", neighbour="least(near, far)"
        )
        edges = stage(
            endpoints.filter("near != far")
            .groupBy(*edge_key_cols)
            .agg(*columns(moved="max(moved)"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "neighbour AS root")
