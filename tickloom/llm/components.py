"""Connected components for distributed edge DataFrames and for small in-memory edge lists within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list (``later`` > ``earlier``) to ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration reconnects a node's smaller neighbours to the smallest of them, then
    redirects every edge to its target's smallest neighbour (pointer jumping), which halves long chains. No step
    collects a node's neighbours, so components can be arbitrarily large.
    """
    edges_df = materialize(
        pairs_df.selectExpr("later AS node", "earlier AS root").distinct()
    )
    while True:
        min_neighbours_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
        )
        reconnected_df = edges_df.join(min_neighbours_df, "node").selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "root != lowest AS moved",
        )
        shortcut_df = reconnected_df.join(
            min_neighbours_df.toDF("root", "next"), "root", "left"
        ).selectExpr(
            "node", "coalesce(next, root) AS root", "moved OR next IS NOT NULL AS moved"
        )
        edges_df = materialize(
            shortcut_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge existing components along new edges and label each node with the smallest index in its component."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
