"""List every node of a boosted model with its training statistics, so that each split and leaf can be audited."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.models.ml_format import read_nodes
from tickloom.models.pooled import PooledModel, feature_vector

AUDIT_SCHEMA = (
    "tree_no int, node int, n_rows bigint, gradient double, hessian double, feature string, threshold double, "
    "gain double, leaf_value double"
)
# The output has a row for every possible node, so its size doubles with each level.
MAX_AUDIT_DEPTH = 16


def audit_nodes(model: PooledModel, df: DataFrame) -> DataFrame:
    """Return one row per tree and possible node, with the number of input rows that pass through it.

    Node k routes rows whose ``feature`` is below ``threshold`` to node 2k, and the rest to 2k + 1. ``gradient`` sums
    probability minus label over the node's training rows, and ``hessian`` sums their second derivatives. Only leaves
    have a ``leaf_value``. Nodes missing from the tree have a row count of zero and null statistics.
    """
    if model.recipe.name != "boosted" or model.recipe.depth > MAX_AUDIT_DEPTH:
        raise ValueError(
            f"Only boosted trees of depth {MAX_AUDIT_DEPTH} or less can be listed in full"
        )
    features = list(model.features)
    node_ids = range(1, 2 ** (model.recipe.depth + 1))
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit_tree(tree_nodes: pa.Table, leaf_counts: pa.Table) -> pa.Table:
        nodes = {node["node"]: node for node in tree_nodes.to_pylist()}
        leaf_ids = count()
        count_by_leaf = dict(
            zip(leaf_counts["leaf"].to_pylist(), leaf_counts["count"].to_pylist())
        )
        records = {
            node_id: {"tree_no": nodes[0]["tree"] + 1, "node": node_id, "n_rows": 0}
            for node_id in node_ids
        }

        def visit(node: dict, node_id: int) -> int:
            record = records[node_id]
            record.update(gradient=-node["pull"], hessian=node["weight"])
            if node["left"] is None:
                # Spark ML numbers the leaves from left to right.
                record.update(
                    n_rows=count_by_leaf.get(next(leaf_ids), 0),
                    leaf_value=node["value"],
                )
            else:
                # The stored threshold is the inclusive upper bound of the left child.
                record.update(
                    feature=features[node["feature"]],
                    threshold=np.nextafter(node["threshold"], np.inf),
                )
                num_rows = visit(nodes[node["left"]], 2 * node_id) + visit(
                    nodes[node["right"]], 2 * node_id + 1
                )
                record.update(n_rows=num_rows, gain=node["gain"])
            return record["n_rows"]

        visit(nodes[0], 1)
        return pa.Table.from_pylist(list(records.values()), schema)

    leaf_model = model.fitted.copy().setFeaturesCol("features").setLeafCol("leaves")
    predictions_df = leaf_model.transform(
        df.select(feature_vector(features).alias("features"))
    )
    leaves_df = predictions_df.select(
        F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    leaf_counts_df = leaves_df.groupBy("tree", "leaf").count()
    nodes_df = read_nodes(df.sparkSession, model.folder, model.recipe.name)
    return (
        nodes_df.groupBy("tree")
        .cogroup(leaf_counts_df.groupBy("tree"))
        .applyInArrow(audit_tree, AUDIT_SCHEMA)
    )
