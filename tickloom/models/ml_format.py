"""Read and write trained trees in Spark ML's persistence format, so that any Spark job can score them on the JVM."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.arrow import sort_rows, create_local_df
from tickloom.models.boosting import BoostedTeam
from tickloom.models.forests import ForestTeam
from tickloom.models.histograms import BIN, FEATURE, GAIN, PULL, TREE, WEIGHT
from tickloom.models.recipes import ModelConfig
from tickloom.models.trees import Nodes
from tickloom.sources import filesystem

FittedModel = RandomForestClassificationModel | GBTClassificationModel
MODEL_CLASSES = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}
TREE_CLASSES = {
    "forest": "classification.DecisionTreeClassificationModel",
    "boosted": "regression.DecisionTreeRegressionModel",
}
IMPURITIES = {"forest": "gini", "boosted": "variance"}
# Spark ML expresses the margin of a boosted model in half log-odds.
TREE_WEIGHTS = {"forest": 1.0, "boosted": 0.5}
# SQL expressions for a node's prediction, impurity and impurity statistics.
NODE_STAT_EXPRS = {
    "forest": (
        "double(value > 0.5)",
        "2 * value * (1 - value)",
        "array(greatest(weight, 1) * (1 - value), greatest(weight, 1) * value)",
    ),
    "boosted": ("value", "0D", "array(weight, pull, 0D)"),
}


def write_trees(
    spark: SparkSession,
    path: str,
    config: ModelConfig,
    nodes: np.ndarray,
    edges: np.ndarray,
) -> None:
    """Write a model to a new directory in Spark ML format. ``nodes`` must be sorted by tree."""
    tree = nodes[TREE].astype(np.int32)
    feature = nodes[FEATURE].astype(np.int32)
    is_split = nodes[GAIN] > 0
    root = tree.searchsorted(tree)
    prior_splits = is_split.cumsum() - is_split
    columns = {
        "tree": tree,
        "node": np.arange(len(tree)) - root,
        "child": np.where(is_split, 2 * (prior_splits - prior_splits[root]) + 1, -1),
        "feature": np.where(is_split, feature, -1),
        "threshold": edges[feature, nodes[BIN].astype(np.intp)],
        "value": (ForestTeam if config.name == "forest" else BoostedTeam).leaf_values(
            config, nodes
        ),
        **dict(zip(["pull", "weight", "gain"], nodes[[PULL, WEIGHT, GAIN]])),
    }
    prediction, impurity, stats = NODE_STAT_EXPRS[config.name]
    spark.createDataFrame(pa.table(columns)).selectExpr(
        "tree AS treeID",
        f"""struct(
            int(node) AS id, {prediction} AS prediction, {impurity} AS impurity, {stats} AS impurityStats,
            ceil(weight) AS rawCount, IF(child < 0, -1D, gain / weight) AS gain,
            int(child) AS leftChild, int(IF(child < 0, -1, child + 1)) AS rightChild,
            struct(
                int(feature) AS featureIndex, IF(child < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    ).write.parquet(f"{path}/data")

    def build_metadata(class_name: str, params: dict[str, int], **extra: int) -> str:
        params = {"impurity": IMPURITIES[config.name], **params}
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": config.name,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    tree_metadata = (
        build_metadata(TREE_CLASSES[config.name], {}),
        TREE_WEIGHTS[config.name],
    )
    tree_rows = [(tree_id, *tree_metadata) for tree_id in range(config.trees)]
    create_local_df(spark, tree_rows, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{path}/treesMetadata")
    sizes = {"numFeatures": len(edges), "numClasses": 2, "numTrees": config.trees}
    model_params = {"numTrees" if config.name == "forest" else "maxIter": config.trees}
    model_metadata = build_metadata(
        f"classification.{MODEL_CLASSES[config.name].__name__}", model_params, **sizes
    )
    filesystem.write_text_atomically(
        spark, f"{path}/metadata/part-00000", model_metadata
    )


def load_spark_model(spark: SparkSession, path: str, model_type: str) -> FittedModel:
    """Load a saved Spark ML model of the given type."""
    return MODEL_CLASSES[model_type].read().session(spark).load(path)


def load_node_arrays(spark: SparkSession, path: str, model_type: str) -> Nodes:
    """Load a saved model's nodes as the arrays that ``TreeModel`` needs for scoring."""
    offset_exprs = (
        f"coalesce({side} - node, 0) AS {side}" for side in ("left", "right")
    )
    split_exprs = (
        "coalesce(feature, 0) AS feature",
        "coalesce(threshold, 0D) AS threshold",
    )
    table = (
        read_nodes(spark, path, model_type)
        .selectExpr("tree", "node", *offset_exprs, *split_exprs, "value")
        .toArrow()
    )
    table = sort_rows(table, ["tree", "node"])
    columns = {
        name: table[name].to_numpy()
        for name in ("left", "right", "feature", "threshold", "value")
    }
    return {"is_root": table["node"].to_numpy() == 0, **columns}


def read_nodes(spark: SparkSession, path: str, model_type: str) -> DataFrame:
    """Read a saved model's nodes. A row goes ``right`` if ``feature`` exceeds ``threshold``; both are null for leaves.

    ``value`` is a leaf's score contribution: a class 1 fraction or log-odds. ``pull`` and ``weight`` are its target and
    weight sums.
    """
    first = "impurityStats[0]"
    second = "impurityStats[1]"
    stat_exprs = {
        "forest": [
            f"{second} / ({first} + {second})",
            f"{second} - {first}",
            f"{first} + {second}",
        ],
        "boosted": ["prediction", second, first],
    }
    value, target, weight = stat_exprs[model_type]
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return nodes_df.selectExpr(
        "treeID AS tree",
        "id AS node",
        "nullif(leftChild, -1) AS left",
        "nullif(rightChild, -1) AS right",
        "nullif(split.featureIndex, -1) AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        f"{value} AS value",
        f"{target} AS pull",
        f"{weight} AS weight",
        f"IF(leftChild < 0, NULL, gain * ({weight})) AS gain",
    )
