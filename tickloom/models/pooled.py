"""Pooled models, fitted on all rows together. Training data stays in blocks on the executors, which also run scoring.

``identity`` columns uniquely identify rows and determine each tree's sample, which makes fits reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, number
from tickloom.models import ensembles, ml_format
from tickloom.models.blocks import MIN_BLOCKS, UNIT_CELLS, BinnedFolds, binned
from tickloom.models.fitting import PREDICTION
from tickloom.models.recipes import ModelConfig
from tickloom.models.trees import StackedModel, TreeModel, get_base_models
from tickloom.session import broadcast_with_code, run_concurrently
from tickloom.sources.workspace import cached, create_scoped_folder

MAX_LOG_ODDS = 700.0
# Declaring both classes saves Spark ML a pass over the data and lets it fit data that has only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class PooledModel:
    """A Spark ML forest or boosted model loaded from ``folder``, together with its feature columns."""

    recipe: ModelConfig
    features: Sequence[str]
    fitted: ml_format.FittedModel
    folder: str
    shares: Sequence[float]

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros for a model without splits."""
        return np.array(self.shares)


Model = PooledModel | StackedModel


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble feature columns into a Spark ML vector."""
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({name})' for name in features)})")
    )


class TrainingSet:
    """Labelled training data for pooled models. Each call rereads it, so it should come from a materialized table."""

    def __init__(
        self, rows: DataFrame, identity: Sequence[str], features: Sequence[str]
    ):
        self.rows = rows
        self.identity = list(identity)
        self.features = list(features)
        self.size = rows.count()

    def binned(self) -> AbstractContextManager[BinnedFolds]:
        """Bin and cache the rows as fold 0, using multiple blocks even for small inputs."""
        if not self.size:
            raise ValueError("There are no training rows")
        return binned(
            with_columns(self.rows, fold="0", split="'train'"),
            self.identity,
            self.features,
        )

    @contextmanager
    def examples(self) -> Iterator[DataFrame]:
        """Cache ``features`` and ``label``, ordered by the identity columns because Spark ML samples by position."""
        if not self.size:
            raise ValueError("There are no training rows")
        num_partitions = max(
            math.isqrt(self.size * len(self.features) // UNIT_CELLS), MIN_BLOCKS
        )
        sorted_df = self.rows.repartition(
            num_partitions, *self.identity
        ).sortWithinPartitions(*self.identity)
        label = (
            F.col("label").cast("double").alias("label", metadata=BINARY_LABEL_METADATA)
        )
        with cached(
            sorted_df.select(feature_vector(self.features).alias("features"), label)
        ) as cached_df:
            yield cached_df

    def fit(self, configs: Sequence[ModelConfig]) -> list[PooledModel]:
        """Fit one model per config on all rows."""
        spark = self.rows.sparkSession
        with self.binned() as data:
            node_tables = ensembles.fit_ensembles(data, configs)

        def export_model(config: ModelConfig, nodes: np.ndarray) -> PooledModel:
            path = f"{create_scoped_folder(spark)}/model"
            importances = ensembles.importances(nodes, len(self.features))
            ml_format.write_trees(spark, path, config, nodes, data.edges[0])
            return PooledModel(
                config,
                self.features,
                ml_format.load_spark_model(spark, path, config.name),
                path,
                importances,
            )

        return run_concurrently(
            spark,
            [partial(export_model, *model) for model in zip(configs, node_tables)],
        )

    def fit_logistic(self) -> list[float]:
        """Fit a logistic regression with a unit L2 penalty and return its intercept and coefficients."""
        min_label, max_label = self.rows.selectExpr("min(label)", "max(label)").first()
        if min_label == max_label:
            return [
                MAX_LOG_ODDS if min_label else -MAX_LOG_ODDS,
                *[0.0] * len(self.features),
            ]
        with self.examples() as train_df:
            model = LogisticRegression(
                family="binomial", regParam=1 / self.size, standardization=False
            ).fit(train_df)
        return [model.intercept, *model.coefficients.toArray().tolist()]


def score(
    rows: DataFrame, models: Mapping[str, Model], in_batches: bool = False
) -> DataFrame:
    """Add a class 1 probability column named after each model. The batch or streaming input must have all features.

    Trees are scored row by row on the JVM. With ``in_batches``, forests use an Arrow UDF, which is faster on many rows.
    """
    # Deduplicate shared base models so that each is scored only once.
    base_models = {
        id(base): base for model in models.values() for base in get_base_models(model)
    }
    score_cols = {key: f"_score_{index}" for index, key in enumerate(base_models)}
    for key, base in base_models.items():
        if in_batches and base.recipe.name == "forest":
            rows = rows.withColumn(
                score_cols[key], _forest_probability(rows.sparkSession, base)
            )
            continue
        transformer = (
            base.fitted.copy().setFeaturesCol("_vector").setProbabilityCol("_classes")
        )
        transformer = transformer.setRawPredictionCol("").setPredictionCol("")
        rows = transformer.transform(
            rows.withColumn("_vector", feature_vector(base.features))
        )
        rows = rows.withColumn(score_cols[key], vector_to_array("_classes")[1]).drop(
            "_vector", "_classes"
        )
    exprs = {}
    for name, model in models.items():
        base_cols = [score_cols[id(base)] for base in get_base_models(model)]
        exprs[name] = (
            _logistic_expr(model.weights, base_cols)
            if isinstance(model, StackedModel)
            else base_cols[0]
        )
    return with_columns(rows, **exprs).drop(*score_cols.values())


def _forest_probability(spark: SparkSession, forest: PooledModel) -> Column:
    """Score rows in batches. A forest exceeds the CPU cache, so row-by-row scoring incurs a cache miss per node."""
    nodes = ml_format.load_node_arrays(spark, forest.folder, forest.recipe.name)
    model_bc = broadcast_with_code(
        spark, TreeModel(forest.recipe, forest.features, nodes)
    )

    def score_batch(*features: pa.Array) -> pa.Array:
        # As in Spark ML, nulls are rejected and NaN goes to the right child.
        matrix = np.column_stack(
            [values.to_numpy(zero_copy_only=True) for values in features]
        )
        return pa.array(
            model_bc.value.probability(np.where(np.isnan(matrix), np.inf, matrix))
        )

    return F.arrow_udf(score_batch, "double")(
        *(F.expr(f"double({name})") for name in forest.features)
    )


def _logistic_expr(weights: Sequence[float], input_cols: Sequence[str]) -> str:
    margin = " + ".join(
        f"{number(weight)} * {term}"
        for weight, term in zip(weights, ["1", *input_cols])
    )
    return f"1 / (1 + exp(-({margin})))"


def predict(
    rows: DataFrame, models: Mapping[str, Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, ``keep_cols``, ``probability`` and ``prediction``."""
    stack_args = ", ".join(f"'{name}', {name}" for name in models)
    scored_df = score(rows, models, in_batches=True)
    scored_df = scored_df.selectExpr(
        *keep_cols, f"stack({len(models)}, {stack_args}) AS (model_name, probability)"
    )
    return scored_df.selectExpr(
        "model_name", *keep_cols, "probability", f"{PREDICTION} AS prediction"
    )
