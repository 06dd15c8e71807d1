"""Fit multiple random forests and boosted models on binned folds at once.

The algorithm is always the same; only the execution plan depends on the block count. For a multi-block fold, Spark
aggregates histograms level by level. A single-block fold needs no aggregation, so each of its fits runs as one task
with no synchronization between levels. Both plans produce bitwise-identical trees.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.arrow import create_local_df
from tickloom.models.blocks import BinnedFolds, Block, map_folds
from tickloom.models.boosting import fit_boosted_models, boost_in_block
from tickloom.models.forests import forest_in_block, plan_forest_batches, fit_forests
from tickloom.models.histograms import DEPTH, FEATURE, GAIN, PLACE, TREE
from tickloom.models.levels import NODES_BLOCK_ID, PooledFit, Record
from tickloom.models.recipes import ModelConfig, find_invalid_params
from tickloom.models.trees import logistic, normalize_by_sum
from tickloom.sources.workspace import (
    cached,
    materialize,
    create_folder_with_cleanup,
    shuffles_released,
)

log = logging.getLogger(__name__)

TOTALS_SCHEMA = "fold int, recipe int, block int, sums array<double>"
IMPORTANCE_SCHEMA = "fold int, recipe int, feature string, importance double"


def fit_ensembles(
    data: BinnedFolds,
    configs: Sequence[ModelConfig],
    feature_indices: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Fit each config on a single fold, using all features by default. Return each model's nodes, sorted by tree."""
    chunks_by_config = [[] for _ in configs]
    with _run_fits(
        data, _plan_fits(data, configs, feature_indices), _filter_node_records
    ) as (driver_records, records_rdd):
        for (_, config_index, _), nodes in driver_records + records_rdd.collect():
            chunks_by_config[config_index].append(nodes)
    return [_sort_nodes(np.concatenate(chunks, axis=1)) for chunks in chunks_by_config]


def _filter_node_records(records: Iterable[Record]) -> Iterator[Record]:
    return (record for record in records if record[0][2] == NODES_BLOCK_ID)


def _sort_nodes(nodes: np.ndarray) -> np.ndarray:
    """Sort nodes by tree, depth and position, then clear the position so the result is independent of the plan."""
    nodes = nodes[:, np.lexsort(nodes[[PLACE, DEPTH, TREE]])]
    nodes[PLACE] = 0
    return nodes


def importances(nodes: np.ndarray, num_features: int) -> np.ndarray:
    """Return each feature's fraction of the total split gain, or all zeros for a model without splits."""
    return normalize_by_sum(
        np.bincount(nodes[FEATURE].astype(np.intp), nodes[GAIN], num_features)
    )


def score_folds(
    data: BinnedFolds, configs: Sequence[ModelConfig], skip_unusable: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fit every config on every fold and return the test scores and each fit's feature importances.

    The scores contain ``fold``, the identity columns, ``label``, ``recipe`` (the config index) and ``probability``.
    Models are never assembled in one place, so forests can be of any size. With ``skip_unusable``, configs with
    invalid parameters are logged and skipped. Any other failure is raised.
    """
    spark = data.tested.sparkSession
    fits = _plan_fits(data, configs, skip_unusable=skip_unusable)

    def sum_by_key(records: RDD[Record]) -> RDD[Record]:
        return records.groupByKey(data.blocks.getNumPartitions()).mapValues(
            _sum_sparse_vectors
        )

    def to_row(record: Record) -> tuple:
        (fold, config_index, block_id), (_, total) = record
        if block_id == NODES_BLOCK_ID:
            return fold, config_index, block_id, normalize_by_sum(total).tolist()
        config = configs[config_index]
        return (
            fold,
            config_index,
            block_id,
            (
                total / config.trees if config.name == "forest" else logistic(total)
            ).tolist(),
        )

    with _run_fits(data, fits, _aggregate_feature_gains, sum_by_key) as (
        driver_records,
        records_rdd,
    ), ExitStack() as cleanup:
        records = (
            records_rdd.union(spark.sparkContext.parallelize(driver_records, 1))
            if driver_records
            else records_rdd
        )
        totals_rdd = cleanup.enter_context(shuffles_released(sum_by_key(records))).map(
            to_row
        )
        with cached(
            spark.createDataFrame(totals_rdd, TOTALS_SCHEMA, verifySchema=False)
        ) as totals_df:
            joined_df = totals_df.join(data.tested.hint("merge"), "block")
            joined_df = joined_df.selectExpr(
                "fold", "recipe", "inline(arrays_zip(tested, sums))"
            )
            scores_df = materialize(
                joined_df.selectExpr(
                    "fold", "tested.*", "recipe", "sums AS probability"
                )
            )
            fit_importances = (
                totals_df.filter(f"block = {NODES_BLOCK_ID}").drop("block").collect()
            )
    padding = [0.0] * len(data.features)
    importance_rows = [
        (fold, config_index, *pair)
        for fold, config_index, values in fit_importances
        for pair in zip(data.features, values + padding)
    ]
    return scores_df, create_local_df(spark, importance_rows, IMPORTANCE_SCHEMA)


def _sum_sparse_vectors(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum sparse (indices, values) vectors and return the dense result in the same format."""
    total = np.zeros(0)
    for indices, values in parts:
        if (pad_width := indices.max(initial=-1) + 1 - len(total)) > 0:
            total = np.pad(total, (0, pad_width))
        np.add.at(total, indices, values)
    return np.arange(len(total), dtype=np.int32), total


def _aggregate_feature_gains(records: Iterable[Record]) -> Iterator[Record]:
    """Aggregate each fit's node records into total gain per feature, passing other records through unchanged."""
    gains = {}
    for key, value in records:
        if key[2] == NODES_BLOCK_ID:
            previous_gains = gains.get(key, np.zeros(0))
            gains[key] = np.bincount(
                value[FEATURE].astype(np.intp), value[GAIN], len(previous_gains)
            ).astype(float)
            gains[key][: len(previous_gains)] += previous_gains
        else:
            yield key, value
    yield from (
        (key, (np.arange(len(fit_gains)), fit_gains))
        for key, fit_gains in gains.items()
    )


def _plan_fits(
    data: BinnedFolds,
    configs: Sequence[ModelConfig],
    feature_indices: np.ndarray | None = None,
    skip_unusable: bool = False,
) -> list[PooledFit]:
    feature_indices, fits = (
        np.arange(len(data.features))
        if feature_indices is None
        else np.asarray(feature_indices)
    ), []
    for config_index, config in enumerate(configs):
        if not (invalid_params := find_invalid_params(config)):
            fits += [
                PooledFit(fold_id, config_index, config, feature_indices, fold.size)
                for fold_id, fold in data.folds.items()
            ]
        elif skip_unusable:
            log.warning("Skipping %s for its %s", config, ", ".join(invalid_params))
        else:
            raise ValueError(f"Unusable {', '.join(invalid_params)} in {config}")
    return fits


@contextmanager
def _run_fits(
    data: BinnedFolds,
    fits: Sequence[PooledFit],
    digest: Callable[[Iterable[Record]], Iterable[Record]],
    condense: Callable[[RDD[Record]], RDD[Record]] = lambda records: records,
) -> Iterator[tuple[list[Record], RDD[Record]]]:
    """Run the fits and yield a list of driver-side records and an RDD of the rest.

    ``digest`` is applied to records where they are produced. Every forest batch except the last is reduced with
    ``condense`` and checkpointed, and its shuffle files are released before the next batch starts.
    """
    spark, driver_records, checkpoints, parts = data.tested.sparkSession, [], [], []
    sc = spark.sparkContext
    multi_block_fits = [fit for fit in fits if data.folds[fit.fold].blocks > 1]

    def map_and_union(
        parts: Sequence[RDD[Record]], processed: Sequence[RDD[Record]] = ()
    ) -> RDD[Record]:
        rdds = [*(part.mapPartitions(digest) for part in parts), *processed]
        return sc.union(rdds) if rdds else sc.emptyRDD()

    with ExitStack() as cleanup:
        for batch in plan_forest_batches(
            spark,
            data,
            [fit for fit in multi_block_fits if fit.recipe.name == "forest"],
        ):
            if parts:
                checkpoints.append(
                    _saved(spark, condense(map_and_union(parts)), cleanup)
                )
            top_tree_records, parts = fit_forests(spark, data, batch)
            driver_records += digest(top_tree_records)
        if single_block_fits := sorted(
            (fit for fit in fits if data.folds[fit.fold].blocks == 1),
            key=_estimate_fit_cost,
            reverse=True,
        ):
            parts.insert(
                0,
                map_folds(
                    data.blocks,
                    [(fit.fold, fit) for fit in single_block_fits],
                    _fit_in_block,
                    len(single_block_fits),
                ),
            )
        if boosted_fits := [
            fit for fit in multi_block_fits if fit.recipe.name == "boosted"
        ]:
            parts += fit_boosted_models(spark, data, boosted_fits, cleanup)
        yield driver_records, cleanup.enter_context(
            shuffles_released(map_and_union(parts, checkpoints))
        )


def _saved(
    spark: SparkSession, records: RDD[Record], cleanup: ExitStack
) -> RDD[Record]:
    folder, remove_folder = create_folder_with_cleanup(spark)
    cleanup.callback(remove_folder)
    with shuffles_released(records) as rdd:
        rdd.saveAsPickleFile(f"{folder}/records", batchSize=1)
    return spark.sparkContext.pickleFile(f"{folder}/records", minPartitions=1)


def _fit_in_block(fit: PooledFit, together: list[Block]) -> Iterator[Record]:
    return (forest_in_block if fit.recipe.name == "forest" else boost_in_block)(
        fit, *together
    )


def _estimate_fit_cost(fit: PooledFit) -> int:
    """Estimate the relative cost of a fit, so that the slowest fits can be scheduled first."""
    depth = min(fit.recipe.depth or fit.size, fit.size.bit_length())
    return (
        fit.size
        * fit.recipe.trees
        * depth
        * fit.recipe.tried_features(len(fit.columns))
    )
