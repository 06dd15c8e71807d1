"""Gradient boosting on blocks of rows. Each block stores its rows' current margins (log-odds) for every fit."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from itertools import accumulate

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from tickloom.models.blocks import BinnedFolds, Block
from tickloom.models.histograms import (
    SUMS,
    Entries,
    update_histograms,
    find_leaves,
    select_node_entries,
    get_split_constraints,
    fast_take,
    mix64,
)
from tickloom.models.levels import (
    NODES_BLOCK_ID,
    LevelwiseTrainer,
    PooledFit,
    Record,
    TreeGroup,
)
from tickloom.models.recipes import BINS, ModelConfig
from tickloom.models.trees import logistic
from tickloom.session import get_size_limit
from tickloom.sources.workspace import create_folder_with_cleanup

# Number of trees between checkpoints of the blocks to the shared folder. Limits recomputation after executor loss.
CHECKPOINT_INTERVAL = 25


class BoostedTeam(TreeGroup):
    """The tree for one boosting round. Rows and features are subsampled once per tree."""

    def __init__(self, fit: PooledFit, tree: int):
        super().__init__(fit, range(tree, tree + 1))
        self.features = np.sort(self.draw_features(self.keys), axis=0)

    def _sample(self, block: Block) -> np.ndarray:
        """Return the indices of the block's rows sampled for this tree."""
        hashes = mix64(block["draws"] + self.keys)
        return np.flatnonzero(
            hashes <= (math.ceil(self.fit.recipe.row_share * 2**53) << 11) - 1
        )

    def _amounts(self, block: Block, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative gradients and Hessians of the given rows."""
        probabilities = logistic(fast_take(self.margins(block), rows))
        # Quantize to this resolution so that every floating-point sum over the fit's rows is exact.
        resolution = 2.0 ** (self.fit.size.bit_length() - 52)
        stats = fast_take(block["labels"], rows) - probabilities, probabilities * (
            1 - probabilities
        )
        for stat in stats:
            stat *= 1 / resolution
            np.multiply(np.rint(stat, out=stat), resolution, out=stat)
        return stats

    def entries(self, block: Block) -> Entries:
        rows = self._sample(block)
        return [rows, np.zeros_like(rows), *self._amounts(block, rows)]

    def count(
        self, blocks: Iterable[Block], nodes: np.ndarray, target_nodes: np.ndarray
    ) -> np.ndarray:
        histograms = np.zeros((len(self.features), len(target_nodes), BINS), complex)
        for block in blocks:
            codes, rows = block["codes"], self._sample(block)
            rows, node_ids = select_node_entries(
                [rows, find_leaves(nodes, codes, rows, np.zeros_like(rows))],
                target_nodes,
                nodes.shape[1],
            )
            update_histograms(
                histograms,
                codes,
                [rows, node_ids, *self._amounts(block, rows)],
                self.features,
            )
        return np.array([histograms.real, histograms.imag])

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        return self.features

    @staticmethod
    def leaf_values(config: ModelConfig, nodes: np.ndarray) -> np.ndarray:
        return (
            config.learning_rate * get_split_constraints(config).leaf(*nodes[SUMS])[0]
        )

    def margins(self, block: Block) -> np.ndarray:
        """Return the log-odds of every row in the block before this tree is added (0 for the first tree)."""
        return (
            block["margins"][self.fit.position]
            if self.trees[0]
            else np.zeros(block["codes"].shape[1])
        )

    def advance(self, block: Block, nodes: np.ndarray) -> Block:
        rows = np.arange(block["codes"].shape[1])
        margins = (
            self.margins(block)
            + self.values(nodes)[
                find_leaves(nodes, block["codes"], rows, np.zeros_like(rows))
            ]
        )
        return {
            **block,
            "margins": {**block.get("margins", {}), self.fit.position: margins},
        }


def _emit_test_scores(block: Block) -> Iterator[Record]:
    for config_index, margins in block.get("margins", {}).items():
        scores = margins[len(block["labels"]) :]
        yield (block["fold"], config_index, block["number"]), (
            np.arange(len(scores)),
            scores,
        )


def boost_in_block(fit: PooledFit, block: Block) -> Iterator[Record]:
    """Fit a boosted model on a single block and yield its records. No aggregation is needed between levels."""
    for tree in range(fit.recipe.trees):
        tree_group = BoostedTeam(fit, tree)
        nodes = tree_group.finish(
            tree_group.roots(), block["codes"], tree_group.entries(block)
        )
        block = tree_group.advance(block, nodes)
        yield tree_group.record(NODES_BLOCK_ID, nodes)
    yield from _emit_test_scores(block)


def fit_boosted_models(
    spark: SparkSession,
    data: BinnedFolds,
    fits: Sequence[PooledFit],
    cleanup: ExitStack,
) -> list[RDD[Record]]:
    """Fit boosted models in lockstep and return their records, using only as many jobs as the largest model needs."""
    tree_groups = [
        BoostedTeam(fit, tree) for fit in fits for tree in range(fit.recipe.trees)
    ]
    offsets = list(accumulate((fit.recipe.trees for fit in fits), initial=0))
    trainer = LevelwiseTrainer(spark, tree_groups)
    cache = _MarginCache(spark, data.blocks)
    records = []
    cleanup.callback(cache.close)
    for tree in range(max(fit.recipe.trees for fit in fits)):
        nodes_by_group = trainer.grow(
            cache.blocks,
            [
                offset + tree
                for offset, fit in zip(offsets, fits)
                if tree < fit.recipe.trees
            ],
        )
        records += [
            tree_groups[index].record(NODES_BLOCK_ID, nodes)
            for index, nodes in nodes_by_group.items()
        ]
        should_checkpoint = (tree + 1) % get_size_limit(
            spark, "savedEvery", CHECKPOINT_INTERVAL
        ) == 0
        cache.move_to(
            trainer.advance(cache.blocks, nodes_by_group), save=should_checkpoint
        )
    return [
        spark.sparkContext.parallelize(records, len(fits)),
        cache.blocks.flatMap(_emit_test_scores),
    ]


class _MarginCache:
    """Cache the blocks with their latest margins, releasing older RDDs and checkpoints once nothing depends on them."""

    def __init__(self, spark: SparkSession, blocks: RDD[Block]):
        self.spark = spark
        self.blocks = blocks
        self._cached = []
        self._saved = ExitStack()

    def move_to(self, blocks: RDD[Block], save: bool) -> None:
        self.blocks = blocks
        if save:
            folder, remove_folder = create_folder_with_cleanup(self.spark)
            with self._saved.pop_all():
                self._saved.callback(remove_folder)
                self.blocks.saveAsPickleFile(f"{folder}/blocks", batchSize=1)
            self.blocks = self.spark.sparkContext.pickleFile(
                f"{folder}/blocks", minPartitions=1
            )
        self._cached.append(self.blocks.persist(StorageLevel.MEMORY_AND_DISK))
        # Keep the previous RDD cached, because the new one depends on it and is not materialized yet.
        while len(self._cached) > 2:
            self._cached.pop(0).unpersist()

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()
        self._saved.close()
