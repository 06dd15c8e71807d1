"""Level-wise tree training for many pooled fits at once, with one Spark aggregation per level (Panda et al., 2009).

Rows stay in their blocks. Each pass builds per-block histograms for the active nodes of all fits; Spark sums them, and
only the splits are returned. Sampling is based on row and node hashes, and all sums are exact, so the trees do not
depend on how the rows are partitioned.

Passes run on RDDs because a boosted model needs over a thousand of them, too many to plan each as a query.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from tickloom.models.blocks import MIN_BLOCKS, Block, map_folds
from tickloom.models.histograms import (
    DEPTH,
    PLACE,
    SUMS,
    WEIGHT,
    Entries,
    find_best_splits,
    apply_splits,
    grow_subtrees,
    get_split_constraints,
    init_roots,
    mix64,
    cumulate_histograms,
)
from tickloom.models.recipes import BINS, ModelConfig
from tickloom.session import broadcast_with_code, freeze_worker_gc, get_size_limit

# If the tasks emit at most this many bins in total, aggregate them on the driver to avoid a shuffle.
MAX_DRIVER_BINS = 1_000_000
# The limit above applies at a fit's minimum task count. With more tasks this lower total applies, so that the data
# sent to the driver over a thousand passes does not grow with the row count.
SMALL_HISTOGRAM_BINS = 8_192
# Trees trained together cache their histograms for the next level only if these total at most this many bins.
# Cached histograms pass through the driver, and their size is independent of the row count.
MAX_CACHED_BINS = 65_536
# Sentinel block ID in the key of a ``Record`` that holds a node table.
NODES_BLOCK_ID = -1

# Training output, keyed by (fold, config index, block ID). The value holds test rows of the block and the trees'
# contributions to their scores or, for NODES_BLOCK_ID, a partial node table of the fit.
Record = tuple[tuple[int, int, int], np.ndarray | tuple[np.ndarray, np.ndarray]]
# Group ID -> (current node table, indices of active nodes to split, indices of nodes to build histograms for).
SplitSearches = Mapping[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
# Group ID -> cached parent histograms of the nodes being aggregated (None for roots). Only for groups that cache.
ParentHistograms = Mapping[int, np.ndarray | None]
# (group ID, sums of the active nodes, their best splits, histograms of the nodes that split if cached).
SplitDecision = tuple[int, np.ndarray, np.ndarray, np.ndarray | None]


class PooledFit(NamedTuple):
    """A fit of the model config at list index ``position`` on the given ``columns`` of a fold with ``size`` rows."""

    fold: int
    position: int
    recipe: ModelConfig
    columns: np.ndarray
    size: int

    @property
    def tried_features(self) -> int:
        """The number of candidate features per node."""
        return self.recipe.tried_features(len(self.columns))


class TreeGroup(ABC):
    """Trees of one fit that are trained together. Distributed passes skip nodes whose weight is at most ``light``."""

    light = 0
    same_features = True

    def __init__(self, fit: PooledFit, trees: range):
        self.fit = fit
        self.trees = np.array(trees)
        self.limits = get_split_constraints(fit.recipe)
        self.keys = (
            mix64(
                mix64(np.uint64([fit.recipe.seed + 1])) + self.trees.astype(np.uint64)
            )
            >> 12
        )

    @abstractmethod
    def entries(self, block: Block) -> Entries:
        """Sample a block's rows for each tree and assign them to its root."""

    @abstractmethod
    def count(
        self, blocks: Iterable[Block], nodes: np.ndarray, build_ids: np.ndarray
    ) -> np.ndarray:
        """Build target and weight histograms for the ``build_ids`` nodes, shaped (2, candidate feature, node, bin)."""

    @abstractmethod
    def tried(self, nodes: np.ndarray) -> np.ndarray:
        """Return the candidate features: one column per node, or one shared column if ``same_features`` is set."""

    @staticmethod
    @abstractmethod
    def leaf_values(config: ModelConfig, nodes: np.ndarray) -> np.ndarray:
        """Return the value that each node would add to a row's score as a leaf."""

    def values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the ``leaf_values`` of this group's nodes."""
        return self.leaf_values(self.fit.recipe, nodes)

    def advance(self, block: Block, nodes: np.ndarray) -> Block:
        """Return the block updated with this group's trained nodes, ready for subsequent trees."""
        return block

    def kept_bins(self) -> float:
        """Return an upper bound on cached parent histogram bins, or infinity if children cannot reuse them."""
        max_parents = len(self.trees) * 2 ** min(self.limits.depth - 1, 64)
        return (
            max_parents * self.fit.tried_features * BINS
            if self.same_features
            else math.inf
        )

    def roots(self) -> np.ndarray:
        """Return the initial node table, with one root per tree."""
        return init_roots(self.trees, self.keys)

    def draw_features(self, keys: np.ndarray) -> np.ndarray:
        """Sample the configured number of candidate features, returning one column per key."""
        columns = self.fit.columns
        hashes = mix64(
            (keys.astype(np.uint64)[:, None] << 12) + columns.astype(np.uint64)
        )
        return np.ascontiguousarray(
            columns[hashes.argsort()[:, : self.fit.tried_features]].T
        )

    def finish(
        self, nodes: np.ndarray, bin_ids: np.ndarray, entries: Entries
    ) -> np.ndarray:
        """Grow the nodes' subtrees locally, in a task that holds all their entries."""
        candidates = self.tried(nodes) if self.same_features else self.tried
        return grow_subtrees(nodes, bin_ids, entries, lambda _: self.limits, candidates)

    def record(
        self, block_id: int, value: np.ndarray | tuple[np.ndarray, np.ndarray]
    ) -> Record:
        """Build an output record keyed by this fit and the block ID."""
        return (self.fit.fold, self.fit.position, block_id), value


class LevelwiseTrainer:
    """Trains tree groups in passes over blocks. Groups and their code are broadcast once; a pass sends only nodes."""

    def __init__(self, spark: SparkSession, groups: Sequence[TreeGroup]):
        self.teams = groups
        self._tasks = _LevelTasks(groups)
        self._shipped = broadcast_with_code(spark, self._tasks)
        self._driver_bins = get_size_limit(spark, "driverBins", MAX_DRIVER_BINS)
        self._kept_bins = get_size_limit(spark, "keptBins", MAX_CACHED_BINS)
        self._reducers = spark.sparkContext.defaultParallelism

    def grow(
        self, blocks: RDD[Block], group_ids: Iterable[int]
    ) -> dict[int, np.ndarray]:
        """Grow the given groups level by level until only leaves and low-weight nodes remain; return their node tables.

        When histograms are cached, only the lower-weight sibling is aggregated. The other is derived by subtraction.
        """
        tables = {group_id: self.teams[group_id].roots() for group_id in group_ids}
        lanes = count_task_lanes(blocks)
        searches = {
            group_id: (roots, *[np.arange(roots.shape[1])] * 2)
            for group_id, roots in tables.items()
        }
        use_cache = (
            sum(self.teams[group_id].kept_bins() for group_id in tables)
            <= self._kept_bins
        )
        parents = dict.fromkeys(tables if use_cache else ())
        while searches:
            for group_id, sums, splits, histograms in self._run(
                blocks, lanes, dict(searches), dict(parents)
            ):
                group, (nodes, active_ids, _) = self.teams[group_id], searches.pop(
                    group_id
                )
                nodes[SUMS, active_ids] = sums
                children = apply_splits(nodes, active_ids, splits)
                children[PLACE, 1::2] += 0.5
                tables[group_id] = np.concatenate([nodes, children], axis=1)
                tables[group_id][PLACE] = np.unique(
                    tables[group_id][PLACE], return_inverse=True
                )[1]
                if len(
                    next_ids := np.flatnonzero(
                        group.limits.may_split(children)
                        & (children[WEIGHT] > group.light)
                    )
                ):
                    build_ids = next_ids
                    if use_cache:
                        pairs = np.unique(next_ids // 2)
                        weights = children[WEIGHT].reshape(-1, 2)
                        build_ids, parents[group_id] = (
                            2 * pairs + weights[pairs].argmin(axis=1),
                            histograms[:, :, pairs],
                        )
                    searches[group_id] = (
                        tables[group_id],
                        nodes.shape[1] + next_ids,
                        nodes.shape[1] + build_ids,
                    )
        return tables

    def advance(
        self, blocks: RDD[Block], tables: Mapping[int, np.ndarray]
    ) -> RDD[Block]:
        """Return the blocks updated with the trained node tables, ready for subsequent trees."""
        tasks_bc = self._shipped
        return blocks.map(lambda block: tasks_bc.value.advance(tables, block))

    def _run(
        self,
        blocks: RDD[Block],
        lanes: int,
        searches: SplitSearches,
        parents: ParentHistograms,
    ) -> list[SplitDecision]:
        """Run all split searches in one Spark job."""
        tasks_bc = self._shipped
        fits = {group_id: self.teams[group_id].fit for group_id in searches}

        def build_histograms(
            group_id: int, fold_blocks: list[Block]
        ) -> Iterator[tuple[int, np.ndarray]]:
            nodes, _, build_ids = searches[group_id]
            yield group_id, tasks_bc.value.teams[group_id].count(
                fold_blocks, nodes, build_ids
            )

        def select_splits(
            totals: Iterable[tuple[int, np.ndarray]],
        ) -> Iterator[SplitDecision]:
            freeze_worker_gc()
            return (
                tasks_bc.value.decide(searches, parents, *total) for total in totals
            )

        partials = map_folds(
            blocks,
            [(fit.fold, group_id) for group_id, fit in fits.items()],
            build_histograms,
            lanes,
        )
        num_histograms = sum(
            len(searches[group_id][2]) * fit.tried_features
            for group_id, fit in fits.items()
        )
        num_tasks = blocks.getNumPartitions()
        max_bins = (
            self._driver_bins
            if num_tasks <= MIN_BLOCKS
            else min(self._driver_bins, SMALL_HISTOGRAM_BINS)
        )
        if num_histograms * BINS * num_tasks <= max_bins:
            return [
                self._tasks.decide(searches, parents, *total)
                for total in partials.reduceByKeyLocally(_add_arrays).items()
            ]
        totals = partials.reduceByKey(
            _add_arrays, min(len(searches), self._reducers), list(searches).index
        )
        decisions = totals.mapPartitions(select_splits)
        try:
            return decisions.collect()
        finally:
            decisions.cleanShuffleDependencies()


def _add_arrays(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.add(one, other, dtype=float)


class _LevelTasks(NamedTuple):
    """Split selection and block update logic that is broadcast to the workers."""

    teams: Sequence[TreeGroup]

    def decide(
        self,
        searches: SplitSearches,
        parents: ParentHistograms,
        group_id: int,
        histograms: np.ndarray,
    ) -> SplitDecision:
        group, (nodes, active_ids, build_ids) = self.teams[group_id], searches[group_id]
        nodes = nodes[:, active_ids]
        histograms = np.asarray(histograms, float)
        if parents.get(group_id) is not None:
            # After the roots, nodes are stored in sibling pairs.
            pair = ((build_ids - len(group.trees)) // 2).searchsorted(
                (active_ids - len(group.trees)) // 2
            )
            sibling_histograms = np.concatenate(
                [histograms, parents[group_id] - histograms], axis=2
            )
            histograms = sibling_histograms.take(
                pair + len(build_ids) * (build_ids[pair] != active_ids), axis=2
            )
        nodes[SUMS] = histograms[:, 0].sum(axis=2)
        splits = find_best_splits(
            cumulate_histograms(histograms),
            nodes[SUMS],
            group.limits,
            group.tried(nodes),
        )
        # A root's eligibility to split can only be checked once its sums are known.
        splits *= group.limits.may_split(nodes)
        should_cache = group_id in parents and nodes[DEPTH, 0] + 1 < group.limits.depth
        return (
            group_id,
            nodes[SUMS],
            splits,
            histograms[:, :, splits[2] > 0] if should_cache else None,
        )

    def advance(self, tables: Mapping[int, np.ndarray], block: Block) -> Block:
        for group_id, nodes in tables.items():
            if self.teams[group_id].fit.fold == block["fold"]:
                block = self.teams[group_id].advance(block, nodes)
        return block


def count_task_lanes(blocks: RDD[Block]) -> int:
    """Return the number of lanes (tasks per partition) needed to give every core a task."""
    return math.ceil(blocks.context.defaultParallelism / blocks.getNumPartitions())
