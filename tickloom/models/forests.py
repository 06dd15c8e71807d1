"""Random forests on blocks of rows.

The upper levels of each tree (the *top tree*) are trained in distributed passes over all blocks. Further down, a node's
histograms would be larger than its rows. A node with no more rows than a block therefore becomes a *subtree root*: its
rows are shuffled to one task, which trains the subtree locally. Trees so shallow that all their histograms are smaller
than their rows have no local subtrees and shuffle no rows.

Trees are trained in batches to limit both the top trees held on the driver and the shuffle files that exist at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from tickloom.models.blocks import (
    BLOCK_ROWS,
    BLOCKS_PER_TASK,
    BinnedFolds,
    Block,
    map_folds,
)
from tickloom.models.histograms import (
    GAIN,
    KEY,
    SUMS,
    WEIGHT,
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
    count_task_lanes,
)
from tickloom.models.recipes import BINS, ModelConfig
from tickloom.session import get_size_limit

# Tree groups are sized to scan about this many bin indices per block and level.
TREE_GROUP_CELLS = 400_000
# Poisson probability 1 / (e k!) that a row appears k times in a bootstrap sample, scaled to sum to 4,096.
POISSON_WEIGHTS = (1507, 1507, 753, 251, 63, 13, 2)
# Leaf values are rounded to this resolution, so that their sum does not depend on the order of the trees.
VALUE_RESOLUTION = 2.0**-40
# Deeper trees always use local subtrees, since the driver holds every node of a top tree.
TOP_TREE_DEPTH = 12
# Shuffle bytes per row for local subtrees, excluding bin indices: one way for training rows, round trip for test rows.
TRAINING_BYTES, TEST_BYTES = 5, 20
# Bytes for the signed and total weight of one histogram bin in the deeper levels, which hold most of the bins.
BIN_BYTES = 4
# Approximate limits per batch: top-tree nodes, shuffle bytes, and shuffle size as a multiple of the dataset size.
# The larger of the two shuffle limits applies.
WAVE_NODES = 600_000
WAVE_BYTES = 2 << 30
WAVE_COPIES = 16


class ForestTeam(TreeGroup):
    """A group of random forest trees, with rows bootstrapped per tree and features sampled per node."""

    def __init__(self, fit: PooledFit, trees: range, max_subtree_weight: int):
        super().__init__(fit, trees)
        self.light = max_subtree_weight
        self.same_features = fit.tried_features == len(fit.columns)

    def _sample(self, block: Block) -> Entries:
        """Bootstrap the block for each tree and return the row indices, root indices and sample counts."""
        hashes = mix64(block["draws"] + self.keys[:, None])
        hashes >>= 52
        counts = fast_take(
            np.arange(len(POISSON_WEIGHTS), dtype=np.int8).repeat(POISSON_WEIGHTS),
            hashes.view(np.int64),
        )
        sampled = np.flatnonzero(counts > 0)
        if len(counts) == 1:
            return [sampled, np.zeros_like(sampled), fast_take(counts, sampled)]
        trees = np.arange(len(counts)).repeat(
            [np.count_nonzero(tree_counts) for tree_counts in counts]
        )
        return [sampled - trees * counts.shape[1], trees, fast_take(counts, sampled)]

    def entries(self, block: Block) -> Entries:
        rows, trees, counts = self._sample(block)
        return [
            rows,
            trees,
            (counts * (2 * fast_take(block["labels"], rows) - 1)).astype(float),
            counts.astype(float),
        ]

    def count(
        self, blocks: Iterable[Block], nodes: np.ndarray, target_nodes: np.ndarray
    ) -> np.ndarray:
        """Build histograms, counting each (node, class) pair separately so an entry needs one value instead of two."""
        features = self.tried(nodes[:, target_nodes])
        features = features if features.shape[1] == 1 else features.repeat(2, axis=1)
        class_histograms = np.zeros((len(features), 2 * len(target_nodes), BINS))
        for block in blocks:
            codes, (rows, roots, counts) = block["codes"], self._sample(block)
            rows, node_ids, counts = select_node_entries(
                [rows, find_leaves(nodes, codes, rows, roots), counts],
                target_nodes,
                nodes.shape[1],
            )
            node_ids *= 2
            node_ids += fast_take(block["labels"], rows)
            update_histograms(
                class_histograms,
                codes,
                [rows, node_ids, counts.astype(float)],
                features,
            )
        negatives = class_histograms[:, ::2]
        positives = class_histograms[:, 1::2]
        weight = negatives + positives
        return np.array(
            [positives - negatives, weight], np.min_scalar_type(-1 - int(weight.max()))
        )

    def tried(self, nodes: np.ndarray) -> np.ndarray:
        return (
            self.fit.columns[:, None]
            if self.same_features
            else self.draw_features(nodes[KEY])
        )

    @staticmethod
    def leaf_values(config: ModelConfig, nodes: np.ndarray) -> np.ndarray:
        return (
            np.rint(
                (get_split_constraints(config).leaf(*nodes[SUMS])[0] + 1)
                / 2
                / VALUE_RESOLUTION
            )
            * VALUE_RESOLUTION
        )

    def reached_by_tests(
        self, nodes: np.ndarray, block: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's test row indices, repeated for each tree, and the leaf that each one reaches."""
        test_rows = np.arange(len(block["labels"]), block["codes"].shape[1])
        roots = np.arange(len(self.trees))
        rows = np.tile(test_rows, len(roots))
        return rows, find_leaves(
            nodes, block["codes"], rows, roots.repeat(len(test_rows))
        )

    def test_scores(
        self, nodes: np.ndarray, values: np.ndarray, block: Block
    ) -> np.ndarray:
        """Sum the leaf values across trees for each test row in the block."""
        rows, leaves = self.reached_by_tests(nodes, block)
        return (
            values[leaves]
            .reshape(len(self.trees), len(rows) // len(self.trees))
            .sum(axis=0)
        )

    def is_bud(self, crown: np.ndarray) -> np.ndarray:
        """Return a mask of the top-tree nodes whose subtrees are left for local training."""
        return (
            (crown[GAIN] == 0)
            & (crown[WEIGHT] <= self.light)
            & self.limits.may_split(crown)
        )


def _build_tree_groups(
    fit: PooledFit, block_size: int, use_subtrees: bool = True
) -> list[ForestTeam]:
    trees = range(fit.recipe.trees)
    group_size = 1 + TREE_GROUP_CELLS // (block_size * fit.tried_features)
    return [
        ForestTeam(
            fit, trees[start : start + group_size], block_size if use_subtrees else 0
        )
        for start in trees[::group_size]
    ]


def _estimate_tree_shuffle_bytes(
    data: BinnedFolds, fit: PooledFit
) -> tuple[float, float]:
    """Estimate the shuffle bytes per tree with and without local subtree training."""
    fold = data.folds[fit.fold]
    num_features = len(data.features)
    depth = fit.recipe.depth
    num_sampled = fold.size * (1 - POISSON_WEIGHTS[0] / sum(POISSON_WEIGHTS))
    row_bytes = num_sampled * (num_features + TRAINING_BYTES) + fold.tests * (
        num_features + TEST_BYTES
    )
    if depth is None or depth > TOP_TREE_DEPTH:
        return row_bytes, math.inf
    num_map_tasks = math.ceil(
        data.blocks.getNumPartitions()
        * fold.blocks
        / sum(stats.blocks for stats in data.folds.values())
    )
    return row_bytes, 2**depth * fit.tried_features * BINS * BIN_BYTES * num_map_tasks


def plan_forest_batches(
    spark: SparkSession, data: BinnedFolds, fits: Sequence[PooledFit]
) -> list[list[ForestTeam]]:
    """Split the forests' tree groups into batches. A config's folds are trained together to keep all blocks in use."""
    dataset_bytes = sum(fold.size + fold.tests for fold in data.folds.values()) * (
        len(data.features) + TRAINING_BYTES
    )
    max_bytes = get_size_limit(
        spark, "waveBytes", max(WAVE_BYTES, WAVE_COPIES * dataset_bytes)
    )
    loads = {}
    for fit in fits:
        fold, (row_bytes, histogram_bytes) = data.folds[
            fit.fold
        ], _estimate_tree_shuffle_bytes(data, fit)
        use_subtrees = row_bytes < histogram_bytes
        num_nodes = 8 * fold.blocks if use_subtrees else 2 ** (fit.recipe.depth + 1)
        tree_load = max(
            min(row_bytes, histogram_bytes) / max_bytes, num_nodes / WAVE_NODES
        )
        loads |= {
            group: tree_load * len(group.trees)
            for group in _build_tree_groups(fit, fold.block_size, use_subtrees)
        }
    batches, batch_load = [], math.inf
    for group in sorted(
        loads, key=lambda group: (group.fit.position, group.trees[0], group.fit.fold)
    ):
        if (batch_load := batch_load + loads[group]) > 1:
            batches.append([])
            batch_load = loads[group]
        batches[-1].append(group)
    return batches


def forest_in_block(fit: PooledFit, block: Block) -> Iterator[Record]:
    """Fit a forest on a single block and yield its records. No cross-block aggregation or shuffle is needed."""
    scores = 0
    for tree_group in _build_tree_groups(fit, fit.size):
        nodes = tree_group.finish(
            tree_group.roots(), block["codes"], tree_group.entries(block)
        )
        scores += tree_group.test_scores(nodes, tree_group.values(nodes), block)
        yield tree_group.record(NODES_BLOCK_ID, nodes)
    yield tree_group.record(block["number"], (np.arange(len(scores)), scores))


def fit_forests(
    spark: SparkSession, data: BinnedFolds, teams: Sequence[ForestTeam]
) -> tuple[list[Record], list[RDD[Record]]]:
    """Fit a batch of tree groups and return the top-tree node records and RDDs of the remaining records.

    This takes one job per top-tree level and a single shuffle for all subtrees.
    """
    nodes_by_group = LevelwiseTrainer(spark, teams).grow(data.blocks, range(len(teams)))
    lanes = count_task_lanes(data.blocks)
    top_trees = sorted(
        (_Crown(teams[index], nodes) for index, nodes in nodes_by_group.items()),
        key=_get_fit_key,
    )
    records = []

    def emit_chunks(
        index: int, together: list[Block]
    ) -> Iterator[tuple[tuple[int, int], tuple]]:
        return (
            ((index, group), chunk)
            for block in together
            for group, chunk in top_trees[index].parcels(block)
        )

    def fit_subtrees(
        keyed_chunks: tuple[tuple[int, int], Iterable[tuple]],
    ) -> Iterator[Record]:
        (index, group), chunks = keyed_chunks
        return top_trees[index].finish(group, chunks)

    if work_items := [
        (top_tree.team.fit.fold, index)
        for index, top_tree in enumerate(top_trees)
        if len(top_tree.buds)
    ]:
        num_shuffle_rows = sum(
            top_tree.nodes[WEIGHT, top_tree.buds].sum() for top_tree in top_trees
        )
        num_partitions = max(
            math.ceil(num_shuffle_rows / (BLOCKS_PER_TASK * BLOCK_ROWS)),
            spark.sparkContext.defaultParallelism,
        )
        records.append(
            map_folds(data.blocks, work_items, emit_chunks, lanes)
            .groupByKey(num_partitions)
            .flatMap(fit_subtrees)
        )
    trees_to_score = [
        (fold, list(trees))
        for (fold, _), trees in groupby(top_trees, _get_fit_key)
        if data.folds[fold].tests
    ]
    if work_items := [
        (fold, trees[lane::lanes])
        for fold, trees in trees_to_score
        for lane in range(min(lanes, len(trees)))
    ]:
        records.append(
            map_folds(data.blocks, work_items, _score_top_tree_leaves, lanes)
        )
    return [top_tree.settled_nodes() for top_tree in top_trees], records


def _get_fit_key(crown: _Crown) -> tuple[int, int]:
    return crown.team.fit.fold, crown.team.fit.position


def _score_top_tree_leaves(
    crowns: Sequence[_Crown], together: list[Block]
) -> Iterator[Record]:
    """Yield each block's partial test scores from the leaves of the given top trees, which belong to one fit."""
    for block in together:
        scores = sum(top_tree.settled_scores(block) for top_tree in crowns)
        yield crowns[0].team.record(block["number"], (np.arange(len(scores)), scores))


class _Crown:
    """The top trees of a tree group, with subtree roots packed into groups of about one block's worth of rows."""

    def __init__(self, tree_group: ForestTeam, nodes: np.ndarray):
        self.team = tree_group
        self.nodes = nodes
        self.buds = np.flatnonzero(tree_group.is_bud(nodes))
        self.groups = (nodes[WEIGHT, self.buds].cumsum() // tree_group.light).astype(
            np.intp
        )

    def settled_nodes(self) -> Record:
        return self.team.record(
            NODES_BLOCK_ID, np.delete(self.nodes, self.buds, axis=1)
        )

    def settled_scores(self, block: Block) -> np.ndarray:
        values = self.team.values(self.nodes)
        values[self.buds] = 0
        return self.team.test_scores(self.nodes, values, block)

    def parcels(self, block: Block) -> Iterator[tuple[int, tuple]]:
        """Yield one chunk per subtree group with the block's training and test rows that reach its roots.

        Test rows are shuffled with the training rows, so the fitted subtrees never have to be moved for scoring.
        """
        codes, (rows, roots, signed_weights, _) = block["codes"], self.team.entries(
            block
        )
        train_groups = self._by_group(
            [
                rows,
                find_leaves(self.nodes, codes, rows, roots),
                signed_weights.astype(np.int8),
            ]
        )
        test_groups = self._by_group(
            list(self.team.reached_by_tests(self.nodes, block))
        )
        for (group, (rows, subtree_ids, signed_weights)), (
            _,
            (test_rows, test_subtree_ids),
        ) in zip(train_groups, test_groups):
            if len(rows) or len(test_rows):
                test_metadata = (
                    block["number"],
                    (test_rows - len(block["labels"])).astype(np.int32),
                    test_subtree_ids,
                )
                yield group, (
                    (codes.take(rows, axis=1), subtree_ids, signed_weights),
                    (codes.take(test_rows, axis=1), *test_metadata),
                )

    def _by_group(self, entries: Entries) -> Iterator[tuple[int, Entries]]:
        """Partition entries by subtree group, reindexing each group's subtrees from zero."""
        entries = select_node_entries(entries, self.buds, self.nodes.shape[1])
        order, (groups, offsets) = entries[1].argsort(kind="stable"), np.unique(
            self.groups, return_index=True
        )
        for group, offset, indices in zip(
            groups,
            offsets,
            np.split(order, entries[1][order].searchsorted(offsets[1:])),
        ):
            rows, subtree_ids, *stats = (array[indices] for array in entries)
            yield int(group), [rows, (subtree_ids - offset).astype(np.int32), *stats]

    def finish(self, group: int, chunks: Iterable[tuple]) -> Iterator[Record]:
        """Fit a group's subtrees on the chunks from all blocks, then score the test rows chunk by chunk."""
        codes, subtree_ids, signed_weights = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*(training for training, _ in chunks))
        )
        entries = [
            np.arange(len(subtree_ids)),
            subtree_ids.astype(np.intp),
            signed_weights.astype(float),
            abs(signed_weights).astype(float),
        ]
        nodes = self.team.finish(
            self.nodes[:, self.buds[self.groups == group]], codes, entries
        )
        yield self.team.record(NODES_BLOCK_ID, nodes)
        values = self.team.values(nodes)
        for _, (codes, block_id, rows, subtree_ids) in chunks:
            if len(rows):
                yield self.team.record(
                    block_id,
                    (
                        rows,
                        values[
                            find_leaves(nodes, codes, np.arange(len(rows)), subtree_ids)
                        ],
                    ),
                )
