"""Histogram-based split finding, shared by all forest and boosted models, whether pooled or per ticker.

Features are passed as ``bin_ids``, a matrix of bin indices with one row per feature. Every training row has a *target*
(``PULL``) and a *weight*, and a node's score is sum(target)^2 / sum(weight). Signed labels as targets give the Gini
criterion; gradients and Hessians give a Newton step. Splits only need per-bin sums, which allow partial aggregation.

A node table has one column per node, in level order, so the indices of a node's children follow from the number of
splits before it. ``entries`` holds four parallel arrays: row index, current node index, target and weight.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from tickloom.models.recipes import BINS, ModelConfig

# Row indices of a node table. PLACE orders subtrees from left to right, and KEY is a hash of the path from the root.
TREE, DEPTH, PLACE, KEY, PULL, WEIGHT, FEATURE, BIN, GAIN = range(9)
SUMS = slice(PULL, FEATURE)
SPLIT = slice(FEATURE, None)
# Arrays of about this length amortize NumPy's overhead and still fit in the CPU cache.
WORKING_SET_SIZE = 16_384
# With at least BYTE_ROWS rows, it is faster to traverse the top BYTE_LEVELS levels node by node using uint8 node IDs.
BYTE_LEVELS, BYTE_ROWS = 4, 20_000
# A gain below this fraction of a node's score is treated as rounding error.
ROUNDING_TOLERANCE = 1e-9
# Minimum Hessian sum of a boosted leaf, equivalent to four rows with a predicted probability of 0.5.
MIN_HESSIAN = 1.0
# The two multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Entries = list[np.ndarray]


class SplitConstraints(NamedTuple):
    """Split limits and regularization. Fields are either all scalars or all per-node arrays. Sizes are weight sums."""

    depth: np.ndarray
    min_split: np.ndarray
    min_leaf: np.ndarray
    min_gain: np.ndarray
    l1: np.ndarray
    l2: np.ndarray
    stop_when_pure: np.ndarray

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are eligible for splitting."""
        target, weight = nodes[SUMS]
        is_pure = (self.stop_when_pure > 0) & (abs(target) >= weight)
        return (
            ~is_pure
            & (nodes[DEPTH] < self.depth)
            & (weight >= np.maximum(self.min_split, 2 * self.min_leaf))
        )

    def leaf(
        self, target: np.ndarray, weight: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value and its score for the given target and weight sums."""
        if self.l1.any():
            target = target - np.minimum(np.maximum(target, -self.l1), self.l1)
        value = target / (weight + (self.l2 + 1e-15))
        return value, value * target


def get_split_constraints(config: ModelConfig) -> SplitConstraints:
    """Return the split constraints that a model config sets for each of its trees."""
    if config.name == "forest":
        depth = math.inf if config.depth is None else config.depth
        return SplitConstraints(
            *np.float64([depth, config.min_split or 0, config.min_leaf, 0, 0, 0, True])
        )
    penalties = [config.min_gain or 0, config.l1 or 0, config.l2 or 0]
    return SplitConstraints(
        *np.float64([config.depth, 0, MIN_HESSIAN, *penalties, False])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned integers to deterministic pseudorandom 64-bit values."""
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(HASH_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def fast_take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds. ``wrap`` is NumPy's cheapest bounds-handling mode."""
    return values.take(indices, mode="wrap")


def init_roots(trees: np.ndarray, keys: np.ndarray | float = 0) -> np.ndarray:
    """Create a node table with one root per tree and all sums set to zero."""
    roots = np.zeros((GAIN + 1, len(trees)))
    roots[TREE], roots[KEY] = trees, keys
    return roots


def node_sums(entries: Entries, num_nodes: int) -> np.ndarray:
    """Sum the targets and weights per node."""
    return np.array(
        [np.bincount(entries[1], stat, num_nodes) for stat in entries[2:]], float
    )


def compute_left_sums(
    bin_ids: np.ndarray, entries: Entries, candidates: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the target and weight sums left of each bin edge, shaped (2, candidate feature * edge, node).

    ``candidates`` holds one column of feature indices per node, or a single column shared by all nodes.
    """
    rows, node_ids, *stats = entries
    batch_size = min(len(candidates), 1 + WORKING_SET_SIZE // (len(rows) + 1))
    offsets = (node_ids + num_nodes * np.arange(batch_size)[:, None]) * BINS
    stats = [np.tile(stat, batch_size) for stat in stats]
    histograms = np.empty((2, len(candidates), num_nodes, BINS))
    for start in range(0, len(candidates), batch_size):
        features = candidates[start : start + batch_size]
        if features.shape[1] == 1:
            bins = bin_ids[features[:, 0]].take(rows, axis=1, mode="clip")
        else:
            bins = bin_ids.take(
                (features * bin_ids.shape[1]).take(node_ids, axis=1, mode="clip")
                + rows,
                mode="clip",
            )
        indices = (bins + offsets[: len(features)]).ravel()
        for hist, stat in zip(histograms[:, start : start + batch_size], stats):
            hist[:] = np.bincount(indices, stat[: len(indices)], hist.size).reshape(
                hist.shape
            )
    return cumulate_histograms(histograms)


def cumulate_histograms(histograms: np.ndarray) -> np.ndarray:
    """Convert histograms shaped (2, candidate feature, node, bin) to cumulative sums, as in ``compute_left_sums``."""
    return (np.tri(BINS - 1, BINS) @ histograms.swapaxes(2, 3)).reshape(
        2, -1, histograms.shape[2]
    )


def update_histograms(
    histograms: np.ndarray,
    bin_ids: np.ndarray,
    entries: Entries,
    candidates: np.ndarray,
) -> None:
    """Add entries to histograms shaped (candidate feature, node, bin), packing target and weight as a complex number.

    Entries may instead carry a single statistic, for real-valued histograms. If all nodes share the same candidate
    features and there are enough entries, features are aggregated two at a time in a joint histogram.
    """
    rows, node_ids, *stats = entries
    stats = (
        np.column_stack(stats).view(complex).ravel() if len(stats) == 2 else stats[0]
    )
    num_nodes = histograms.shape[1]
    same_features = candidates.shape[1] == 1
    indices = np.empty_like(rows)

    def accumulate(hist: np.ndarray, offsets: np.ndarray, bins: np.ndarray) -> None:
        np.add(offsets, bins, out=indices)
        if np.iscomplexobj(hist):
            np.add.at(hist.reshape(-1), indices, stats)
        else:
            hist += np.bincount(indices, stats, hist.size).reshape(hist.shape)

    num_paired = (
        len(candidates) // 2 * 2
        if same_features and len(rows) > num_nodes * BINS**2
        else 0
    )
    offsets = node_ids * BINS**2 if num_paired else None
    for slot in range(0, num_paired, 2):
        (first, second), joint = candidates[slot : slot + 2, 0], np.zeros(
            (num_nodes, BINS, BINS), histograms.dtype
        )
        accumulate(
            joint,
            offsets,
            fast_take(bin_ids[first] * np.uint16(BINS) + bin_ids[second], rows),
        )
        histograms[slot] += joint.sum(axis=2)
        histograms[slot + 1] += joint.sum(axis=1)
    offsets = node_ids * BINS
    for hist, features in zip(histograms[num_paired:], candidates[num_paired:]):
        if same_features:
            accumulate(hist, offsets, fast_take(bin_ids[features[0]], rows))
        else:
            (features * bin_ids.shape[1]).take(node_ids, out=indices, mode="wrap")
            accumulate(
                hist, offsets, fast_take(bin_ids, np.add(indices, rows, out=indices))
            )


def _approximate_split_scores(
    left_sums: np.ndarray, sums: np.ndarray, limits: SplitConstraints
) -> np.ndarray:
    """Sum both children's scores for each candidate split. float32 is enough for ranking and halves memory use."""
    target, weight = child_sums = np.empty((2, 2, *left_sums.shape[1:]), np.float32)
    child_sums[:, 0] = left_sums
    np.subtract(
        sums.astype(np.float32)[:, None], child_sums[:, 0], out=child_sums[:, 1]
    )
    if limits.l1.any():
        np.abs(target, out=target)
        target -= np.float32(limits.l1)
        target *= target > 0
    # A valid child has a weight of at least 1, even if rounding has pushed it lower.
    weight.clip(1, np.inf, out=weight)
    weight += np.float32(limits.l2)
    target *= target
    target /= weight
    return np.add(*target, out=target[0])


def find_best_splits(
    left_sums: np.ndarray,
    sums: np.ndarray,
    limits: SplitConstraints,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return each node's best valid split: feature, bin, gain (0 if none), and the left child's target and weight."""
    is_valid = (left_sums[1] >= limits.min_leaf) & (
        left_sums[1] <= sums[1] - limits.min_leaf
    )
    scores = _approximate_split_scores(left_sums, sums, limits)
    node_ids = np.arange(sums.shape[1])
    best = np.multiply(scores, is_valid, out=scores).argmax(axis=0)
    (slot, edge), best_left = np.divmod(best, BINS - 1), left_sums[:, best, node_ids]
    *child_scores, parent_score = limits.leaf(
        *np.stack([best_left, sums - best_left, sums], axis=1)
    )[1]
    gain = sum(child_scores) - parent_score
    gain *= is_valid[best, node_ids] & (
        gain >= np.maximum(limits.min_gain, ROUNDING_TOLERANCE * (1 + parent_score))
    )
    return np.array(
        [candidates[slot, node_ids % candidates.shape[1]], edge, gain, *best_left]
    )


def apply_splits(
    nodes: np.ndarray, active_ids: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Write the ``find_best_splits`` results for the active nodes into ``nodes`` and return the new children."""
    parents = active_ids[splits[2] > 0]
    splits = splits[:, splits[2] > 0]
    children = nodes[:, parents].repeat(2, axis=1)
    children[DEPTH] += 1
    children[SUMS, ::2] = splits[3:]
    children[SUMS, 1::2] -= splits[3:]
    children[KEY, 1::2] += 1
    children[KEY] = mix64(children[KEY].astype(np.uint64)) >> 12
    nodes[SPLIT, parents] = splits[:3]
    return children


def left_child_indices(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left child index, or its own index for a leaf. The right child directly follows the left."""
    is_split = nodes[GAIN] > 0
    return np.where(
        is_split,
        len(is_split) - 2 * (is_split.sum() - is_split.cumsum() + 1),
        np.arange(len(is_split)),
    )


def find_leaves(
    nodes: np.ndarray, bin_ids: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each row, traversing from its root in ``node_ids``."""
    left = left_child_indices(nodes)
    offsets = nodes[FEATURE].astype(np.intp) * bin_ids.shape[1]
    edges = np.where(nodes[GAIN] > 0, nodes[BIN], BINS).astype(np.uint8)
    # The right child of a level's last split is the last node of the next level.
    last = len(left) - 2 * np.count_nonzero(edges < BINS) - 1
    max_child = np.maximum.accumulate(left + (edges < BINS))
    if last == 0 and len(rows) >= max(BYTE_ROWS, bin_ids.shape[1] // 4):
        for _ in range(BYTE_LEVELS - 1):
            last = max_child[last]
        top_ids = np.flatnonzero(edges[: last + 1] < BINS)
        splits = zip(
            top_ids.tolist(),
            nodes[FEATURE, top_ids].astype(np.intp),
            edges[top_ids],
            left[top_ids].tolist(),
        )
        node_ids = fast_take(_traverse_top_levels(bin_ids, splits), rows).astype(
            np.intp
        )
        last = max_child[last]
    while last < len(left) - 1:
        indices = fast_take(offsets, node_ids)
        goes_right = fast_take(bin_ids, np.add(indices, rows, out=indices)) > fast_take(
            edges, node_ids
        )
        node_ids = np.add(
            left.take(node_ids, out=indices, mode="wrap"), goes_right, out=indices
        )
        last = max_child[last]
    return node_ids


def _traverse_top_levels(
    bin_ids: np.ndarray, splits: Iterable[tuple[int, int, int, int]]
) -> np.ndarray:
    """Return each row's node after one tree's top splits. Whole-column comparisons are faster than per-row lookups."""
    node_ids = np.zeros(bin_ids.shape[1], np.uint8)
    for node, feature, edge, left in splits:
        offsets = (bin_ids[feature] > edge).view(np.uint8)
        offsets += left - node
        offsets *= (node_ids == node).view(np.uint8)
        node_ids += offsets
    return node_ids


def select_node_entries(
    entries: Entries, selected_ids: np.ndarray, num_nodes: int
) -> Entries:
    """Filter entries to the selected nodes and reindex those nodes from zero."""
    if len(selected_ids) == num_nodes:
        return entries
    id_map = np.full(num_nodes, -1)
    id_map[selected_ids] = np.arange(len(selected_ids))
    new_ids = fast_take(id_map, entries[1])
    indices = np.flatnonzero(new_ids >= 0)
    return [fast_take(array, indices) for array in (entries[0], new_ids, *entries[2:])]


def grow_subtrees(
    level: np.ndarray,
    bin_ids: np.ndarray,
    entries: Entries,
    get_limits: Callable[[np.ndarray], SplitConstraints],
    features: Callable[[np.ndarray], np.ndarray] | np.ndarray,
) -> np.ndarray:
    """Grow complete subtrees from the nodes in ``level``, given all their entries, and return the combined node table.

    ``features`` is either one column of candidate features for all nodes or, like ``get_limits``, a function of nodes.
    """
    level[SUMS] = node_sums(entries, level.shape[1])
    levels, cached_sums = [level], None
    while len(active_ids := np.flatnonzero(get_limits(level).may_split(level))):
        entries = select_node_entries(entries, active_ids, level.shape[1])
        nodes = level[:, active_ids]
        limits = get_limits(nodes)
        candidates = features(nodes) if callable(features) else features
        left_sums = (
            compute_left_sums(bin_ids, entries, candidates, len(active_ids))
            if cached_sums is None
            else cached_sums[:, :, active_ids]
        )
        splits = find_best_splits(left_sums, nodes[SUMS], limits, candidates)
        level = apply_splits(level, active_ids, splits)
        split_ids = np.flatnonzero(splits[2] > 0)
        levels.append(level)
        if not len(split_ids) or (nodes[DEPTH] + 1 >= limits.depth).all():
            break
        feature, edge = splits[:2, split_ids].astype(np.intp)
        rows, node_ids, *stats = select_node_entries(
            entries, split_ids, len(active_ids)
        )
        goes_right = (
            bin_ids.take((feature * bin_ids.shape[1])[node_ids] + rows, mode="clip")
            > edge[node_ids]
        )
        entries = [rows, 2 * node_ids + goes_right, *stats]
        use_subtraction = (
            not callable(features) and len(rows) > 2 * BINS * level.shape[1]
        )
        cached_sums = (
            _compute_sibling_sums(
                bin_ids, entries, level[WEIGHT], candidates, left_sums[:, :, split_ids]
            )
            if use_subtraction
            else None
        )
    return np.concatenate(levels, axis=1)


def _compute_sibling_sums(
    bin_ids: np.ndarray,
    entries: Entries,
    weights: np.ndarray,
    candidates: np.ndarray,
    parent_sums: np.ndarray,
) -> np.ndarray:
    """Run ``compute_left_sums`` for each lower-weight sibling and derive the other by subtracting from the parent."""
    left_ids = np.arange(0, len(weights), 2)
    smaller = left_ids + (weights[left_ids + 1] < weights[left_ids])
    sums = compute_left_sums(
        bin_ids,
        select_node_entries(entries, smaller, len(weights)),
        candidates,
        len(left_ids),
    )
    child_sums = np.empty((*parent_sums.shape[:2], len(weights)))
    child_sums[:, :, smaller], child_sums[:, :, smaller ^ 1] = sums, parent_sums - sums
    return child_sums
