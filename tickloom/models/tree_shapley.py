"""Exact Shapley values for a random forest, computed from a table of its leaves (Lundberg et al., 2020).

Each leaf is an axis-aligned box with one interval per feature on its decision path. Consider all hybrids of a row to
explain and a background row. If every interval contains at least one of the two rows, a hybrid reaches the leaf if and
only if it uses the explained row for features where the background row is out of bounds, and the background row for
features where the explained row is. The Shapley values of this game depend only on the number of features of each
type. The forest's Shapley values are their sum over leaves, averaged over background rows.

Adjacent leaves share most of their thresholds, which divide the feature space into grid cells. All rows in a cell get
the same contributions from those leaves, so values are computed for one representative row per cell and mapped back to
the other rows once per group of leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tickloom.functions.arrow import sort_rows, key_schema, to_matrix
from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.models.fitting import with_feature_array
from tickloom.models.ml_format import read_nodes
from tickloom.models.pooled import PooledModel
from tickloom.session import get_size_limit
from tickloom.sources.workspace import materialize

# Approximate maximum number of rows and leaves per tile. Each task processes one tile.
TILE_ROWS, TILE_LEAVES = 100_000, 50_000
# Number of adjacent leaves of a tree that are assigned to the same tile.
LEAVES_PER_BATCH = 256
# Cell IDs must fit in 16 bits, and the grid only pays off with at least ROWS_PER_CELL rows per cell.
MAX_CELLS, ROWS_PER_CELL = 2**16 - 1, 3
# Contributions are summed as fixed-point integers, so results do not depend on how leaves and rows are partitioned.
FIXED_POINT_SCALE = 2**60
# A row's out-of-bounds features must fit in a single int64 bitmask.
MAX_PATH_FEATURES = 63
# Bitmasks with up to this many features are deduplicated with bincount instead of a sort.
MAX_BINCOUNT_FEATURES = 12
LEAF_SCHEMA = "tree int, place int, value double, path array<int>, lows array<double>, highs array<double>"

# A leaf's value, path features, lower bounds and upper bounds.
LeafBox = tuple[float, np.ndarray, np.ndarray, np.ndarray]
Thresholds = dict[int, set[float]]


def extract_leaf_boxes(spark: SparkSession, model: PooledModel) -> DataFrame:
    """Return each leaf's contribution to the probability and its ``path`` features, bounded by low < value <= high.

    Leaves with consecutive ``place`` values are adjacent in their tree.
    """
    num_trees = model.recipe.trees

    def extract_tree_boxes(tree_nodes: pa.Table) -> pa.Table:
        nodes = {node["node"]: node for node in tree_nodes.to_pylist()}
        stack = [(0, {})]
        leaves = []
        while stack:
            node_id, box = stack.pop()
            node = nodes[node_id]
            if node["left"] is not None:
                feature = node["feature"]
                threshold = node["threshold"]
                low, high = box.get(feature, (-math.inf, math.inf))
                stack.append(
                    (node["left"], box | {feature: (low, min(high, threshold))})
                )
                stack.append(
                    (node["right"], box | {feature: (max(low, threshold), high)})
                )
            else:
                lows, highs = (
                    [bounds[side] for bounds in box.values()] for side in (0, 1)
                )
                leaves.append(
                    (
                        node["tree"],
                        len(leaves),
                        node["value"] / num_trees,
                        list(box),
                        lows,
                        highs,
                    )
                )
        arrow_types = [
            pa.int32(),
            pa.int32(),
            pa.float64(),
            pa.list_(pa.int32()),
            *[pa.list_(pa.float64())] * 2,
        ]
        names = ["tree", "place", "value", "path", "lows", "highs"]
        return pa.table(list(map(pa.array, zip(*leaves), arrow_types)), names=names)

    return (
        read_nodes(spark, model.folder, model.recipe.name)
        .groupBy("tree")
        .applyInArrow(extract_tree_boxes, LEAF_SCHEMA)
    )


def _build_shapley_weights(max_features: int) -> np.ndarray:
    """Build a table where [a, b] is the probability that a given feature is last among ``a`` but precedes ``b`` others."""
    return np.array(
        [
            [a and 1 / (a * math.comb(a + b, a)) for b in range(max_features + 1)]
            for a in range(max_features + 1)
        ]
    )


def _deduplicate_masks(
    masks: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique out-of-bounds bitmasks and the inverse indices that reconstruct the input."""
    if num_features > MAX_BINCOUNT_FEATURES:
        return np.unique(masks, return_inverse=True)
    is_present = np.bincount(masks) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1).take(masks)


def box_shapley_values(
    row_masks: np.ndarray,
    background_masks: np.ndarray,
    num_features: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute Shapley values of box membership per row and feature, given bitmasks of out-of-bounds features."""
    unique_background, counts = np.unique(background_masks, return_counts=True)
    row_bit_counts = np.bitwise_count(row_masks)[:, None]
    background_bit_counts = np.bitwise_count(unique_background)
    bit_positions = np.arange(num_features)
    pair_weights = (row_masks[:, None] & unique_background == 0) * (
        counts / len(background_masks)
    )
    positive_terms = (pair_weights * weights[background_bit_counts, row_bit_counts]) @ (
        unique_background[:, None] >> bit_positions & 1
    )
    return positive_terms - (
        pair_weights * weights[row_bit_counts, background_bit_counts]
    ).sum(axis=1, keepdims=True) * (row_masks[:, None] >> bit_positions & 1)


def _count_grid_cells(thresholds: Thresholds) -> int:
    return math.prod(
        len(feature_thresholds) + 1 for feature_thresholds in thresholds.values()
    )


def _group_adjacent_boxes(
    boxes: Iterable[LeafBox], max_cells: int
) -> Iterator[tuple[list[LeafBox], Thresholds]]:
    """Yield groups of consecutive boxes with their thresholds. Only a single-box group may exceed ``max_cells``."""
    group, thresholds = [], {}
    for box in boxes:
        intervals = zip(*(array.tolist() for array in box[1:]))
        box_thresholds = {
            feature: {low, high} - {-math.inf, math.inf}
            for feature, low, high in intervals
        }
        merged_thresholds = thresholds | {
            feature: bounds.union(thresholds.get(feature, ()))
            for feature, bounds in box_thresholds.items()
        }
        if group and _count_grid_cells(merged_thresholds) > max_cells:
            yield group, thresholds
            group, merged_thresholds = [], box_thresholds
        group.append(box)
        thresholds = merged_thresholds
    if group:
        yield group, thresholds


def _cells(
    columns: np.ndarray, thresholds: Thresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index per non-empty grid cell, and each row's index into those representatives."""
    cell_ids = np.zeros(columns.shape[1], np.uint16)
    representatives = np.full(_count_grid_cells(thresholds), -1)
    for feature, feature_thresholds in thresholds.items():
        cell_ids *= len(feature_thresholds) + 1
        for threshold in feature_thresholds:
            cell_ids += columns[feature] > threshold
    cell_ids = cell_ids.astype(np.intp)
    representatives[cell_ids] = np.arange(len(cell_ids))
    return representatives[representatives >= 0], (
        (representatives >= 0).cumsum() - 1
    ).take(cell_ids, mode="clip")


def _compute_contributions(
    matrix: np.ndarray, background: np.ndarray, leaves: pa.Table
) -> np.ndarray:
    """Compute the given leaves' contributions per feature and row, scaled by ``FIXED_POINT_SCALE``."""
    columns, leaves = np.ascontiguousarray(matrix.T), sort_rows(
        leaves, ["tree", "place"]
    )
    totals = np.zeros(columns.shape, np.int64)
    weights = _build_shapley_weights(min(len(columns), MAX_PATH_FEATURES))
    boxes = zip(
        *(leaves[name].to_numpy() for name in ("value", "path", "lows", "highs"))
    )
    max_cells = min(len(matrix) // ROWS_PER_CELL, MAX_CELLS)
    ungrouped_boxes = []
    for group, thresholds in _group_adjacent_boxes(boxes, max_cells):
        if len(group) == 1:
            ungrouped_boxes += group
            continue
        representatives, inverse_indices = _cells(columns, thresholds)
        cell_contributions = _compute_box_contributions(
            matrix.take(representatives, axis=0), background, group, weights
        )
        for feature in thresholds:
            totals[feature] += cell_contributions[feature].take(
                inverse_indices, mode="clip"
            )
    return totals + _compute_box_contributions(
        matrix, background, ungrouped_boxes, weights
    )


def _compute_box_contributions(
    matrix: np.ndarray,
    background: np.ndarray,
    boxes: Iterable[LeafBox],
    weights: np.ndarray,
) -> np.ndarray:
    """Accumulate fixed-point contributions box by box, computing them once per distinct out-of-bounds bitmask."""
    columns = np.ascontiguousarray(np.concatenate([matrix, background]).T)
    num_rows = len(matrix)
    totals = np.zeros(matrix.T.shape, np.int64)
    for leaf_value, path, lows, highs in boxes:
        values = columns[path]
        bits = (1 << np.arange(len(path))).astype(
            np.min_scalar_type(2 ** len(path) - 1)
        )
        out_of_bounds = (values <= lows[:, None]) | (values > highs[:, None])
        masks = np.bitwise_or.reduce(out_of_bounds * bits[:, None]).astype(np.int64)
        unique_masks, inverse_indices = _deduplicate_masks(masks[:num_rows], len(path))
        contributions = np.rint(
            box_shapley_values(unique_masks, masks[num_rows:], len(path), weights).T
            * (leaf_value * FIXED_POINT_SCALE)
        )
        for feature, feature_contributions in zip(
            path, contributions.astype(np.int64, order="C")
        ):
            totals[feature] += feature_contributions.take(inverse_indices)
    return totals


def explain(
    df: DataFrame, id_columns: Sequence[str], model: PooledModel, background: DataFrame
) -> DataFrame:
    """Return each row once per ``feature``, with its ``feature_value`` and ``contribution`` to a forest's probability.

    ``df`` can be any size, but must have all features and be unique on ``id_columns``; it should be materialized.
    Every task holds ``background`` in memory, so it must be a sample. Rows and leaves are bucketed, and each pair of
    a row bucket and a leaf bucket is processed as one tile.
    """
    if model.recipe.name != "forest":
        raise ValueError("Only the probability of a forest is a sum over its leaves")
    spark, features, id_columns = (
        df.sparkSession,
        list(model.features),
        list(id_columns),
    )
    background_matrix = to_matrix(
        with_feature_array(background, features)
        .select("features")
        .toArrow()["features"]
    )
    leaves = materialize(
        extract_leaf_boxes(spark, model).filter("value > 0 AND size(path) > 0")
    )
    leaf_count, max_path_length = leaves.selectExpr(
        "count(1)", "coalesce(max(size(path)), 0)"
    ).first()
    if max_path_length > MAX_PATH_FEATURES:
        raise ValueError(
            f"A path may test at most {MAX_PATH_FEATURES} different features, not {max_path_length}"
        )
    num_row_buckets = max(
        math.ceil(df.count() / get_size_limit(spark, "tileRows", TILE_ROWS)), 1
    )
    num_leaf_buckets = max(
        math.ceil(leaf_count / TILE_LEAVES),
        math.ceil(spark.sparkContext.defaultParallelism / num_row_buckets),
    )
    contribution_columns = [f"_units_{index}" for index in range(len(features))]

    def explain_tile(tile_rows: pa.Table, tile_leaves: pa.Table) -> pa.Table:
        if not len(tile_rows):
            return pa.table({})
        totals = _compute_contributions(
            to_matrix(tile_rows["features"]), background_matrix, tile_leaves
        )
        return pa.table(
            [*tile_rows.select(id_columns).combine_chunks().columns, *totals],
            names=[*id_columns, *contribution_columns],
        )

    def group_by_tile(
        input_df: DataFrame, row_bucket: str, leaf_bucket: str
    ) -> GroupedData:
        tiles = with_columns(
            with_columns(input_df, _block=row_bucket, _share=leaf_bucket),
            tile=f"int(_block * {num_leaf_buckets} + _share)",
        )
        return (
            tiles.drop("_block", "_share")
            .repartitionById(num_row_buckets * num_leaf_buckets, "tile")
            .groupBy("tile")
        )

    vectors = with_feature_array(df, features).select(*id_columns, "features")
    row_bucket_expr = f"pmod(xxhash64({', '.join(id_columns)}), {num_row_buckets})"
    row_tiles = group_by_tile(
        vectors, row_bucket_expr, f"explode(sequence(0, {num_leaf_buckets - 1}))"
    )
    leaf_bucket_expr = f"pmod(tree + place DIV {LEAVES_PER_BATCH}, {num_leaf_buckets})"
    leaf_tiles = group_by_tile(
        leaves, f"explode(sequence(0, {num_row_buckets - 1}))", leaf_bucket_expr
    )
    schema = ", ".join(
        [
            key_schema(df, id_columns),
            *(f"{name} bigint" for name in contribution_columns),
        ]
    )
    partial_sums = row_tiles.cogroup(leaf_tiles).applyInArrow(explain_tile, schema)
    sums = aggregate_by(
        partial_sums,
        id_columns,
        **{name: f"sum({name})" for name in contribution_columns},
    )
    stack_args = ", ".join(
        f"'{name}', double({name}), {column} / {FIXED_POINT_SCALE}"
        for name, column in zip(features, contribution_columns)
    )
    return df.join(sums, id_columns).selectExpr(
        *df.columns,
        f"stack({len(features)}, {stack_args}) AS (feature, feature_value, contribution)",
    )
