"""Tree ensembles fitted within a single task and stored as flat node arrays, and logistic stacking of models."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Any, Generic, TypeVar

import numpy as np

from tickloom.models.recipes import ModelConfig, parameters_json

# A row goes right if its feature exceeds the threshold. ``left`` and ``right`` are relative offsets to the child
# nodes (0 for a leaf), so node arrays can be concatenated without reindexing.
NODE_DTYPE = np.dtype(
    [
        ("is_root", "?"),
        ("feature", "<i4"),
        ("threshold", "<f8"),
        ("left", "<i4"),
        ("right", "<i4"),
    ]
    + [("value", "<f8"), ("size", "<f4"), ("gain", "<f4")]
)
# Approximate number of row-tree pairs per scoring batch, sized to fit in the CPU cache.
SCORING_BATCH_SIZE = 16_384

Nodes = dict[str, np.ndarray]
Base = TypeVar("Base")


def logistic(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def normalize_by_sum(values: np.ndarray) -> np.ndarray:
    """Scale values to sum to 1. An all-zero input is returned unchanged."""
    return values / values.sum() if values.any() else values


def nodes_to_bytes(nodes: Nodes) -> bytes:
    """Serialize nodes as ``NODE_DTYPE`` records."""
    return np.rec.fromarrays(
        [nodes[name] for name in NODE_DTYPE.names], NODE_DTYPE
    ).tobytes()


def nodes_from_bytes(data: bytes) -> Nodes:
    """Deserialize nodes written by ``nodes_to_bytes``."""
    return {
        name: np.frombuffer(data, NODE_DTYPE)[name].copy() for name in NODE_DTYPE.names
    }


@dataclass(frozen=True)
class TreeModel:
    """A random forest or boosted tree model."""

    recipe: ModelConfig
    features: Sequence[str]
    nodes: Nodes

    @cached_property
    def _children(self) -> np.ndarray:
        offsets = np.column_stack([self.nodes["left"], self.nodes["right"]])
        return (offsets + np.arange(len(offsets))[:, None]).ravel()

    @cached_property
    def _descent(self) -> tuple[np.ndarray, list[int]]:
        """Root indices in descending order of tree depth, and the number of trees that still split at each level."""
        roots = np.flatnonzero(self.nodes["is_root"])
        depths = np.zeros(len(roots), int)
        frontier = roots
        tree_ids = np.arange(len(roots))
        for level in count(1):
            splits = np.flatnonzero(self._children.take(2 * frontier) != frontier)
            if not len(splits):
                break
            depths[tree_ids[splits]] = level
            frontier = (
                self._children.reshape(-1, 2).take(frontier[splits], axis=0).ravel()
            )
            tree_ids = tree_ids[splits].repeat(2)
        return roots[(-depths).argsort(kind="stable")], [
            (depths > level).sum() for level in range(depths.max())
        ]

    @cached_property
    def _split_features(self) -> np.ndarray:
        return self.nodes["feature"].astype(np.intp)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros for a model without splits."""
        return normalize_by_sum(
            np.bincount(self.nodes["feature"], self.nodes["gain"], len(self.features))
        )

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row. Results do not depend on how rows are batched."""
        num_trees = len(self._descent[0])
        batch_size = max(1, SCORING_BATCH_SIZE // num_trees)
        totals = np.empty(len(matrix))
        for start in range(0, len(matrix), batch_size):
            leaves = self._leaves(
                np.ascontiguousarray(matrix[start : start + batch_size])
            )
            totals[start : start + batch_size] = np.ascontiguousarray(
                self.nodes["value"].take(leaves).T
            ).sum(axis=1)
        return totals / num_trees if self.recipe.name == "forest" else logistic(totals)

    def _leaves(self, batch: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each tree."""
        (roots, trees_per_level), values = self._descent, batch.ravel()
        row_offsets = np.arange(len(batch)) * batch.shape[1]
        node_indices = roots[:, None].repeat(len(batch), axis=1)
        for num_trees in trees_per_level:
            active_nodes = node_indices[:num_trees]
            feature_values = values.take(
                self._split_features.take(active_nodes, mode="wrap") + row_offsets,
                mode="wrap",
            )
            goes_right = feature_values > self.nodes["threshold"].take(
                active_nodes, mode="wrap"
            )
            self._children.take(
                2 * active_nodes + goes_right, out=active_nodes, mode="wrap"
            )
        return node_indices


@dataclass(frozen=True)
class StackedModel(Generic[Base]):
    """A logistic regression over base model probabilities. ``weights[0]`` is the intercept."""

    bases: Sequence[Base]
    weights: Sequence[float]

    @property
    def features(self) -> Sequence[str]:
        """The input features of the base models."""
        return self.bases[0].features

    def probability(self: StackedModel[TreeModel], matrix: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        terms = (
            weight * base.probability(matrix)
            for weight, base in zip(self.weights[1:], self.bases)
        )
        return logistic(self.weights[0] + sum(terms))


def get_base_models(model: Base | StackedModel[Base]) -> Sequence[Base]:
    """Return the base models of a stacked model, or a single-item list for any other model."""
    return model.bases if isinstance(model, StackedModel) else [model]


def get_model_params(model: Base | StackedModel[Base]) -> dict[str, Any]:
    """Return a model's hyperparameters, or a stacked model's base hyperparameters, intercept and weights."""
    if not isinstance(model, StackedModel):
        return json.loads(parameters_json(model.recipe))
    base_params = {base.recipe.name: get_model_params(base) for base in model.bases}
    return {
        "base_models": base_params,
        "intercept": model.weights[0],
        "weights": list(model.weights[1:]),
    }
