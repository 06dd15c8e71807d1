"""Hyperparameter configs and search spaces for the forest and boosted classifiers."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from numbers import Integral, Real
from typing import Any

from tickloom.operators.splits import SEED

# Number of quantile bins per feature used for split finding, regardless of the fit or the row count.
BINS = 32
FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2, "all": int}


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. ``features`` is the feature subset strategy; a ``depth`` of None is unlimited."""

    name = "forest"
    description = "random forest"

    trees: int = 150
    depth: int | None = 10
    min_split: int | None = 4
    min_leaf: int = 2
    features: str = "sqrt"
    seed: int = SEED

    def tried_features(self, num_features: int) -> int:
        """Return the number of candidate features per split."""
        return max(1, math.ceil(FEATURES_PER_SPLIT[self.features](num_features)))


@dataclass(frozen=True)
class BoostedConfig:
    """Hyperparameters for gradient-boosted trees with logistic loss and Newton steps (Chen and Guestrin, 2016).

    Each tree subsamples rows and features. A node's gradient sum is soft-thresholded by ``l1``, ``l2`` is added to its
    Hessian sum, and a split must gain at least ``min_gain``. Setting a penalty to None disables it.
    """

    name = "boosted"
    description = "gradient-boosted trees"

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    min_gain: float | None = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    l1: float | None = 0.0
    l2: float | None = 1.0
    seed: int = SEED

    def tried_features(self, num_features: int) -> int:
        """Return the number of candidate features per tree."""
        return max(1, round(self.feature_share * num_features))


ModelConfig = ForestConfig | BoostedConfig
MODEL_CONFIGS = {
    config_cls.name: config_cls for config_cls in (ForestConfig, BoostedConfig)
}
# Hyperparameters that can be disabled with None.
OPTIONAL_PARAMS = ("min_split", "min_gain", "l1", "l2")

# Hyperparameter search space: a list holds discrete choices, a tuple the bounds of a continuous range.
SEARCH_SPACE = {
    "forest": {
        "trees": [100, 150, 200, 300],
        "depth": [5, 10, 15, 20, None],
        "min_split": [2, 4, 6, 8],
        "min_leaf": [1, 2, 4, 6],
        "features": ["sqrt", "log2", "all"],
    },
    "boosted": {
        "trees": [100, 200, 300, 400],
        "depth": [3, 4, 5, 6, 7, 8],
        "learning_rate": (0.01, 0.3),
        "min_gain": (0.0, 0.5),
        "row_share": (0.6, 1.0),
        "feature_share": (0.6, 1.0),
        "l1": (0.0, 1.0),
        "l2": (0.0, 1.0),
    },
}


def build_model_config(model_name: str, **settings: Any) -> ModelConfig:
    """Build the named model's config, overriding its defaults with ``settings``."""
    if model_name not in MODEL_CONFIGS:
        raise ValueError(
            f"Unknown model {model_name!r}; choose from {', '.join(MODEL_CONFIGS)}"
        )
    return MODEL_CONFIGS[model_name](**settings)


def find_invalid_params(config: ModelConfig) -> list[str]:
    """Return the names of the hyperparameters that have invalid values."""

    def is_valid(name: str, value: Any) -> bool:
        if value is None:
            return name in OPTIONAL_PARAMS or (name, config.name) == ("depth", "forest")
        if name == "features":
            return isinstance(value, str) and value in FEATURES_PER_SPLIT
        if name in ("trees", "depth", "min_split", "min_leaf"):
            return isinstance(value, Integral) and value >= 1
        if name in ("row_share", "feature_share", "learning_rate"):
            return isinstance(value, Real) and 0 < value <= 1
        return (
            isinstance(value, Integral if name == "seed" else Real)
            and 0 <= value < 2**63
        )

    return [name for name, value in asdict(config).items() if not is_valid(name, value)]


def parameters_json(config: ModelConfig) -> str:
    """Serialize the tunable hyperparameters as a JSON object, omitting disabled ones."""
    params = {name: getattr(config, name) for name in SEARCH_SPACE[config.name]}
    disabled = [name for name in OPTIONAL_PARAMS if params.get(name) is None]
    return json.dumps(
        {name: value for name, value in params.items() if name not in disabled}
    )


def propose_trials(base: ModelConfig, num_trials: int) -> list[ModelConfig]:
    """Generate reproducible trial configs by Latin hypercube sampling of the search space."""
    return [
        replace(base, **params)
        for params in latin_hypercube(SEARCH_SPACE[base.name], num_trials, base.seed)
    ]


def latin_hypercube(
    space: Mapping[str, list | tuple], num_samples: int, seed: int
) -> list[dict[str, Any]]:
    """Sample random parameter combinations that together cover each parameter's range evenly."""
    rng = random.Random(seed)
    samples = [_spread(values, num_samples, rng) for values in space.values()]
    return [dict(zip(space, values)) for values in zip(*samples)]


def _spread(values: list | tuple, num_samples: int, rng: random.Random) -> list:
    """Sample one value from each of ``num_samples`` equal strata of a parameter's range, in random order."""
    quantiles = [
        (stratum + rng.random()) / num_samples
        for stratum in rng.sample(range(num_samples), num_samples)
    ]
    if isinstance(values, list):
        return [values[int(quantile * len(values))] for quantile in quantiles]
    low, high = values
    return [round(low + quantile * (high - low), 4) for quantile in quantiles]
