import json
import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from tickloom.models.recipes import (
    SEARCH_SPACE,
    BoostedConfig,
    ForestConfig,
    parameters_json,
    propose_trials,
    build_model_config,
)


def examples(n_samples, seed=0):
    """Generate features and labels. Features have low cardinality so binning is lossless; the last is constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.integers(-3, 4, (n_samples, 4)), np.ones(n_samples)]
    ).astype(float)
    return features, (
        features[:, 0]
        + features[:, 1] * features[:, 2] / 2
        + rng.normal(0, 1, n_samples)
        > 0
    ).astype(int)


def reference_tree_predictions(features, neg_gradients, hessians, config, depth):
    """Return each row's leaf value from a tree built by exhaustive split search."""

    def evaluate_leaf(mask):
        thresholded_sum = math.copysign(
            max(abs(neg_gradients[mask].sum()) - config.l1, 0),
            neg_gradients[mask].sum(),
        )
        return thresholded_sum / (
            hessians[mask].sum() + config.l2
        ), thresholded_sum**2 / (hessians[mask].sum() + config.l2)

    split_masks = (
        [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)
        ]
        if depth
        else []
    )
    split_masks = [
        mask
        for mask in split_masks
        if min(hessians[mask].sum(), hessians[~mask].sum()) >= 1
    ]
    gains = [
        evaluate_leaf(mask)[1] + evaluate_leaf(~mask)[1] - evaluate_leaf(...)[1]
        for mask in split_masks
    ]
    predictions = np.full(len(features), evaluate_leaf(...)[0])
    if max(gains, default=-1) >= config.min_gain:
        for mask in (split_masks[np.argmax(gains)], ~split_masks[np.argmax(gains)]):
            predictions[mask] = reference_tree_predictions(
                features[mask], neg_gradients[mask], hessians[mask], config, depth - 1
            )
    return predictions


@pytest.mark.parametrize("base", [ForestConfig(), BoostedConfig()])
def test_trials_are_distinct_and_cover_search_space(base):
    trials = propose_trials(base, 30)
    assert trials == propose_trials(base, 30) and len(set(trials)) == 30
    for name, allowed in SEARCH_SPACE[base.name].items():
        assert len({getattr(trial, name) for trial in trials}) == (
            len(allowed) if isinstance(allowed, list) else 30
        )
    for parameters in (json.loads(parameters_json(trial)) for trial in trials):
        assert parameters.keys() == SEARCH_SPACE[base.name].keys()
        for name, allowed in SEARCH_SPACE[base.name].items():
            value = parameters[name]
            assert (
                value in allowed
                if isinstance(allowed, list)
                else allowed[0] <= value <= allowed[1]
            )
    with pytest.raises(ValueError, match="Unknown model"):
        build_model_config("oracle")
