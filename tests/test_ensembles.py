"""Tests for pooled ensemble training: tree correctness, invariance to partitioning, and resource usage."""

from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import RDD

from tests.support import assert_tables_equal, counted_jobs, size_limits
from tests.test_trees import examples, reference_tree_predictions
from tickloom.models import blocks, ensembles, forests, histograms, levels
from tickloom.models.forests import ForestTeam
from tickloom.models.histograms import DEPTH, GAIN, TREE, WEIGHT
from tickloom.models.pooled import TrainingSet, score
from tickloom.models.recipes import BoostedConfig, ForestConfig, find_invalid_params
from tickloom.models.trees import logistic
from tickloom.sources.workspace import get_shared_root

FEATURE_NAMES = list("abcde")
MODEL_CONFIGS = [
    ForestConfig(7, None, 2, 1),
    ForestConfig(3, 6, features="all"),
    BoostedConfig(5, 3, 0.3, l1=0.3),
    BoostedConfig(3, 4, row_share=1),
]


def make_training_df(spark, matrix, labels):
    return spark.createDataFrame(
        pa.table(
            {
                "id": range(len(labels)),
                **dict(zip(FEATURE_NAMES, matrix.T)),
                "label": labels,
            }
        )
    )


@pytest.fixture(scope="module")
def training(spark):
    matrix, labels = examples(1_200)
    return TrainingSet(
        make_training_df(
            spark, matrix + np.random.default_rng(1).random(matrix.shape), labels
        ),
        ["id"],
        FEATURE_NAMES,
    )


def assign_folds(training, num_folds):
    df = training.rows.selectExpr("*", f"explode(sequence(0, {num_folds - 1})) AS fold")
    return df.selectExpr("*", "IF(id % 4 = fold, 'test', 'train') AS split")


def test_trees_and_scores_are_independent_of_block_count(spark, training):
    def fit_and_score(df, spread):
        with blocks.binned(df, ["id"], FEATURE_NAMES, spread) as data:
            return (
                data.folds[0].blocks,
                ensembles.fit_ensembles(data, MODEL_CONFIGS),
                ensembles.score_folds(data, MODEL_CONFIGS),
            )

    df = assign_folds(training, 1)
    one_block = fit_and_score(df, spread=False)
    two_blocks = fit_and_score(df.repartition(5), spread=True)
    with size_limits(spark, blockRows=100, driverBins=0, savedEvery=2):
        many_blocks = fit_and_score(df, spread=False)
    assert [one_block[0], two_blocks[0], many_blocks[0]] == [1, 2, 12] and one_block[2][
        0
    ].count() == 4 * 300
    for _, models, (scores, importances) in (two_blocks, many_blocks):
        for nodes, expected in zip(models, one_block[1], strict=True):
            assert_array_equal(nodes, expected)
        assert_tables_equal(scores, one_block[2][0], tolerance=0)
        assert_tables_equal(importances, one_block[2][1])


def test_shallow_forests_skip_row_shuffle_without_changing_scores(
    training, monkeypatch
):
    df = assign_folds(training, 2)
    configs = [ForestConfig(5, 2), ForestConfig(3, 1, features="all")]
    with blocks.binned(df, ["id"], FEATURE_NAMES, spread=False) as data:
        expected, _ = ensembles.score_folds(data, configs)

    def spy_init(self, *args):
        original_init(self, *args)
        subtree_counts.append(len(self.buds))

    subtree_counts = []
    original_init = forests._Crown.__init__
    monkeypatch.setattr(
        forests, "_Crown", type("_Crown", (forests._Crown,), {"__init__": spy_init})
    )
    with blocks.binned(df, ["id"], FEATURE_NAMES) as data:
        assert_tables_equal(
            ensembles.score_folds(data, configs)[0], expected, tolerance=0
        )
    assert subtree_counts == [0] * 4


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_batching_deep_trees_preserves_results_and_cleans_up_shuffle_files(
    spark, training
):
    configs = [ForestConfig(3, None, 2, 1), ForestConfig(2, 15), ForestConfig(2, 20)]
    with blocks.binned(assign_folds(training, 1), ["id"], FEATURE_NAMES) as data:
        models, (scores, importances) = ensembles.fit_ensembles(
            data, configs
        ), ensembles.score_folds(data, configs)
        with size_limits(spark, waveBytes=1, driverBins=0):
            assert (
                len(
                    forests.plan_forest_batches(
                        spark, data, ensembles._plan_fits(data, configs)
                    )
                )
                == 3
            )
            files_before = list_shuffle_files(spark)
            np.testing.assert_equal(ensembles.fit_ensembles(data, configs), models)
            assert list_shuffle_files(spark) <= files_before
            batched_results = ensembles.score_folds(data, configs)
    assert_tables_equal(batched_results[0], scores, tolerance=0)
    assert_tables_equal(batched_results[1], importances)


def test_large_multi_block_histograms_are_not_reduced_on_driver(
    spark, training, monkeypatch
):
    received_bins = []
    original_reduce = RDD.reduceByKeyLocally

    def spy_reduce(rdd, func):
        totals = original_reduce(rdd, func)
        received_bins.append(
            sum(total[0].size for total in totals.values())
            * data.blocks.getNumPartitions()
        )
        return totals

    monkeypatch.setattr(RDD, "reduceByKeyLocally", spy_reduce)
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", 1)
    wide_training = TrainingSet(training.rows, ["id"], FEATURE_NAMES * 8)
    with size_limits(spark, blockRows=300), wide_training.binned() as data:
        (nodes,) = ensembles.fit_ensembles(data, [BoostedConfig(1, 4)])
    assert nodes[DEPTH].max() == 4 and max(received_bins) <= 8_192


def test_leaf_assignment_and_histograms_are_consistent_for_large_blocks(monkeypatch):
    rng, num_rows = np.random.default_rng(2), 30_000
    codes = rng.integers(0, 32, (5, num_rows), np.uint8)
    row_indices = np.arange(num_rows)
    stats = [
        np.sign(codes[:3].sum(axis=0) + rng.normal(-46, 9, num_rows)),
        np.ones(num_rows),
    ]
    for depth in (1, 3, 6, 9):
        constraints, feature_ids, roots = (
            histograms.get_split_constraints(ForestConfig(depth=depth)),
            np.arange(5)[:, None],
            np.zeros_like(row_indices),
        )
        nodes = histograms.grow_subtrees(
            histograms.init_roots([0]),
            codes,
            [row_indices, roots, *stats],
            lambda _: constraints,
            feature_ids,
        )
        entries = [
            row_indices,
            histograms.find_leaves(nodes, codes, row_indices, roots),
            *stats,
        ]
        assert_array_equal(
            np.bincount(entries[1], minlength=nodes.shape[1]),
            nodes[WEIGHT] * (nodes[GAIN] == 0),
        )
        hist = np.zeros((5, nodes.shape[1], 32), complex)
        histograms.update_histograms(hist, codes, entries, feature_ids)
        left_sums = histograms.cumulate_histograms(np.array([hist.real, hist.imag]))
        assert_array_equal(
            left_sums,
            histograms.compute_left_sums(codes, entries, feature_ids, nodes.shape[1]),
        )


def test_rows_are_binned_before_partitioning_into_blocks(training, monkeypatch):
    pack_inputs, original_pack = [], blocks._pack
    monkeypatch.setattr(
        blocks,
        "_pack",
        lambda df, *args: pack_inputs.append(df) or original_pack(df, *args),
    )
    with training.binned():
        assert "features" not in pack_inputs[0].columns and len(
            pack_inputs[0].first().codes
        ) == len(FEATURE_NAMES)


def test_jvm_scores_match_python_worker_scores(training):
    df = assign_folds(training, 1)
    configs = MODEL_CONFIGS[::2]
    with blocks.binned(df, ["id"], FEATURE_NAMES, spread=False) as data:
        expected, _ = ensembles.score_folds(data, configs)
    models = TrainingSet(df.filter("split = 'train'"), ["id"], FEATURE_NAMES).fit(
        configs
    )
    scored = score(
        df.filter("split = 'test'"), dict(zip(["forest", "boosted"], models))
    )
    scored = scored.selectExpr(
        "id", "stack(2, 0, forest, 1, boosted) AS (recipe, probability)"
    )
    assert_tables_equal(scored, expected.select(*scored.columns), tolerance=1e-12)


def test_distributed_boosting_matches_exhaustive_split_search(spark):
    (matrix, labels), margin = examples(2_000), np.zeros(2_000)
    config = BoostedConfig(
        trees=4,
        depth=3,
        learning_rate=0.3,
        min_gain=1.5,
        row_share=1,
        feature_share=1,
        l1=0.6,
        l2=0.7,
    )
    for _ in range(config.trees):
        probs = logistic(margin)
        margin += config.learning_rate * reference_tree_predictions(
            matrix, labels - probs, probs * (1 - probs), config, 3
        )
    df = make_training_df(spark, matrix, labels)
    (model,) = TrainingSet(df, ["id"], FEATURE_NAMES).fit([config])
    assert_allclose(
        score(df, {"p": model}).toArrow().sort_by("id")["p"],
        logistic(margin),
        atol=1e-10,
    )


def test_distributed_forest_selects_best_gini_splits_on_bootstrap_samples(training):
    config = ForestConfig(trees=2, depth=4, min_split=90, min_leaf=25, features="all")

    def impurity(labels):
        return 4 * labels.sum() * (1 - labels.mean())

    def find_best_gains(codes, labels, depth):
        masks = (
            [feature <= threshold for feature in codes for threshold in range(31)]
            if depth and len(labels) >= 90
            else []
        )
        masks = [mask for mask in masks if 25 <= mask.sum() <= len(mask) - 25]
        gains = [
            impurity(labels) - impurity(labels[mask]) - impurity(labels[~mask])
            for mask in masks
        ]
        if max(gains, default=0) < 1e-9:
            return []
        left = masks[np.argmax(gains)]
        return [
            max(gains),
            *(
                g
                for mask in (left, ~left)
                for g in find_best_gains(codes[:, mask], labels[mask], depth - 1)
            ),
        ]

    with training.binned() as data:
        (nodes,), local_blocks = (
            ensembles.fit_ensembles(data, [config]),
            data.blocks.collect(),
        )
    merged = {
        name: np.concatenate([block[name] for block in local_blocks], axis=-1)
        for name in ("codes", "labels", "draws")
    }
    for tree in range(2):
        row_indices, _, _, sample_counts = ForestTeam(
            levels.PooledFit(0, 0, config, range(5), 1_200), [tree], 0
        ).entries(merged)
        assert len(row_indices) / 1_200 == pytest.approx(
            0.632, abs=0.04
        ) and sample_counts.sum() == pytest.approx(1_200, abs=110)
        sample = row_indices.repeat(sample_counts.astype(int))
        tree_gains = nodes[GAIN, nodes[TREE] == tree]
        assert_allclose(
            sorted(tree_gains[tree_gains > 0]),
            sorted(
                find_best_gains(merged["codes"][:, sample], merged["labels"][sample], 4)
            ),
        )


def test_each_hyperparameter_changes_the_model(training):
    forest = ForestConfig(4, 8, 2, 1)
    boosted = BoostedConfig(4, 4)
    overrides = dict(
        trees=5, depth=3, learning_rate=0.5, row_share=0.5, feature_share=0.4, seed=1
    )
    overrides |= dict(min_gain=3, l1=2, l2=9)
    configs = [
        boosted,
        *(replace(boosted, **{name: value}) for name, value in overrides.items()),
        forest,
    ]
    overrides = dict(
        trees=5, seed=1, features="all", depth=None, min_split=30, min_leaf=9
    )
    configs += [replace(forest, **{name: value}) for name, value in overrides.items()]
    with blocks.binned(
        assign_folds(training, 1), ["id"], FEATURE_NAMES, spread=False
    ) as data:
        *_, unlimited_depth_model, min_split_model, min_leaf_model = models = (
            ensembles.fit_ensembles(data, configs)
        )
    assert not any(np.array_equal(a[GAIN], b[GAIN]) for a, b in combinations(models, 2))
    assert unlimited_depth_model[DEPTH].max() > 8 and min_leaf_model[WEIGHT].min() == 9
    assert min_split_model[WEIGHT, min_split_model[GAIN] > 0].min() == 30


def test_all_models_and_folds_share_one_job_per_tree_level(spark, training):
    configs = [
        BoostedConfig(trees, depth, seed=trees)
        for trees in (2, 3, 4)
        for depth in (2, 3)
    ] + [ForestConfig(9, 3)] * 3
    with blocks.binned(
        assign_folds(training, 3), ["id"], FEATURE_NAMES
    ) as data, counted_jobs(spark) as job_ids:
        scores, _ = ensembles.score_folds(data, configs)
    assert 4 * 3 < len(job_ids) <= 4 * 3 + 3 + 8 and scores.count() == 3 * 9 * 300


def test_fit_recovers_from_cache_eviction_without_leaking_resources(
    spark, training, monkeypatch
):
    def snapshot_resources():
        return set(Path(get_shared_root(spark).removeprefix("file:")).rglob("*")), set(
            spark._jsc.getPersistentRDDs()
        )

    def run_after_eviction(*args):
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_run(*args)

    original_run = levels.LevelwiseTrainer._run
    configs = [ForestConfig(2, 3), BoostedConfig(4, 1)]
    baseline = snapshot_resources()
    with training.binned() as data, size_limits(spark, savedEvery=2):
        expected = ensembles.fit_ensembles(data, configs)
        monkeypatch.setattr(levels.LevelwiseTrainer, "_run", run_after_eviction)
        np.testing.assert_equal(ensembles.fit_ensembles(data, configs), expected)
    assert all(after <= before for after, before in zip(snapshot_resources(), baseline))


@pytest.mark.parametrize(
    "values",
    [[5], [0] * 999 + [1], [-1e308, 1e308], [1, np.nextafter(1, 2)], [*range(32)]],
)
def test_low_cardinality_feature_gets_one_bin_per_value(values):
    assert len(
        set(blocks.compute_bin_edges(np.float64(values)).searchsorted(values))
    ) == len(set(values))


def test_reports_invalid_hyperparameters_by_name(training):
    assert find_invalid_params(ForestConfig(0, 2.5, None, None, "most")) == [
        "trees",
        "depth",
        "min_leaf",
        "features",
    ]
    assert find_invalid_params(
        BoostedConfig(depth=None, row_share=0, l1=-1, l2=None)
    ) == ["depth", "row_share", "l1"]
    with pytest.raises(ValueError, match="Unusable learning_rate"):
        training.fit([BoostedConfig(learning_rate=float("nan"))])
