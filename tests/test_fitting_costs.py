"""Check that the pooled learner's optimizations reduce work without changing models or scores."""

import gc

import numpy as np
import pytest
from numpy.testing import assert_array_equal
from pyspark.ml.functions import vector_to_array

from tests.support import assert_tables_equal, size_limits
from tests.test_ensembles import FEATURE_NAMES, make_training_df
from tests.test_trees import examples
from tickloom.models import blocks, ensembles, histograms, levels
from tickloom.models.histograms import DEPTH, WEIGHT
from tickloom.models.pooled import TrainingSet, feature_vector, predict, score
from tickloom.models.recipes import BoostedConfig, ForestConfig
from tickloom.models.registry import load_models, save_models
from tickloom.operators.splits import uniform_sample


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


@pytest.fixture
def passes(monkeypatch):
    """Record (nodes, split candidate IDs, histogram node IDs, cached histograms) per tree group and training pass."""
    records = []
    original_run = levels.LevelwiseTrainer._run

    def spy_run(self, rows, tree_groups, searches, parents):
        decisions = original_run(self, rows, tree_groups, searches, parents)
        records.extend(
            (*searches[group_id], cached) for group_id, _, _, cached in decisions
        )
        return decisions

    monkeypatch.setattr(levels.LevelwiseTrainer, "_run", spy_run)
    return records


@pytest.mark.parametrize(
    "recipe",
    [
        BoostedConfig(2, 4, min_gain=1),
        ForestConfig(3, 3, min_split=300, features="all"),
    ],
)
def test_histogram_subtraction_scans_only_smaller_sibling_and_preserves_trees(
    spark, training, passes, recipe
):
    with training.binned() as data, size_limits(spark, driverBins=0):
        models = ensembles.fit_ensembles(data, [recipe])
        non_root_passes = [
            (nodes, candidate_ids, hist_ids)
            for nodes, candidate_ids, hist_ids, _ in passes
            if candidate_ids[0] > 0
        ]
        with size_limits(spark, keptBins=0):
            np.testing.assert_equal(ensembles.fit_ensembles(data, [recipe]), models)
    assert non_root_passes
    for nodes, candidate_ids, hist_ids in non_root_passes:
        num_roots = np.count_nonzero(nodes[DEPTH] == 0)
        sibling_ids = num_roots + ((hist_ids - num_roots) ^ 1)
        assert (
            nodes[WEIGHT, hist_ids] <= nodes[WEIGHT, sibling_ids]
        ).all() and not set(hist_ids) & set(sibling_ids)
        assert set(candidate_ids) <= {*hist_ids, *sibling_ids}


def test_driver_histogram_cache_is_bounded_regardless_of_block_and_model_count(
    spark, training, passes
):
    def count_cached_bins(configs):
        passes.clear()
        with training.binned() as data:
            ensembles.fit_ensembles(data, configs)
        return sum(cached[0].size for *_, cached in passes if cached is not None)

    baseline_bins = count_cached_bins([BoostedConfig(1, 4)])
    with size_limits(spark, blockRows=100):
        assert (
            0
            < count_cached_bins([BoostedConfig(1, 4)])
            == baseline_bins
            <= levels.MAX_CACHED_BINS
        )
    assert (
        count_cached_bins(
            [BoostedConfig(1, 4)] * (1 + levels.MAX_CACHED_BINS // (8 * 4 * 32))
        )
        == 0
    )


def test_workers_exempt_their_imports_from_garbage_collection(spark):
    blocks_rdd = spark.sparkContext.parallelize([{"fold": 0}] * 2, 2)
    assert all(
        blocks.map_folds(
            blocks_rdd, [(0, None)], lambda *_: [gc.get_freeze_count() > 0]
        ).collect()
    )
    assert not gc.get_freeze_count()


@pytest.mark.parametrize("shared", [True, False])
def test_single_statistic_histogram_matches_real_part_of_paired_histogram(shared):
    rng, num_rows = np.random.default_rng(3), 9_000
    codes = rng.integers(0, 32, (7, num_rows), np.uint8)
    feature_ids = rng.integers(0, 7, (3, 1 if shared else 4))
    entries = [
        np.arange(num_rows),
        rng.integers(0, 4, num_rows),
        *rng.integers(1, 6, (2, num_rows)).astype(float),
    ]
    single_hist = np.zeros((3, 4, 32))
    paired_hist = np.zeros((3, 4, 32), complex)
    histograms.update_histograms(single_hist, codes, entries[:3], feature_ids)
    histograms.update_histograms(paired_hist, codes, entries, feature_ids)
    assert_array_equal(single_hist, paired_hist.real)


def test_batch_forest_scoring_matches_spark_ml(spark, training, tmp_path):
    (forest,) = training.fit([ForestConfig(6, 7)])
    save_models(spark, str(tmp_path), {"forest": forest})
    edge_case_exprs = (
        "IF(id % 7 = 0, double('inf'), a) AS a",
        "IF(id % 5 = 0, double('nan'), b) AS b",
        "int(c) AS c",
    )
    df = training.rows.selectExpr("id", *edge_case_exprs, "d", "e")
    expected = forest.fitted.transform(
        df.withColumn("features", feature_vector(FEATURE_NAMES))
    )
    expected = expected.select("id", vector_to_array("probability")[1].alias("p"))
    for model in (forest, load_models(spark, str(tmp_path))["forest"]):
        scored = score(df, {"p": model}, in_batches=True).select("id", "p")
        assert (
            "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()
        )
        assert_tables_equal(scored, expected, tolerance=0)
    null_feature_df = df.selectExpr("IF(id = 7, NULL, a) AS a", *FEATURE_NAMES[1:])
    for in_batches in (False, True):
        with pytest.raises(Exception, match="(?i)null"):
            score(null_feature_df, {"p": forest}, in_batches).collect()


def test_predict_uses_batch_scoring_for_forests(training):
    models = {"forest": training.fit([ForestConfig(3, 3)])[0]}
    predictions = predict(training.rows, models, ["id"]).select("id", "probability")
    assert (
        "ArrowEvalPython" in predictions._jdf.queryExecution().executedPlan().toString()
    )
    assert_tables_equal(
        predictions,
        score(training.rows, models).selectExpr("id", "forest AS probability"),
        tolerance=0,
    )
