import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import size_limits
from tickloom.functions.arrow import create_local_df
from tickloom.llm.gnat import HIGHEST, LOWEST, Gnat
from tickloom.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_hard_negatives(rows, anchor_stride):
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    result = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        anchor_vector, anchor_label = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (vector, _) in quantized.items()
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        negatives = [
            vec_id for vec_id in ranked if quantized[vec_id][1] != anchor_label
        ]
        for positive in [
            vec_id for vec_id in ranked if quantized[vec_id][1] == anchor_label
        ][:5]:
            hard_negatives = [
                n
                for n in negatives
                if 30 * scores[positive] <= 100 * scores[n] <= 90 * scores[positive]
            ]
            result += [
                (anchor, positive, rank, n, scores[positive], scores[n])
                for rank, n in enumerate(hard_negatives[:10], 1)
            ]
    return sorted(result)


def collect_hard_negatives(df, anchor_stride):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(df, F.col("vec_id") % anchor_stride == 0).collect(),
        )
    )


def search_all(vectors, queries, min_scores, max_scores, k):
    def accept_all(query_indices, rows):
        return np.ones((len(query_indices), len(rows)), bool)

    hits = Gnat(vectors, leaf_rows=32).search(
        queries, np.arange(len(queries) + 1), min_scores, max_scores, k, accept_all
    )
    for neighbors, scores, low, high in zip(
        hits.rows, queries @ vectors.T, min_scores, max_scores
    ):
        ranked = np.argsort(-scores, kind="stable")
        assert list(neighbors[neighbors >= 0]) == list(
            ranked[(low <= scores[ranked]) & (scores[ranked] <= high)][:k]
        )
    return hits.compared / (len(vectors) * len(queries))


@pytest.mark.parametrize(
    "size", [3, 200, 2**29], ids=["many_ties", "ordinary", "beyond_doubles"]
)
def test_tree_search_matches_full_scan(size):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-size, size, (3_000, 6))
    queries = rng.integers(-size, size, (60, 6))
    vectors[::3] = vectors[0]
    min_scores, max_scores = np.sort(
        [np.vecdot(queries, rng.choice(vectors, 60)) for _ in range(2)], axis=0
    )
    search_all(vectors, queries, min_scores, max_scores, 7)
    search_all(vectors, queries, max_scores, max_scores, 2_000)


def test_lower_and_upper_score_bounds_prune_subtrees():
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(8_000, 3))
    vectors = np.rint(
        1_000 * directions / np.linalg.norm(directions, axis=1)[:, None]
    ).astype(np.int64)
    queries = vectors[:40]
    min_scores = np.full(40, LOWEST)
    max_scores = np.full(40, HIGHEST)
    assert search_all(vectors, queries, min_scores, max_scores, 5) < 0.05
    # With k equal to the row count, the score range never narrows, so only the initial bounds can prune.
    assert search_all(vectors, queries, np.full(40, 900_000), max_scores, 8_000) < 0.2
    assert search_all(vectors, queries, min_scores, np.full(40, -900_000), 8_000) < 0.3


@pytest.mark.parametrize("shard_cells", [10**6, 500], ids=["one_shard", "two_waves"])
def test_hard_negatives_match_brute_force(spark, shard_cells):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (600, 5)) / 8
    labels = rng.integers(4, size=600)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-300, 300), vectors.tolist(), labels.tolist()))
    expected = reference_hard_negatives(rows, 20)
    with size_limits(spark, shardCells=shard_cells):
        assert (
            collect_hard_negatives(create_local_df(spark, rows, SCHEMA), 20) == expected
            and len(expected) > 1_000
        )


def test_drops_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0], 1),
        (2, [0.9, 7.0, 7.0], 2),
        (3, [0.3, -0.001], 2),
        (4, [], 2),
    ]
    valid_rows += [
        (5, [0.0], 1),
        (6, [-1.0, 0.5], 1),
        (7, [0.5, 0.5], 3),
        (2**62, [9e5, 1.0], 1),
        (9, [4e5, 3.0], 4),
    ]
    invalid_rows = [
        (10, None, 1),
        (11, [1.0], None),
        (None, [0.8], 2),
        (12, [0.8, None], 2),
        (13, [0.8, math.nan], 2),
    ]
    invalid_rows += [(14, [0.8, -math.inf], 2), (15, [0.8, 1e30], 2)]
    df = create_local_df(
        spark, [*invalid_rows, *valid_rows, valid_rows[2], (7, [0.6, 0.6], 1)], SCHEMA
    )
    df = df.withColumns(
        dict.fromkeys(
            ["vector", "score", "shard", "windows", "is_anchor"], F.lit("clash")
        )
    )
    with size_limits(spark, shardCells=2):
        assert (
            collect_hard_negatives(df, 1)
            == reference_hard_negatives(valid_rows, 1)
            != []
        )


def test_empty_input(spark):
    result_df = mine_hard_negatives(create_local_df(spark, [], SCHEMA), F.lit(True))
    assert result_df.isEmpty() and result_df.dtypes[:3] == [
        ("anchor_id", "bigint"),
        ("positive_id", "bigint"),
        ("rank", "int"),
    ]
