from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    edited,
    is_match,
    make_messy_docs_df,
    generate_words,
    reference_components,
    make_docs_df,
    split_words,
)
from tickloom.functions.arrow import create_local_df
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import texts as prepared
from tickloom.llm.jaccard_join import near_duplicates, prefix_signatures
from tickloom.llm.shingles import find_repeated_shingles


def shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@pytest.mark.parametrize(
    ("width", "percent", "options"),
    [
        (4, 85, {}),
        (2, 80, {"class_limits": (2, 12), "tile_tokens": 3_000}),
        (1, 50, {"class_limits": (1, 30)}),
    ],
)
def test_components_match_brute_force(spark, monkeypatch, width, percent, options):
    monkeypatch.setattr("tickloom.llm.jaccard_join.BUCKET_SHINGLES", 5_000)
    rng, texts = Random(width), []
    for length, n_variants, max_edits in [
        (3, 8, 1),
        (12, 20, 2),
        (60, 80, 7),
        (150, 60, 12),
        (900, 6, 40),
    ]:
        original = generate_words(rng, length)
        texts += [
            " ".join(edited(rng, original, rng.randrange(max_edits + 1)))
            for _ in range(n_variants)
        ]
    mutated_words = generate_words(rng, 200)
    texts += [
        " ".join(mutated_words := edited(rng, mutated_words, 4)) for _ in range(40)
    ]
    rng.shuffle(texts)
    docs, texts = make_messy_docs_df(spark, texts)

    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for src, dst in combinations(shingle_sets, 2)
        if is_match(shingle_sets[src], shingle_sets[dst], percent)
    ]
    component_ids = reference_components(list(shingle_sets), edges)
    expected = {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_ids[doc_id],
        }
        for doc_id in shingle_sets
    }
    assert collect_by_id(near_duplicates(docs, width, percent, **options)) == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    docs = make_docs_df(
        spark,
        [
            make_text("a", 103),
            make_text("a", 88),
            make_text("b", 103),
            make_text("b", 87),
        ],
    )
    assert {
        doc_id: row["component_id"]
        for doc_id, row in collect_by_id(near_duplicates(docs, 4, 85)).items()
    } == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_matching_sets_share_signature_when_rarest_tokens_differ(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        union_size = int(rng.integers(1, 150))
        counts = np.sort(
            rng.choice([2, 100, 5_000], union_size, p=rng.dirichlet([0.4] * 3))
        )
        tokens = np.sort(rng.choice(1 << 40, union_size, replace=False))
        max_differences = union_size * (100 - percent) // 100
        differing_indices = rng.permutation(
            min(union_size, max_differences * rng.integers(1, 4))
        )[:max_differences]
        signatures = []
        for dropped_indices in np.split(
            differing_indices, [rng.integers(max_differences + 1)]
        ):
            indices = np.delete(np.arange(union_size), dropped_indices)
            signatures.append(
                set(
                    prefix_signatures(
                        tokens[indices], counts[indices], len(indices), percent
                    )
                )
            )
        assert signatures[0] & signatures[1]


def test_single_shared_frequent_token_yields_no_candidate_pair():
    left = np.arange(100)
    right = np.append(0, np.arange(101, 200))
    counts = np.append(17, np.full(99, 500))
    assert not set(prefix_signatures(left, counts, 100, 80)) & set(
        prefix_signatures(right, counts, 100, 80)
    )


def test_shingle_counts_are_consistent_across_buckets_and_hot_shingle_table(spark):
    docs = prepared(make_docs_df(spark, ["a b c d", "a b c e", "a b f", "a g g"]))
    counts = {doc_id: [] for doc_id in range(4)}
    for row in find_repeated_shingles(docs, 1, buckets=6, hot_shingles=1).collect():
        for doc_id, count in zip(
            np.frombuffer(row.doc_ids, np.int64), np.frombuffer(row.counts, np.int64)
        ):
            counts[doc_id].append(count)
    assert list(map(sorted, counts.values())) == [[2, 3, 4], [2, 3, 4], [3, 4], [4]]


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = Random(0).sample(range(1_000), 120)
    edges = [
        (max(pair), min(pair))
        for chain in (nodes[:100], nodes[100:])
        for pair in pairwise(chain)
    ]
    actual = dict(
        connected_components(
            create_local_df(spark, edges, "later long, earlier long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }


def test_empty_input(spark):
    assert near_duplicates(make_docs_df(spark, [])).collect() == []


def test_rejects_non_integer_percent_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        near_duplicates(make_docs_df(spark, []), percent=0.8)
