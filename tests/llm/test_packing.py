from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import make_messy_docs_df, generate_words, make_docs_df
from tickloom.llm.pack_plan import (
    enumerate_packing_patterns,
    nonnegative_least_squares,
    plan_windows,
)
from tickloom.llm.packing import pack_documents, build_sequences
from tickloom.llm.tokenizing import tokenizer_path

VOCABULARY = "word_bpe_49k.json"
END = 1
PAD = 49_407


def test_packing_patterns_fill_window_exactly():
    assert list(enumerate_packing_patterns(5, 3)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40)).astype(float)
    target = rng.uniform(0, 100, 12) ** 2
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[solution > 0]).max() < 1e-4
    )


@pytest.mark.parametrize("scale", [1, 30, 10**10])
def test_plan_assigns_each_item_once_with_bounded_pattern_count(scale):
    histogram = np.random.default_rng(0).poisson(scale * np.exp(-np.arange(257) / 120))
    histogram[0] = 0
    plan = plan_windows(histogram, 3)
    assert all(sum(pattern) <= 256 for pattern in plan) and len(plan) < 1_000
    assert (
        sum(
            repeats * np.bincount(pattern, minlength=257)
            for pattern, repeats in plan.items()
        )
        == histogram
    ).all()
    assert plan.total() <= 1.01 * (histogram @ np.arange(257)) / 256 + 1


def min_window_count(sizes, capacity, bin_loads=()):
    if not sizes:
        return len(bin_loads)
    (size, *rest), candidates = sizes, [(*bin_loads, sizes[0])]
    candidates += [
        (*bin_loads[:i], load + size, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + size <= capacity
    ]
    return min(
        min_window_count(rest, capacity, loads)
        for loads in {tuple(sorted(loads)) for loads in candidates}
    )


def test_plans_are_near_optimal_for_small_inputs():
    cases = [
        sorted(Random(seed).choices(range(1, 13), k=9), reverse=True)
        for seed in range(100)
    ]
    extra_windows = [
        plan_windows(np.bincount(sizes, minlength=13), 3).total()
        - min_window_count(sizes, 12)
        for sizes in cases
    ]
    assert set(extra_windows) <= {0, 1} and sum(extra_windows) <= 20


def test_nnls_uses_fewer_windows_than_greedy_packing():
    histogram = np.bincount([4] * 60 + [3] * 120, minlength=11)
    assert plan_windows(histogram, depth=3) == {(4, 3, 3): 60}
    assert plan_windows(histogram, depth=0).total() == 70


@pytest.mark.parametrize("window", [2_048, 300])
def test_documents_round_trip_through_packed_sequences(spark, window):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    texts = [
        " ".join(generate_words(rng, int(900 ** rng.random()))) for _ in range(400)
    ]
    docs, texts = make_messy_docs_df(
        spark, [*texts, "a " * (window - 1), "a " * window, *["tied length"] * 200]
    )
    packed_df = pack_documents(docs, tokenizer_path(VOCABULARY), END, window)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_df, PAD, window).collect()
    }

    tokens_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in packed_df.orderBy("doc_id", "start").collect():
        assert chunk.start == len(tokens_by_doc[chunk.doc_id]) < chunk.doc_tokens
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id].input_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        chunks_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END] for doc_id, text in texts.items()
    }

    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, chunks in chunks_by_sequence.items():
        offsets, lengths = zip(*sorted(chunks))
        n_tokens = sum(lengths)
        input_ids = sequences[sequence_id].input_ids
        assert offsets == (0, *accumulate(lengths[:-1])) and sequences[
            sequence_id
        ].piece_lengths == list(lengths)
        assert len(input_ids) == (
            n_tokens if n_tokens.bit_count() == 1 else window
        ) and set(input_ids[n_tokens:]) <= {PAD}
    assert sum(map(len, tokens_by_doc.values())) > 0.95 * window * len(sequences)


def test_power_of_two_length_sequence_is_not_padded(spark):
    [sequence] = build_sequences(
        pack_documents(make_docs_df(spark, ["a b c"]), tokenizer_path(VOCABULARY), END),
        PAD,
    ).collect()
    assert len(sequence.input_ids) == 4


def test_empty_input(spark):
    assert (
        build_sequences(
            pack_documents(make_docs_df(spark, []), tokenizer_path(VOCABULARY), END),
            PAD,
        ).collect()
        == []
    )
