from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    edited,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
    split_words,
)
from tickloom.llm.lempel_ziv import find_long_factors
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.words import WordSpans


def reference_removed_positions(texts, window):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: list(zip(*(words[offset:] for offset in range(window))))
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc_id: {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for doc_id, ngrams in ngrams_by_doc.items()
    }


def assert_matches_reference(docs, texts, window, **options):
    actual = collect_by_id(remove_repeated_passages(docs, window, **options))
    assert actual.keys() == texts.keys()
    for doc_id, removed_positions in reference_removed_positions(texts, window).items():
        row, words = actual[doc_id], split_words(texts[doc_id])
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(removed_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize(("window", "vocabulary"), [(35, 5_000), (9, 4)])
def test_removed_passages_match_brute_force(spark, window, vocabulary):
    rng = Random(window)
    passages = [
        generate_words(rng, length, vocabulary)
        for length in (window - 1, window, window + 1, 90, 400)
    ]
    texts = []
    for _ in range(150):
        shared_passage = edited(rng, rng.choice(passages), rng.randrange(4), vocabulary)
        words = generate_words(rng, rng.randrange(60), vocabulary) + shared_passage
        words += generate_words(rng, rng.randrange(9), vocabulary)
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    assert_matches_reference(*make_messy_docs_df(spark, texts), window, lane_visits=3)


def test_handles_block_shared_by_many_long_near_duplicates(spark):
    rng = Random(1)
    original = generate_words(rng, 20_000)
    texts = {doc_id: " ".join(edited(rng, original, 30)) for doc_id in range(30)}
    assert_matches_reference(make_docs_df(spark, texts), texts, 35)


def test_removes_repeats_within_document_and_preserves_whitespace(spark):
    actual = collect_by_id(
        remove_repeated_passages(
            make_docs_df(
                spark, ["a b c\nkeep  this\ta b c", "x x x x", "y y y", "A b c"]
            ),
            3,
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(4)] == [
        "\nkeep  this\t",
        "",
        "y y y",
        "A b c",
    ]


def test_finds_repeat_spanning_factor_boundary():
    words = WordSpans.of(pa.array(["a b c d", "c d e", "a b c d e f"]))
    factors = find_long_factors(
        words, np.array([True, True, False]), np.arange(3), np.zeros(3, int), 3
    )
    assert np.column_stack(factors).tolist() == [[7, 0, 4], [9, 4, 3]]


def test_empty_input(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
