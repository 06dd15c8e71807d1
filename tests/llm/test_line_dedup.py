from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    edited,
    is_match,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
    split_words,
)
from tickloom.llm.line_dedup import (
    SLOTS,
    _filter_bucket,
    _prefix_postings,
    _token_slots,
    _TokenSets,
    remove_repeated_lines,
)


def reference_line_dedup(texts, percent):
    seen_word_sets, result = [], {}
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n"), []
        for line_number, line in enumerate(lines):
            words = set(split_words(line, lower=True))
            if any(
                is_match(words, seen_words, percent) for seen_words in seen_word_sets
            ):
                removed.append(line_number)
            seen_word_sets.append(words)
        text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result[doc_id] = {
            "n_lines": len(lines),
            "n_removed": len(removed),
            "removed_lines": removed,
            "text": text,
        }
    return result


@pytest.mark.parametrize(
    ("percent", "options"),
    [(80, {}), (60, {"busy_lines": 20}), (80, {"busy_lines": 0})],
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, percent, options):
    for name, size in {
        "BUCKET_POSTINGS": 2_000,
        "BUSY_PAIRS": 1_000,
        "PAIRS_AT_ONCE": 500,
    }.items():
        monkeypatch.setattr(f"tickloom.llm.line_dedup.{name}", size)
    rng = Random(percent)
    originals = [
        generate_words(rng, length, 600)
        for length in (1, 2, 4, 5, 9, 10, 20, 40, 41, 120, 900)
    ]

    def generate_line():
        words = (
            rng.choice(originals)
            if rng.random() < 0.7
            else generate_words(rng, rng.randrange(12), 30)
        )
        return " ".join(edited(rng, words, rng.randrange(2 + len(words) // 2), 600))

    docs, texts = make_messy_docs_df(
        spark,
        [
            "\n".join(generate_line() for _ in range(rng.randrange(12)))
            for _ in range(150)
        ],
    )
    assert collect_by_id(
        remove_repeated_lines(docs, percent, **options)
    ) == reference_line_dedup(texts, percent)


def test_prefix_length_and_positional_filters_apply_when_all_tokens_are_hot():
    words = [f"w{i}" for i in range(200)]
    rarity = np.zeros(SLOTS, np.uint8)
    rarity[_token_slots(_TokenSets.of(pa.array(words)).tokens)] = range(1, 201)

    def is_candidate_pair(*lines):
        batch = pa.record_batch({"text": [" ".join(line) for line in lines]})
        postings = pa.Table.from_batches(
            _filter_bucket(80, [_prefix_postings(batch, rarity, 0, 80, 1)])
        )
        return len(postings["signature"].unique()) < len(postings)

    line = words[20:60]
    assert is_candidate_pair(line, words[20:58]) and is_candidate_pair(
        line, words[24:64]
    )
    # Pruned, in order, by the prefix (no shared token), length (too long) and positional (too little overlap left) filters.
    assert (
        not is_candidate_pair(line, words[29:69])
        and not is_candidate_pair(line, words[20:120])
        and not is_candidate_pair(line, words[28:74])
    )


def test_removes_line_only_if_it_matches_an_earlier_line(spark):
    # The first two non-empty lines each match "E d c b a a" exactly at the threshold, but do not match each other.
    actual = collect_by_id(
        remove_repeated_lines(
            make_docs_df(spark, ["a b c d\n\nb c d e", "\nE d c b a a\nother"])
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(2)] == [
        "a b c d\n\nb c d e",
        "\nother",
    ]


def test_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).collect() == []
