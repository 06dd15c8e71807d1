"""Tests for PII detection and redaction. All personal data is synthetic."""

import itertools
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id, make_messy_docs_df, make_docs_df
from tickloom.llm.pii import (
    find_personal_data,
    fit_tagger,
    find_pattern_spans,
    redacted,
    predict_spans,
)
from tickloom.llm.pii_examples import synthetic_examples
from tickloom.llm.pii_features import ATTRIBUTES, Tokens, _token_attributes
from tickloom.llm.semi_markov import Lattice, SemiMarkovField


@pytest.fixture(scope="module")
def field():
    return fit_tagger()


def reference_pattern_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pattern_spans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    parts = [
        *"a_é@..-+ (0٣",
        "a.b",
        "@c.d",
        "1.",
        "0025.",
        "256",
        "4111",
        "111 ",
        "+49",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        assert list(find_pattern_spans(text)) == (
            expected := reference_pattern_spans(text)
        ), text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert len(seen_kinds) == 4


def segmentations(start, n_tokens, max_span_length, n_kinds):
    if start == n_tokens:
        yield []
        return
    yield from segmentations(start + 1, n_tokens, max_span_length, n_kinds)
    for end, kind in itertools.product(
        range(start + 1, min(start + max_span_length, n_tokens) + 1), range(n_kinds)
    ):
        yield from (
            [(start, end, kind), *rest]
            for rest in segmentations(end, n_tokens, max_span_length, n_kinds)
        )


@pytest.mark.parametrize("seed", range(12))
def test_dynamic_programming_matches_brute_force_segmentation(seed):
    rng = np.random.default_rng(seed)
    spans = [
        (start, end)
        for start in range(6)
        for end in range(start + 1, min(start + 3, 6) + 1)
    ]
    starts, ends = np.array(spans).T
    lattice = Lattice(starts, ends - starts - 1, np.arange(len(spans))[:, None])
    model = SemiMarkovField(
        rng.normal(5, 2, (len(spans), 2)).astype(np.float32), rng.normal(0, 2, (2, 2))
    )
    scores = model.scores(lattice).astype(float)

    def count_features(segments):
        span_counts = np.zeros_like(scores)
        transition_counts = np.zeros((2, 2))
        for start, end, kind in segments:
            span_counts[spans.index((start, end)), kind] = 1
        for previous, current in itertools.pairwise(segments):
            transition_counts[previous[2], current[2]] += previous[1] == current[0]
        return span_counts, transition_counts

    all_segmentations = list(segmentations(0, 6, 3, 2))
    span_counts, transition_counts = map(
        np.array, zip(*map(count_features, all_segmentations))
    )
    total_scores = (span_counts * scores).sum(axis=(1, 2)) + (
        transition_counts * model.transitions
    ).sum(axis=(1, 2))
    assert model.best_segments([lattice]) == all_segmentations[total_scores.argmax()]
    for actual, counts in zip(
        model.expectations(lattice, np.array([0, 6])), (span_counts, transition_counts)
    ):
        assert actual == pytest.approx(
            np.average(counts, axis=0, weights=np.exp(total_scores))
        )


def test_tokens_and_attributes_match_regex_tokenization():
    rng = Random(0)
    parts = [*"aaaéZÉǅ7٣日😀_.@ \n\t\x85²", "at", "Mr", "DOB", "dot", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3_000)]
    tokens = Tokens.of(texts)
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        matches = list(re.finditer(r"[^\W_]+|\n|\S", text))
        for prev_match, match, position in zip(
            [None, *matches], matches, range(end - len(matches), end)
        ):
            actual = [
                tokens.attributes[name][tokens.types[position]]
                for name in [*ATTRIBUTES, "spaced"]
            ]
            assert actual == [
                *_token_attributes(match[0]),
                not prev_match or prev_match.end() < match.start(),
            ]
        assert [*zip(tokens.starts[start + 3 : end], tokens.ends[start + 3 : end])] == [
            m.span() for m in matches
        ]


@pytest.mark.parametrize("noise", [0, 0.8], ids=["trained", "erratic"])
def test_pruned_decoding_matches_full_lattice_decoding(field, monkeypatch, noise):
    monkeypatch.setattr("tickloom.llm.pii_features.TOKENS_AT_ONCE", 1_000)
    weights = field.weights + np.random.default_rng(0).normal(
        noise / 2, noise, field.weights.shape
    ).astype(np.float32)
    model = SemiMarkovField(weights, field.transitions)
    texts = [text for text, _ in synthetic_examples(300, seed=2)]
    tokens = Tokens.of(["".join(texts[:200]), "", *texts[200:]])
    assert (
        model.best_segments(tokens.promising(model))
        == model.best_segments([tokens.lattice()])
        != []
    )


def test_tagger_learns_to_detect_names_without_context_cues():
    examples = [
        ("we met Gina Olsen later on", [("name", 7, 17)]),
        ("Then we left. Nobody came", []),
    ] * 400
    text = "some filler " * 1_000 + "and then Karl Berg came"
    assert predict_spans(fit_tagger(examples), [text]) == [
        [("name", len(text) - 14, len(text) - 5)]
    ]


def test_word_at_in_prose_is_not_tagged_as_email(field):
    rng = Random(3)
    words = ["at", "At", "the", "house", "stood", "Then", "again,", "door.", "end.\n"]
    assert not any(
        predict_spans(field, [" ".join(rng.choices(words, k=500)) for _ in range(200)])
    )


def test_exact_match_precision_and_recall_on_held_out_examples(field):
    texts, entities = zip(*synthetic_examples(1_500, seed=1))
    predictions = predict_spans(field, texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, entities)
    )
    assert true_positives > 0.97 * sum(
        map(len, entities)
    ) and true_positives > 0.97 * sum(map(len, predictions))


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, field):
    pii_text = (
        "😀 Write to jo@example.org or jo [at] example [dot] org, call (555) 010-4477, or ask Dr. Erika Muster "
        "at 12 Sample Street, born on 1980-02-29. Card 4111 1111 1111 1111 was used from 192.0.2.1."
    )
    clean_text = "Version 2.0 costs $1,299.50 since 2021-05-04 at 10:30:00. Order 1234567890123456 has 3 parts."
    clean_text += " The Main Road."
    docs, texts = make_messy_docs_df(
        spark,
        [pii_text, clean_text, "filler " * 30_000 + "555-010-4477", "1 2, " * 5_000],
    )
    actual = collect_by_id(find_personal_data(docs, field))
    detections = [
        [
            (span["kind"], text[span["start"] : span["end"]], span["by_pattern"])
            for span in actual[doc_id]["spans"]
        ]
        for doc_id, text in texts.items()
    ]
    assert detections[0] == [
        ("email", "jo@example.org", True),
        ("email", "jo [at] example [dot] org", False),
        ("phone", "(555) 010-4477", False),
        ("name", "Erika Muster", False),
        ("address", "12 Sample Street", False),
        ("birth_date", "1980-02-29", False),
        ("card", "4111 1111 1111 1111", True),
        ("ip", "192.0.2.1", True),
    ]
    assert detections[1:] == [
        [],
        [("phone", "555-010-4477", False)],
        *[[]] * (len(texts) - 3),
    ]


def test_redaction_handles_overlapping_spans(spark, field):
    docs = make_docs_df(spark, ["é +192.168.100.200 or jo@example.org!", "nothing"])
    tagged_df = docs.join(find_personal_data(docs, field), "doc_id").orderBy("doc_id")
    assert [
        text
        for (text,) in tagged_df.select(
            redacted(F.col("text"), F.col("spans"))
        ).collect()
    ] == [
        "é [phone][ip] or [email]!",
        "nothing",
    ]


def test_redaction_handles_null_empty_and_very_long_texts(spark):
    # The email address is synthetic.
    line, n_lines = "é jo@example.org\n", 100_000
    span_sql = f"struct('email' AS kind, line * {len(line)} + 2 AS start, (line + 1) * {len(line)} - 1 AS end)"
    spans = F.expr(
        f"if(doc_id < 2, transform(sequence(0, {n_lines - 1}), line -> {span_sql}), null)"
    )
    docs = make_docs_df(spark, [line * n_lines, None, "", line])
    actual = collect_by_id(
        docs.select("doc_id", redacted(docs["text"], spans).alias("text"))
    )
    assert [actual[doc_id]["text"] for doc_id in range(4)] == [
        "é [email]\n" * n_lines,
        None,
        "",
        line,
    ]


def test_rejects_training_spans_not_aligned_to_token_boundaries():
    with pytest.raises(ValueError, match="tokens"):
        fit_tagger([("Erika Muster", [("name", 1, 5)])])


def test_empty_input(spark, field):
    assert find_personal_data(make_docs_df(spark, []), field).collect() == []
