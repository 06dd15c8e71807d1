from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
)
from tickloom.functions.arrow import create_local_df
from tickloom.llm.byte_network import FILTER_WIDTH, ByteNetwork, Chunks
from tickloom.llm.quality import (
    fit_classifier,
    filter_high_quality,
    load_classifier,
    save_classifier,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"


def sample(rng, high_quality, length=80):
    # Low-quality texts are deliberately corrupted.
    return " ".join(
        word if high_quality else f"{word.upper()}!!"
        for word in generate_words(rng, length)
    )


@pytest.fixture(scope="module")
def network(spark):
    rng = Random(0)
    docs = make_docs_df(spark, [sample(rng, doc_id % 2) for doc_id in range(100)])
    invalid_labels = [(0, 1), (1, None), (2, 7), (None, 1), (1_000, 0)]
    labels = create_local_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(100)] + invalid_labels,
        LABELS_SCHEMA,
    )
    return fit_classifier(docs, labels, max_documents=60, steps=100)


@pytest.mark.parametrize("length", [6, 255, 256, 257, 507, 508, 3_000])
def test_chunks_cover_every_convolution_window(length):
    text = (
        np.random.default_rng(length)
        .integers(33, 127, length)
        .astype(np.uint8)
        .tobytes()
    )
    chunks = Chunks.of(pa.array(["before", text.decode(), "after"]))
    text_chunks = [
        row.tobytes() for row in chunks.rows[chunks.bounds[1] : chunks.bounds[2]]
    ]
    for start in range(length - FILTER_WIDTH + 1):
        assert any(text[start : start + FILTER_WIDTH] in chunk for chunk in text_chunks)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in ByteNetwork.untrained(rng).weights.items()
    }
    model = ByteNetwork(
        {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    chunks = Chunks.of(pa.array([sample(Random(0), True), "ho ho ho ho ho ho", ""]))
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        probabilities = ByteNetwork(
            model.weights | {name: model.weights[name] + delta}
        ).probabilities(chunks)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = model.gradients(chunks, labels)
    for name, shape in shapes.items():
        delta = rng.normal(0, 1e-7, shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradients[name] * delta).sum(), rel=1e-4
        )


def reference_probability(weights, data):
    chunk_logits = []
    for start in [*range(0, len(data) - 256, 251), max(len(data) - 256, 0)]:
        chunk = data[start : start + 256].ljust(256, b"\xff")
        repeat_flags = [
            end >= 23 and chunk[end - 3 : end + 1] in chunk[end - 23 : end]
            for end in range(256)
        ]
        embedded = [
            weights["embedding"][byte] + is_repeat * weights["echo"]
            for byte, is_repeat in zip(chunk, repeat_flags)
        ]
        pooled = np.max(
            [
                weights["filters"] @ np.concatenate(embedded[pos : pos + 6])
                for pos in range(251)
            ],
            axis=0,
        )
        hidden = np.maximum(
            (pooled + weights["filter_bias"]) @ weights["hidden"]
            + weights["hidden_bias"],
            0,
        )
        chunk_logits.append(hidden @ weights["output"])
    return 1 / (1 + np.exp(-np.mean(chunk_logits) - weights["output_bias"][0]))


def test_scores_match_reference_forward_pass(network):
    texts = [
        "é",
        "ho " * 99,
        sample(Random(3), True, 400),
        sample(Random(3), True, 30) + sample(Random(4), False, 30),
    ]
    expected = [reference_probability(network.weights, text.encode()) for text in texts]
    assert network.probabilities(Chunks.of(pa.array(texts))) == pytest.approx(
        expected, rel=1e-3
    )


def test_max_bytes_samples_fewer_texts_without_truncating(spark, monkeypatch):
    monkeypatch.setattr(
        "tickloom.llm.quality.train", lambda chunks, *_: np.diff(chunks.bounds).tolist()
    )
    labels = create_local_df(spark, [(doc_id, 1) for doc_id in range(6)], LABELS_SCHEMA)
    assert (
        fit_classifier(
            make_docs_df(spark, ["x" * 25_100] * 5 + ["x" * 90_000]),
            labels,
            max_bytes=80_000,
        )
        == [100] * 3
    )


def test_score_uses_full_text(spark, network):
    rng = Random(1)
    prefix = sample(rng, True, 2_000)
    good_text = sample(rng, True, 20_000)
    bad_text = sample(rng, False, 20_000)
    scores = collect_by_id(
        score_quality(
            make_docs_df(spark, [prefix + good_text, prefix + bad_text]), network
        )
    )
    assert (scores[0]["predicted"], scores[1]["predicted"]) == (1, 0)


def test_scores_depend_only_on_text_for_messy_input(spark, network):
    good_text = sample(Random(2), True)
    bad_text = sample(Random(2), False)
    docs, texts = make_messy_docs_df(spark, [good_text, bad_text, good_text])
    scores = collect_by_id(score_quality(docs, network))
    expected = network.probabilities(Chunks.of(pa.array(texts.values()))) * list(
        map(bool, texts.values())
    )
    assert [scores[doc_id]["score"] for doc_id in texts] == pytest.approx(
        expected.tolist()
    )
    assert (
        0
        <= expected.min()
        <= expected[1]
        < 0.5
        < expected[0]
        == expected[2]
        <= expected.max()
        <= 1
    )

    filtered_df = filter_high_quality(docs, network)
    assert filtered_df.columns == docs.columns
    assert collect_by_id(filtered_df).keys() == {
        doc_id for doc_id, row in scores.items() if row["predicted"]
    }


def test_classifier_save_load_round_trip(spark, network, tmp_path):
    save_classifier(spark, network, str(tmp_path / "network.json"))
    np.testing.assert_equal(
        load_classifier(spark, str(tmp_path / "network.json")).weights, network.weights
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_docs_df(spark, ["some text", None])
    scores = score_quality(
        docs, fit_classifier(docs, create_local_df(spark, [], LABELS_SCHEMA))
    )
    assert [(row.score, row.predicted) for row in scores.collect()] == [(0.5, 1)] * 2


def test_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    assert (
        score_quality(
            empty_df,
            fit_classifier(empty_df, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)),
        ).collect()
        == []
    )
