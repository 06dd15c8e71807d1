from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_messy_docs_df,
    generate_words,
    make_docs_df,
    split_words,
)
from tickloom.functions.arrow import create_local_df
from tickloom.llm.topics import (
    CENTRE_LENGTH,
    VECTOR_DIM,
    assign_topics,
    refine_centroids,
)


def make_topic_corpus(topic_sizes):
    """Return synthetic texts and their topic labels. In each text, 40% of the words are topic-specific."""
    rng = Random(0)
    labels = [topic for topic, size in enumerate(topic_sizes) for _ in range(size)]
    words_per_doc = [
        [
            *generate_words(rng, 120),
            *(f"s{topic}{word}," for word in generate_words(rng, 80, 200)),
        ]
        for topic in labels
    ]
    return [" ".join(rng.sample(words, len(words))) for words in words_per_doc], labels


def collect_topics(docs, n_topics):
    return [
        row["topic"]
        for _, row in sorted(collect_by_id(assign_topics(docs, n_topics)).items())
    ]


def test_recovers_imbalanced_topics_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.topics.SEED_DOCUMENTS", 400)
    texts, labels = make_topic_corpus([400, 200, 150, 100, 100, 100, 80, 70])
    assignments = collect_topics(make_docs_df(spark, texts), 8)
    assert len(set(zip(labels, assignments))) == len(set(assignments)) == 8
    assert collect_topics(make_docs_df(spark, texts).repartition(3), 8) == assignments


def test_refine_centroids_matches_reference_k_means(spark, monkeypatch):
    monkeypatch.setattr("tickloom.llm.topics.MIN_GAIN", -1)
    monkeypatch.setattr("tickloom.llm.topics.MAX_PASSES", 3)
    vectors = np.zeros((300, VECTOR_DIM), np.int8)
    vectors[:, :4] = np.random.default_rng(0).integers(-60, 60, (300, 4))

    def compute_centroid(members):
        total = sum(member.astype(float) for member in members)
        return np.rint(total * CENTRE_LENGTH / np.sqrt(total @ total))

    centroids = initial_centroids = [
        compute_centroid([vector]) for vector in vectors[:5]
    ]
    for _ in range(3):
        assignments = [
            max(range(5), key=lambda cluster_id: centroids[cluster_id] @ vector)
            for vector in vectors
        ]
        centroids = [
            compute_centroid(vectors[np.equal(assignments, cluster_id)])
            for cluster_id in range(5)
        ]
    vectors_df = create_local_df(
        spark, [(vector.tobytes(),) for vector in vectors], "vector binary"
    )
    assert np.array_equal(
        refine_centroids(vectors_df, np.float32(initial_centroids)), centroids
    )


def test_handles_messy_input(spark):
    docs, texts = make_messy_docs_df(
        spark, ["Tea, with milk!", "milk WITH tea", "unshared"]
    )
    actual = collect_by_id(assign_topics(docs))
    assert {doc_id: row["n_words"] for doc_id, row in actual.items()} == {
        doc_id: len(split_words(texts[doc_id])) for doc_id in texts
    }
    (
        first_topic,
        second_topic,
        unique_word_topic,
        null_text_topic,
        empty_text_topic,
        *_,
    ) = (actual[doc_id]["topic"] for doc_id in texts)
    assert first_topic == second_topic and first_topic is not None
    assert unique_word_topic is null_text_topic is empty_text_topic is None


def test_identical_documents_empty_input_and_invalid_topic_count(spark):
    assert collect_topics(make_docs_df(spark, ["the same text"] * 40), 8) == [0] * 40
    assert collect_topics(make_docs_df(spark, []), 8) == []
    with pytest.raises(ValueError, match="one topic"):
        assign_topics(make_docs_df(spark, []), 0)
