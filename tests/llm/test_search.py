import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_messy_docs_df,
    generate_words,
    make_docs_df,
    split_words,
)
from tickloom.llm import search
from tickloom.llm.inverted_index import ARRAY_DTYPES, Shard, build_index
from tickloom.llm.search import top_k
from tickloom.llm.wand import Bm25, QueryBatch
from tickloom.llm.words import WordSpans


def reference_search(queries, texts, k):
    term_freqs = {
        doc_id: Counter(split_words(text, lower=True)) for doc_id, text in texts.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def compute_bm25(terms, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idfs = {
            term: math.log(
                1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        return math.fsum(
            idf * tf[term] * 2.2 / (tf[term] + length_norm)
            for term, idf in idfs.items()
        )

    for query_id, query in sorted(queries.items()):
        terms = set(split_words(query, lower=True))
        matches_by_doc = {
            doc_id: terms & tf.keys() for doc_id, tf in term_freqs.items()
        }
        ranked = sorted(
            (-compute_bm25(matches, term_freqs[doc_id]), doc_id)
            for doc_id, matches in matches_by_doc.items()
            if matches
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        )


def assert_hits(actual, expected):
    actual, expected = sorted(actual.collect()), list(expected)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-6
    )


def test_hits_match_brute_force_across_shards_and_query_groups(spark):
    rng = Random(0)
    texts = [" ".join(generate_words(rng, rng.randrange(1, 80))) for _ in range(250)]
    docs, texts = make_messy_docs_df(spark, texts + [texts[0].upper()] * 15)
    assert_hits(
        top_k(docs, build_index(docs, shard_documents=20), 7, group_terms=4_000),
        reference_search(texts, texts, 7),
    )


def test_shards_are_read_individually_without_shuffle(spark, monkeypatch, capsys):
    rng = Random(2)
    texts = {doc_id: " ".join(generate_words(rng, 30)) for doc_id in range(60)}
    docs = make_docs_df(spark, texts).coalesce(1)
    index = build_index(docs, shard_documents=4)
    assert len(index.inputFiles()) == index.count() > 10
    monkeypatch.setattr(search, "BATCH_QUERIES", 7)
    hits = top_k.__wrapped__(docs, index, 3, group_terms=600)
    hits.explain()
    plan = capsys.readouterr().out.partition("CartesianProduct")[2]
    assert plan and "Exchange" not in plan[: plan.index("FileScan")]
    assert_hits(hits, reference_search(texts, texts, 3))


def test_shard_round_trips_and_compresses_to_under_half_size(spark):
    rng = Random(3)
    texts = {doc_id: " ".join(generate_words(rng, 200)) for doc_id in range(300)}
    (batch,) = (
        build_index(make_docs_df(spark, texts).coalesce(1)).toArrow().to_batches()
    )
    actual = Shard.read(batch, 0)
    expected = Shard.of(
        pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    )
    assert all(
        np.array_equal(getattr(actual, name), getattr(expected, name))
        for name in ARRAY_DTYPES
    )
    assert 2 * sum(len(batch[name][0].as_py()) for name in ARRAY_DTYPES) < sum(
        getattr(actual, name).nbytes for name in ARRAY_DTYPES
    )


def test_index_supports_appending_new_shards(spark):
    old_texts = {0: "a b", 1: "b c c"}
    new_texts = {2: "a a d", 3: ""}
    queries = {7: "A c unknown", 8: "unknown"}
    index = build_index(make_docs_df(spark, old_texts)).union(
        build_index(make_docs_df(spark, new_texts))
    )
    assert_hits(
        top_k(make_docs_df(spark, queries), index),
        reference_search(queries, old_texts | new_texts, 10),
    )


def test_block_skipping_preserves_top_k_hits():
    rng = Random(1)
    texts = {
        doc_id: " ".join(generate_words(rng, rng.randrange(5, 60), 300))
        for doc_id in range(2_000)
    }
    queries = {
        query_id: " ".join(sorted(set(generate_words(rng, 4, 300))))
        for query_id in range(20)
    }
    shard = Shard.of(
        pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    )
    bm25 = Bm25(len(texts), shard.lengths.mean(), 1.2, 0.75)
    words = WordSpans.of(pa.array(queries.values()))
    terms = words.identities().view(np.int64)
    batch = QueryBatch(
        terms,
        bm25.rarity(shard.list_lengths[shard.terms.searchsorted(terms)]),
        words.bounds,
        3,
    )
    batch.search(shard, bm25.saturation(shard), block=16)
    assert batch.results()[1].tolist() == [
        hit[2] for hit in reference_search(queries, texts, 3)
    ]
    assert batch.blocks_skipped > batch.blocks_scored


def test_empty_index_or_queries_return_no_hits(spark):
    empty_df = make_docs_df(spark, [])
    single_doc_df = make_docs_df(spark, ["word"])
    assert top_k(single_doc_df, build_index(empty_df)).collect() == []
    assert top_k(empty_df, build_index(single_doc_df)).collect() == []
    assert (
        top_k(single_doc_df, build_index(make_docs_df(spark, [None, " "]))).collect()
        == []
    )
