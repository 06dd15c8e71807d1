"""Unsupervised topic clustering using spherical k-means on term vectors (Dhillon and Modha, 2001).

A term is a run of letters and digits. Each document's terms are TF-IDF weighted and reduced to a short integer vector
by signed feature hashing. Sums and dot products of these vectors are exact, so topic assignments do not depend on
how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrow import key_schema
from tickloom.llm.arrays import (
    to_binary_column,
    find_true_run_edges,
    flatten_binary,
    offsets_to_segment_ids,
    slice_text_batches,
)
from tickloom.llm.corpus import materialize, staged, texts
from tickloom.llm.parcels import Batches
from tickloom.llm.words import WordSpans

# Terms are counted in hash buckets. Frequent terms dominate their bucket; rare terms that collide are still rare.
HASH_BITS = 18
NUM_BUCKETS = 1 << HASH_BITS
VECTOR_DIM = 512
# With these norms, the dot product of a vector and a centroid stays below 2**24 and is exact in float32.
VECTOR_LENGTH, CENTRE_LENGTH = 127, 1 << 15
# Centroid initialization: approximate sample size, clusters per topic before merging, and k-means iterations.
SEED_DOCUMENTS = 4_096
SEEDS_PER_TOPIC = 8
SEED_STEPS = 8
# Full-corpus iterations stop once a centroid update improves total similarity by less than this fraction.
MIN_GAIN, MAX_PASSES = 0.005, 10
IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@staged
def assign_topics(docs: DataFrame, count: int = 8, *carried: str | Column) -> DataFrame:
    """Return ``doc_id``, the ``carried`` columns, ``n_words`` and a ``topic`` in ``[0, count)`` per document.

    Term frequencies and centroids are computed over all documents without truncation; sampling is only used to
    initialize the centroids. Each document is assigned to the nearest centroid, with ties going to the lowest index.
    The topic is null if the document shares no term with any other, e.g. for null or empty text. Rows with a null id are
    dropped, rows sharing an id count as one document, and other columns are ignored. Empty input produces empty output.
    """
    if count < 1:
        raise ValueError("There must be one topic at least")
    corpus = texts(docs, *carried)
    base_schema = f"{key_schema(corpus, corpus.drop('text').columns)}, n_words long"
    totals = _sum_across_partitions(
        corpus.select("text"), _count_document_frequencies, NUM_BUCKETS + 1
    )
    doc_freqs, n_docs = totals[:-1], int(totals[-1])
    idf = np.float32(np.log((n_docs + 1) / np.maximum(doc_freqs, 1)) * (doc_freqs > 1))

    def vectorize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            packed = to_binary_column(
                term_vectors(batch["text"], idf).ravel(),
                VECTOR_DIM * np.arange(len(batch) + 1),
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(WordSpans.of(batch["text"]).counts)
            )
            yield with_counts.append_column("vector", packed)

    vectors = materialize(corpus.mapInArrow(vectorize, f"{base_schema}, vector binary"))
    centroids = refine_centroids(
        vectors, init_centroids(_sample(vectors, n_docs), count)
    )

    def predict_topics(batches: Batches) -> Batches:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            topics = pa.array(
                _assign_clusters(matrix, centroids),
                pa.int32(),
                mask=~matrix.any(axis=1),
            )
            yield batch.drop_columns("vector").append_column("topic", topics)

    return vectors.mapInArrow(predict_topics, f"{base_schema}, topic int")


def _count_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and term frequency for each distinct term of each text."""
    data, offsets = flatten_binary(pc.ascii_lower(column))
    starts, ends = find_true_run_edges(IS_TERM_BYTE.take(data), offsets)
    terms = WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
    buckets = (terms.hashes() >> 64 - HASH_BITS).view(np.int64)
    pairs, counts = np.unique(
        offsets_to_segment_ids(terms.bounds) << HASH_BITS | buckets, return_counts=True
    )
    return pairs >> HASH_BITS, pairs & NUM_BUCKETS - 1, counts


def _count_document_frequencies(batches: Batches) -> Iterator[np.ndarray]:
    """Yield each batch's document frequency per bucket, with its document count appended."""
    for batch in slice_text_batches(batches):
        yield np.append(
            np.bincount(_count_terms(batch["text"])[1], minlength=NUM_BUCKETS),
            len(batch),
        )


def term_vectors(column: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return one vector per text. Each term adds ``(1 + ln tf) * idf``, with index and sign set by its hash bucket."""
    row_ids, buckets, term_freqs = _count_terms(column)
    weights = (
        (1 + np.log(term_freqs)) * idf[buckets] * np.where(buckets & VECTOR_DIM, -1, 1)
    )
    sums = np.bincount(
        row_ids * VECTOR_DIM + buckets % VECTOR_DIM, weights, len(column) * VECTOR_DIM
    )
    return _scale_to_norm(sums.reshape(-1, VECTOR_DIM), VECTOR_LENGTH).astype(np.int8)


def init_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Compute up to ``count`` initial centroids from a randomly ordered sample of vectors.

    With one seed per topic, some topics would get two seeds and others none. Instead, start with several per topic
    and repeatedly merge the two clusters with the lowest merge cost until at most ``count`` remain.
    """
    if not len(sample):
        return np.zeros((1, VECTOR_DIM), np.float32)
    sums = sample[: count * SEEDS_PER_TOPIC]
    for _ in range(SEED_STEPS):
        sums = _sum_by_cluster(sample, _scale_to_norm(sums, CENTRE_LENGTH))
    sums = sums[sums.any(axis=1)]
    while len(sums) > count:
        gram = sums @ sums.T
        sq_norms = gram.diagonal()
        merge_costs = np.add.outer(sq_norms**0.5, sq_norms**0.5) - np.sqrt(
            np.add.outer(sq_norms, sq_norms) + 2 * gram
        )
        np.fill_diagonal(merge_costs, np.inf)
        target, source = divmod(merge_costs.argmin(), len(sums))
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
    return _scale_to_norm(sums, CENTRE_LENGTH)


def refine_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Update each centroid to the mean direction of its assigned vectors, until convergence or ``MAX_PASSES``."""
    for _ in range(MAX_PASSES):
        sums = _sum_by_centroid(vectors, centroids)
        old_similarity = (sums * centroids).sum() / CENTRE_LENGTH
        new_similarity = np.linalg.norm(sums, axis=1).sum()
        centroids = np.where(
            sums.any(axis=1, keepdims=True),
            _scale_to_norm(sums, CENTRE_LENGTH),
            centroids,
        )
        if new_similarity - old_similarity <= MIN_GAIN * new_similarity:
            break
    return centroids


def _sum_by_centroid(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_cluster_sums(batches: Batches) -> Iterator[np.ndarray]:
        return (
            _sum_by_cluster(_to_matrix(batch["vector"]), centroids).ravel()
            for batch in batches
        )

    return _sum_across_partitions(
        vectors.select("vector"), compute_cluster_sums, centroids.size
    ).reshape(centroids.shape)


def _sum_across_partitions(
    df: DataFrame, map_fn: Callable[[Batches], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the integer arrays of length ``size`` that ``map_fn`` yields. Each task emits a single partial sum."""

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(map_fn(batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"place": indices, "amount": partial_sum[indices]})

    sums = (
        df.mapInArrow(sum_partition, "place long, amount long")
        .groupBy("place")
        .agg(F.sum("amount"))
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _sample(vectors: DataFrame, n_docs: int) -> np.ndarray:
    hashed = vectors.select(F.xxhash64("doc_id").alias("lot"), "vector")
    sampled = (
        hashed.filter(f"pmod(lot, {max(n_docs, 1)}) < {SEED_DOCUMENTS}")
        .toArrow()
        .sort_by("lot")
    )
    matrix = _to_matrix(sampled["vector"].combine_chunks())
    return matrix[matrix.any(axis=1)]


def _to_matrix(column: pa.Array) -> np.ndarray:
    return flatten_binary(column, np.int8)[0].reshape(-1, VECTOR_DIM)


def _scale_to_norm(vectors: np.ndarray, target_norm: int) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.float32(np.rint(vectors * (target_norm / np.where(norms > 0, norms, 1))))


def _assign_clusters(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.float32) @ centroids.T).argmax(axis=1)


def _sum_by_cluster(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = _assign_clusters(vectors, centroids)
    return np.array(
        [
            vectors[labels == cluster].sum(axis=0, dtype=np.int64)
            for cluster in range(len(centroids))
        ]
    )
