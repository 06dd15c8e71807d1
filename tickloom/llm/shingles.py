"""Compute per-document shingle sets and the corpus-wide document frequency of each shingle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    find,
    flatten_binary,
    ranges,
    find_run_offsets,
    slice_text_batches,
)
from tickloom.llm.corpus import materialize
from tickloom.llm.parcels import Batches, map_buckets, parcel_schema, parcels
from tickloom.llm.words import WordSpans, hash_ngrams, mix, sorted_unique_per_group

BUCKET_SHINGLES = 1_500_000
# Number of most frequent shingles whose counts are sent to every task, so that hot keys do not skew a single bucket.
HOT_SHINGLES = 32_768
SLICE_BYTES = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and offsets of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle of all its words; a text with no words produces none.
    """
    words = WordSpans.of(texts, lower=True)
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.identities(), np.repeat(words.bounds[1:], pad_lengths), 0)
    counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
    shingles = hash_ngrams(padded, width)[
        ranges(lengths_to_offsets(words.counts + pad_lengths)[:-1], counts)
    ]
    return sorted_unique_per_group(shingles, lengths_to_offsets(counts))


def document_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Hash-partition document IDs evenly across the given number of buckets."""
    return (mix(doc_ids.view(np.uint64)) % np.uint64(buckets)).view(np.int64)


def find_repeated_shingles(
    docs: DataFrame, width: int, buckets: int, hot_shingles: int = HOT_SHINGLES
) -> DataFrame:
    """Return shingles that occur in multiple documents, as parcels of ``doc_ids``, ``tokens`` and ``counts``.

    Records are partitioned by ``document_bucket``; aim for ``BUCKET_SHINGLES`` shingles per bucket. A token packs a
    shingle's bucket ID with 32 more bits of its fingerprint, which halves the shuffle size. The few shingles whose
    tokens collide share a count, so counts can be overestimated but never underestimated, and are consistent across
    documents.
    """

    def extract_tokens(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], width)
            bucket = (shingles >> 32) * np.uint64(buckets) >> 32
            tokens = (bucket << 32 | shingles & 0xFFFFFFFF).view(np.int64)
            yield tokens, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))

    def compute_partial_counts(batches: Batches) -> Batches:
        for tokens, _ in extract_tokens(batches):
            tokens, counts = np.unique(tokens, return_counts=True)
            yield _token_parcels(tokens >> 32, tokens, counts)

    schema = parcel_schema("high", "low", "values")
    partial_counts = docs.mapInArrow(compute_partial_counts, schema)
    counts = materialize(
        map_buckets(
            partial_counts, _sum_bucket, "token long, count long", buckets=buckets
        )
    )
    hot_table = (
        counts.orderBy(F.desc("count"), "token")
        .limit(hot_shingles)
        .toArrow()
        .sort_by("token")
    )
    hot_tokens = hot_table["token"].to_numpy()
    hot_counts = hot_table["count"].to_numpy()

    def emit_counts(batches: Batches) -> Batches:
        for batch in batches:
            tokens = batch["token"].to_numpy()
            yield _token_parcels(tokens >> 32, tokens, batch["count"].to_numpy())

    def emit_probes(batches: Batches) -> Batches:
        hot_lookup = _TokenTable(hot_tokens, hot_counts)
        for tokens, doc_ids in extract_tokens(batches):
            target_buckets, (hot_indices, _) = tokens >> 32, hot_lookup.look_up(tokens)
            target_buckets[hot_indices] = document_bucket(doc_ids[hot_indices], buckets)
            yield _token_parcels(target_buckets, tokens, doc_ids)

    def join(bucket: Batches) -> Batches:
        count_chunks = [(hot_tokens, hot_counts)]
        table = None
        for batch in bucket:
            count_chunks.append(_read_tokens(batch.filter(pc.invert(batch["asks"]))))
            if len(probes := batch.filter(batch["asks"])):
                table = table or _TokenTable(*map(np.concatenate, zip(*count_chunks)))
                tokens, doc_ids = _read_tokens(probes)
                hits, hit_counts = table.look_up(tokens)
                doc_ids, tokens = doc_ids[hits], tokens[hits]
                yield parcels(
                    document_bucket(doc_ids, buckets),
                    doc_ids=doc_ids,
                    tokens=tokens,
                    counts=hit_counts,
                )

    build_df = counts.mapInArrow(emit_counts, schema).withColumn("asks", F.lit(False))
    probe_df = docs.mapInArrow(emit_probes, schema).withColumn("asks", F.lit(True))
    return map_buckets(
        build_df.union(probe_df),
        join,
        parcel_schema("doc_ids", "tokens", "counts"),
        ["asks"],
        buckets,
    )


def _token_parcels(
    buckets: np.ndarray, tokens: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return parcels(
        buckets,
        high=(tokens >> 32).astype(np.uint32),
        low=tokens.astype(np.uint32),
        values=values,
    )


def _read_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    high, low = (
        flatten_binary(batch[column], np.uint32)[0] for column in ("high", "low")
    )
    return (
        high.astype(np.int64) << 32 | low,
        flatten_binary(batch["values"], np.int64)[0],
    )


def _sum_bucket(bucket: Batches) -> Batches:
    tokens = counts = np.empty(0, np.int64)
    for batch in bucket:
        tokens, counts = map(np.concatenate, zip((tokens, counts), _read_tokens(batch)))
        # Tokens in a bucket differ only in their low 32 bits, so the sort key has 32 bits left for the original index.
        order = np.sort(tokens << 32 | np.arange(len(tokens))) & 0xFFFFFFFF
        starts = find_run_offsets(tokens[order])[:-1]
        tokens = tokens[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    yield pa.record_batch({"token": tokens[counts > 1], "count": counts[counts > 1]})


class _TokenTable:
    """Token-to-count lookup table with a bitmap prefilter that skips the binary search for most missing tokens."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        order = np.argsort(tokens)
        self.tokens = tokens[order]
        self.counts = counts[order]
        self.mask = (16 << len(tokens).bit_length()) - 1
        self.flags = np.zeros(self.mask + 1, bool)
        self.flags[tokens & self.mask] = True

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the input tokens found in the table, and their counts."""
        candidates = np.flatnonzero(self.flags[tokens & self.mask])
        hits, positions = find(self.tokens, tokens[candidates])
        return candidates[hits], self.counts[positions]
