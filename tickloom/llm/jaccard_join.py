"""Near-duplicate detection using an exact Jaccard join on word shingles, with prefix filtering on token combinations.

Shingles are ordered by document frequency and divided into three classes. Rare shingles are signatures on their own,
frequent ones are combined in pairs and very frequent ones in triples, so that a common phrase alone does not produce
a candidate pair. The prefix is extended until every match must share at least one signature (Wang et al., "Local
Similarity Search for Unstructured Text", 2016). Candidates are then verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    flatten_binary,
    to_list_column,
    ranges,
    find_run_offsets,
    slice_text_batches,
)
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import (
    count_partitions,
    materialize,
    staged,
    texts,
    shuffle_hash_join,
)
from tickloom.llm.parcels import Batches, map_buckets, parcel_schema, parcels
from tickloom.llm.set_links import (
    TILE_TOKENS,
    validate_percent,
    min_overlap,
    find_verified_links,
)
from tickloom.llm.shingles import (
    BUCKET_SHINGLES,
    document_bucket,
    find_repeated_shingles,
    shingle_sets,
)
from tickloom.llm.words import chain, mix, hash_sets

# Document frequency thresholds: shingles are indexed singly up to the first, in pairs up to the second, then in triples.
CLASS_LIMITS = (16, 1024)


@staged
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Two documents are linked if the Jaccard similarity of their shingle sets (see ``shingles.shingle_sets``) is at least
    ``percent`` percent. No links are missed, regardless of ``class_limits`` and ``tile_tokens``; shingles are compared
    by 64-bit fingerprints. Identical sets are deduplicated before the join.

    Texts are never truncated. A null, empty or blank text has no shingles and forms its own component. Null ids are
    dropped, duplicate ids count as one document, other columns are ignored, and empty input produces empty output.
    """
    validate_percent(percent)
    docs = texts(docs)

    def fingerprint_sets(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            columns = [batch["doc_id"], np.diff(offsets), *hash_sets(shingles, offsets)]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "key_a", "key_b"])

    def add_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            yield batch.drop_columns("text").append_column(
                "tokens", to_list_column(shingles.view(np.int64), offsets)
            )

    def with_tokens(candidates: DataFrame) -> DataFrame:
        candidate_docs = shuffle_hash_join(
            docs, candidates.withColumn("doc_id", F.col("id.minor"))
        ).drop("doc_id")
        return candidate_docs.mapInArrow(
            add_tokens, f"{candidates.schema.toDDL()}, tokens array<long>"
        )

    set_key_cols = ["n_shingles", "key_a", "key_b"]
    fingerprints = materialize(
        docs.mapInArrow(
            fingerprint_sets, "doc_id long, n_shingles long, key_a long, key_b long"
        )
    )
    distinct_sets = fingerprints.filter("n_shingles > 0").groupBy(set_key_cols)
    distinct_sets = materialize(
        distinct_sets.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    num_buckets = count_partitions(
        fingerprints.agg(F.sum("n_shingles")).first()[0], BUCKET_SHINGLES
    )
    postings = materialize(
        _build_postings(
            find_repeated_shingles(docs, shingle_words, num_buckets),
            distinct_sets,
            num_buckets,
            percent,
            class_limits,
        )
    )
    components = connected_components(
        find_verified_links(postings, with_tokens, percent, tile_tokens)
    )

    set_roots = components.selectExpr("node.minor AS first_id", "root.minor AS root")
    min_ids = materialize(
        set_roots.groupBy("root").agg(
            F.min(F.least("first_id", "root")).alias("smallest")
        )
    )
    labelled = fingerprints.join(distinct_sets, set_key_cols, "left").join(
        set_roots, "first_id", "left"
    )
    labelled = labelled.withColumn(
        "root", F.coalesce("root", "first_id", "doc_id")
    ).join(min_ids, "root", "left")
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("smallest", "root").alias("component_id")
    )


def _build_postings(
    repeated_shingles: DataFrame,
    distinct_sets: DataFrame,
    num_buckets: int,
    percent: int,
    class_limits: Sequence[int],
) -> DataFrame:
    """Build the signature postings for each distinct shingle set.

    A set's id starts with the proportion of its shingles that occur in no other set. Within a group of near duplicates,
    the most typical set therefore sorts first and becomes the representative.
    """

    def bucket_set_metadata(batches: Batches) -> Batches:
        for batch in batches:
            first_ids, sizes, copies = (
                batch[name].to_numpy() for name in ("first_id", "n_shingles", "copies")
            )
            yield parcels(
                document_bucket(first_ids, num_buckets),
                first_ids=first_ids,
                sizes=sizes,
                copies=copies,
            )

    def compute_signatures(bucket: Batches) -> Batches:
        batch = pa.concat_batches(list(bucket)).drop_columns("bucket")
        doc_ids, tokens, doc_freqs, first_ids, sizes, copies = (
            flatten_binary(column, np.int64)[0] for column in batch.columns
        )
        order = np.argsort(doc_ids)
        starts, ends = (
            np.searchsorted(doc_ids[order], first_ids, side)
            for side in ("left", "right")
        )
        signature_rows = []
        for i in np.flatnonzero(ends - starts >= min_overlap(sizes, percent)):
            token_indices = order[starts[i] : ends[i]]
            size = int(sizes[i])
            shared_indices = token_indices[doc_freqs[token_indices] > copies[i]]
            signatures = prefix_signatures(
                tokens[shared_indices],
                doc_freqs[shared_indices],
                size,
                percent,
                class_limits,
            )
            signature_rows.append(
                (1000 - 1000 * len(shared_indices) // size, first_ids[i], signatures)
            )
        if signature_rows:
            yield pa.record_batch(
                list(map(pa.array, zip(*signature_rows))),
                ["major", "minor", "signatures"],
            )

    set_metadata = distinct_sets.mapInArrow(
        bucket_set_metadata, parcel_schema("first_ids", "sizes", "copies")
    )
    combined = repeated_shingles.unionByName(set_metadata, allowMissingColumns=True)
    set_signatures = map_buckets(
        combined,
        compute_signatures,
        "major long, minor long, signatures array<long>",
        buckets=num_buckets,
    )
    return set_signatures.select(
        F.struct("major", "minor").alias("id"),
        F.explode("signatures").alias("signature"),
    )


def prefix_signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    size: int,
    percent: int,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> np.ndarray:
    """Compute signatures for a set of ``size`` tokens from those it shares with other sets and their document frequencies.

    Every match shares at least one signature. To limit combinations, each frequency class is hashed into groups and
    tokens are combined only within a group. The group count grows with the size of the smaller set in a pair, so
    signatures are generated for every group count that a smaller matching set could require.
    """
    min_coverage = len(tokens) - min_overlap(size, percent) + 1
    if min_coverage <= 0:
        return np.empty(0, np.int64)
    order = np.lexsort((tokens, doc_freqs))
    tokens = mix(tokens[order].view(np.uint64))
    arities = 1 + np.searchsorted(class_limits, doc_freqs[order])
    # In a group of arity k, up to k - 1 tokens can match without sharing a signature, so they add no coverage.
    slack_per_group = max(1, sum(range(len(class_limits) + 1)))

    def get_level(set_size: int) -> int:
        overlap = min_overlap(set_size, percent)
        return min(
            set_size - overlap + 1, (overlap - 1) // slack_per_group
        ).bit_length()

    signatures = []
    for level in range(get_level(min_overlap(size, percent)), get_level(size) + 1):
        if num_groups := (1 << level) >> 1:
            max_prefix_length = min_coverage + num_groups * slack_per_group
            signatures += _prefix_combinations(
                tokens[:max_prefix_length],
                arities[:max_prefix_length],
                num_groups,
                min_coverage,
            )
        else:
            signatures.append(tokens[:min_coverage])
    return np.unique(np.concatenate(signatures)).view(np.int64)


def _prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, num_groups: int, min_coverage: int
) -> list[np.ndarray]:
    """Return the token combinations of the shortest prefix that needs ``min_coverage`` removals to break them all."""
    group_ids = arities * num_groups + (tokens % np.uint64(num_groups)).astype(np.int64)
    order = np.argsort(group_ids, kind="stable")
    group_sizes = np.diff(find_run_offsets(group_ids[order]))
    rank_in_group = np.empty_like(order)
    rank_in_group[order] = ranges(np.zeros_like(group_sizes), group_sizes)
    order = order[
        order <= np.searchsorted(np.cumsum(rank_in_group >= arities - 1), min_coverage)
    ]
    tokens = tokens[order]
    arities = arities[order]
    rank_in_group = rank_in_group[order]

    signatures = []
    partial_hashes = tokens
    last_indices = np.arange(len(tokens))
    while len(last_indices):
        is_incomplete = arities[last_indices] > len(signatures) + 1
        signatures.append(partial_hashes[~is_incomplete])
        extension_counts = rank_in_group[last_indices[is_incomplete]]
        last_indices = ranges(
            last_indices[is_incomplete] - extension_counts, extension_counts
        )
        partial_hashes = chain(
            np.repeat(partial_hashes[is_incomplete], extension_counts),
            tokens[last_indices],
        )
    return signatures
