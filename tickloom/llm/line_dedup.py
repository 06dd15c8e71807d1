"""Near-duplicate line removal across a corpus, using an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008). Each line's words are sorted rarest first, and only the prefix is indexed.
Within each posting list, pairs must pass the length, positional and bitmap filters (for the last, see Sandes et al.,
2020). None of these filters produces false negatives. ``set_links`` verifies the candidates against the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    iter_balanced_slices,
    flatten_binary,
    to_list_column,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    slice_text_batches,
)
from tickloom.llm.components import merge_component_labels
from tickloom.llm.corpus import (
    count_partitions,
    materialize,
    staged,
    texts,
    shuffle_hash_join,
)
from tickloom.llm.parcels import Batches, map_buckets, parcel_schema, parcels
from tickloom.llm.set_links import validate_percent, min_overlap, find_verified_links
from tickloom.llm.words import WordSpans, chain, hash_sets, sorted_unique_per_group

# A token is 56 bits of a word's fingerprint, leaving the high byte free for sorting by frequency.
TOKEN_BITS = 56
# Per-word line counts use a fixed-size hash table. Collisions only overestimate a word's frequency.
SLOTS, STRIPE = 1 << 22, 1 << 14
BUCKET_POSTINGS = 400_000
# Skew thresholds: a word in more lines is never collected in one task, and a posting list with more pairs skips pairwise
# filtering. Both are split by the sizes the length and positional filters allow, then verified across multiple tasks.
BUSY_LINES, BUSY_PAIRS = 400_000, 1 << 26
SIZE_CLASSES_PER_DOUBLING = 12
PAIRS_AT_ONCE = 1 << 18
POSTING_FIELDS = {
    "word": "u4",
    "size": "i4",
    "rest": "i4",
    "key": "i8",
    "low_bits": "u8",
    "high_bits": "u8",
    "busy": "?",
}


def remove_repeated_lines(
    docs: DataFrame, percent: int = 80, busy_lines: int = BUSY_LINES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` (0-based) and deduplicated ``text``.

    Text is split on line feeds. A line is removed if its word set has a Jaccard similarity of at least ``percent``
    with an earlier line, ordered by ``doc_id`` and then line number. Matching ignores ASCII case and runs against the
    input, so the earlier line may itself be removed. Lines without words are kept.

    Texts are never truncated. Null text is treated as empty, which counts as one blank line. Rows with a null id are
    dropped, duplicate ids count as one document, other columns are ignored, and empty input gives empty output.
    """
    validate_percent(percent)
    docs = texts(docs)
    flagged_docs = shuffle_hash_join(
        docs, _find_duplicate_lines(docs, percent, busy_lines), "left"
    ).selectExpr(
        "doc_id",
        r"split(text, '\n') AS lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
    retained_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line -> lines[line])"
    count_exprs = [
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
    ]
    return flagged_docs.selectExpr(
        "doc_id",
        *count_exprs,
        "removed_lines",
        rf"array_join({retained_expr}, '\n') AS text",
    )


@staged
def _find_duplicate_lines(docs: DataFrame, percent: int, busy_lines: int) -> DataFrame:
    """Return ``removed_lines`` for each document that has exact or near-duplicate lines."""
    schema = f"major long, minor long, key_a long, key long, {parcel_schema('slots', 'counts')}"
    line_stats = materialize(docs.mapInArrow(_fingerprint_and_count, schema))
    lines = line_stats.filter("bucket IS NULL").select(
        F.struct("major", "minor").alias("id"), "key_a", "key"
    )
    distinct_sets = materialize(
        lines.groupBy("key_a", "key").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")
        )
    )
    exact_duplicates = (
        lines.join(distinct_sets.filter("copies > 1"), ["key_a", "key"])
        .filter("id != first")
        .select("id")
    )

    line_counts = _sum_counts(
        line_stats.filter("bucket IS NOT NULL").select("bucket", "slots", "counts")
    )
    num_buckets = count_partitions(
        int(line_counts.sum()) * (100 - percent) // 100 + lines.count(), BUCKET_POSTINGS
    )
    # In a very large corpus, rare words inflate all slots evenly. Subtract that baseline to keep slots distinguishable.
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _quantize_counts(line_counts - line_counts.min())
    )

    def emit_postings(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield _prefix_postings(
                batch,
                frequencies.value,
                _quantize_counts(busy_lines),
                percent,
                num_buckets,
            )

    packed_postings = docs.mapInArrow(emit_postings, parcel_schema(*POSTING_FIELDS))
    candidates = map_buckets(
        packed_postings,
        partial(_filter_bucket, percent),
        "key long, signature long",
        buckets=num_buckets,
    )
    postings = materialize(
        candidates.distinct()
        .join(distinct_sets, "key")
        .selectExpr("first AS id", "signature")
    )
    near_duplicates = find_verified_links(
        postings, partial(_with_tokens, docs), percent
    ).selectExpr("later AS id")
    by_document = exact_duplicates.union(near_duplicates).groupBy(
        F.col("id.major").alias("doc_id")
    )
    return by_document.agg(
        F.expr("sort_array(collect_set(int(id.minor))) AS removed_lines")
    )


@dataclass(frozen=True)
class _TokenSets:
    """Distinct tokens of each line that contains words, sorted rarest first if a frequency table is given."""

    lines: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, frequencies: np.ndarray | None = None) -> _TokenSets:
        words = WordSpans.of(lines, lower=True)
        tokens = words.identities() >> (64 - TOKEN_BITS)
        nonempty_lines = np.flatnonzero(words.counts)
        if frequencies is not None:
            tokens |= frequencies[_token_slots(tokens)].astype(np.uint64) << TOKEN_BITS
        tokens, offsets = sorted_unique_per_group(
            tokens, lengths_to_offsets(words.counts[nonempty_lines])
        )
        return cls(nonempty_lines, tokens & ((1 << TOKEN_BITS) - 1), offsets)


def _token_slots(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (SLOTS - 1)


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    """Quantize counts to one byte on a logarithmic scale."""
    return np.minimum(6 * np.log2(1 + counts), 255).astype(np.uint8)


def _fingerprint_and_count(batches: Batches) -> Batches:
    """Yield each line's token set fingerprint, then the partition's per-word line counts, in a single pass."""
    names = ["major", "minor", "key_a", "key", "bucket", "slots", "counts"]
    counts = np.zeros(SLOTS, np.int32)
    for batch in slice_text_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        sets = _TokenSets.of(lines.flatten())
        offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
        np.add.at(counts, _token_slots(sets.tokens), np.int32(1))
        doc_idx = offsets_to_segment_ids(offsets)[sets.lines]
        line_columns = [
            batch["doc_id"].take(doc_idx),
            sets.lines - offsets[doc_idx],
            *hash_sets(sets.tokens, sets.bounds),
        ]
        null_columns = [
            pa.nulls(len(doc_idx), dtype)
            for dtype in (pa.int64(), pa.binary(), pa.binary())
        ]
        yield pa.record_batch(line_columns + null_columns, names)
    used_slots = np.flatnonzero(counts)
    stripes = parcels(
        used_slots // STRIPE,
        slots=(used_slots % STRIPE).astype(np.uint16),
        counts=counts[used_slots],
    )
    yield pa.record_batch(
        [pa.nulls(len(stripes), pa.int64())] * 4 + stripes.columns, names
    )


def _sum_counts(stripes: DataFrame) -> np.ndarray:
    def sum_stripe(stripe: Batches) -> Batches:
        counts = np.zeros(STRIPE, np.int64)
        for batch in stripe:
            np.add.at(
                counts,
                flatten_binary(batch["slots"], np.uint16)[0],
                flatten_binary(batch["counts"], np.int32)[0].astype(np.int64),
            )
        yield pa.record_batch(
            {"bucket": batch["bucket"][:1], "counts": [counts.tobytes()]}
        )

    totals = np.zeros((SLOTS // STRIPE, STRIPE), np.int64)
    for stripe_id, counts in map_buckets(
        stripes, sum_stripe, parcel_schema("counts")
    ).collect():
        totals[stripe_id] = np.frombuffer(counts, np.int64)
    return totals.ravel()


def _prefix_postings(
    batch: pa.RecordBatch,
    frequencies: np.ndarray,
    skew_threshold: int,
    percent: int,
    num_buckets: int,
) -> pa.RecordBatch:
    """Build a ``POSTING_FIELDS`` record per prefix word of each distinct line; ``rest`` counts that word and all after it."""
    sets = _TokenSets.of(pc.split_pattern(batch["text"], "\n").flatten(), frequencies)
    sizes, (_, keys) = np.diff(sets.bounds), hash_sets(sets.tokens, sets.bounds)
    bit = sets.tokens >> (TOKEN_BITS - 7)
    low_bits, high_bits = (
        np.bitwise_xor.reduceat(np.uint64(1) << (bit ^ offset), sets.bounds[:-1])
        for offset in (0, 64)
    )

    distinct_idx = np.unique(keys, return_index=True)[1]
    prefix_lengths = sizes[distinct_idx] - min_overlap(sizes[distinct_idx], percent) + 1
    line = np.repeat(distinct_idx, prefix_lengths)
    positions = ranges(sets.bounds[distinct_idx], prefix_lengths)
    tokens = sets.tokens[positions]
    is_skewed = frequencies[_token_slots(tokens)] > skew_threshold
    fields = [
        tokens,
        sizes[line],
        sets.bounds[line + 1] - positions,
        keys[line],
        low_bits[line],
        high_bits[line],
        is_skewed,
    ]
    typed_fields = {
        name: values.astype(dtype, copy=False)
        for (name, dtype), values in zip(POSTING_FIELDS.items(), fields)
    }
    return parcels(
        np.where(is_skewed, keys[line], tokens.view(np.int64) >> 24) % num_buckets,
        **typed_fields,
    )


def _size_class_signatures(
    percent: int,
    word: np.ndarray,
    size: np.ndarray,
    suffix_len: np.ndarray,
    key: np.ndarray,
) -> pa.RecordBatch:
    """Build signatures from each posting's word and every feasible size class of the larger line in a match.

    The overlap of two lines cannot exceed either line's ``suffix_len`` at their first common word, and must meet the
    larger line's threshold. This applies both the length and positional bounds without enumerating pairs.
    """
    max_size = suffix_len.astype(np.int64) * 100 // percent
    min_class, max_class = (
        SIZE_CLASSES_PER_DOUBLING * np.log2([size, max_size])
    ).astype(np.int64)
    num_classes = max_class - min_class + 1
    signatures = chain(
        word.repeat(num_classes).astype(np.uint64),
        ranges(min_class, num_classes).view(np.uint64),
    )
    return pa.record_batch(
        {"key": key.repeat(num_classes), "signature": signatures.view(np.int64)}
    )


def _filter_bucket(percent: int, bucket: Batches) -> Batches:
    """Assign a shared signature to candidate matches and drop all other lines."""
    buffered = []
    for batch in bucket:
        fields = {
            name: flatten_binary(batch[name], dtype)[0]
            for name, dtype in POSTING_FIELDS.items()
        }
        is_skewed = fields.pop("busy")
        yield _size_class_signatures(
            percent,
            *(fields[name][is_skewed] for name in ("word", "size", "rest", "key")),
        )
        buffered.append([values[~is_skewed] for values in fields.values()])
    word, size, suffix_len, key, low_bits, high_bits = map(
        np.concatenate, zip(*buffered)
    )
    # Sort into posting lists by word and size. A few key bits make the postings of duplicate lines adjacent.
    sort_key = (
        word.astype(np.uint64) << 32
        | np.minimum(size, 0xFFFFF).astype(np.uint64) << 12
        | key.view(np.uint64) >> 52
    )
    order = np.argsort(sort_key)
    order = order[find_run_offsets(word[order], key[order])[:-1]]
    word = word[order]
    size = size[order].astype(np.int64)
    suffix_len = suffix_len[order]
    key = key[order]
    sort_key = sort_key[order]
    low_bits, high_bits, max_size_sum = (
        low_bits[order],
        high_bits[order],
        suffix_len.astype(np.int64) * (100 + percent) // percent,
    )

    # Length and positional filter: the suffix can supply enough overlap only if the sizes total at most max_size_sum.
    max_size = np.clip(max_size_sum - size, 0, 0xFFFFF).astype(np.uint64)
    indices = np.arange(len(word))
    pair_counts = np.maximum(
        np.searchsorted(
            sort_key, sort_key >> 32 << 32 | max_size << 12 | 0xFFF, "right"
        )
        - indices
        - 1,
        0,
    )
    list_offsets = find_run_offsets(word)
    oversized = np.repeat(
        np.diff(lengths_to_offsets(pair_counts)[list_offsets]) > BUSY_PAIRS,
        np.diff(list_offsets),
    )
    yield _size_class_signatures(
        percent, word[oversized], size[oversized], suffix_len[oversized], key[oversized]
    )
    labels, pair_counts[oversized] = indices, 0
    for start, end in iter_balanced_slices(
        lengths_to_offsets(pair_counts), PAIRS_AT_ONCE
    ):
        counts = pair_counts[start:end]
        left, right = np.repeat(indices[start:end], counts), ranges(
            indices[start:end] + 1, counts
        )
        size_sum = size[left] + size[right]
        # Bitmap filter: each differing bit implies a word that appears in only one of the two lines.
        hamming_dist = sum(
            np.bitwise_count(bits[left] ^ bits[right]).astype(np.int64)
            for bits in (low_bits, high_bits)
        )
        is_candidate = (size_sum <= max_size_sum[right]) & (
            (100 + percent) * hamming_dist <= (100 - percent) * size_sum
        )
        labels = merge_component_labels(labels, left[is_candidate], right[is_candidate])

    candidates = np.flatnonzero(np.bincount(labels, minlength=1)[labels] > 1)
    # Identify each component by its minimum key, so task retries are deterministic regardless of input order.
    min_keys = key.copy()
    np.minimum.at(min_keys, labels[candidates], key[candidates])
    signatures = chain(
        word[candidates].astype(np.uint64), min_keys[labels[candidates]].view(np.uint64)
    )
    yield pa.record_batch(
        {"key": key[candidates], "signature": signatures.view(np.int64)}
    )


def _with_tokens(docs: DataFrame, members: DataFrame) -> DataFrame:
    def add_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = _TokenSets.of(batch["text"])
            tokens = to_list_column(sets.tokens.view(np.int64), sets.bounds)
            yield batch.drop_columns("text").append_column("tokens", tokens)

    members_by_doc = members.groupBy(F.col("id.major").alias("doc_id")).agg(
        F.collect_list(F.struct("*")).alias("members")
    )
    split_docs = shuffle_hash_join(docs, members_by_doc).selectExpr(
        "members", r"split(text, '\n') AS lines"
    )
    lookup_expr = "transform(members, member -> struct(member, lines[int(member.id.minor)] AS text))"
    lines = split_docs.selectExpr(
        f"inline(if(size(lines) > 0, {lookup_expr}, null))"
    ).select("member.*", "text")
    return lines.mapInArrow(add_tokens, f"{members.schema.toDDL()}, tokens array<long>")
