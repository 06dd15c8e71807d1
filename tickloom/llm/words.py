"""Vectorized word splitting, shingling and 64-bit hashing over the UTF-8 bytes of a batch of texts.

A word is a run of characters other than space and the control characters U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    find_true_run_edges,
    flatten_binary,
    ranges,
)

WHITESPACE = b" \t\n\v\f\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Spans up to this length use vectorized hashing, eight bytes per step; longer spans are hashed individually.
SHORT_SPAN_BYTES = 48


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_1
    mixed ^= mixed >> 27
    mixed *= MIX_2
    mixed ^= mixed >> 31
    return mixed


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two values into an order-dependent hash."""
    return mix(left * GOLDEN + right)


def seal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two values like ``chain``, but mix each in twice so that neither can be solved for a target hash."""
    return mix(chain(left, right) ^ right) + left


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 through ``len(data)``, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, one_way: bool = False
) -> np.ndarray:
    """Hash the bytes of each span. Unless ``one_way`` is set, preimages are easy to construct."""
    chunks = sliding_uint64(data)
    lengths = ends - starts
    combine = seal if one_way else chain
    hashes = combine(
        lengths.view(np.uint64), chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = combine(
            hashes[active],
            chunks[starts[active] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        active = active[remaining > 8]
    for span in active.tolist():
        span_bytes = data[starts[span] : ends[span]]
        hashes[span] = (
            int.from_bytes(blake2b(span_bytes).digest()[:8])
            if one_way
            else xxhash.xxh3_64_intdigest(span_bytes)
        )
    return hashes


def hash_ngrams(
    hashes: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Hash every n-gram of ``width`` values, indexed by start position, by repeatedly doubling the n-gram width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def sorted_unique_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each group, and return them with the new group offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def hash_sets(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent 128-bit hash of each set of hashes, as two int64 halves."""
    prefix_sums = (
        np.cumsum(np.insert(values, 0, 0)) for values in (tokens, mix(tokens))
    )
    return tuple(np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums)


@dataclass(frozen=True)
class WordSpans:
    """The words in a batch of texts: word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> WordSpans:
        """Split texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        data, text_offsets = flatten_binary(pc.ascii_lower(texts) if lower else texts)
        starts, ends = find_true_run_edges(
            (data != 32) & ((data < 9) | (data > 13)), text_offsets
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a fast hash of each word, for use where collisions only affect performance."""
        return hash_spans(self.data, self.starts, self.ends)

    def identities(self) -> np.ndarray:
        """Return a one-way hash of each word, for use where the hash identifies the word."""
        return hash_spans(self.data, self.starts, self.ends, one_way=True)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and per-text offsets into that array."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id if and only if their bytes are equal."""
        words_and_gaps = to_binary_column(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps.take(2 * np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the original text of each half-open range of word indices."""
        spans = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array(
            [self.data[start:end].tobytes() for start, end in spans], pa.binary()
        ).view(pa.string())
