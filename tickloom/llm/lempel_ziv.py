"""Greedy relative Lempel-Ziv parsing of word sequences against an indexed reference (Kuruppu et al., 2010)."""

from __future__ import annotations

import numpy as np

from tickloom.llm.arrays import find, offsets_to_segment_ids
from tickloom.llm.words import WordSpans, hash_ngrams, mix


def find_long_factors(
    words: WordSpans,
    is_reference: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize passages against the reference passages and return each factor's position, source and length.

    The reference is indexed by its windows of ``min_length`` words. Scanning left to right, the next window found in
    the index starts a factor, which is extended while the words match. Plain greedy parsing would resume after that
    factor and miss repeats that straddle its end, so windows that cross each boundary are also looked up. This
    guarantees that every window that occurs in the reference is fully contained in a factor.

    The reference is also parsed to find its internal repeats. ``doc_ids`` and ``starts`` give each passage's document
    and word offset, which are used to exclude self-matches.
    """
    symbols = words.numbers()
    passage_ids = offsets_to_segment_ids(words.bounds)
    windows, _ = words.windows(min_length)
    seeds = hash_ngrams(mix(symbols.astype(np.uint64) + 1), min_length)[windows]
    in_reference = is_reference[passage_ids[windows]]
    index, first_indices = np.unique(seeds[in_reference], return_index=True)
    matched, entries = find(index, seeds)
    targets = windows[matched]
    sources = windows[in_reference][first_indices][entries]

    target_ids = passage_ids[targets]
    source_ids = passage_ids[sources]
    shift = starts - words.bounds[:-1]
    is_repeat = (doc_ids[target_ids] != doc_ids[source_ids]) | (
        targets + shift[target_ids] != sources + shift[source_ids]
    )
    max_lengths = np.minimum(
        words.bounds[target_ids + 1] - targets, words.bounds[source_ids + 1] - sources
    )
    targets = targets[is_repeat]
    sources = sources[is_repeat]
    max_lengths = max_lengths[is_repeat]

    factors, next_seed = [], 0
    while next_seed < len(targets):
        target = int(targets[next_seed])
        source = int(sources[next_seed])
        max_length = int(max_lengths[next_seed])
        length = _common_prefix_length(
            symbols[target : target + max_length], symbols[source : source + max_length]
        )
        if length >= min_length:
            factors.append((target, source, length))
        next_seed = targets.searchsorted(target + max(length - min_length, 0) + 1)
    return tuple(np.array(factors, np.int64).reshape(-1, 3).T)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length sequences, in time proportional to the result."""
    start, end = 0, 256
    while start < len(left):
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start, end = end, 4 * end
    return len(left)
