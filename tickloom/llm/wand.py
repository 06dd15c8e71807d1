"""Block-max WAND (Ding and Suel, 2011) for a batch of queries, evaluated one block of documents at a time.

Each query has a threshold, its k-th best score so far, which rises as blocks and shards are processed. A block is a
pivot for a query if the posting lists' upper bounds reach the threshold there. A pivot block is scored only if its
block-max bounds also reach the threshold; otherwise it is skipped. Lists with few postings per block gain nothing
from skipping: their weights are already the tightest bounds, so they are accumulated up front.

Weights are rounded up to integer multiples of ``SCORE_RESOLUTION``. Their sums are then exact in any order, so bounds
are safe and identical documents get the same score in every shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import (
    lengths_to_offsets,
    iter_balanced_slices,
    find,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
)
from tickloom.llm.inverted_index import Shard

SCORE_RESOLUTION = 2.0**-32
BLOCK_SIZE = 128
# Block-max pruning pays off once a posting list contributes to this fraction of all query-document pairs.
LONG_POSTING_LIST_RATIO = 0.003
POSTINGS_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class Bm25:
    """Corpus-wide statistics and the BM25 parameters ``k1`` and ``b``."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def rarity(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), which is always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, shard: Shard) -> np.ndarray:
        """Return each posting's saturated term frequency, the factor that multiplies its term's IDF."""
        norms = self.k1 * (1 - self.b + self.b * shard.lengths / self.mean_length)
        return shard.counts * (self.k1 + 1) / (shard.counts + norms[shard.postings])


class QueryBatch:
    """A batch of queries, each a run of distinct terms with IDF weights, and their running top-``k`` documents."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, offsets: np.ndarray, k: int):
        self.vocabulary, first_indices, terms, self.uses = np.unique(
            terms, True, True, True
        )
        self.terms = terms.astype(np.int32)
        self.rarities = idf[first_indices]
        self.bounds = offsets
        self.k = k
        # An initial threshold of one score unit excludes documents that match no query term.
        self.best = np.ones((len(offsets) - 1, k))
        self.hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.blocks_scored = self.blocks_skipped = 0

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, document id and score of each hit."""
        queries, doc_ids, scores = self.hits
        return queries, doc_ids, scores * SCORE_RESOLUTION

    def search(
        self, shard: Shard, saturation: np.ndarray, block: int = BLOCK_SIZE
    ) -> None:
        """Search one shard and merge its hits into the running top-``k`` results."""
        n_queries = len(self.best)
        n_blocks = -(-len(shard.doc_ids) // block)
        in_shard, term_indices = find(shard.terms, self.vocabulary)
        lengths = np.zeros(len(self.vocabulary), np.int64)
        lengths[in_shard] = shard.list_lengths[term_indices]
        postings = ranges(
            lengths_to_offsets(shard.list_lengths)[term_indices], lengths[in_shard]
        )
        doc_indices = shard.postings[postings].astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        weights = np.ceil(
            np.repeat(self.rarities / SCORE_RESOLUTION, lengths) * saturation[postings]
        )

        is_long = self.uses * lengths > LONG_POSTING_LIST_RATIO * n_queries * len(
            shard.doc_ids
        )
        partial_scores = self._sum_lists(
            starts,
            np.where(is_long, 0, lengths),
            doc_indices,
            weights,
            n_blocks * block,
        )
        partial_scores = partial_scores.reshape(n_queries, n_blocks, block)
        long_lists = np.flatnonzero(is_long)
        long_postings = ranges(starts[long_lists], lengths[long_lists])
        impacts = np.zeros((len(long_lists), n_blocks * block))
        impacts[
            offsets_to_segment_ids(lengths_to_offsets(lengths[long_lists])),
            doc_indices[long_postings],
        ] = weights[long_postings]
        impacts = impacts.reshape(len(long_lists), n_blocks, block)
        long_query_terms = np.flatnonzero(is_long[self.terms])
        query_matrix = np.zeros((n_queries, len(long_lists)))
        query_matrix[
            offsets_to_segment_ids(self.bounds)[long_query_terms],
            (np.cumsum(is_long) - 1)[self.terms[long_query_terms]],
        ] = 1

        block_maxima = impacts.max(axis=2)
        partial_maxima = partial_scores.max(axis=2)
        list_bounds = query_matrix @ block_maxima.max(axis=1)
        block_bounds = query_matrix @ block_maxima
        candidates = [self.hits]
        thresholds = self.best[:, 0]
        for block_idx in range(n_blocks):
            required_scores = thresholds - partial_maxima[:, block_idx]
            pivots = np.flatnonzero(list_bounds >= required_scores)
            active = pivots[block_bounds[pivots, block_idx] >= required_scores[pivots]]
            self.blocks_scored += len(active)
            self.blocks_skipped += n_queries - len(active)
            scores = (
                query_matrix[active] @ impacts[:, block_idx]
                + partial_scores[active, block_idx]
            )
            meets_threshold = scores.max(axis=1) >= thresholds[active]
            active = active[meets_threshold]
            scores = scores[meets_threshold]
            self.best[active] = np.partition(
                np.hstack([self.best[active], scores]), -self.k, axis=1
            )[:, -self.k :]
            rows, columns = np.nonzero(scores >= thresholds[active, None])
            candidates.append(
                (
                    active[rows],
                    shard.doc_ids[block_idx * block + columns],
                    scores[rows, columns],
                )
            )
        self._keep_best(*map(np.concatenate, zip(*candidates)))

    def _sum_lists(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        doc_indices: np.ndarray,
        weights: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Sum the weights in the given posting lists for each query-document pair."""
        matched_terms = np.flatnonzero(lengths[self.terms])
        starts = starts[self.terms[matched_terms]]
        lengths = lengths[self.terms[matched_terms]]
        offsets = np.searchsorted(matched_terms, self.bounds)
        posting_offsets = lengths_to_offsets(lengths)[offsets]
        sums = np.zeros((len(self.best), width))
        for start, end in iter_balanced_slices(posting_offsets, POSTINGS_BATCH_SIZE):
            postings = ranges(
                starts[offsets[start] : offsets[end]],
                lengths[offsets[start] : offsets[end]],
            )
            flat_indices = (
                np.repeat(
                    np.arange(start, end) * width,
                    np.diff(posting_offsets[start : end + 1]),
                )
                + doc_indices[postings]
            )
            np.add.at(sums.ravel(), flat_indices, weights[postings])
        return sums

    def _keep_best(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        candidates = np.flatnonzero(scores >= self.best[queries, 0])
        order = candidates[
            np.lexsort((doc_ids[candidates], -scores[candidates], queries[candidates]))
        ]
        offsets = find_run_offsets(queries[order])
        top_k = order[ranges(offsets[:-1], np.minimum(np.diff(offsets), self.k))]
        self.hits = queries[top_k], doc_ids[top_k], scores[top_k]
