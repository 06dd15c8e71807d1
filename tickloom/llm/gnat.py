"""Geometric near-neighbour access tree (Brin, 1995) for maximum inner product search within a score window.

Each vector is augmented with one component so that all have the same norm. Distance to a query then decreases as the
inner product increases, so a score window maps to an annulus around the query. Each node assigns its rows to their
nearest split point and stores the distance range from every split point to every subtree. A subtree is pruned as soon
as one of these ranges shows that it cannot intersect the annulus. Leaves are scored exactly, as integers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from tickloom.llm.arrays import offsets_to_segment_ids, find_run_offsets

DEGREE, LEAF_ROWS = 16, 512
# Number of random candidate rows sampled per split point.
CANDIDATES_PER_POINT = 3
# Distance tolerance relative to the vector norms, well above any rounding error.
TOLERANCE = 1e-6
LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1

# Maps query indices and row indices to a mask of the rows that are eligible for each query.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass
class _Node:
    """A tree node. For internal nodes, ``ranges[:, i, j]`` bounds the distances from split point i to child j."""

    rows: np.ndarray
    split_points: np.ndarray | None = None
    ranges: np.ndarray | None = None
    children: list[_Node] = field(default_factory=list)


class Hits:
    """Running top-k rows per score window. A query may have several windows. Empty slots hold -1."""

    def __init__(
        self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
    ):
        self.queries = queries
        self.lows = lows.copy()
        self.highs = highs
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), LOWEST)
        self.compared = 0

    def offer(self, windows: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge rows into the top k, breaking ties by lowest row index, and raise the lower bound of full windows."""
        updated = np.unique(windows)
        k = self.rows.shape[1]
        windows = np.concatenate([windows, updated.repeat(k)])
        rows = np.append(rows, self.rows[updated])
        scores = np.append(scores, self.scores[updated])
        order = np.lexsort([rows, -scores, windows])
        top_k = order[find_run_offsets(windows[order])[:-1, None] + np.arange(k)]
        self.rows[updated], self.scores[updated] = rows[top_k], scores[top_k]
        self.lows[updated] = np.maximum(self.lows[updated], self.scores[updated, -1])


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.vecdot(left, left)[:, None] + np.vecdot(right, right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


class Gnat:
    """A GNAT index over a non-empty set of integer vectors."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        squared_norms = np.vecdot(vectors.astype(float), vectors.astype(float))
        self._vectors = vectors
        self._radius = np.sqrt(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._root = _Node(np.arange(len(vectors)))
        rng = np.random.default_rng(0)
        stack = [self._root]
        while stack:
            if len((node := stack.pop()).rows) > leaf_rows:
                self._divide(node, rng)
                stack += node.children

    def _divide(self, node: _Node, rng: np.random.Generator) -> None:
        """Split a node using farthest-point sampling. A node whose points all coincide stays a leaf at any size."""
        points = self._points[node.rows]
        sample_indices = rng.integers(len(points), size=CANDIDATES_PER_POINT * DEGREE)
        candidates = points[
            np.append(
                sample_indices,
                _pairwise_distances(points[sample_indices[:1]], points).argmax(),
            )
        ]
        candidate_distances = _pairwise_distances(candidates, candidates)
        selected = [0]
        while (
            len(selected) < DEGREE
            and (min_distances := candidate_distances[selected].min(axis=0)).max()
            > TOLERANCE * self._radius
        ):
            selected.append(min_distances.argmax())
        if len(selected) > 1:
            node.split_points, distances = candidates[selected], _pairwise_distances(
                candidates[selected], points
            )
            child_masks = distances.argmin(axis=0) == np.arange(len(selected))[:, None]
            node.children = [_Node(node.rows[mask]) for mask in child_masks]
            distance_ranges = [
                [reducer(distances[:, mask], axis=1) for mask in child_masks]
                for reducer in (np.min, np.max)
            ]
            node.ranges = np.array(distance_ranges).swapaxes(1, 2)

    def search(
        self,
        queries: np.ndarray,
        offsets: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        candidate_filter: CandidateFilter,
    ) -> Hits:
        """Return the top ``k`` eligible rows for each score window, with both bounds inclusive.

        ``offsets`` delimits each query's windows. Queries must match the rows' dimension and traverse the tree as a batch.
        """
        hits = Hits(offsets_to_segment_ids(offsets), lows, highs, k)
        points = np.column_stack([queries, np.zeros(len(queries))])
        norms = np.linalg.norm(points, axis=1)[hits.queries]
        tolerances = TOLERANCE * (norms + self._radius)
        squared_norm_sums = norms**2 + self._radius**2

        def score_to_radius(scores: np.ndarray, windows: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[windows] - 2.0 * scores[windows], 0)
            )

        # Each window carries lower and upper bounds on the distance from its query to any row in the subtree.
        # Visit the greedy path (always the nearest split point) first, so that the annuli narrow early.
        valid_windows = np.flatnonzero(lows <= highs)
        stack = [(self._root, valid_windows, 0.0, np.inf, True)]
        while stack:
            node, windows, min_distances, max_distances, on_greedy_path = stack.pop()
            inner_radii = score_to_radius(hits.highs, windows)
            outer_radii = score_to_radius(hits.lows, windows)
            windows = windows[
                (min_distances <= outer_radii + tolerances[windows])
                & (max_distances >= inner_radii - tolerances[windows])
            ]
            if not len(windows):
                continue
            query_indices, window_to_query = np.unique(
                hits.queries[windows], return_inverse=True
            )
            if not node.children:
                self._scan(
                    node.rows,
                    queries,
                    query_indices,
                    window_to_query,
                    windows,
                    candidate_filter,
                    hits,
                )
                continue
            (range_min, range_max), distances = (
                node.ranges,
                _pairwise_distances(points[query_indices], node.split_points)[
                    :, :, None
                ],
            )
            min_distances = (
                np.maximum(distances - range_max, range_min - distances)
                .max(axis=1)[window_to_query]
                .T
            )
            max_distances = (distances + range_max).min(axis=1)[window_to_query].T
            greedy_children = (
                distances[window_to_query, :, 0].argmin(axis=1)
                if on_greedy_path
                else np.full(len(windows), -1)
            )
            for is_greedy in (False, True):
                for i, child in enumerate(node.children):
                    if (mask := (greedy_children == i) == is_greedy).any():
                        stack.append(
                            (
                                child,
                                windows[mask],
                                min_distances[i, mask],
                                max_distances[i, mask],
                                is_greedy,
                            )
                        )
        return hits

    def _scan(
        self,
        row_indices: np.ndarray,
        queries: np.ndarray,
        query_indices: np.ndarray,
        window_to_query: np.ndarray,
        windows: np.ndarray,
        candidate_filter: CandidateFilter,
        hits: Hits,
    ) -> None:
        query_vectors = queries[query_indices].astype(float)
        # Integer inner products are exact in double precision as long as no sum can reach 2^53.
        fits_doubles = (
            np.linalg.norm(query_vectors, axis=1).max() * self._radius < 2.0**52
        )
        for rows in np.array_split(
            row_indices, 1 + len(row_indices) // (2 * LEAF_ROWS)
        ):
            scores = (
                query_vectors @ self._points[rows, :-1].T
                if fits_doubles
                else queries[query_indices] @ self._vectors[rows].T
            )
            scores = np.where(
                candidate_filter(query_indices, rows),
                scores.astype(np.int64),
                LOWEST - 1,
            )[window_to_query]
            in_window = np.nonzero(
                (scores >= hits.lows[windows, None])
                & (scores <= hits.highs[windows, None])
            )
            hits.compared += len(query_indices) * len(rows)
            if len(in_window[0]):
                hits.offer(windows[in_window[0]], rows[in_window[1]], scores[in_window])
