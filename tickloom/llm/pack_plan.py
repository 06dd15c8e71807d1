"""Packing plans built from a size histogram: which sizes to combine in a window, and how many times.

The method is non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Runtime and plan size depend on the number of distinct sizes, not the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def enumerate_packing_patterns(
    capacity: int, depth: int, max_size: int | None = None
) -> Iterator[Pattern]:
    """Yield every integer partition of ``capacity`` into at most ``depth`` sizes, each in descending order."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(
            min(capacity, max_size or capacity), -(-capacity // depth) - 1, -1
        ):
            yield from (
                (size, *rest)
                for rest in enumerate_packing_patterns(capacity - size, depth - 1, size)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * max(1.0, np.abs(target).max())
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution[passive_set] = unconstrained
                break
            # Step towards the unconstrained solution until an entry reaches zero, then drop it from the passive set.
            step_sizes = current[negative] / (
                current[negative] - unconstrained[negative]
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[passive_set[negative[step_sizes.argmin()]]] = 0
            passive_set = np.delete(passive_set, negative[step_sizes.argmin()])
    return solution


def plan_windows(histogram: np.ndarray, depth: int) -> Counter[Pattern]:
    """Return the number of windows per pattern, such that every item is assigned exactly one slot.

    ``histogram[size]`` is the item count for each size from 1 to the capacity (the last index). Repeat counts for the
    patterns that exactly fill a window are fitted to the histogram, rounded, and capped by the available items.
    Remaining items are packed greedily, largest first, with no depth limit.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = Counter()

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        size_counts = Counter(pattern)
        if repeats := int(
            min(
                max_repeats,
                *(remaining[size] // count for size, count in size_counts.items()),
            )
        ):
            plan[pattern] += repeats
            remaining[list(size_counts)] -= repeats * np.array(
                list(size_counts.values())
            )

    patterns = [
        pattern
        for pattern in enumerate_packing_patterns(capacity, depth)
        if all(remaining[size] for size in pattern)
    ]
    if patterns:
        packing_matrix = np.column_stack(
            [np.bincount(pattern, minlength=capacity + 1) for pattern in patterns]
        ).astype(float)
        repeats = np.rint(
            nonnegative_least_squares(packing_matrix, remaining.astype(float))
        )
        for index in np.flatnonzero(repeats):
            add_pattern(patterns[index], repeats[index])
    while remaining.any():
        add_pattern(_greedy_pattern(remaining), np.inf)
    return plan


def _greedy_pattern(remaining: np.ndarray) -> Pattern:
    free_capacity, pattern = len(remaining) - 1, []
    for size in np.flatnonzero(remaining)[::-1].tolist():
        count = min(int(remaining[size]), free_capacity // size)
        pattern += [size] * count
        free_capacity -= size * count
    return tuple(pattern)
