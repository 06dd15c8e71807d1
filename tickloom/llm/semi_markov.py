"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span-level features.

A segmentation splits tokens into labeled entities of bounded length and single outside tokens. Its score is the sum of
the entity scores plus a transition score for each pair of adjacent entities; outside tokens score 0.
Spans are indexed by start token and extent (length minus one).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickloom.llm.arrays import offsets_to_segment_ids

# An entity as (start token, exclusive end token, label index).
Segment = tuple[int, int, int]
# Almost no spans are entities, so a negative bias builds this in even before training.
PRIOR = -6.0
NEGLIGIBLE_THRESHOLD = 1e-3


@dataclass(frozen=True)
class Lattice:
    """Candidate spans, each with a start token, an extent (length minus one) and a row of feature indices."""

    starts: np.ndarray
    extents: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class SemiMarkovField:
    """A semi-Markov CRF with weights per feature and label, and transition weights between adjacent entities."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, n_labels: int) -> SemiMarkovField:
        """Create a zero-initialized model, which predicts no entities."""
        return cls(
            np.zeros((n_features, n_labels), np.float32), np.zeros((n_labels, n_labels))
        )

    @property
    def floor(self) -> float:
        """Pruning threshold: a span at or below this score cannot beat outside tokens, regardless of transitions."""
        return -2 * max(0.0, self.transitions.max())

    def summed(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights per label for each row of feature indices."""
        sums = np.zeros((len(features), len(self.transitions)), np.float32)
        for column in features.T:
            sums += self.weights.take(column, axis=0)
        return sums

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return the score of each span for each label."""
        return PRIOR + self.summed(lattice.features)

    def best_segments(self, lattices: Iterable[Lattice]) -> list[Segment]:
        """Return the entities in the best segmentation of one token sequence, whose lattice may be passed in chunks.

        Viterbi decoding selects boundaries and labels jointly. Only spans scoring at or below ``floor`` are pruned.
        """
        threshold = self.floor
        spans_by_start = defaultdict(list)
        paths_by_end = defaultdict(dict)
        for lattice in lattices:
            scores = self.scores(lattice)
            spans, labels = np.nonzero(scores > threshold)
            candidates = (
                lattice.starts[spans],
                lattice.extents[spans] + 1,
                labels,
                scores[spans, labels],
            )
            for start, length, label, score in zip(
                *(column.tolist() for column in candidates)
            ):
                spans_by_start[start].append((start + length, label, score))

        # Each path is (score, last entity, backpointer to the previous path).
        outside = (0.0, None, None)
        transitions = self.transitions.tolist()
        for pos in sorted(
            spans_by_start.keys()
            | {end for spans in spans_by_start.values() for end, _, _ in spans}
        ):
            adjacent_paths = paths_by_end.pop(pos, {})
            for end, label, score in spans_by_start.get(pos, ()):
                options = [
                    (path[0] + transitions[prev][label], path)
                    for prev, path in adjacent_paths.items()
                ]
                total, backpointer = max(
                    [(outside[0], outside), *options], key=lambda option: option[0]
                )
                if (
                    label not in paths_by_end[end]
                    or total + score > paths_by_end[end][label][0]
                ):
                    paths_by_end[end][label] = (
                        total + score,
                        (pos, end, label),
                        backpointer,
                    )
            outside = max([outside, *adjacent_paths.values()], key=lambda path: path[0])
        segments = []
        while outside[1]:
            _, segment, outside = outside
            segments.append(segment)
        return segments[::-1]

    def expectations(
        self, lattice: Lattice, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return span marginals per label and expected transition counts for a batch of short sequences.

        Uses the forward-backward algorithm, with state 0 as the outside state.
        """
        sequence_ids = offsets_to_segment_ids(offsets)[lattice.starts]
        n_steps = np.diff(offsets).max()
        max_span_length = lattice.extents.max() + 1
        n_states = len(self.transitions) + 1
        span_index = (
            lattice.starts - offsets[sequence_ids],
            lattice.extents,
            sequence_ids,
            slice(1, None),
        )
        potentials = np.zeros((n_steps, max_span_length, len(offsets) - 1, n_states))
        potentials[span_index], potentials[:, 0, :, 0] = (
            np.exp(self.scores(lattice).astype(float)),
            1,
        )
        exp_trans = np.exp(np.pad(self.transitions, (1, 0)))

        alpha, alpha_start = np.zeros(
            (2, n_steps + max_span_length + 1, len(offsets) - 1, n_states)
        )
        alpha[0, :, 0] = 1
        for step in range(n_steps):
            alpha_start[step] = alpha[step] @ exp_trans
            alpha[step + 1 : step + 1 + max_span_length] += (
                alpha_start[step] * potentials[step]
            )
        beta = np.zeros_like(alpha)
        beta_start = np.zeros_like(alpha)
        beta[n_steps] = 1 / alpha[n_steps].sum(axis=1, keepdims=True)
        for step in reversed(range(n_steps)):
            potentials[step] *= beta[step + 1 : step + 1 + max_span_length]
            beta_start[step] = potentials[step].sum(axis=0)
            beta[step] = beta_start[step] @ exp_trans.T
        marginals = (
            potentials[span_index] * alpha_start[span_index[0], sequence_ids, 1:]
        )
        return (
            marginals,
            (
                exp_trans
                * (alpha.reshape(-1, n_states).T @ beta_start.reshape(-1, n_states))
            )[1:, 1:],
        )


def train(
    model: SemiMarkovField,
    batches: Iterable[tuple[Lattice, np.ndarray, list[Segment]]],
    learning_rate: float = 0.5,
) -> SemiMarkovField:
    """Update the model in place with AdaGrad to maximize the conditional likelihood of each batch's gold segments."""
    grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for lattice, offsets, segments in batches:
        span_grad, transition_grad = model.expectations(lattice, offsets)
        label_by_end = {end: label for _, end, label in segments}
        for start, end, label in segments:
            span_grad[
                (lattice.starts == start) & (lattice.extents == end - start - 1), label
            ] -= 1
            if start in label_by_end:
                transition_grad[label_by_end[start], label] -= 1

        spans, labels = np.nonzero(np.abs(span_grad) > NEGLIGIBLE_THRESHOLD)
        weight_indices = (
            lattice.features[spans] * len(model.transitions) + labels[:, None]
        )
        weight_indices, inverse = np.unique(weight_indices.ravel(), return_inverse=True)
        grad = np.bincount(
            inverse, np.repeat(span_grad[spans, labels], lattice.features.shape[1])
        )
        grad_sq_sum.ravel()[weight_indices] += grad**2
        model.weights.ravel()[weight_indices] -= (
            learning_rate * grad / np.sqrt(grad_sq_sum.ravel()[weight_indices])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[...] -= (
            learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model
