"""A small byte-level convolutional text classifier and its training loop, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution, max pooling and
a hidden layer to produce a logit. The mean logit over all chunks gives one probability per text.

A filter cannot compare bytes with each other, so the input also flags bytes that repeat a recent sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import (
    lengths_to_offsets,
    flatten_binary,
    offsets_to_segment_ids,
    ranges,
)
from tickloom.llm.optimizer import Adam

CHUNK, FILTER_WIDTH = 256, 6
# Chunks overlap by FILTER_WIDTH - 1 bytes, so every convolution window fits within a chunk.
STRIDE = CHUNK - FILTER_WIDTH + 1
EMBEDDING, FILTERS, HIDDEN = 8, 32, 16
# This byte never occurs in valid UTF-8, so it is safe to use as end-of-text padding.
PADDING = 0xFF
# A byte is flagged as a repeat if the 4-gram it ends also ended at most this many bytes earlier.
REPEAT_DISTANCE = 20
CHUNK_BATCH_SIZE = 32


@dataclass(frozen=True)
class Chunks:
    """Rows of ``CHUNK`` bytes and the offsets that group them by text. Every text has at least one chunk."""

    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Chunks:
        """Split texts into chunks. The last chunk is aligned to the end of its text, so only short texts are padded."""
        data, text_offsets = flatten_binary(texts)
        lengths = np.diff(text_offsets)
        last_starts = np.maximum(lengths - CHUNK, 0)
        chunk_counts = -(-last_starts // STRIDE) + 1
        offsets = lengths_to_offsets(chunk_counts)
        segment_ids = offsets_to_segment_ids(offsets)
        starts = text_offsets[segment_ids] + np.minimum(
            ranges(np.zeros_like(chunk_counts), chunk_counts) * STRIDE,
            last_starts[segment_ids],
        )
        rows = sliding_window_view(np.append(data, np.zeros(CHUNK, np.uint8)), CHUNK)[
            starts
        ]
        short_indices = np.flatnonzero(lengths < CHUNK)
        rows[offsets[short_indices]] = np.where(
            np.arange(CHUNK) < lengths[short_indices, None],
            rows[offsets[short_indices]],
            PADDING,
        )
        return cls(rows, offsets)

    def spread(
        self, text_indices: np.ndarray, max_chunks: int, phase: np.ndarray | float = 0.5
    ) -> Chunks:
        """Sample up to ``max_chunks`` evenly spaced chunks per selected text, offset by ``phase`` times the spacing."""
        chunk_counts = np.diff(self.bounds)[text_indices]
        sample_counts = np.minimum(chunk_counts, max_chunks)
        offsets = lengths_to_offsets(sample_counts)
        segment_ids = offsets_to_segment_ids(offsets)
        relative_positions = (
            ranges(np.zeros_like(sample_counts), sample_counts)
            + np.broadcast_to(phase, len(text_indices))[segment_ids]
        ) / sample_counts[segment_ids]
        return Chunks(
            self.rows[
                self.bounds[text_indices][segment_ids]
                + (relative_positions * chunk_counts[segment_ids]).astype(np.int64)
            ],
            offsets,
        )


def _encode_symbols(rows: np.ndarray) -> np.ndarray:
    """Encode chunk bytes as symbol IDs, adding 256 to bytes flagged as repeats."""
    ngrams = rows.ravel().astype(np.uint32)
    is_repeat = np.zeros(rows.size, bool)
    ngrams[1:] |= ngrams[:-1] << 8
    ngrams[2:] |= ngrams[:-2] << 16
    for distance in range(1, REPEAT_DISTANCE + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    # Ignore flags on the first bytes of each chunk, which were compared against the previous chunk.
    return rows + 256 * (
        is_repeat.reshape(rows.shape) & (np.arange(CHUNK) >= REPEAT_DISTANCE + 3)
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN with its weights (about 20 KB) keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize a network with random filters and a zeroed output layer, so it predicts 0.5 for every text."""
        weights = {
            "embedding": rng.normal(0, 0.5, (256, EMBEDDING)),
            "echo": rng.normal(0, 0.5, EMBEDDING),
            "filters": rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING) ** -0.5,
                (FILTERS, FILTER_WIDTH * EMBEDDING),
            ),
            "filter_bias": np.full(FILTERS, -1.0),
            "hidden": rng.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _convolve(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return embedded patches indexed by (chunk, position) and activations indexed by (chunk, filter, position)."""
        embedding_table = np.concatenate(
            [
                self.weights["embedding"],
                self.weights["embedding"] + self.weights["echo"],
            ]
        )
        embedded = embedding_table.take(symbols, axis=0).reshape(len(symbols), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, FILTER_WIDTH * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ]
        )
        return patches, self.weights["filters"] @ patches.transpose(0, 2, 1)

    def _combine(
        self, max_activations: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pooled features and hidden activations per chunk, and the probability per text."""
        pooled = max_activations.astype(np.float64) + self.weights["filter_bias"]
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        logits = np.add.reduceat(
            hidden @ self.weights["output"], offsets[:-1]
        ) / np.diff(offsets)
        return (
            pooled,
            hidden,
            0.5 + 0.5 * np.tanh((logits + self.weights["output_bias"]) / 2),
        )

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        symbols = _encode_symbols(chunks.rows)
        batch_starts = range(0, len(chunks.rows), CHUNK_BATCH_SIZE)
        max_activations = [
            self._convolve(symbols[start : start + CHUNK_BATCH_SIZE])[1].max(axis=2)
            for start in batch_starts
        ]
        return self._combine(np.concatenate(max_activations), chunks.bounds)[2]

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        symbols = _encode_symbols(chunks.rows)
        patches, activations = self._convolve(symbols)
        max_positions = activations.argmax(axis=2)
        chunk_indices = np.arange(len(chunks.rows))[:, None]
        pooled, hidden, probabilities = self._combine(
            activations[chunk_indices, np.arange(FILTERS), max_positions], chunks.bounds
        )

        grad_logits = ((probabilities - labels) / len(labels) / np.diff(chunks.bounds))[
            offsets_to_segment_ids(chunks.bounds)
        ]
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (hidden > 0)
        grad_pooled = grad_hidden @ self.weights["hidden"].T
        # Max pooling propagates gradients only to the bytes in each filter's highest-activation window.
        num_taps = FILTERS * FILTER_WIDTH
        symbols_at_max = sliding_window_view(symbols, FILTER_WIDTH, axis=1)[
            chunk_indices, max_positions
        ].reshape(-1, num_taps)
        flat_indices = (symbols_at_max * num_taps + np.arange(num_taps)).ravel()
        grad_symbol_taps = np.bincount(
            flat_indices, np.repeat(grad_pooled, FILTER_WIDTH), 512 * num_taps
        ).reshape(512, num_taps)
        grad_non_repeat, grad_repeat = np.split(
            grad_symbol_taps @ self.weights["filters"].reshape(num_taps, EMBEDDING), 2
        )
        return {
            "embedding": grad_non_repeat + grad_repeat,
            "echo": grad_repeat.sum(axis=0),
            "filters": np.einsum(
                "cf,cfp->fp",
                grad_pooled.astype(patches.dtype),
                patches[chunk_indices, max_positions],
            ),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def train(
    chunks: Chunks,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 64,
    chunks_per_text: int = 2,
) -> ByteNetwork:
    """Train a network on mini-batches of texts, sampling a few chunks from across each text at every step.

    Classes are sampled in proportion to the square root of their frequency, so a rare class still affects the filters.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if len(labels):
        sampling_weights = np.bincount(labels)[labels] ** -0.5
        optimizer = Adam(network.weights, steps, rate=0.02, decay=0.05)
        for text_indices in rng.choice(
            len(labels),
            (steps, batch_size),
            p=sampling_weights / sampling_weights.sum(),
        ):
            batch = chunks.spread(text_indices, chunks_per_text, rng.random(batch_size))
            optimizer.step(network.gradients(batch, labels[text_indices]))
    return network
