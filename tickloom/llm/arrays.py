"""Arrow columns as flat NumPy arrays, and the ragged-array steps that tasks run on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Working arrays are many times the size of their text; a slice this small keeps them near the processor's cache.
SLICE_BYTES = 1 << 20


def flatten_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values of a string or binary column end to end, read as ``dtype``, and the bounds of each row in them."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if wide else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]).astype(np.int64) // values.itemsize


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of number lists end to end, and the bounds of each row in them."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat``: one binary value per pair of neighbouring bounds."""
    offsets = pa.array(bounds * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def compress_array(values: np.ndarray, dtype: type | str) -> bytes:
    """Numbers as few bytes. Bytes of equal significance are put together first, since the high ones hardly vary."""
    values = np.ascontiguousarray(values, dtype)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress_array(stored: pa.BinaryScalar, dtype: type | str) -> np.ndarray:
    """The inverse of ``compressed``."""
    stored = stored.as_buffer()
    width = np.dtype(dtype).itemsize
    planes = pa.decompress(
        stored[8:], int.from_bytes(stored[:8], "little"), "zstd", asbytes=True
    )
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(width, -1), axis=1)
        .ravel()
        .view(dtype)
    )


def to_list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of several ranges, end to end."""
    bounds = lengths_to_offsets(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all keys stay the same."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``flag_edges``, and for each run of flags the number of the part that holds it."""
    starts, ends = find_true_run_edges(flags, bounds)
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def find_true_run_edges(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of set flags start and end, none reaching over a bound."""
    joined = np.zeros(len(flags) + 1, bool)
    np.logical_and(flags[:-1], flags[1:], out=joined[1:-1])
    joined[bounds] = False
    return np.flatnonzero(flags > joined[:-1]), np.flatnonzero(flags > joined[1:]) + 1


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges, which may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted values are in a sorted array, and the first position there of each of those."""
    places = np.searchsorted(ordered, wanted)
    inside = np.flatnonzero(places < len(ordered))
    found = inside[ordered[places[inside]] == wanted[inside]]
    return found, places[found]


def iter_balanced_slices(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Neighbouring runs in even groups that hold at most ``size`` values, and one run more."""
    total = int(bounds[-1])
    even_size = total // max(1, -(-total // size)) + 1
    return pairwise(find_run_offsets(bounds[:-1] // even_size).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``size`` bytes of ``text``. No text is cut."""
    for batch in batches:
        for start, end in iter_balanced_slices(flatten_binary(batch["text"])[1], size):
            yield batch.slice(start, end - start)
