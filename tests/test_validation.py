"""Tests for fitting models for multiple tickers in a single task."""

import pyarrow as pa

from tests.test_trees import examples
from tickloom.functions.arrow import iter_groups


def test_iter_groups_preserves_groups_across_batch_boundaries():
    table = pa.table(
        {
            "bundle": [0, 0, 0, 0, 1, 1],
            "ticker": [None, None, "A", "A", "A", "B"],
            "row": range(6),
        }
    )
    for batch_size in range(1, 7):
        groups = iter_groups(
            [table.to_batches()[0][:0], *table.to_batches(batch_size)],
            ["bundle", "ticker"],
        )
        assert [group["row"].to_pylist() for group in groups] == [
            [0, 1],
            [2, 3],
            [4],
            [5],
        ]
