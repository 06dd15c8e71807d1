"""Helpers for the few steps that process Arrow tables inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    """Return the DDL for the key columns, for use as a schema prefix."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"{name} {dtypes[name]}" for name in keys)


def prepend_keys(group: pa.Table, keys: Sequence[str], result: pa.Table) -> pa.Table:
    """Prepend a group's key columns to every row of its result."""
    key_table = (
        group.select(list(keys)).slice(0, 1).take(np.zeros(len(result), np.int32))
    )
    return pa.table(
        [*key_table.columns, *result.columns], names=[*keys, *result.column_names]
    )


def sort_rows(table: pa.Table, columns: Sequence[str]) -> pa.Table:
    """Sort a table by the given columns in ascending order."""
    return table.sort_by([(name, "ascending") for name in columns])


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by ``keys``. Groups may span batch boundaries."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        return (batch[start:end] for start, end in pairwise([0, *sorted(run_ends)]))

    segments = (segment for batch in batches for segment in split_by_key(batch))
    for _, group_segments in groupby(
        segments, lambda segment: [segment[key][0].as_py() for key in keys]
    ):
        yield pa.Table.from_batches(list(group_segments))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
