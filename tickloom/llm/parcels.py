"""Efficient shuffling of many small records (e.g. one per word) by packing them into a few rows per bucket.

Each Spark row adds about 20 bytes and a microsecond of overhead per shuffle, regardless of its contents. A packed row,
or parcel, stores many records with one binary column per field, so near-constant fields also compress very well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import to_binary_column, find_run_offsets
from tickloom.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]


def parcel_schema(*fields: str) -> str:
    """Return the DDL schema for parcels with the given fields."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def parcels(buckets: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving their order. Use ``arrays.flatten_binary`` to unpack a field."""
    # NumPy's stable sort uses radix sort for keys of up to 16 bits.
    fits_uint16 = len(buckets) and 0 <= buckets.min() and buckets.max() < 1 << 16
    order = np.argsort(
        buckets.astype(np.uint16) if fits_uint16 else buckets, kind="stable"
    )
    buckets = buckets[order]
    offsets = find_run_offsets(buckets)
    columns = {
        name: to_binary_column(values[order], offsets)
        for name, values in fields.items()
    }
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]].astype(np.int64), **columns}
    )


def map_buckets(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
    buckets: int | None = None,
    task_each: bool = False,
) -> DataFrame:
    """Call ``func`` once per ``bucket`` value, with an iterator over that bucket's batches sorted by ``order``.

    A bucket is never fully loaded into memory unless ``func`` buffers it. If the number of ``buckets`` is given, their
    0-based ids are assigned to partitions round-robin, which balances better than hash partitioning. With
    ``task_each``, each of those buckets gets its own partition.
    """

    def split_by_bucket(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            bucket_ids = batch["bucket"].to_numpy()
            for start, end in pairwise(find_run_offsets(bucket_ids).tolist()):
                yield bucket_ids[start], batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Batches:
        for _, bucket in groupby(split_by_bucket(batches), itemgetter(0)):
            yield from func(batch for _, batch in bucket)

    if buckets:
        num_partitions = (
            buckets
            if task_each
            else min(buckets, get_shuffle_partitions(df.sparkSession, per_core=2))
        )
        partitioned = df.repartitionById(
            num_partitions, (df["bucket"] % num_partitions).cast("int")
        )
    else:
        partitioned = df.repartition("bucket")
    return partitioned.sortWithinPartitions("bucket", *order).mapInArrow(
        process_partition, schema
    )
