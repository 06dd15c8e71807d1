"""Repartitioning that scales the partition count with the input size, keeping the rows per task bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tickloom.session import get_size_limit

# This much Parquet holds about 200,000 daily bars, which take hundreds of bytes each in hash tables and sorts.
TASK_BYTES = 4 << 20


def estimate_partition_count(df: DataFrame) -> int | None:
    """A task per ``spark.tickloom.taskBytes`` of the files read; None if they are too small to give every core one."""
    spark = df.sparkSession
    num_partitions = math.ceil(
        _get_input_bytes(df) / get_size_limit(spark, "taskBytes", TASK_BYTES)
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > min_partitions else None


def repartition_by_input_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into ``estimate_partition_count`` partitions. The rows per key must be bounded.

    Spark coalesces small shuffle partitions, but never splits large ones for a window or an aggregation. For small
    inputs, Spark chooses the partition count.
    """
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def _get_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = filter(
        _is_file_relation, (leaves.apply(index) for index in range(leaves.size()))
    )
    # Deduplicate by root paths, so that a table joined to its own summary is counted once.
    sizes = {
        source.relation()
        .location()
        .rootPaths()
        .mkString("\n"): int(source.stats().sizeInBytes())
        for source in sources
    }
    return sum(sizes.values())


def _is_file_relation(source: JavaObject) -> bool:
    return (
        source.nodeName() == "LogicalRelation"
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
