"""Training data as blocks of bin indices: binned once, cached on the executors, and reused across fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple, NotRequired, TypedDict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.arrow import (
    key_schema,
    create_local_df,
    to_matrix,
    prepend_keys,
)
from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.models.recipes import BINS
from tickloom.session import freeze_worker_gc, get_size_limit
from tickloom.sources.workspace import create_folder_with_cleanup

BLOCK_ROWS = 131_072
BLOCKS_PER_TASK = 8
# Every task emits a histogram per active node, so the block count grows only with the square root of the data size
# until blocks are full: two for a few thousand rows, twenty for a million.
UNIT_CELLS, MIN_BLOCKS = 100_000, 2
# Approximate size of the uniform sample of training rows whose quantiles define the bin edges.
BIN_SAMPLE_ROWS = 20_000
# Pad blocks to this size. TCP delays the end of a smaller payload by 40 ms, which would double the time of a pass.
MIN_BLOCK_BYTES = 100_000


class Block(TypedDict):
    """A chunk of one fold, training rows first. Only training rows have ``labels`` and ``draws`` (row hashes)."""

    fold: int
    number: int
    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    padding: bytes
    margins: NotRequired[dict[int, np.ndarray]]


class FoldStats(NamedTuple):
    """The number of training rows, test rows and blocks in a fold."""

    size: int
    tests: int
    blocks: int

    @property
    def block_size(self) -> int:
        """The average number of training rows per block, rounded up."""
        return math.ceil(self.size / self.blocks)


@dataclass(frozen=True)
class BinnedFolds:
    """Binned ``blocks`` for a set of folds. ``tested`` holds an ordered array of test rows for each ``block``."""

    features: Sequence[str]
    folds: Mapping[int, FoldStats]
    edges: Mapping[int, np.ndarray]
    blocks: RDD[Block]
    tested: DataFrame


@contextmanager
def binned(
    rows: DataFrame,
    identity: Sequence[str],
    features: Sequence[str],
    spread: bool = True,
) -> Iterator[BinnedFolds]:
    """Bin labelled rows, given once per ``fold`` with their ``split``, by the quantiles of each fold's training rows.

    Rows are hash-partitioned into blocks by their ``identity`` columns. Blocks hold at most about
    ``spark.tickloom.blockRows`` rows. With ``spread``, even a fold within that limit is split into several blocks.
    Folds without training rows are dropped.
    """
    spark, width = rows.sparkSession, len(features)
    rows = rows.selectExpr(
        "int(fold) AS fold",
        "split = 'train' AS trains",
        f"xxhash64({', '.join(identity)}) AS draw",
        "tinyint(label) AS label",
        f"IF(split = 'train', NULL, struct({', '.join(identity)}, label)) AS tested",
        f"array({', '.join(f'double({name})' for name in features)}) AS features",
    )
    max_block_rows = get_size_limit(spark, "blockRows", BLOCK_ROWS)
    folds = {}
    for fold, size, total in sorted(
        aggregate_by(
            rows, ["fold"], size="count_if(trains)", total="count(1)"
        ).collect()
    ):
        blocks = math.ceil(total / max_block_rows)
        if spread or blocks > 1:
            blocks = max(blocks, math.isqrt(total * width // UNIT_CELLS), MIN_BLOCKS)
        if size:
            folds[fold] = FoldStats(size, total - size, blocks)
    *offsets, num_blocks = accumulate(
        (fold.blocks for fold in folds.values()), initial=0
    )
    plan = [
        (fold_id, fold.size, fold.blocks, offset)
        for (fold_id, fold), offset in zip(folds.items(), offsets)
    ]
    rows = rows.join(
        F.broadcast(
            create_local_df(spark, plan, "fold int, size long, blocks int, first int")
        ),
        "fold",
    )
    edges = _compute_fold_edges(rows.filter(f"pmod(draw, size) < {BIN_SAMPLE_ROWS}"))
    rows = with_columns(rows, block="int(first + pmod(xxhash64(draw), blocks))")
    rows = _bin_features(rows, edges).repartitionById(max(num_blocks, 1), "block")

    with ExitStack() as cleanup:
        folder, remove_folder = create_folder_with_cleanup(spark)
        cleanup.callback(remove_folder)
        packed_df = _pack(rows, width)
        packed_df.write.parquet(f"{folder}/blocks")
        packed_df = spark.read.schema(packed_df.schema).parquet(f"{folder}/blocks")
        num_partitions = max(
            min(num_blocks, spark.sparkContext.defaultParallelism),
            math.ceil(num_blocks / BLOCKS_PER_TASK),
            1,
        )
        partition_id = F.expr(
            f"int(bigint(block) * {num_partitions} DIV {max(num_blocks, 1)})"
        )
        blocks = (
            packed_df.drop("tested")
            .repartitionById(num_partitions, partition_id)
            .rdd.map(lambda row: _deserialize_block(row, width))
        )
        cleanup.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        yield BinnedFolds(
            list(features), folds, edges, blocks, packed_df.select("block", "tested")
        )


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values: all of them at low cardinality, else one above each quantile."""
    sorted_values = np.sort(values)
    distinct = np.unique(values)
    quantiles = sorted_values[np.arange(1, BINS) * (len(values) - 1) // BINS]
    low_indices = (
        np.arange(BINS - 1)
        if len(distinct) <= BINS
        else distinct.searchsorted(quantiles)
    )
    low_indices = np.minimum(low_indices, max(len(distinct) - 2, 0))
    low = distinct[low_indices]
    high = distinct.take(low_indices + 1, mode="clip")
    midpoints = low / 2 + high / 2
    return np.where((low <= midpoints) & (midpoints < high), midpoints, low)


def _compute_fold_edges(sample: DataFrame) -> dict[int, np.ndarray]:
    def compute_edges(group: pa.Table) -> pa.Table:
        edges = np.array(
            [compute_bin_edges(values) for values in to_matrix(group["features"]).T]
        )
        return prepend_keys(group, ["fold"], pa.table({"edges": [edges.tobytes()]}))

    groups = sample.filter("trains").select("fold", "features").groupBy("fold")
    edge_rows = groups.applyInArrow(compute_edges, "fold int, edges binary").collect()
    return {
        fold: np.frombuffer(edges).reshape(-1, BINS - 1) for fold, edges in edge_rows
    }


def _bin_features(rows: DataFrame, edges: Mapping[int, np.ndarray]) -> DataFrame:
    """Replace ``features`` with ``codes``, a one-byte bin index per feature, to reduce shuffle and sort volume."""
    passthrough_cols = ["fold", "block", "trains", "draw", "label", "tested"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix, folds = to_matrix(batch["features"]), batch["fold"].to_numpy()
            codes = np.empty(matrix.shape, np.uint8)
            for fold in np.unique(folds):
                indices = np.flatnonzero(folds == fold)
                codes[indices] = np.uint8(
                    [
                        bins.searchsorted(values)
                        for bins, values in zip(edges[fold], matrix[indices].T)
                    ]
                ).T
            column = pa.Array.from_buffers(
                pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
            )
            yield batch.select(passthrough_cols).append_column(
                "codes", column.cast(pa.binary())
            )

    return rows.select(*passthrough_cols, "features").mapInArrow(
        encode, f"{key_schema(rows, passthrough_cols)}, codes binary"
    )


def _pack(rows: DataFrame, width: int) -> DataFrame:
    """Serialize each block into a single row."""

    def serialize_block(group: pa.Table) -> pa.Table:
        group = group.sort_by([("trains", "descending"), ("draw", "ascending")])
        num_train = pc.sum(group["trains"]).as_py()
        row_codes = group["codes"].combine_chunks().cast(pa.binary(width))
        codes = (
            np.frombuffer(row_codes.buffers()[1], np.uint8, len(group) * width)
            .reshape(-1, width)
            .T
        )
        arrays = {
            "codes": codes,
            "labels": group["label"][:num_train],
            "draws": group["draw"][:num_train],
        }
        columns = {
            name: [np.asarray(array).tobytes()] for name, array in arrays.items()
        }
        test_rows = pa.ListArray.from_arrays(
            [0, len(group) - num_train], group["tested"][num_train:].combine_chunks()
        )
        return prepend_keys(
            group, ["fold", "block"], pa.table({**columns, "tested": test_rows})
        )

    schema = "fold int, block int, codes binary, labels binary, draws binary"
    return rows.groupBy("block").applyInArrow(
        serialize_block, f"{schema}, tested array<{dict(rows.dtypes)['tested']}>"
    )


def _deserialize_block(row: Row, width: int) -> Block:
    return {
        "fold": row.fold,
        "number": row.block,
        "codes": np.frombuffer(row.codes, np.uint8).reshape(width, -1),
        "labels": np.frombuffer(row.labels, np.int8),
        "draws": np.frombuffer(row.draws, np.uint64),
        "padding": bytes(max(MIN_BLOCK_BYTES - len(row.codes), 0)),
    }


def map_folds(
    blocks: RDD[Block],
    work_items: Sequence[tuple[int, Any]],
    func: Callable[[Any, list[Block]], Iterable],
    lanes: int = 1,
) -> RDD:
    """Call ``func(item, fold_blocks)`` for each (fold, item) pair in every partition that has blocks of that fold.

    Up to ``lanes`` tasks read each partition and divide a fold's items among themselves, so parallelism can exceed
    the number of blocks.
    """
    num_partitions = blocks.getNumPartitions()
    items_by_fold = {}
    for fold, item in work_items:
        items_by_fold.setdefault(fold, []).append(item)
    lanes = min(lanes, max(map(len, items_by_fold.values())))

    def process_partition(index: int, partition: Iterable[Block]) -> Iterator:
        freeze_worker_gc()
        blocks_by_fold = {}
        for block in partition:
            blocks_by_fold.setdefault(block["fold"], []).append(block)
        for fold, fold_blocks in blocks_by_fold.items():
            for item in items_by_fold.get(fold, [])[index // num_partitions :: lanes]:
                yield from func(item, fold_blocks)

    return (
        blocks if lanes == 1 else blocks.context.union([blocks] * lanes)
    ).mapPartitionsWithIndex(process_partition)
