"""Packing of tokenized documents into training sequences, using a least-squares plan over the length histogram."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.arrow import create_local_df
from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary,
    to_list_column,
    offsets_to_segment_ids,
    ranges,
    slice_text_batches,
)
from tickloom.llm.corpus import materialize, texts
from tickloom.llm.pack_plan import Pattern, plan_windows
from tickloom.llm.parcels import Batches
from tickloom.llm.tokenizing import Vocabulary

WINDOW = 2048
# Lengths are rounded up to one of this many size classes, wasting half a class width per piece on average.
SIZE_CLASSES = 256
# Number of salt values used when numbering the pieces of a size class. Avoids skew when one class holds most pieces.
LANES = 1024
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = WINDOW,
    depth: int = 3,
) -> DataFrame:
    """Split documents into pieces (see ``split_into_pieces``) and assign each a ``sequence_id`` and ``offset``."""
    return assign_sequences(
        split_into_pieces(docs, tokenizer_file, eos_id, window), window, depth
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into full windows plus any remainder.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). Null or empty text gives one piece containing only ``eos_id``. Rows with a null id are
    dropped, duplicate ids count as one document, other columns are ignored, and empty input gives empty output.
    """
    encode = Vocabulary.read(tokenizer_file).shared_encoder(docs.sparkSession)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // window)
            doc_idx = offsets_to_segment_ids(lengths_to_offsets(counts))
            starts = ranges(np.zeros_like(counts), counts) * window
            lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
            columns = [
                batch["doc_id"].take(doc_idx),
                starts,
                lengths,
                doc_lengths[doc_idx],
            ]
            names = ["doc_id", "start", "length", "doc_tokens", "ids"]
            yield pa.record_batch(
                [*columns, to_binary_column(ids, lengths_to_offsets(lengths))], names
            )

    return texts(docs).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def assign_sequences(
    pieces: DataFrame, window: int = WINDOW, depth: int = 3
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    A global size histogram determines a plan of patterns with up to ``depth`` sizes (see ``pack_plan``). Pieces are
    numbered within each size class and mapped to sequences by that number. Ties are broken by a hash of ``doc_id`` and
    ``start``, so the result is independent of partitioning. Other columns are kept; existing assignments are replaced.
    """
    spark = pieces.sparkSession
    num_classes = min(window, SIZE_CLASSES)
    salted = materialize(pieces.drop("sequence_id", "offset")).select(
        F.struct("*").alias("piece"),
        F.expr(f"(length * {num_classes} + {window - 1}) div {window}").alias("size"),
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(LANES)).alias("lane"),
    )
    histogram = salted.groupBy("size", "lane").count().toArrow()
    size, salt, count = (column.to_numpy() for column in histogram.columns)
    if not ((size > 0) & (size <= num_classes)).all():
        raise ValueError(f"The length of a piece must lie between 1 and {window}")
    counts = np.zeros((num_classes + 1, LANES), np.int64)
    counts[size, salt] = count
    salt_offsets = create_local_df(
        spark,
        enumerate((counts.cumsum(axis=1) - counts).tolist()),
        "size long, earlier array<long>",
    )

    row_number = F.row_number().over(
        Window.partitionBy("size", "lane").orderBy("piece.doc_id", "piece.start")
    )
    numbered = salted.withColumn("in_lane", row_number).join(
        F.broadcast(salt_offsets), "size"
    )
    numbered = numbered.selectExpr(
        "piece", "size", "earlier[int(lane)] + in_lane - 1 AS number"
    )
    slot_ranges = F.broadcast(
        _build_slot_ranges(spark, plan_windows(counts.sum(axis=1), depth))
    )
    assigned = numbered.join(slot_ranges, "size").filter(
        "number >= first_number AND number < end_number"
    )
    assigned = assigned.selectExpr(
        "piece",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
    )
    by_sequence = Window.partitionBy("sequence_id").orderBy(
        F.desc("piece.length"), "piece.doc_id", "piece.start"
    )
    end_offset = F.sum("piece.length").over(
        by_sequence.rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.select(
        "piece.*", "sequence_id", (end_offset - F.col("piece.length")).alias("offset")
    )


def _build_slot_ranges(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Return, for each size in each pattern, the range of piece numbers assigned to that pattern's sequences."""
    rows, offsets, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        for size, count in Counter(pattern).items():
            rows.append(
                (
                    size,
                    offsets[size],
                    offsets[size] + count * repeats,
                    sequence_id,
                    count,
                )
            )
            offsets[size] += count * repeats
        sequence_id += repeats
    schema = "size long, first_number long, end_number long, first_sequence long, per_sequence long"
    return create_local_df(spark, rows, schema)


def build_sequences(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``piece_lengths`` (for attention masks) and ``input_ids``.

    Each sequence is padded to ``window`` tokens, unless its length is a power of two.
    """

    def pad_sequences(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = flatten_binary(batch["ids"], "<u4")
            lengths = np.diff(offsets)
            padded_offsets = lengths_to_offsets(
                np.where(np.bitwise_count(lengths) == 1, lengths, window)
            )
            padded = np.full(padded_offsets[-1], pad_id, np.int32)
            for start, end, padded_start in zip(
                offsets[:-1], offsets[1:], padded_offsets
            ):
                padded[padded_start : padded_start + end - start] = ids[start:end]
            yield batch.drop_columns("ids").append_column(
                "input_ids", to_list_column(padded, padded_offsets)
            )

    grouped = pieces.groupBy("sequence_id").agg(
        F.expr("array_sort(collect_list((offset, length, ids))) AS pieces")
    )
    concatenated = grouped.selectExpr(
        "sequence_id",
        "pieces.length AS piece_lengths",
        "aggregate(pieces.ids, X'', (a, b) -> concat(a, b)) AS ids",
    )
    return concatenated.mapInArrow(
        pad_sequences,
        "sequence_id long, piece_lengths array<long>, input_ids array<int>",
    )
