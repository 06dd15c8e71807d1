"""A sharded inverted index. Each shard is built from consecutive documents without a shuffle.

Terms are ASCII-lowercased words identified by their 64-bit fingerprints. Shards store only raw counts, so shards for
new documents can be appended to an existing index. Arrays stay compressed until a task reads them, because the JVM
makes several copies of every row it transfers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    compress_array,
    decompress_array,
    iter_balanced_slices,
    offsets_to_segment_ids,
    slice_text_batches,
)
from tickloom.llm.corpus import materialize_large_rows, texts
from tickloom.llm.parcels import Batches
from tickloom.llm.words import WordSpans

SHARD_BYTES, SHARD_DOCUMENTS = 10 << 20, 4_096
TERM_BATCH_SIZE = 1 << 14
ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "list_lengths": "<u2",
    "postings": "<u2",
    "counts": "<i4",
}
INDEX_SCHEMA = "shard long, n_documents long, n_words long, " + ", ".join(
    f"{name} binary" for name in ARRAY_DTYPES
)


@dataclass(frozen=True)
class Shard:
    """Sorted ``terms`` and their concatenated posting lists of shard-local document indices and term frequencies."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Shard:
        """Build a shard from a batch of documents.

        Documents are ordered by their most frequent term and then by length. Adjacent documents therefore tend to
        share a language and have similar weights, which keeps block-max bounds tight.
        """
        tokenized = (
            WordSpans.of(batch["text"], lower=True)
            for batch in slice_text_batches([rows])
        )
        hashes, lengths = map(
            np.concatenate,
            zip(*((words.identities(), words.counts) for words in tokenized)),
        )
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        terms, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        term_doc_pairs = ranks[
            encoded.indices.to_numpy()
        ] << 16 | offsets_to_segment_ids(lengths_to_offsets(lengths))
        term_doc_pairs, counts = np.unique(term_doc_pairs, return_counts=True)
        unordered_shard = cls(
            rows["doc_id"].to_numpy(),
            lengths,
            terms,
            np.bincount(term_doc_pairs >> 16),
            term_doc_pairs & 0xFFFF,
            counts,
        )
        order = np.lexsort((-lengths, unordered_shard.leading_terms()))
        postings = order.argsort()[unordered_shard.postings]
        return cls(
            unordered_shard.doc_ids[order],
            lengths[order],
            terms,
            unordered_shard.list_lengths,
            postings,
            counts,
        )

    @classmethod
    def read(cls, rows: pa.RecordBatch, row_index: int) -> Shard:
        """Deserialize a shard from one row of the index."""
        return cls(
            **{
                name: decompress_array(rows[name][row_index], dtype)
                for name, dtype in ARRAY_DTYPES.items()
            }
        )

    def leading_terms(self) -> np.ndarray:
        """Return each document's most frequent term, or 0 if it has no terms."""
        packed_maxima = np.full(len(self.doc_ids), len(self.terms))
        np.maximum.at(
            packed_maxima,
            self.postings,
            self.counts.astype(np.int64) << 32
            | offsets_to_segment_ids(lengths_to_offsets(self.list_lengths)),
        )
        return np.append(self.terms, 0)[packed_maxima & 0xFFFFFFFF]


def build_shards(
    batches: Batches, shard_documents: int = SHARD_DOCUMENTS
) -> Iterator[Shard]:
    """Index a partition's documents into shards bounded by both document count and byte size."""
    for batch in slice_text_batches(batches, SHARD_BYTES):
        for start, end in iter_balanced_slices(
            np.arange(len(batch) + 1), shard_documents
        ):
            yield Shard.of(batch.slice(start, end - start))


def build_index(docs: DataFrame, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Index the full text of all documents, one row per shard. To reuse the index, write one Parquet file per row.

    A null or empty text counts as a document with no terms. Null ids are dropped, duplicate ids count as one document,
    other columns are ignored, and empty input produces empty output.
    """
    if not 0 < shard_documents < 1 << 16:
        raise ValueError("A shard holds from 1 to 65,535 documents")

    def index_partition(batches: Batches) -> Batches:
        for shard_id, shard in enumerate(
            build_shards(batches, shard_documents), TaskContext.get().partitionId()
        ):
            metadata = {
                "shard": [shard_id],
                "n_documents": [len(shard.doc_ids)],
                "n_words": [int(shard.lengths.sum())],
            }
            arrays = {
                name: [compress_array(getattr(shard, name), dtype)]
                for name, dtype in ARRAY_DTYPES.items()
            }
            yield pa.record_batch(metadata | arrays)

    return materialize_large_rows(texts(docs).mapInArrow(index_partition, INDEX_SCHEMA))


def document_frequencies(index: DataFrame) -> DataFrame:
    """Return the number of ``documents`` containing each ``term``, summed across shards."""

    def extract_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for terms, list_lengths in zip(batch["terms"], batch["list_lengths"]):
                doc_counts = decompress_array(
                    list_lengths, ARRAY_DTYPES["list_lengths"]
                ).astype(np.int64)
                table = pa.table(
                    {
                        "term": decompress_array(terms, ARRAY_DTYPES["terms"]),
                        "documents": doc_counts,
                    }
                )
                yield from table.to_batches(TERM_BATCH_SIZE)

    shard_frequencies = index.select("terms", "list_lengths").mapInArrow(
        extract_frequencies, "term long, documents long"
    )
    return shard_frequencies.groupBy("term").agg(F.sum("documents").alias("documents"))
