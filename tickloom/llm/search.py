"""Exact top-k BM25 search: run block-max WAND on each inverted index shard using global statistics, then merge."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    compress_array,
    decompress_array,
    offsets_to_segment_ids,
)
from tickloom.llm.corpus import count_partitions, materialize, staged, texts
from tickloom.llm.inverted_index import (
    ARRAY_DTYPES,
    Shard,
    document_frequencies,
    build_shards,
)
from tickloom.llm.parcels import Batches, map_buckets
from tickloom.llm.wand import Bm25, QueryBatch

# Per-task sizing: the number of terms in a query group, and the maximum number of shards to search.
GROUP_TERMS, TASK_SHARDS = 4_000_000, 32
BATCH_QUERIES = 1_024
# A query batch is serialized as one row of these compressed int64 arrays. Terms are indices into its vocabulary.
QUERY_ARRAYS = ("query_ids", "query_sizes", "query_terms", "vocabulary", "frequencies")
BATCH_SCHEMA = "group int, batches int, " + ", ".join(
    f"{name} binary" for name in QUERY_ARRAYS
)
# The lower 33 bits of monotonically_increasing_id() hold the row number within the partition.
IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} = 0"


@staged
def top_k(
    queries: DataFrame,
    index: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    group_terms: int = GROUP_TERMS,
) -> DataFrame:
    """Return the top ``k`` indexed documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Like documents, queries have ``doc_id`` and ``text`` columns; each distinct word in the full text counts once. A
    term adds ``ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``,
    with ``N``, ``df`` and the mean computed over all shards. Ties are broken by ascending ``doc_id``.

    Each (query group, shard) pair is processed by exactly one task, so total work scales with queries times documents
    while per-task work stays bounded. Tasks read their shards sequentially in place; the index is never shuffled or
    sorted.

    A document must share a term with the query to match, so null or empty queries have no hits. Rows with a null id
    are dropped, duplicate ids count as one query, other columns are ignored, and the result is empty if there are no
    queries or no documents.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b between 0 and 1")
    num_shards, num_docs, num_words = index.agg(
        F.count("*"), F.sum("n_documents"), F.sum("n_words")
    ).first()
    bm25 = Bm25(num_docs or 0, (num_words or 1) / (num_docs or 1), k1, b)

    terms = texts(queries).mapInArrow(
        _query_terms, "query_id long, leading_term long, term long"
    )
    grouped_terms = terms.join(
        materialize(document_frequencies(index)), "term"
    ).groupBy("query_id", "leading_term")
    terms_by_query = materialize(
        grouped_terms.agg(
            F.collect_list(F.struct("term", "documents")).alias("asked"),
            F.count("*").alias("size"),
        )
    )

    num_groups = count_partitions(
        terms_by_query.agg(F.sum(F.col("size") + k)).first()[0], group_terms
    )
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_index_partitions = max(
        count_partitions(num_shards, TASK_SHARDS),
        min(num_shards, count_partitions(2 * num_cores, num_groups)),
    )
    bucketed_queries = terms_by_query.selectExpr(
        "*", f"pmod(xxhash64(query_id), {num_groups}) AS bucket"
    )
    batches = map_buckets(
        bucketed_queries,
        _pack_queries,
        BATCH_SCHEMA,
        ["leading_term"],
        num_groups,
        task_each=True,
    )
    colocated = _colocate_shards_and_queries(
        index.coalesce(num_index_partitions),
        batches.repartitionById(num_groups, "group"),
    )
    hits = colocated.mapInArrow(
        partial(_search_shards, bm25, k), "query_id long, doc_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _query_terms(batches: Batches) -> Batches:
    for shard in build_shards(batches):
        columns = [shard.doc_ids[shard.postings], shard.leading_terms()[shard.postings]]
        terms = shard.terms[
            offsets_to_segment_ids(lengths_to_offsets(shard.list_lengths))
        ]
        yield pa.record_batch([*columns, terms], ["query_id", "leading_term", "term"])


def _pack_queries(pieces: Batches) -> Batches:
    group = pa.Table.from_batches(list(pieces))
    starts = range(0, len(group), BATCH_QUERIES)
    metadata = {
        "group": np.int32([group["bucket"][0].as_py()]),
        "batches": np.int32([len(starts)]),
    }
    for start in starts:
        queries = group.slice(start, BATCH_QUERIES)
        terms, doc_freqs = (
            field.to_numpy()
            for field in queries["asked"].combine_chunks().flatten().flatten()
        )
        vocabulary, first_idx, term_idx = np.unique(terms, True, True)
        arrays = (
            queries["query_id"].to_numpy(),
            queries["size"].to_numpy(),
            term_idx,
            vocabulary,
            doc_freqs[first_idx],
        )
        yield pa.record_batch(
            metadata
            | {
                name: [compress_array(array, "<i8")]
                for name, array in zip(QUERY_ARRAYS, arrays)
            }
        )


def _colocate_shards_and_queries(
    lanes: DataFrame, query_groups: DataFrame
) -> DataFrame:
    """Build one partition per (index partition, query group) pair, holding each of its shards and query batches once.

    ``lanes`` is the coalesced index. Query batches are joined to the first shard of each index partition, and shards
    to the first batch of each query group.
    """
    lanes = lanes.selectExpr(*ARRAY_DTYPES, f"{IS_FIRST_IN_PARTITION} AS has_batch")
    query_groups = query_groups.selectExpr(
        "batches", *QUERY_ARRAYS, f"{IS_FIRST_IN_PARTITION} AS has_shard"
    )
    pairs = lanes.join(
        query_groups.hint("shuffle_replicate_nl"), F.expr("has_batch OR has_shard")
    )
    return pairs.selectExpr(
        "batches",
        *(f"IF(has_batch, {name}, NULL) AS {name}" for name in QUERY_ARRAYS),
        *(f"IF(has_shard, {name}, NULL) AS {name}" for name in ARRAY_DTYPES),
    )


def _search_shards(bm25: Bm25, k: int, pairs: Batches) -> Batches:
    # Python workers are reused, so Arrow's allocator may still hold memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    query_batches, pending_shards = [], []
    for rows in pairs:
        for row in range(len(rows)):
            if rows["query_ids"][row].is_valid:
                ids, sizes, term_idx, vocabulary, doc_freqs = (
                    decompress_array(rows[name][row], "<i8") for name in QUERY_ARRAYS
                )
                query_batches.append(
                    (
                        ids,
                        QueryBatch(
                            vocabulary[term_idx],
                            bm25.rarity(doc_freqs)[term_idx],
                            lengths_to_offsets(sizes),
                            k,
                        ),
                    )
                )
            if rows["doc_ids"][row].is_valid:
                pending_shards.append(Shard.read(rows, row))
            while pending_shards and len(query_batches) == rows["batches"][row].as_py():
                shard = pending_shards.pop()
                saturation = bm25.saturation(shard)
                for _, batch in query_batches:
                    batch.search(shard, saturation)
    for query_ids, batch in query_batches:
        query_idx, doc_ids, scores = batch.results()
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "doc_id": doc_ids, "score": scores}
        )
