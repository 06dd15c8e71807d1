"""Token counting with a content-addressed cache, so that the same tokenizer never encodes a text twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import slice_text_batches
from tickloom.llm.corpus import materialize, staged, texts, shuffle_hash_join
from tickloom.llm.parcels import Batches
from tickloom.llm.tokenizing import Vocabulary
from tickloom.sources import filesystem
from tickloom.sources.workspace import create_scoped_folder

CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens long"


def read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read all current cache entries. Each run adds its own directory, and counts from interrupted runs are valid."""
    run_dirs = [
        f"{cache_dir}/{name}"
        for name in filesystem.children(spark, cache_dir)
        if name.startswith("counts-")
    ]
    return spark.read.schema(CACHE_SCHEMA).parquet(*run_dirs)


@staged
def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str | None = None,
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``from_cache`` (cached before this run) per document.

    The cache key is the SHA-256 of the normalized text plus a digest of the tokenizer file and library version. On a
    cache miss, only one document per digest is encoded, and its count is appended to the cache. Concurrent runs can
    share a cache. Without ``cache_dir``, the cache is scoped to this call.

    Null text is treated as empty and has zero tokens. No other normalization is applied by default, since it could
    change the count. If ``normalize`` is given, byte lengths, digests and token counts are computed on its output.
    Texts are never truncated. Rows with a null id are dropped, rows sharing an id count as one document, and other
    columns are ignored. Empty input produces empty output.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer_file)
    docs = texts(docs)
    cache_dir = cache_dir or create_scoped_folder(spark)
    if normalize:
        docs = docs.withColumn("text", F.coalesce(normalize(F.col("text")), F.lit("")))

    def read_tokenizer_cache() -> DataFrame:
        return read_cached_counts(spark, cache_dir).filter(
            F.col("tokenizer_digest") == vocabulary.digest()
        )

    doc_digests = materialize(
        docs.selectExpr(
            "doc_id",
            "bigint(octet_length(text)) AS n_bytes",
            "unhex(sha2(text, 256)) AS content_digest",
        )
    )
    distinct_digests = doc_digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    joined = distinct_digests.join(read_tokenizer_cache(), "content_digest", "left")
    cache_lookup = materialize(
        joined.groupBy("content_digest", "doc_id").agg(
            F.min("n_tokens").alias("n_tokens")
        )
    )
    counts = cache_lookup.filter("n_tokens IS NOT NULL").selectExpr(
        "content_digest", "n_tokens", "true AS from_cache"
    )

    cache_misses = cache_lookup.filter("n_tokens IS NULL").drop("n_tokens")
    if not cache_misses.isEmpty():
        run_dir = f"{cache_dir}/counts-{uuid.uuid4().hex}"
        _count_uncached_tokens(
            shuffle_hash_join(docs, cache_misses), vocabulary
        ).write.parquet(run_dir)
        new_counts = spark.read.schema(CACHE_SCHEMA).parquet(run_dir)
        counts = counts.union(
            new_counts.selectExpr("content_digest", "n_tokens", "false AS from_cache")
        )
    return doc_digests.join(counts, "content_digest").drop("content_digest")


def _count_uncached_tokens(
    cache_misses: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    encode = vocabulary.shared_encoder(cache_misses.sparkSession)

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            _, offsets = encode(batch["text"])
            yield pa.record_batch(
                {
                    "content_digest": batch["content_digest"],
                    "n_tokens": np.diff(offsets),
                }
            )

    counts = cache_misses.mapInArrow(
        count_partition_tokens, "content_digest binary, n_tokens long"
    )
    return counts.select(F.lit(vocabulary.digest()).alias("tokenizer_digest"), "*")
