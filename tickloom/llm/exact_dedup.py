"""Exact deduplication against historical digests indexed by minimal perfect hash functions.

Two texts are duplicates if they are identical after removing spaces and the control characters U+0009 to U+000D.
Among duplicates, the text with the most code points is kept, with ties broken by the smallest id.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import flatten_binary, slice_text_batches
from tickloom.llm.corpus import (
    documents,
    count_partitions,
    materialize,
    staged,
    texts,
    shuffle_hash_join,
)
from tickloom.llm.parcels import Batches
from tickloom.llm.perfect_hash import PerfectHash
from tickloom.llm.words import WHITESPACE

DIGESTS_PER_SHARD = 16_384
SLOT_DTYPE = np.dtype([("digest", "<u8", 4), ("doc_id", "<i8"), ("code_points", "<i8")])
INDEX_SCHEMA = "shard long, level_sizes array<long>, bits binary, slots binary"
# The document with the smallest rank key is the canonical one.
RANK_KEY_EXPR = "named_struct('shortness', -code_points, 'doc_id', doc_id) AS standing"


def _digest_texts(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        encoded = batch["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = pa.array(
            [sha256(text.translate(None, WHITESPACE)).digest() for text in encoded],
            pa.binary(),
        )
        code_points = pc.utf8_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "code_points": code_points}
        )


def _compute_digests(docs: DataFrame) -> DataFrame:
    digests = docs.mapInArrow(
        _digest_texts, "doc_id long, digest binary, code_points long"
    )
    return digests.selectExpr("doc_id", "digest", RANK_KEY_EXPR)


def _strip_whitespace(col_name: str) -> Column:
    return F.translate(col_name, WHITESPACE.decode(), "")


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).alias("shard")


def _digest_keys(table: pa.Table) -> np.ndarray:
    return flatten_binary(table["digest"].combine_chunks(), "<u8")[0].reshape(-1, 4)


def _build_shard(winners: pa.Table) -> pa.Table:
    keys = _digest_keys(winners)
    perfect_hash = PerfectHash.build(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["digest"][slot_indices] = keys
    for name in ("doc_id", "code_points"):
        slots[name][slot_indices] = winners[name].to_numpy()
    columns = {
        "level_sizes": [perfect_hash.level_sizes],
        "bits": [perfect_hash.bits],
        "slots": [slots.tobytes()],
    }
    return pa.table({"shard": winners["shard"][:1], **columns})


@staged
def build_index(
    history: DataFrame, shard_digests: int = DIGESTS_PER_SHARD
) -> DataFrame:
    """Build an index of the distinct texts in ``history``. Write it as Parquet to reuse it.

    Each row is a shard of about ``shard_digests`` digests. It holds a minimal perfect hash function and, per slot, the
    full SHA-256 with the canonical document's id and length. Nulls and duplicate ids are handled as in ``deduplicate``.
    """
    winners = materialize(
        _compute_digests(texts(history))
        .groupBy("digest")
        .agg(F.min("standing").alias("best"))
    )
    num_shards = count_partitions(winners.count(), shard_digests)
    sharded = winners.select(
        _shard_id(num_shards),
        "digest",
        "best.doc_id",
        (-F.col("best.shortness")).alias("code_points"),
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(_build_shard, INDEX_SCHEMA)
        .withColumn("shards", F.lit(num_shards))
    )


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    keys, matched_indices, matched_slots = (
        _digest_keys(probes),
        np.empty(0, np.int64),
        np.empty(0, SLOT_DTYPE),
    )
    for row in shard.to_pylist():
        slots = np.frombuffer(row["slots"], SLOT_DTYPE)[
            PerfectHash(row["level_sizes"], row["bits"]).slots(keys)
        ]
        matched_indices = np.flatnonzero((slots["digest"] == keys).all(axis=1))
        matched_slots = slots[matched_indices]
    columns = {name: matched_slots[name].copy() for name in ("doc_id", "code_points")}
    return pa.table({"digest": probes["digest"].take(matched_indices), **columns})


def _lookup_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Look up distinct digests in the index, returning matches with the canonical rank key as ``historical``."""
    num_shards = index.agg(F.max("shards")).first()[0] or 1
    # With a small history, many digests map to the same shard. Salt the probes and replicate the shard for each salt.
    num_salts = count_partitions(digests.count(), 4 * num_shards * DIGESTS_PER_SHARD)
    probes = digests.select(
        "digest",
        _shard_id(num_shards),
        F.pmod(F.hash("digest"), F.lit(num_salts)).alias("lane"),
    )
    replicated_index = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = probes.groupBy("shard", "lane").cogroup(
        replicated_index.groupBy("shard", "lane")
    )
    matches = cogrouped.applyInArrow(
        _probe_shard, "digest binary, doc_id long, code_points long"
    )
    return matches.selectExpr("digest", RANK_KEY_EXPR).withColumnRenamed(
        "standing", "historical"
    )


def _find_hash_collisions(
    assignments: DataFrame, docs: DataFrame, archive: DataFrame | None
) -> DataFrame:
    """Regroup by content the documents whose canonical document (``witness``) has different or missing text."""
    duplicates = assignments.filter("standing != witness").selectExpr(
        "doc_id", "standing", "witness.doc_id AS witness_id"
    )
    required_ids = duplicates.select(
        F.explode(F.array("doc_id", "witness_id")).alias("doc_id")
    ).distinct()
    required_docs = shuffle_hash_join(docs, required_ids, "left_semi")
    if archive is not None:
        required_docs = required_docs.union(
            shuffle_hash_join(
                archive,
                required_ids.join(assignments, "doc_id", "left_anti"),
                "left_semi",
            )
        )
    required_docs = materialize(required_docs)
    pairs = shuffle_hash_join(required_docs, duplicates).join(
        required_docs.toDF("witness_id", "witness_text"), "witness_id", "left"
    )
    texts_match = (F.col("text") == F.col("witness_text")) | (
        _strip_whitespace("text") == _strip_whitespace("witness_text")
    )
    mismatches = pairs.filter(~F.coalesce(texts_match, F.lit(False)))
    mismatches = materialize(
        mismatches.select(
            "doc_id", "standing", _strip_whitespace("text").alias("content")
        )
    )
    if mismatches.isEmpty():
        return mismatches.selectExpr("doc_id", "standing AS new_witness").limit(0)
    groups = materialize(
        mismatches.groupBy("content").agg(F.min("standing").alias("new_witness"))
    )
    return mismatches.join(groups, "content").select("doc_id", "new_witness")


@staged
def deduplicate(
    docs: DataFrame, index: DataFrame, archive: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``history_id`` for each document.

    Each distinct digest is looked up once in the index (see ``build_index``). Matches are grouped with the indexed
    canonical document, ``history_id``; unmatched documents are grouped by digest. Each duplicate is then compared byte
    by byte with its canonical document. If they differ or the canonical text is missing, the duplicate is regrouped by
    its own content, so a stale index never causes data loss. Canonical texts are read from ``docs``, falling back to
    ``archive``; both use the same id space.

    ``keep_id`` is the top-ranked document of a group, including its historical canonical document, and ``group_size``
    counts the group's rows in ``docs``. Null, empty and blank texts are all equal. Null ids are dropped, duplicate ids
    count as one document, other columns are ignored, and empty input produces empty output.
    """
    docs = texts(docs)
    digests = materialize(_compute_digests(docs))
    distinct_digests = materialize(
        digests.groupBy("digest").agg(F.min("standing").alias("best"))
    )
    canonical_candidates = materialize(
        distinct_digests.join(
            _lookup_digests(distinct_digests, index), "digest", "left"
        )
    )
    assignments = materialize(
        digests.join(canonical_candidates, "digest").withColumn(
            "witness", F.coalesce("historical", "best")
        )
    )

    collisions = _find_hash_collisions(
        assignments, docs, None if archive is None else texts(archive)
    )
    members = assignments.join(collisions, "doc_id", "left").selectExpr(
        "doc_id",
        "digest",
        "standing",
        "coalesce(new_witness, witness) AS witness",
        "CASE WHEN new_witness IS NULL THEN historical.doc_id END AS history_id",
    )
    keep_id = F.min(F.least("standing", "witness"))["doc_id"]
    groups = materialize(
        members.groupBy("digest", "witness").agg(
            keep_id.alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    return members.join(groups, ["digest", "witness"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
        "history_id",
    )


def deduplicate_corpus(docs: DataFrame, max_history_id: int | None = None) -> DataFrame:
    """Run ``deduplicate`` on a corpus with no stored index. Every document is looked up and has an output row.

    The index is built from documents with ids up to ``max_history_id``, which defaults to the midpoint of the id range.
    The cutoff shifts work between index lookups and grouping unmatched documents; only ``history_id`` depends on it.
    """
    if max_history_id is None:
        min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        max_history_id = ((min_id or 0) + (max_id or 0)) // 2
    return deduplicate(
        docs, build_index(documents(docs).filter(F.col("doc_id") <= max_history_id))
    )
