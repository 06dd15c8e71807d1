"""Hard negative mining for contrastive training: find rows with another label that score just below an anchor's positives.

Rows are partitioned into shards of bounded size, and one task indexes each shard with a ``Gnat``. Anchors are streamed
through every shard and the per-shard top hits are merged. The result is exact.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.llm.arrays import lengths_to_offsets, flatten_lists
from tickloom.llm.corpus import count_partitions, materialize, staged
from tickloom.llm.gnat import HIGHEST, LOWEST, Gnat
from tickloom.llm.parcels import Batches
from tickloom.session import get_size_limit

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW_PERCENT = (30, 90)
# Approximate limit on vector components per shard. Smaller tables still use all cores unless shards would be tiny.
SHARD_CELLS, MIN_SHARD_ROWS = 4_000_000, 4_096
ANCHOR_BATCH_SIZE = 1_024
# Below this squared norm, inner products cannot overflow 64 bits.
MAX_SQUARED_NORM = "9e18"
HIT_SCHEMA = "anchor_id long, tag long, vec_id long, score long"


@staged
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Return the hardest negatives per ``anchor_id`` and ``positive_id``, with ``rank``, ``negative_id`` and both scores.

    Input rows have ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` selects the anchors. Components are
    multiplied by ``scale`` and floored, and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then by id. An anchor's positives are the top other rows with the same label. A positive's
    negatives are the top rows with a different label that score within ``window_percent`` of its score, inclusive.
    Rows above the window are likely mislabelled, and rows below it are too easy to learn from. Positives with no
    negatives are omitted.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its norm is
    so large that scores could overflow 64 bits. Shorter or empty vectors are zero-padded. For duplicate ids, the
    greatest row by label and then vector is kept. Other columns are ignored, and empty input produces empty output.
    """
    if min(positives, negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for")
    vectors = _quantize_embeddings(embeddings, is_anchor, scale)
    num_shards = _count_shards(vectors)
    anchors = vectors.filter("is_anchor")
    positive_queries = with_columns(
        anchors,
        windows=f"array(struct(0L AS tag, {LOWEST}L AS low, {HIGHEST}L AS high))",
    )
    positive_hits = _search(
        vectors, positive_queries, num_shards, positives, same_label=True
    )
    positive_hits = materialize(
        positive_hits.selectExpr(
            "anchor_id", "vec_id AS tag", "score AS positive_score"
        )
    )

    low, high = (
        f"CAST(positive_score AS decimal(19)) * {int(percent)} * 0.01"
        for percent in window_percent
    )
    bounds_expr = (
        f"{_clip_score(f'ceil({low})')} AS low, {_clip_score(f'floor({high})')} AS high"
    )
    windows = aggregate_by(
        positive_hits,
        ["anchor_id"],
        windows=f"collect_list(struct(tag, {bounds_expr}))",
    )
    negative_queries = materialize(
        anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    )
    negative_hits = _search(
        vectors, negative_queries, num_shards, negatives, same_label=False
    ).join(positive_hits, ["anchor_id", "tag"])
    return negative_hits.selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _clip_score(score_expr: str) -> str:
    return f"bigint(least(greatest({score_expr}, {LOWEST}L), {HIGHEST}L))"


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, quantize each embedding into ``vector`` and deduplicate by id."""
    df = embeddings.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
    # A null or NaN component propagates to the sum and fails the filter, since Spark orders NaN above all numbers.
    squared_norm_expr = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    df = df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm_expr} < {MAX_SQUARED_NORM}"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
        "is_anchor",
    )
    df = materialize(df)
    if df.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return df
    return materialize(
        aggregate_by(
            df, ["vec_id"], row="max(struct(label, vector, is_anchor))"
        ).select("vec_id", "row.*")
    )


def _count_shards(vectors: DataFrame) -> int:
    spark, (num_rows, dim) = (
        vectors.sparkSession,
        vectors.selectExpr("count(1)", "greatest(max(size(vector)), 1)").first(),
    )
    min_shards = min(spark.sparkContext.defaultParallelism, num_rows // MIN_SHARD_ROWS)
    return max(
        count_partitions(
            num_rows * dim, get_size_limit(spark, "shardCells", SHARD_CELLS)
        ),
        min_shards,
    )


def _search(
    vectors: DataFrame, anchors: DataFrame, num_shards: int, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` hits and their ``rank`` for each of the anchors' ``windows``, identified by ``tag``.

    A few shards are searched first. Their hits raise the windows' lower bounds, so the rest prune more and emit less.
    """
    first_wave_size = math.isqrt(num_shards)
    initial_hits = _best(
        _search_shard_wave(
            vectors, anchors, num_shards, range(first_wave_size), k, same_label
        ),
        k,
    )
    if first_wave_size == num_shards:
        return initial_hits
    initial_hits = materialize(initial_hits)
    lower_bounds = "map_from_entries(collect_list(struct(tag, score)))"
    lower_bounds = aggregate_by(
        initial_hits.filter(f"rank = {k}"), ["anchor_id"], floors=lower_bounds
    ).toDF("vec_id", "floors")
    narrowed_windows = "transform(windows, w -> struct(w.tag AS tag, greatest(w.low, floors[w.tag]) AS low, w.high AS high))"
    anchors = with_columns(
        anchors.join(lower_bounds, "vec_id", "left"), windows=narrowed_windows
    )
    return _best(
        initial_hits.drop("rank").unionByName(
            _search_shard_wave(
                vectors,
                anchors,
                num_shards,
                range(first_wave_size, num_shards),
                k,
                same_label,
            )
        ),
        k,
    )


def _best(hits: DataFrame, k: int) -> DataFrame:
    ranked = with_columns(
        hits,
        rank="row_number() OVER (PARTITION BY anchor_id, tag ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}")


def _search_shard_wave(
    vectors: DataFrame,
    anchors: DataFrame,
    num_shards: int,
    wave: range,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top hits for each shard in ``wave``. One task per shard reads its vectors and then the anchors."""
    sharded = with_columns(
        vectors,
        shard=f"int(pmod(xxhash64(vec_id), {num_shards})) - {wave.start}",
        windows="NULL",
    )
    replicated_anchors = with_columns(
        anchors, shard=f"explode(sequence(0, {len(wave) - 1}))"
    )
    columns = ["shard", "vec_id", "label", "vector", "windows"]
    combined = (
        sharded.filter(f"shard BETWEEN 0 AND {len(wave) - 1}")
        .select(columns)
        .unionByName(replicated_anchors.select(columns))
    )
    partitioned = with_columns(
        combined.repartitionById(len(wave), "shard"), asks="windows IS NOT NULL"
    )
    ordered = partitioned.sortWithinPartitions("asks", "vec_id")
    return ordered.mapInArrow(
        lambda batches: _search_shard(batches, k, same_label), HIT_SCHEMA
    )


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim``. Truncated components would only have been multiplied by zero."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(lengths.max(), dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _search_shard(batches: Batches, k: int, same_label: bool) -> Batches:
    shard_batches, first_anchors = [], []
    for batch in batches:
        shard_batches.append(batch.slice(0, batch["windows"].null_count))
        if len(shard_batches[-1]) < len(batch):
            first_anchors.append(batch.slice(len(shard_batches[-1])))
            break
    if not sum(map(len, shard_batches)):
        return
    shard_rows = pa.concat_batches(shard_batches)
    ids = shard_rows["vec_id"].to_numpy()
    labels = shard_rows["label"].to_numpy()
    dim = shard_rows["vector"].value_lengths().to_numpy().max()
    tree = Gnat(_to_padded_matrix(shard_rows["vector"], dim))

    def search_batch(anchors: pa.RecordBatch) -> pa.RecordBatch:
        anchor_ids = anchors["vec_id"].to_numpy()
        anchor_labels = anchors["label"].to_numpy()

        def is_eligible(
            query_indices: np.ndarray, row_indices: np.ndarray
        ) -> np.ndarray:
            labels_match = anchor_labels[query_indices, None] == labels[row_indices]
            return (
                labels_match & (anchor_ids[query_indices, None] != ids[row_indices])
                if same_label
                else ~labels_match
            )

        tags, lows, highs = (
            column.to_numpy() for column in anchors["windows"].flatten().flatten()
        )
        offsets = lengths_to_offsets(anchors["windows"].value_lengths().to_numpy())
        hits = tree.search(
            _to_padded_matrix(anchors["vector"], dim),
            offsets,
            lows,
            highs,
            k,
            is_eligible,
        )
        windows, _ = filled_slots = np.nonzero(hits.rows >= 0)
        columns = [
            anchor_ids[hits.queries[windows]],
            tags[windows],
            ids[hits.rows[filled_slots]],
            hits.scores[filled_slots],
        ]
        return pa.record_batch(columns, names=["anchor_id", "tag", "vec_id", "score"])

    for batch in chain(first_anchors, batches):
        yield from (
            search_batch(batch.slice(start, ANCHOR_BATCH_SIZE))
            for start in range(0, len(batch), ANCHOR_BATCH_SIZE)
        )
