"""Exact substring deduplication using relative Lempel-Ziv parsing (see ``lempel_ziv``).

Parsing every document against every reference block would be quadratic, so a minimizer index routes each text
segment to the block that could contain a long factor of it:

1. A window's anchor is its minimizer: the smallest hash among its shorter word n-grams. Equal windows have equal
   anchors, and adjacent windows usually share one. A window whose anchor is unique in the corpus has no duplicate.
2. An anchor's reference document (``home``) is the first document containing it. The windows with that anchor in
   that document become part of a reference block.
3. Each segment of consecutive windows is shuffled to its reference document's block and factorized against it. Both
   a factor and its source are duplicate spans. Skewed blocks are salted, with the reference replicated per ``lane``.
4. Windows with no match in their block may still duplicate each other. They are reprocessed with full-window hashes
   as anchors until none remain, which takes one extra pass unless hashes collide.

Hashes are only used for routing. Factors are matched on the actual words.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    range_coverage_mask,
    flatten_binary,
    to_list_column,
    offsets_to_segment_ids,
    find_run_offsets,
    slice_text_batches,
    find_true_runs,
)
from tickloom.llm.corpus import materialize, staged, texts, shuffle_hash_join
from tickloom.llm.lempel_ziv import find_long_factors
from tickloom.llm.parcels import Batches
from tickloom.llm.words import WordSpans, hash_ngrams, mix
from tickloom.session import get_shuffle_partitions

LANE_VISITS = 512


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, lane_visits: int = LANE_VISITS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` and the remaining ``text`` per document.

    A word is removed if it is part of a sequence of ``window`` words that also occurs elsewhere in the input, including
    in the same document. All occurrences are removed, so no tie-breaking is needed. Spans are half-open ranges of word
    indices, and the whitespace around them is preserved.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are dropped, rows sharing an id
    count as one document, and other columns are ignored. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window holds one word at least")
    docs = texts(docs)
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return shuffle_hash_join(
        docs, _find_duplicate_spans(docs, window, lane_visits), "left"
    ).mapInArrow(_remove_spans, schema)


@staged
def _find_duplicate_spans(docs: DataFrame, window: int, lane_visits: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any. Spans may overlap."""
    passages = docs.withColumn("start", F.lit(0).cast("long"))
    span_dfs = []
    for iteration in count():
        segments = _route_candidate_segments(passages, window, iteration, lane_visits)
        partitioned = segments.repartition("block").sortWithinPartitions(
            "block", F.desc("is_reference")
        )
        parsed = materialize(
            partitioned.mapInArrow(
                partial(_parse, window),
                "doc_id long, start long, end long, text string",
            )
        )
        span_dfs.append(parsed.filter("text IS NULL"))
        passages = parsed.filter("text IS NOT NULL").drop("end")
        if passages.isEmpty():
            break
    return (
        reduce(DataFrame.union, span_dfs)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )


def _route_candidate_segments(
    passages: DataFrame, window: int, iteration: int, lane_visits: int
) -> DataFrame:
    """Assign a ``block`` to each segment with repeated anchors. In the first iteration, passages are full documents."""
    join_keys, anchor_words = (
        (["doc_id", "start"], window) if iteration else (["doc_id"], -(-window // 3))
    )
    schema = (
        "anchor long, doc_id long, start long, first int, windows int, occurrences int"
    )
    runs = materialize(
        passages.mapInArrow(
            partial(_anchor_runs, window, anchor_words, iteration), schema
        )
    )
    # Round the salt count up to a power of four, so a passage's anchors usually share it and the passage is not split.
    target_lanes = f"pow(4, ceil(log(4, greatest(count(*) / {lane_visits}, 1))))"
    lanes = F.expr(
        f"int(least({target_lanes}, {get_shuffle_partitions(passages.sparkSession)})) AS lanes"
    )
    anchors = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("home"), lanes, F.sum("occurrences").alias("total")
    )
    candidate_runs = runs.join(
        materialize(anchors.filter("total > 1").drop("total")), "anchor"
    )
    routes = candidate_runs.groupBy(join_keys).agg(
        F.sort_array(
            F.collect_list(F.struct("first", "windows", "home", "lanes"))
        ).alias("routes")
    )
    segments = shuffle_hash_join(
        passages, materialize(routes), on=join_keys
    ).mapInArrow(
        partial(_extract_segments, window),
        "doc_id long, start long, text string, home long, lanes int",
    )
    salt_expr = "explode(if(doc_id = home, sequence(0, lanes - 1), array(pmod(hash(doc_id), lanes)))) AS lane"
    return segments.selectExpr("*", salt_expr).selectExpr(
        "xxhash64(home, lane) AS block",
        "doc_id = home AS is_reference",
        "doc_id",
        "start",
        "text",
    )


def _anchor_runs(
    window: int, anchor_words: int, seed: int, batches: Batches
) -> Batches:
    """Emit one row per run of consecutive windows with the same anchor."""
    for batch in slice_text_batches(batches):
        words = WordSpans.of(batch["text"])
        ngram_hashes = hash_ngrams(mix(words.hashes() + np.uint64(seed)), anchor_words)
        starts, offsets = words.windows(window)
        anchors = hash_ngrams(ngram_hashes, window - anchor_words + 1, np.minimum)[
            starts
        ]
        row_ids = offsets_to_segment_ids(offsets)
        run_offsets = find_run_offsets(anchors, row_ids)
        # In repetitive text, one run can cover several occurrences of its anchor: as one leaves the window, the next replaces it.
        occurrence_ends = ngram_hashes[starts] == anchors
        occurrence_ends[run_offsets[1:] - 1] = True
        row_ids = row_ids[run_offsets[:-1]]
        yield pa.record_batch(
            {
                "anchor": anchors[run_offsets[:-1]].view(np.int64),
                "doc_id": batch["doc_id"].take(row_ids),
                "start": batch["start"].take(row_ids),
                "first": (run_offsets[:-1] - offsets[row_ids]).astype(np.int32),
                "windows": np.diff(run_offsets).astype(np.int32),
                "occurrences": np.diff(
                    lengths_to_offsets(occurrence_ends)[run_offsets]
                ).astype(np.int32),
            }
        )


def _extract_segments(window: int, batches: Batches) -> Batches:
    """Merge adjacent runs with the same reference document and salt count into segments, and emit their text."""
    for batch in slice_text_batches(batches):
        words, routes = WordSpans.of(batch["text"]), batch["routes"].flatten()
        starts, n_windows, reference_ids, lanes = (
            field.to_numpy() for field in routes.flatten()
        )
        row_ids = offsets_to_segment_ids(
            lengths_to_offsets(batch["routes"].value_lengths().to_numpy())
        )
        skipped_windows = starts - lengths_to_offsets(n_windows)[:-1]
        offsets = find_run_offsets(row_ids, reference_ids, lanes, skipped_windows)
        first_runs = offsets[:-1]
        last_runs = offsets[1:] - 1
        base = words.bounds[row_ids[first_runs]]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids[first_runs]),
                "start": batch["start"].to_numpy()[row_ids[first_runs]]
                + starts[first_runs],
                "text": words.passages(
                    base + starts[first_runs],
                    base + starts[last_runs] + n_windows[last_runs] + window - 1,
                ),
                "home": reference_ids[first_runs],
                "lanes": lanes[first_runs],
            }
        )


def _parse(window: int, batches: Batches) -> Batches:
    """Emit duplicate spans (with null text) and passages with no match in their reference (with their text).

    Small blocks are parsed together. Only the last block's reference rows are carried over to the next slice.
    """
    carryover = []
    for batch in slice_text_batches(batches):
        batch = pa.concat_batches([*carryover, batch])
        carryover = [
            batch.filter(
                pc.and_(
                    batch["is_reference"], pc.equal(batch["block"], batch["block"][-1])
                )
            )
        ]
        words = WordSpans.of(batch["text"])
        is_reference = batch["is_reference"].to_numpy(zero_copy_only=False)
        doc_ids = batch["doc_id"].to_numpy()
        passage_starts = batch["start"].to_numpy()
        n_words = len(words.starts)
        factor_starts, source_starts, lengths = find_long_factors(
            words, is_reference, doc_ids, passage_starts, window
        )

        match_starts = np.concatenate([factor_starts, source_starts])
        duplicates = find_true_runs(
            range_coverage_mask(
                match_starts, match_starts + np.tile(lengths, 2), n_words
            ),
            words.bounds,
        )
        is_candidate = range_coverage_mask(
            words.bounds[:-1][~is_reference],
            words.bounds[1:][~is_reference] - window + 1,
            n_words,
        )
        is_matched = range_coverage_mask(
            factor_starts, factor_starts + lengths - window + 1, n_words
        )
        starts, ends, row_ids = find_true_runs(is_candidate & ~is_matched, words.bounds)
        unmatched = starts, ends + window - 1, row_ids
        for (starts, ends, row_ids), with_text in (
            (duplicates, False),
            (unmatched, True),
        ):
            shift = (passage_starts - words.bounds[:-1])[row_ids]
            text = (
                words.passages(starts, ends)
                if with_text
                else pa.nulls(len(starts), pa.string())
            )
            span = {
                "doc_id": doc_ids[row_ids],
                "start": starts + shift,
                "end": ends + shift,
            }
            yield pa.record_batch({**span, "text": text})


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, duplicate_spans = WordSpans.of(batch["text"]), batch["spans"].flatten()
        base = np.repeat(
            words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        is_removed = range_coverage_mask(
            *(base + bound.to_numpy() for bound in duplicate_spans.flatten()),
            len(words.starts),
        )
        starts, ends, row_ids = find_true_runs(is_removed, words.bounds)
        span_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [bound - words.bounds[row_ids] for bound in (starts, ends)],
            ["start", "end"],
        )

        # These byte offsets alternate between the start of a retained range and the start of a removed range.
        byte_offsets = np.concatenate(
            [[0], np.column_stack([words.starts[starts], words.ends[ends - 1]]).ravel()]
        )
        lengths = np.diff(byte_offsets, append=len(words.data))
        retained_bytes = words.data[
            np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        ]
        text = to_binary_column(
            retained_bytes,
            flatten_binary(batch["text"])[1]
            - lengths_to_offsets(lengths[1::2])[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": to_list_column(spans, span_offsets),
                "text": text.view(pa.string()),
            }
        )
