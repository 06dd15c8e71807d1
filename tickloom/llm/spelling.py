"""Grouping the spellings of a word: each word points to a much more frequent one that is a single edit away."""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.formulas import with_columns, aggregate_by
from tickloom.llm.corpus import materialize, staged, texts
from tickloom.llm.parcels import Batches
from tickloom.llm.pivots import GRAM, MIN_WORD_LENGTH, SLOTS, gram_slots, signature
from tickloom.session import get_shuffle_partitions

LETTERS = "A-Za-z\u00c0-\u00ff"
MIN_LENGTH, MIN_COUNT, DOMINANCE = 5, 3, 2
# Maximum number of pivots an entry is verified against, unless all of them are within one edit of it.
CELL_PIVOTS = 64

# An entry assumes that a word's first ``head`` and last ``tail`` code points are unedited, in a pair whose longer word
# has length ``span``. The cell is the blocking key: words can be one edit apart only if their entries share a cell.
ENTRY_COLUMNS = ["word", "n", "last", "is_pivot", "span", "head", "tail"]
CELL_KEY_EXPR = "xxhash64(span, head, tail, left(word, head), right(word, tail))"
PIVOT_ORDER_CONDITION = "other_last < last OR (other_last = last AND other < word)"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each maximal run of at least ``min_length`` letters.

    Texts are read in full regardless of length; null or empty texts produce no words. Rows with a null ID are dropped,
    duplicate IDs count as one document, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}+"), 0)
    ascii_lower_expr = (
        f"translate(run, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    runs = texts(docs).select("doc_id", F.explode(matches).alias("run"))
    return runs.selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word",
    )


def vocabulary(
    runs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each non-null ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    counts_df = aggregate_by(runs, ["word"], n="count(1)")
    # A single condition prevents predicate pushdown, so the length is checked per word rather than per occurrence.
    return counts_df.filter(
        f"IF(n >= {min_count}, length(word) >= {min_length}, false)"
    )


@staged
def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Return each ``word`` and its count ``n`` with its ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are neighbours if their Levenshtein distance in code points is 1; ``n_near`` counts a word's neighbours.
    Its ``form`` (with count ``form_n``) is the most frequent neighbour, provided that neighbour is at least
    ``dominance`` times as frequent as the word. Ties are broken by code point order. Its ``root`` is the end of the
    chain of forms, or the word itself if it has no form.

    There is no maximum word length. Null words, words shorter than ``MIN_WORD_LENGTH`` and rows without a positive
    count are dropped. Counts of duplicate words are summed and other columns are ignored. Empty input produces empty
    output.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could lead in a circle"
        )
    valid_df = words.filter(f"length(word) >= {MIN_WORD_LENGTH} AND n > 0")
    words = materialize(aggregate_by(valid_df, ["word"], n="bigint(sum(n))"))
    symmetric_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    neighbours_df = (
        find_near_pairs(words)
        .selectExpr(symmetric_expr)
        .unionByName(words, allowMissingColumns=True)
    )
    stats_df = aggregate_by(
        neighbours_df,
        ["word", "n"],
        n_near="count(other)",
        best=f"min(IF(other_n >= {dominance} * n, struct(-other_n AS rarity, other), NULL))",
    )
    forms_df = materialize(
        stats_df.selectExpr(
            "word", "best.other AS form", "n", "n_near", "-best.rarity AS form_n"
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Given distinct words, return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    Candidate pairs come from joining pivots to other words' prefix grams, and are then verified. Cells with too many
    pivots are repeatedly bisected before joining, so the cost scales with the number of words and matching pairs.
    """
    entries = _build_prefix_entries(materialize(_add_signatures(words)))
    pair_dfs = []
    while True:
        entries = with_columns(entries, cell=CELL_KEY_EXPR)
        joined_df = entries.join(_build_pivot_index(entries), "cell")
        joined_df = joined_df.filter(
            f"other IS NULL OR IF({PIVOT_ORDER_CONDITION}, levenshtein(word, other, 1) = 1, false)"
        )
        joined_df = materialize(joined_df.select(*ENTRY_COLUMNS, "other", "other_n"))
        pair_dfs.append(
            joined_df.filter("other IS NOT NULL").select(
                "word", "n", "other", "other_n"
            )
        )
        oversized_df = joined_df.filter("other IS NULL")
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, pair_dfs).distinct()
        entries = _bisect_entries(oversized_df)


def _add_signatures(words: DataFrame) -> DataFrame:
    """Add each word's ``Signature``, based on bigram frequencies across all words."""

    def count_bigrams(batches: Batches) -> Batches:
        for batch in batches:
            slots = np.int64(
                [
                    slot
                    for word in batch["word"].to_pylist()
                    for slot in gram_slots(word)
                ]
            )
            yield pa.record_batch(
                list(np.unique(slots, return_counts=True)), names=["slot", "grams"]
            )

    spark = words.sparkSession
    counts = np.zeros(SLOTS, np.int64)
    words = words.select("word", "n").repartition(get_shuffle_partitions(spark), "word")
    for slot, count in (
        words.mapInArrow(count_bigrams, "slot long, grams long")
        .groupBy("slot")
        .sum("grams")
        .collect()
    ):
        counts[slot] = count
    stats_bc = spark.sparkContext.broadcast(
        (counts.tolist(), counts.argsort(kind="stable").argsort().tolist())
    )

    def compute_signatures(batches: Batches) -> Batches:
        fields = {
            "prefix": pa.list_(pa.int32()),
            "pivots": pa.list_(pa.int32()),
            "last": pa.int64(),
        }
        for batch in batches:
            sigs = pa.array(
                [
                    signature(word, *stats_bc.value)
                    for word in batch["word"].to_pylist()
                ],
                pa.struct(fields),
            )
            yield pa.record_batch(
                [*batch.columns, *sigs.flatten()], names=["word", "n", *fields]
            )

    return words.mapInArrow(
        compute_signatures,
        "word string, n long, prefix array<int>, pivots array<int>, last long",
    )


def _build_prefix_entries(signatures_df: DataFrame) -> DataFrame:
    """Build entries for each prefix gram, treating the word both as the longer (or equal) and the shorter of a pair.

    This applies the position filter. An edit after the first pivot preserves the offsets of that pivot and everything
    before it, measured from the start. Any other edit preserves the offsets of the second pivot and everything after
    it, measured from the end.
    """
    alignments_expr = f"""stack(2,
        place = pivots[0], place + {GRAM}, 0,
        place = pivots[1], 0, length(word) - place) AS (is_pivot, head, tail)"""
    grams_df = with_columns(signatures_df, place="explode(prefix)").selectExpr(
        "word", "n", "last", alignments_expr
    )
    return with_columns(
        grams_df, span="explode(array(length(word), length(word) + 1))"
    ).filter("head + tail < span")


def _build_pivot_index(entries: DataFrame) -> DataFrame:
    """Return each cell's pivots as ``other``, or a single row with a null ``other`` if the cell is oversized."""
    pivots = entries.filter("is_pivot").selectExpr(
        "cell",
        "word AS other",
        "n AS other_n",
        "last AS other_last",
        "span - head - tail > 1 AS divisible",
    )
    oversized = (
        pivots.filter("divisible")
        .groupBy("cell")
        .count()
        .filter(f"count > {CELL_PIVOTS}")
        .select("cell")
    )
    oversized = materialize(oversized)
    return materialize(
        pivots.drop("divisible")
        .join(oversized, "cell", "anti")
        .unionByName(oversized, allowMissingColumns=True)
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two by bisecting its unmatched range. The edit is in one half, so the other must match."""
    half_length = "int((span - head - tail) DIV 2)"
    split_expr = f"stack(2, head + {half_length}, tail, head, span - head - {half_length}) AS (head, tail)"
    return entries.selectExpr(*ENTRY_COLUMNS[:-2], split_expr)


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Counts increase at each hop, ruling out cycles."""
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        hops_df = roots_df.join(roots_df.toDF("root", "next"), "root", "left")
        next_df = materialize(
            hops_df.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS has_moved"
            )
        )
        roots_df = next_df.drop("has_moved")
        if next_df.filter("has_moved").isEmpty():
            return roots_df
