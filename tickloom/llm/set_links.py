"""Exact Jaccard verification of sets that share a signature, without enumerating all pairs in a group.

1. Compare each set with its leader, the lowest-ID set it shares a signature with. In a group of near-duplicates of any
   size, this one comparison resolves most sets. If too many sets fail to match, the one with the lowest ID becomes
   their new leader and they are compared again.
2. Split each leader's sets into two cells: matching sets, which need no comparison with each other, and non-matching
   sets. Each set probes the other cells that contain one of its signatures, plus its own cell if it did not match.
3. Partition each cell and its probe sets into tiles of bounded size. Within a tile, verify only the pairs that share a
   signature, pass the length filter and could add a non-redundant link.

The cost is quadratic only for groups whose sets share signatures but do not match their leader. Even then, the work is
distributed across tiles and the output size stays linear.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    offsets_to_segment_ids,
    ranges,
)
from tickloom.llm.corpus import materialize
from tickloom.llm.parcels import Batches, map_buckets

TILE_TOKENS = 500_000
# Fixed per-set overhead in tokens, which also bounds the number of pairs in a tile of small sets.
SET_WEIGHT = 300
LEADER_CHANGES = 3
ID_TYPE = "struct<major: long, minor: long>"
RESIDENT, NEIGHBOUR, GUEST = range(3)


def min_overlap(size, percent: int):
    """Return the minimum token overlap for a set of this size to match, which is also the minimum size of a match."""
    return -(-percent * size // 100)


def validate_percent(percent: int) -> None:
    """Raise ``ValueError`` unless the threshold is an integer from 1 to 100."""
    if not isinstance(percent, int) or not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be a whole percentage from 1 to 100, not {percent!r}"
        )


def find_verified_links(
    postings: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    percent: int,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Return links (``later``, ``earlier``) between sets whose Jaccard similarity is at least ``percent`` / 100.

    ``postings`` contains distinct pairs of set ``id`` (``ID_TYPE``) and ``signature``; matching sets must share a
    signature. ``with_tokens`` adds each set's distinct ``tokens`` to a DataFrame with an ``id`` column. The result is a
    subset of all matches that preserves connected components and links each set to an earlier match if it has one.
    """
    placed = _assign_cells(
        materialize(with_tokens(_find_candidate_sets(postings))), percent, tile_tokens
    )
    leader_links = placed.filter("cell.matches AND id != cell.leader").selectExpr(
        "id AS later", "cell.leader AS earlier"
    )
    tiles = _tiles(placed, _assign_host_cells(placed), tile_tokens)
    schema = f"later {ID_TYPE}, earlier {ID_TYPE}"
    # A tile's links depend on row order, so sort the rows to keep task retries deterministic.
    return leader_links.union(
        map_buckets(tiles, partial(_link_tile, percent), schema, order=["role", "id"])
    )


def _find_candidate_sets(postings: DataFrame) -> DataFrame:
    """Return the sets that share a signature with another set, with their shared ``signatures`` and ``leader``."""
    stats = postings.groupBy("signature").agg(
        F.min("id").alias("first"), F.count("*").alias("length")
    )
    shared = postings.join(
        materialize(stats.filter("length > 1").drop("length")), "signature"
    )
    sets_df = shared.groupBy("id").agg(
        F.min("first").alias("leader"), F.collect_list("signature").alias("signatures")
    )
    return materialize(sets_df)


def _assign_cells(sets_df: DataFrame, percent: int, tile_tokens: int) -> DataFrame:
    is_match = f"{100 + percent}L * size(array_intersect(tokens, lead)) >= {percent}L * (size(tokens) + size(lead))"
    cell_expr = f"struct(leader, {is_match} AS matches) AS cell"
    weight_expr = f"size(tokens) + {SET_WEIGHT} AS weight"

    def compare_with_leaders(df: DataFrame) -> DataFrame:
        joined_df = df.join(df.selectExpr("id AS leader", "tokens AS lead"), "leader")
        return joined_df.selectExpr(
            "id", cell_expr, weight_expr, "signatures", "tokens"
        )

    placed = materialize(compare_with_leaders(sets_df))
    for _ in range(LEADER_CHANGES):
        unmatched_cells = placed.filter("NOT cell.matches").groupBy("cell")
        unmatched_cells = unmatched_cells.agg(
            F.min("id").alias("leader"), F.sum("weight").alias("total")
        )
        oversized_cells = materialize(
            unmatched_cells.filter(F.col("total") > tile_tokens)
        )
        if oversized_cells.isEmpty():
            break
        unchanged_df = placed.join(oversized_cells, "cell", "left_anti")
        placed = materialize(
            compare_with_leaders(placed.join(oversized_cells, "cell")).unionByName(
                unchanged_df
            )
        )
    return placed


def _assign_host_cells(placed: DataFrame) -> DataFrame:
    """Return the ``host`` cells each set must probe. Two cells that share a signature are probed in one direction."""
    postings = placed.select(
        "id", "cell", "weight", F.explode("signatures").alias("signature")
    )
    hosts_df = materialize(postings.selectExpr("signature", "cell AS host").distinct())
    probes_df = postings.join(hosts_df, "signature").filter(
        "host > cell OR (host = cell AND NOT cell.matches)"
    )
    return materialize(probes_df.select("id", "weight", "host").distinct())


def _tiles(placed: DataFrame, visits: DataFrame, tile_tokens: int) -> DataFrame:
    """Hash-partition each cell's members into grid rows and its probe sets into columns; each tile is a ``bucket``."""
    members_df = placed.withColumnRenamed("cell", "host")
    n_partitions = F.ceil(F.sum("weight") / tile_tokens)
    heights_df = members_df.groupBy("host").agg(n_partitions.alias("height"))
    grids_df = materialize(
        heights_df.join(visits.groupBy("host").agg(n_partitions.alias("width")), "host")
    )
    build_df = members_df.join(grids_df, "host").selectExpr(
        "*",
        f"{RESIDENT} AS role",
        "pmod(xxhash64(id), height) AS y",
        "explode(sequence(0L, width - 1)) AS x",
    )
    probe_df = visits.join(grids_df, "host").join(placed.drop("weight"), "id")
    probe_df = probe_df.selectExpr(
        "*",
        f"if(host = cell, {NEIGHBOUR}, {GUEST}) AS role",
        "pmod(xxhash64(id), width) AS x",
        "explode(sequence(0L, height - 1)) AS y",
    )
    columns = ["xxhash64(host, x, y) AS bucket", "role", "id", "signatures", "tokens"]
    return build_df.selectExpr(*columns).union(probe_df.selectExpr(*columns))


def _link_tile(percent: int, tile: Batches) -> Batches:
    batch = pa.concat_batches(list(tile))
    ids, roles = batch["id"], batch["role"].to_numpy()
    # A set on both the build and probe sides has two rows with the same dense rank.
    ranks = np.unique(np.column_stack(ids.flatten()), axis=0, return_inverse=True)[
        1
    ].ravel()
    if not ranks.any():
        return
    signatures, sig_offsets = flatten_lists(batch["signatures"])
    sig_rows = offsets_to_segment_ids(sig_offsets)
    build_indices = np.flatnonzero(roles[sig_rows] == RESIDENT)
    build_indices = build_indices[np.argsort(signatures[build_indices])]
    starts, ends = (
        np.searchsorted(signatures[build_indices], signatures, side)
        for side in ("left", "right")
    )
    postings = sig_rows[build_indices]

    tokens, offsets = flatten_lists(batch["tokens"])
    vocabulary, tokens = np.unique(tokens, return_inverse=True)
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(vocabulary), bool)
    component = np.arange(len(batch))
    has_earlier = np.zeros(len(batch), bool)
    links = []
    for probe in np.flatnonzero(roles != RESIDENT):
        rank, size, sig_slice = (
            ranks[probe],
            sizes[probe],
            slice(*sig_offsets[probe : probe + 2]),
        )
        candidates = np.flatnonzero(
            np.bincount(
                postings[ranges(starts[sig_slice], ends[sig_slice] - starts[sig_slice])]
            )
        )
        order_ok = ranks[candidates] < rank if roles[probe] == NEIGHBOUR else True
        length_ok = np.minimum(sizes[candidates], size) >= min_overlap(
            np.maximum(sizes[candidates], size), percent
        )
        needs_link = (component[ranks[candidates]] != component[rank]) | ~has_earlier[
            np.maximum(ranks[candidates], rank)
        ]
        candidates = candidates[order_ok & length_ok & needs_link]
        if not len(candidates):
            continue

        probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_tokens] = True
        is_shared = in_probe[tokens[ranges(offsets[candidates], sizes[candidates])]]
        in_probe[probe_tokens] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            (100 + percent) * overlaps >= percent * (sizes[candidates] + size)
        ]
        if not len(matches):
            continue

        # Keep the lowest-ID match in each component, plus any later sets not yet linked to an earlier match.
        matches = matches[np.argsort(ranks[matches])]
        matched_components, first_indices = np.unique(
            component[ranks[matches]], return_index=True
        )
        keep_mask = (ranks[matches] > rank) & ~has_earlier[ranks[matches]]
        keep_mask[first_indices] = True
        links += [
            (match, probe) if ranks[match] > rank else (probe, match)
            for match in matches[keep_mask]
        ]
        has_earlier[np.maximum(ranks[matches], rank)] = True
        component[np.isin(component, matched_components)] = component[rank]
    if links:
        later, earlier = np.array(links).T
        yield pa.record_batch({"later": ids.take(later), "earlier": ids.take(earlier)})
