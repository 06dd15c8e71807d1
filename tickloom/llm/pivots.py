"""Pivotal prefix filter for words within edit distance 1 (Deng, Li and Feng, 2014).

A word's bigrams are sorted by ascending frequency, then by position. Its *prefix* is the first three, and its *pivots*
are two non-overlapping prefix bigrams, so a single edit cannot change both. Given two matching words, the one whose
prefix ends earlier in the sort order has an unchanged pivot in the other's prefix, shifted by at most one position.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

GRAM, PIVOTS = 2, 2
PREFIX_LENGTH = GRAM * (PIVOTS - 1) + 1
MIN_WORD_LENGTH = PREFIX_LENGTH + GRAM - 1
# Number of hash slots for bigram counts. Latin-1 bigrams each get their own; collisions cost speed but lose no matches.
SLOTS = 1 << 16
POSITION_BITS = 32


class Signature(NamedTuple):
    """The positions of a word's prefix bigrams and pivots, and the sort key of its last prefix bigram."""

    prefix: list[int]
    pivots: list[int]
    last: int


def gram_slots(word: str) -> list[int]:
    """Return the hash slot of each bigram in ``word``."""
    return [
        (first * 256 + second) % SLOTS for first, second in pairwise(map(ord, word))
    ]


def select_min_weight_disjoint(
    positions: Sequence[int], weights: Sequence[float], count: int
) -> list[int]:
    """Select ``count`` non-overlapping grams with minimum total weight. ``positions`` must be in ascending order."""
    # best[i][j] holds the total weight and positions of the optimal j grams among the first i.
    best, num_compatible = [[(0.0, [])] + [(math.inf, [])] * count], 0
    for position, weight in zip(positions, weights):
        while positions[num_compatible] + GRAM <= position:
            num_compatible += 1
        extended = [
            (total + weight, [*selected, position])
            for total, selected in best[num_compatible][:count]
        ]
        best.append([best[0][0], *map(min, best[-1][1:], extended)])
    return best[-1][count][1]


def signature(word: str, counts: Sequence[int], ranks: Sequence[int]) -> Signature:
    """Compute a word's signature from per-slot counts and frequency ranks (rarest first)."""
    slots = gram_slots(word)
    rarest_keys = heapq.nsmallest(
        PREFIX_LENGTH + 1,
        [ranks[slot] << POSITION_BITS | pos for pos, slot in enumerate(slots)],
    )
    last_key = rarest_keys[PREFIX_LENGTH - 1]
    positions = [key % (1 << POSITION_BITS) for key in rarest_keys]
    prefix_positions = sorted(positions[:PREFIX_LENGTH])
    pivots = select_min_weight_disjoint(
        prefix_positions, [counts[slots[pos]] for pos in prefix_positions], PIVOTS
    )
    # In a run of repeated letters, an insertion can shift another word's pivot just past the end of this prefix.
    return Signature(
        [pos for key, pos in zip(rarest_keys, positions) if key <= last_key + 1],
        pivots,
        last_key,
    )
