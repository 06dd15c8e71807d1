"""A minimal perfect hash function over digests, implemented as a cascade of bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm.words import chain

BITS_PER_KEY = 2
MAX_LEVELS = 200


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for key_column in keys.T:
        hashes = chain(hashes, key_column)
    return (hashes % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of ``n`` keys to a unique slot in ``[0, n)``, using about 3.3 bits per key without storing the keys.

    Keys are the rows of a uint64 matrix. Each level sets the bits that exactly one remaining key hashes to, and passes
    colliding keys to the next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the given keys, which must be distinct."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            size = -(-BITS_PER_KEY * len(keys) // 8) * 8
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or another key's slot, so callers must verify the stored key."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_positions(keys[pending], level, size)
            matched = bits[positions]
            slots[pending[matched]] = ranks[positions[matched]]
            pending = pending[~matched]
            level_offset = level_offset + size
        return slots
