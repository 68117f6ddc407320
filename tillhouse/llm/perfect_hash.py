"""Minimal perfect hashing with cascading bit arrays (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017)."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.hashing import mix64

BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys one-to-one onto ``0 .. n - 1``, using a few bits per key.

    Each level sets the bits that exactly one remaining key hashes to, and passes colliding keys to the next level.
    A key's slot is the rank of its bit: the number of set bits before it. Unknown keys map to an arbitrary slot
    or -1, so callers must verify the key stored in the slot.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        num_assigned = 0
        while len(keys):
            num_bits = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = self._bits(keys, len(self.levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            words = np.packbits(is_singleton, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((words, num_assigned + np.cumsum(popcounts) - popcounts))
            num_assigned += popcounts.sum()
            keys = keys[~is_singleton[positions]]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index of each key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (words, rank_offsets) in enumerate(self.levels):
            word_idx, bit_idx = np.divmod(
                self._bits(keys[pending], level, 64 * len(words)), 64
            )
            prefix_bits = words[word_idx] << (63 - bit_idx).astype(np.uint64)
            found = prefix_bits >= np.uint64(2**63)
            slots[pending[found]] = (
                rank_offsets[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots

    @staticmethod
    def _bits(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
        return (mix64(keys, level) % np.uint64(num_bits)).astype(np.int64)
