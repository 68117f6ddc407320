"""A keyed permutation of a range of any size, computed without a lookup table (Black and Rogaway, CT-RSA 2002)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.hashing import mix64

FEISTEL_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A bijection on ``0 .. size - 1``, determined by ``key``. Meant for shuffling; not cryptographically secure.

    A Feistel network permutes a domain sized to the smallest power of four that covers ``size``.
    Out-of-range values are mapped back into range by cycle walking, in under four iterations on average.
    """

    size: int
    key: int

    def __call__(self, positions: np.ndarray) -> np.ndarray:
        values = np.array(positions, np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Positions must be below {self.size}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        shift = np.uint64(half_bits)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> shift, values & mask
        for round_key in mix64(
            mix64(np.arange(FEISTEL_STEPS, dtype=np.uint64)), self.key
        ):
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return (left << shift) | right
