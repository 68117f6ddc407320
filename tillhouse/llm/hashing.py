"""Element-wise 64-bit hashing of arrays, deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix unsigned 64-bit integers with SplitMix64. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed
