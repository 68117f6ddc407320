"""HyperMinHash sketches (Yu and Weber, IEEE TKDE 2022), banded for locality-sensitive hashing.

A hash's top bits pick a bucket. For the smallest hash in each bucket, a 16-bit register keeps only the
count of leading zeros plus one, and the mantissa bits after the leading one. An empty bucket holds 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.hashing import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Number of bits after the bucket prefix that are read as a fraction; a double represents them exactly.
FRACTION_BITS = 52
# Maximum false negative rate for a pair exactly at the threshold. Bands are as long as this bound allows.
MISS_PROBABILITY = 5e-6

# The fixed order in which each empty bucket probes the others for a non-empty register.
_DENSIFICATION_PROBE_ORDER = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
).astype(np.uint8)


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Each set must be sorted in ascending order."""
    hashes = np.concatenate(hash_sets)
    register_idx = np.repeat(
        np.arange(len(hash_sets)) * BUCKETS, [len(hash_set) for hash_set in hash_sets]
    )
    register_idx += (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    bits = (hashes[min_idx] << np.uint64(BUCKET_BITS)) >> np.uint64(64 - FRACTION_BITS)
    significand, bit_length = np.frexp(np.maximum(bits, 1).astype(np.float64))
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = np.zeros(len(hash_sets) * BUCKETS, np.uint16)
    registers[register_idx[min_idx]] = (
        FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(len(hash_sets), BUCKETS)


def choose_band_size(threshold: float) -> int:
    """Return the number of registers per LSH band for a similarity threshold."""
    valid_sizes = (
        size
        for size in range(1, 17)
        if (1 - threshold**size) ** (BUCKETS // size) <= MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each sketch to one key per band of ``band_size`` registers. Different bands get different keys."""
    num_bands = BUCKETS // band_size
    banded = _densify(registers)[:, : num_bands * band_size].reshape(
        len(registers), num_bands, band_size
    )
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(band_size):
        keys = mix64(keys ^ banded[:, :, row])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from occupied ones to avoid false matches between short texts (Shrivastava, ICML 2017)."""
    dense = registers.astype(np.uint64)
    sketches, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for attempt in range(BUCKETS):
        if not len(buckets):
            break
        probes = _DENSIFICATION_PROBE_ORDER[buckets, attempt]
        probed_values = registers[sketches, probes]
        found = probed_values > 0
        dense[sketches[found], buckets[found]] = (
            probes[found] + np.uint64(1)
        ) << np.uint64(16) | probed_values[found]
        sketches = sketches[~found]
        buckets = buckets[~found]
    return dense


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Each leading-zero count covers one
    power-of-two range, which the mantissa splits into equal bins; a collision needs both minima in the same bin.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    scales = 0.5 ** np.arange(1, 33)
    survival = np.exp(-(rate + other_rates) * scales)
    collision_prob = (
        rate
        * other_rates
        / (rate + other_rates)
        * (survival - survival**2)
        * scales
        / 2**MANTISSA_BITS
    )
    return BUCKETS * collision_prob.sum(axis=1)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty set's collision-corrected Jaccard similarity to others, and the bucket count per estimate."""
    occupied = np.count_nonzero(other_registers | registers, axis=1)
    matching = occupied - np.count_nonzero(other_registers != registers, axis=1)
    return (matching - expected_collisions(size, other_sizes)) / occupied, occupied
