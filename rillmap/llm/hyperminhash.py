"""HyperMinHash sketches of sets of 64-bit hashes, based on Yu and Weber, "MinHash in LogLog space" (2020).

The top bits of a hash select a bucket. Each bucket stores its minimum hash as a 16-bit floating-point register: the
count of leading zeros, plus one, and the ten bits that follow the leading one. An empty bucket is 0.
"""

import numpy as np

from rillmap.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_parent_indices,
    find_run_offsets,
    mix64,
)

BUCKET_BITS = 8
NUM_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10

# Maximum probability that LSH banding misses a pair exactly at the threshold. It drops sharply at higher similarity.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# A candidate pair is pruned only if its estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 5.5

_FRACTION_BITS = 52

# For each bucket, a fixed pseudorandom order in which to probe the other buckets when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    ),
    axis=0,
)


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each sorted list of hashes."""
    register_idx = offsets_to_parent_indices(offsets) * NUM_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_idx = find_run_offsets(register_idx)[:-1]
    fractions = ((hashes[min_idx] << BUCKET_BITS) >> (64 - _FRACTION_BITS)) | 1
    significands, bit_lengths = np.frexp(fractions.astype(np.float64))
    mantissas = ((2 * significands - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    registers.ravel()[register_idx[min_idx]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE`, to minimize false positive candidates."""
    widths = range(1, NUM_BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_BUCKETS // width)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` registers to an LSH key. Sets of similarity s match on it with probability s^width."""
    num_bands = NUM_BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for position in range(width):
        keys = mix64(keys * GOLDEN_GAMMA + bands[:, :, position])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones (Shrivastava, 2017) so that short texts do not collide on empty bands."""
    tagged = np.where(
        registers > 0, registers + (np.arange(NUM_BUCKETS, dtype=np.uint32) << 16), 0
    )
    densified = tagged.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        densified[rows, buckets] = probed = tagged[rows, source_buckets[buckets]]
        rows = rows[probed == 0]
        buckets = buckets[probed == 0]
    return densified


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint, non-empty sets of the given sizes.

    A bucket's minimum hash is approximately exponential with rate `size / NUM_BUCKETS`. Each leading-zero count covers
    a power-of-two interval, split into equal bins by the mantissa; this sums the probability that both share a bin.
    """
    rate = sizes / NUM_BUCKETS
    other_rate = other_sizes / NUM_BUCKETS
    joint_rates, inverse = np.unique(rate + other_rate, return_inverse=True)
    interval_starts = 0.5 ** np.arange(1, _FRACTION_BITS + 1)
    tail_probs = np.exp(-np.outer(joint_rates, interval_starts))
    collision_factors = (
        (tail_probs - tail_probs**2) @ interval_starts / 2**MANTISSA_BITS / joint_rates
    )
    return NUM_BUCKETS * rate * other_rate * collision_factors[inverse]


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for each pair of sketches, and the number of buckets used."""
    buckets_used = np.count_nonzero(registers | other_registers, axis=1)
    num_matches = buckets_used - np.count_nonzero(registers != other_registers, axis=1)
    return (
        num_matches - expected_collisions(sizes, other_sizes)
    ) / buckets_used, buckets_used


def may_reach_threshold(
    threshold: float, estimates: np.ndarray, buckets_used: np.ndarray
) -> np.ndarray:
    """Return whether each pair's true similarity could meet the threshold, allowing for estimation error."""
    return estimates >= threshold - STANDARD_ERRORS * np.sqrt(
        max(threshold * (1 - threshold), 0.1) / buckets_used
    )
