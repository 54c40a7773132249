"""HyperMinHash sketches: each bucket's minimum hash in a compact floating-point encoding.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). A register holds the number of
leading zeros of the minimum hash, and the bits after its first set bit. That takes 16 bits instead
of 64, at the cost of random collisions, which the Jaccard estimate corrects for.
"""

import math

import numpy as np

from hemline.llm.ragged import Ragged, mix

BUCKET_BITS = 8
MANTISSA_BITS = 10
NUM_BUCKETS = 2**BUCKET_BITS
EMPTY_REGISTER = 0

_FRACTION_BITS = 52


def sketch(hash_sets: Ragged) -> np.ndarray:
    """Build one row of registers for each sorted set of 64-bit hashes."""
    register_idx = hash_sets.rows() * NUM_BUCKETS + (
        hash_sets.values >> np.uint64(64 - BUCKET_BITS)
    ).view(np.int64)
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    hash_suffixes = (hash_sets.values[min_idx] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _FRACTION_BITS
    )
    significand, bit_length = np.frexp(np.maximum(hash_suffixes, 1).astype(float))
    leading_zeros = _FRACTION_BITS - bit_length
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full(len(hash_sets) * NUM_BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[register_idx[min_idx]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_BUCKETS)


def choose_band_width(similarity: float, miss_probability: float) -> int:
    """Return the widest LSH band that meets ``miss_probability`` at ``similarity``, else 1."""
    valid_widths = (
        width
        for width in range(1, NUM_BUCKETS + 1)
        if (1 - similarity**width) ** (NUM_BUCKETS // width) <= miss_probability
    )
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per row and LSH band of ``width`` registers."""
    num_bands = NUM_BUCKETS // width
    position_bits = np.arange(num_bands * width, dtype=np.uint64) << np.uint64(32)
    positional_hashes = mix(_densify(registers)[:, : num_bands * width] | position_bits)
    return positional_hashes.reshape(len(registers), num_bands, width).sum(axis=2)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of a non-empty query set to each candidate set.

    Return the estimates and the number of buckets each is based on.
    """
    non_empty = query != EMPTY_REGISTER
    is_equal = candidates == query
    num_matching = np.count_nonzero(is_equal & non_empty, axis=1)
    num_used = NUM_BUCKETS - np.count_nonzero(is_equal, axis=1) + num_matching
    return (
        num_matching - expected_collisions(query_size, candidate_sizes)
    ) / num_used, num_used


def expected_collisions(query_size: int, candidate_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed, and values around x share a
    register value over a width of x / (2 ln 2) / 2^mantissa bits on average. The result is the
    integral of the product.
    """
    load_factor = (query_size + candidate_sizes) / NUM_BUCKETS
    bucket_integral = 1 - np.exp(-load_factor) * (1 + load_factor)
    size_balance = query_size * candidate_sizes / (query_size + candidate_sizes) ** 2
    return (
        NUM_BUCKETS
        * size_balance
        * bucket_integral
        / (2 * math.log(2) * 2**MANTISSA_BITS)
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill the empty buckets of small sets, which would otherwise cause false matches.

    Each copies the first non-empty bucket in its own random probe sequence (Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017).
    """
    dense = registers.astype(np.uint64)
    rows, buckets = np.nonzero(
        (registers == EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    probe_hashes = np.arange(1, NUM_BUCKETS + 1, dtype=np.uint64)
    while len(rows):
        probe_hashes = mix(probe_hashes)
        source_buckets = (probe_hashes % np.uint64(NUM_BUCKETS)).view(np.int64)[buckets]
        source_values = registers[rows, source_buckets]
        dense[rows, buckets] = (source_buckets + 1) << 16 | source_values
        still_empty = np.flatnonzero(source_values == EMPTY_REGISTER)
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return dense
