"""Hash functions over arrays, deterministic across processes and runs."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest


def generate_hash_multipliers(namespace: str, count: int) -> np.ndarray:
    """Generate deterministic pseudo-random odd 64-bit multipliers for ``namespace``."""
    multipliers = [
        xxh3_64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)
    ]
    return np.array(multipliers, np.uint64)


_MIX_MULTIPLIERS = generate_hash_multipliers("scramble", 2)
_ROLLING_HASH_MULTIPLIERS = generate_hash_multipliers("roll", 32).astype(np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 32)) * multiplier
    return values ^ (values >> 32)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)), np.uint64
    )


def fingerprint_strings(strings: pa.Array) -> pa.Array:
    """Return a 128-bit hash of each byte string. Collisions are negligible at corpus scale."""
    return pa.array(
        map(xxh3_128_digest, strings.to_numpy(zero_copy_only=False)), pa.binary()
    )


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit polynomial hash of each sliding window of ``width`` bytes.

    ``width`` must be a power of two, because each step merges two adjacent windows into one twice
    as wide. The high bits of the hash are the best mixed.
    """
    hashes = (data.astype(np.uint32) + 1) * _ROLLING_HASH_MULTIPLIERS[0]
    for step in range(width.bit_length() - 1):
        half_width = 1 << step
        hashes = (
            hashes[:-half_width] * _ROLLING_HASH_MULTIPLIERS[step + 1]
            + hashes[half_width:]
        )
    return hashes
