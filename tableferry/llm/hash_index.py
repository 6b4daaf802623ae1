"""Lookup index over sorted 64-bit hashes, built once and then broadcast."""

import numpy as np

_INT64_MAX = np.iinfo(np.int64).max

# The sorted hashes with a trailing sentinel, and the start offset of each bucket (keyed by top bits).
HashIndex = tuple[np.ndarray, np.ndarray]


def build_hash_index(sorted_hashes: np.ndarray) -> HashIndex:
    """Build an index over signed hashes, which must be sorted in ascending order."""
    bits = len(sorted_hashes).bit_length() + 1
    lower_bounds = np.arange(-1 << bits - 1, 1 << bits - 1) << 64 - bits
    return np.append(sorted_hashes, _INT64_MAX), np.searchsorted(
        sorted_hashes, lower_bounds
    ).astype(np.int32)


def lookup_hashes(index: HashIndex, query_hashes: np.ndarray) -> np.ndarray:
    """Return the first position of each query hash in the index, or -1 if it is absent."""
    hashes, bucket_offsets = index
    positions = bucket_offsets.take(
        (query_hashes >> 65 - len(bucket_offsets).bit_length())
        + len(bucket_offsets) // 2
    )
    pending = np.flatnonzero(hashes.take(positions) < query_hashes)
    while len(pending):
        positions[pending] += 1
        pending = pending[hashes.take(positions[pending]) < query_hashes[pending]]
    return np.where(
        (hashes.take(positions) == query_hashes) & (positions < len(hashes) - 1),
        positions,
        -1,
    )
