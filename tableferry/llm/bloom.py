"""Blocked Bloom filters over 64-bit hashes, built by an aggregation and probed on executors.

All bits for a hash fall in a single 64-bit block. A filter has a fixed size, so its false positive
rate grows with the number of hashes inserted, but it never produces false negatives.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SHIFTS = (0, 6, 12, 18)


def build_bloom_filter(df: DataFrame, num_blocks: int) -> np.ndarray:
    """Build a Bloom filter from the ``hash`` column. ``num_blocks`` must be a power of two."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
    )
    block_index = expr(f"int(shiftright(hash, 32) & {num_blocks - 1}) AS place")
    nonzero_blocks = (
        df.groupBy(block_index).agg(expr(f"bit_or({bitmask_sql}) AS cell")).toArrow()
    )
    blocks = np.zeros(num_blocks, np.int64)
    blocks[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["cell"].to_numpy()
    return blocks


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the signed hashes that may be in the filter."""
    probed_blocks = blocks.take(hashes >> 32 & len(blocks) - 1)
    all_bits_set = 1
    for shift in _SHIFTS:
        all_bits_set &= probed_blocks >> (hashes >> shift & 63)
    return all_bits_set.astype(bool)
