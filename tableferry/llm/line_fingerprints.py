"""Line-level SimHash fingerprints over character n-grams, using only Spark built-in functions.

If every n-gram contributed to every bit, two typos would flip a sixth of a short line's bits, and
no block wide enough to be selective would still match. We therefore use very sparse random
projections (Li, Hastie and Church, 2006): each 64-bit block is the bitwise majority of the three
n-grams with the minimum hash under its seeds. An edit then changes only the blocks that sampled
one of the few affected n-grams.

Short lines have few n-grams to sample, so the n-gram size and the number of seeds depend on the
line's length band. Bands overlap by the maximum length difference between similar lines.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

BLOCKS, VOTERS = 12, 3
# The low bits of all blocks are packed into a sketch used to compute Hamming distances.
SKETCH_COLUMNS = ("sketch_0", "sketch_1", "sketch_2")
SKETCH_BITS = 64 * len(SKETCH_COLUMNS)


class Band(NamedTuple):
    """Fingerprint settings for the lines that match the SQL predicate ``holds``.

    Each line gets ``seeds`` fingerprints. N-grams start at every word if ``at_words`` is set, and
    at every byte otherwise.
    """

    holds: str
    gram_bytes: int
    seeds: int
    at_words: bool = False


def _min_space_density_sql(bytes_per_space: int) -> str:
    return f"octet_length(substring_index(text, ' ', int(bytes DIV {bytes_per_space}))) < bytes"


BANDS = (
    Band("bytes <= 25", gram_bytes=3, seeds=2),
    Band("bytes BETWEEN 20 AND 60", gram_bytes=6, seeds=2),
    Band("bytes BETWEEN 20 AND 100", gram_bytes=6, seeds=2),
    Band(
        f"bytes >= 80 AND {_min_space_density_sql(24)}",
        gram_bytes=9,
        seeds=1,
        at_words=True,
    ),
    Band(f"bytes >= 80 AND NOT {_min_space_density_sql(16)}", gram_bytes=9, seeds=1),
)


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Compute ``blocks`` for each distinct ``line`` struct and ``seed`` applicable to its ``text``.

    Spark interprets higher-order array functions but generates code for aggregates, so each line
    is exploded into n-grams whose min-hashes are aggregated map-side.
    """
    band_per_seed = (band for band in BANDS for _ in range(band.seeds))
    seed_configs_sql = ", ".join(
        f"IF({band.holds}, struct({seed}, {band.gram_bytes}, {band.at_words}), NULL)"
        for seed, band in enumerate(band_per_seed)
    )
    key_cols = lines.select("line.*").columns
    padding_sql = "repeat(' ', IF(at_words, 1, width - 1))"
    ngrams = (
        lines.selectExpr("line.*", "text", "octet_length(text) AS bytes")
        .selectExpr(
            "*", f"inline(array({seed_configs_sql})) AS (seed, width, at_words)"
        )
        .filter("seed IS NOT NULL")
        .selectExpr(
            "*", f"binary(concat({padding_sql}, text, {padding_sql})) AS padded"
        )
        .selectExpr(
            "*", "explode_outer(sequence(1, length(padded) - width + 1)) AS start"
        )
        .filter("NOT at_words OR substring(padded, start, 1) = X'20'")
        .selectExpr(
            *key_cols, "seed", "hash(seed, substring(padded, start, width)) AS gram"
        )
    )
    min_hashes = (
        expr(f"min(hash({n}, gram)) AS voter_{n}") for n in range(BLOCKS * VOTERS)
    )
    return (
        ngrams.groupBy(*key_cols, "seed")
        .agg(*min_hashes)
        .selectExpr(
            f"struct({', '.join(key_cols)}) AS line",
            "seed",
            f"array({', '.join(map(_bitwise_majority_sql, range(BLOCKS)))}) AS blocks",
        )
    )


def with_sketch(fingerprints: DataFrame) -> DataFrame:
    """Add ``SKETCH_COLUMNS``, which pack the same number of low bits from each of ``blocks``."""
    blocks_per_col = BLOCKS // len(SKETCH_COLUMNS)
    bits_per_block = SKETCH_BITS // BLOCKS

    def pack_bits_sql(col_index: int) -> str:
        low_bits = (
            f"blocks[{col_index * blocks_per_col + n}] & {(1 << bits_per_block) - 1}"
            for n in range(blocks_per_col)
        )
        return " | ".join(
            f"shiftleft({part}, {n * bits_per_block})"
            for n, part in enumerate(low_bits)
        )

    return fingerprints.withColumns(
        {name: expr(pack_bits_sql(n)) for n, name in enumerate(SKETCH_COLUMNS)}
    )


def sketch_distance_sql(left: str, right: str) -> str:
    """Return SQL for the Hamming distance between the sketches in two structs."""
    return " + ".join(
        f"bit_count({left}.{name} ^ {right}.{name})" for name in SKETCH_COLUMNS
    )


def _bitwise_majority_sql(block: int) -> str:
    a, b, c = (
        f"xxhash64({n}, voter_{n})" for n in range(block * VOTERS, (block + 1) * VOTERS)
    )
    return f"{a} & {b} | ({a} | {b}) & {c}"
