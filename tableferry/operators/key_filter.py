"""A Bloom filter in built-in functions, which keeps rows without a partner out of a shuffled join.

All bits of a key lie in one 64-bit cell (Putze, Sanders and Singler, 2007). So the filter is built
by a plain aggregation, and a row is tested with one look into a broadcast table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tableferry.functions.sql import quote_identifiers

# The cells take 64 MiB at most, and travel in rows of so many.
MAX_CELLS, CELLS_PER_PAGE = 1 << 23, 64
BITS_PER_KEY = 3
# The load aimed at lets about 1% of the other keys pass, and the highest useful one about half.
KEYS_PER_CELL, MOST_KEYS_PER_CELL = 4, 32


def is_filter_selective(key_count: int) -> bool:
    """Whether a filter of so many keys still turns most other keys away."""
    return key_count <= MAX_CELLS * MOST_KEYS_PER_CELL


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose columns ``on`` may occur in ``keys``, and those whose certainly do not.

    Each row is in exactly one part, and neither part shuffles ``rows``. The columns must have the
    same types on both sides. ``key_count`` sizes the filter; if it is too low, more rows pass.
    """
    probed = with_key_filter_flag(rows, keys, on, key_count, "_passes")
    columns = quote_identifiers(rows.columns)
    return probed.filter("_passes").select(columns), probed.filter(
        "NOT _passes"
    ).select(columns)


def with_key_filter_flag(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int, name: str
) -> DataFrame:
    """Add the column ``name``: whether the row belongs to the first part of ``split_by_keys``."""
    wanted = max(CELLS_PER_PAGE, min(MAX_CELLS, key_count // KEYS_PER_CELL))
    cells = 1 << (wanted - 1).bit_length()
    hashed = f"xxhash64({', '.join(quote_identifiers(on))}) AS _hash"
    place = f"int(shiftright(_hash, 32) & {cells - 1})"
    page = f"{place} DIV {CELLS_PER_PAGE}"
    slot = f"{place} % {CELLS_PER_PAGE}"
    bits = (
        f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )
    mask = f"({' | '.join(bits)})"

    dense = f"transform(sequence(0, {CELLS_PER_PAGE - 1}), n -> nvl(try_element_at(filled, n), 0))"
    pages = (
        keys.selectExpr(hashed)
        .groupBy(expr(f"{page} AS _page"), expr(f"{slot} AS slot"))
        .agg(expr(f"bit_or({mask}) AS cell"))
        .groupBy("_page")
        .agg(expr("map_from_entries(collect_list(struct(slot, cell))) AS filled"))
        .selectExpr("_page", f"{dense} AS _cells")
    )
    on_page = expr(f"{page} = _page")
    probed = rows.selectExpr("*", hashed).join(broadcast(pages), on_page, "left")
    passes = f"({mask} & ~nvl(get(_cells, {slot}), 0)) = 0 AS {name}"
    return probed.selectExpr(*quote_identifiers(rows.columns), passes)
