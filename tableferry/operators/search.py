"""Bucket values by binary search over sorted literals, without a join."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.functions.sql import format_literals


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: str,
    boundaries: Sequence[Sequence[str]],
    choice: str = "0",
) -> DataFrame:
    """Add ``output_col``: the index of the last boundary less than or equal to ``value``.

    ``boundaries`` holds ascending lists of SQL literals; each row searches the list at index
    ``choice``. A list's first boundary is never compared: it is a sentinel for null and for all
    values below the second. Indexes refer to the flattened lists, and ``{output_col}_cut`` holds
    the matched boundary.

    The binary search is unrolled to one projection per step, which Spark compiles into the scan.
    """
    offsets = f"array({format_literals(accumulate(map(len, boundaries), initial=0))})"
    df = df.selectExpr(
        "*",
        f"array({', '.join(bound for group in boundaries for bound in group)}) AS _cuts",
        f"get({offsets}, {choice}) AS {output_col}",
        f"get({offsets}, {choice} + 1) AS _end",
    )
    for bit in reversed(range((max(map(len, boundaries)) - 1).bit_length())):
        probe = f"{output_col} + {1 << bit}"
        can_advance = f"{probe} < _end AND get(_cuts, {probe}) <= {value}"
        df = df.withColumn(
            output_col, expr(f"IF({can_advance}, {probe}, {output_col})")
        )
    # The single-element explode stops Spark from inlining the whole search into downstream filters.
    indexed = df.selectExpr(
        f"* EXCEPT ({output_col})",
        f"explode_outer(array({output_col})) AS {output_col}",
    )
    return indexed.selectExpr(
        "* EXCEPT (_cuts, _end)", f"get(_cuts, {output_col}) AS {output_col}_cut"
    )
