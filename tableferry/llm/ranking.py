"""Assign global row numbers without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tableferry.functions.sql import format_literals
from tableferry.runtime import collect_metadata
from tableferry.storage.folders import Folder
from tableferry.storage.parquet import write_to_new_dir

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_global_index(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    index_col: str,
    scratch_dir: Folder,
) -> DataFrame:
    """Add ``index_col``, a zero-based row number ordered by ``sort_keys``, which must have no ties.

    Rows are range-partitioned, numbered within each partition and written under ``scratch_dir``.
    Only the per-partition row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    staged_df = write_to_new_dir(
        sorted_df.withColumn(index_col, monotonically_increasing_id()), scratch_dir
    ).read()
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(
        collect_metadata(staged_df.groupBy(partition_id).count(), "ranges")
    )
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    offset = expr(f"array({format_literals(offsets)})")[partition_id]
    return staged_df.withColumn(
        index_col, offset + col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    )
