"""Materialized intermediate tables that choose a join strategy based on their measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from tableferry.operators import key_filter, skew
from tableferry.runtime import union_all
from tableferry.storage.folders import Folder
from tableferry.storage.parquet import WriteResult, write_to_new_dir


@dataclass(frozen=True)
class Lookup:
    """A materialized DataFrame with its estimated hash table size in bytes."""

    rows: DataFrame
    written: WriteResult

    @classmethod
    def store(cls, df: DataFrame, folder: Folder, **metrics: Column) -> Lookup:
        """Write ``df`` under ``folder``, collecting its size and ``metrics`` during the write."""
        size_bytes = expr(f"nvl(sum({skew.key_bytes_sql(df, df.columns)}), 0)")
        written = write_to_new_dir(df, folder, _bytes=size_bytes, **metrics)
        return cls(written.read(), written)

    @property
    def row_count(self) -> int:
        return self.written.row_count

    @property
    def fits_broadcast(self) -> bool:
        return self.written.metrics["_bytes"] <= skew.MAX_BROADCAST_BYTES

    def select(self, *expressions: str) -> Lookup:
        """Select or rename columns, keeping the original size metrics."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def join(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` (the left side) to this table, broadcasting the table if it is small enough.

        The fallback shuffle join first detects and splits hot keys in ``df``. Pass ``skewed=False``
        to skip that scan when the join key is nearly unique.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.rows), list(on), how)
        if skewed:
            return skew.skew_join(df, self.rows, on, how)
        return df.join(self.rows, list(on), how)

    def join_sparse(
        self, df: DataFrame, on: Sequence[str], how: str = "inner", skewed: bool = True
    ) -> DataFrame:
        """Like ``join``, but optimized for a large ``df`` in which most rows have no match.

        If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
        only the rows that pass it are shuffled. A left or left_anti join reads the remaining rows
        in a second scan, so ``df`` must be deterministic.
        """
        if self.fits_broadcast or not key_filter.is_filter_selective(self.row_count):
            return self.join(df, on, how, skewed)
        df, keys = skew.with_common_types(df, self.rows, on)
        candidates, unmatched = key_filter.split_by_keys(df, keys, on, self.row_count)
        joined = self.join(candidates, on, how, skewed)
        return (
            union_all([joined, unmatched]) if how in ("left", "left_anti") else joined
        )
