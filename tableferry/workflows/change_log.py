"""Append-only change tables that deduplicate redelivered changes."""

import uuid
from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.operators.changes import deduplication_key, deduplicate_changes
from tableferry.storage.tables import Table

# Each batch adds one part per day it covers; without compaction, a stream would create thousands.
MAX_PARTS_PER_DAY = 100


class ChangeLog:
    """A table of log rows, row events or related diagnostics, partitioned by ``_time`` date.

    ``settled`` is the last table version the reader has processed, used for incremental reads.
    """

    def __init__(self, table: Table, settled: int | None = None) -> None:
        self.table, self.settled = table, settled

    def append(self, changes_df: DataFrame) -> int:
        """Append the changes that are not already stored and return their count.

        A duplicate has the same timestamp and sequence number as its original, so only the batch's
        date and sequence ranges are scanned. This detects duplicates of any age and makes retries
        idempotent without keeping every sequence number in streaming state.
        """
        new_df = deduplicate_changes(changes_df)
        if self.table.exists() and self.table.parts():
            bounds_df = changes_df.selectExpr(
                "min(_time)", "max(_time)", "min(_seq)", "max(_seq)"
            )
            min_time, max_time, min_seq, max_seq = bounds_df.first()
            if min_time is None:
                return 0
            existing_df = self.read(min_time, max_time).filter(
                f"_seq BETWEEN {min_seq} AND {max_seq}"
            )
            new_df = new_df.join(
                existing_df, deduplication_key(changes_df), "left_anti"
            ).to(changes_df.schema)
        appended_count = self._file(new_df)
        self._merge_crowded_days()
        return appended_count

    def read(
        self, start_time: datetime | None = None, end_time: datetime | None = None
    ) -> DataFrame:
        """Read the changes for all whole days from ``start_time`` to ``end_time``, inclusive."""
        start_date = str((start_time or datetime.min).date())
        end_date = str((end_time or datetime.max).date())
        return self.table.read(
            part
            for part in self.table.parts()
            if start_date <= _parse_part_date(part) <= end_date
        )

    def unsettled(self) -> DataFrame | None:
        """Return the changes appended after version ``settled``, or None if there are none."""
        parts = [part for part in self.table.parts() if not self._is_settled(part)]
        return self.table.read(parts) if parts else None

    def last_time(self) -> datetime | None:
        """Return the latest change timestamp, or None if the log is empty."""
        if latest_date := max(map(_parse_part_date, self.table.parts()), default=None):
            return (
                self.read(datetime.fromisoformat(latest_date))
                .selectExpr("max(_time)")
                .first()[0]
            )
        return None

    def _file(self, changes_df: DataFrame, replacing: Sequence[str] = ()) -> int:
        """Write one part per day, named by date and the version adding it (0 if compacted)."""
        version = 0 if replacing else self.table.version() + 1
        part = expr(f"concat(date(_time), '_{version}_{uuid.uuid4().hex}')")
        return self.table.put_parts(changes_df, part, drop=replacing)

    def _is_settled(self, part: str) -> bool:
        return self.settled is None or int(part.split("_")[1] or 0) <= self.settled

    def _merge_crowded_days(self) -> None:
        parts = list(filter(self._is_settled, self.table.parts()))
        parts_per_day = Counter(map(_parse_part_date, parts))
        if parts_to_compact := [
            part
            for part in parts
            if parts_per_day[_parse_part_date(part)] > MAX_PARTS_PER_DAY
        ]:
            self._file(self.table.read(parts_to_compact), replacing=parts_to_compact)


def _parse_part_date(part: str) -> str:
    return part.partition("_")[0]
