"""Incrementally ingest source changes into a table's change log.

A cursor tracks the source files already read. It advances only after their rows are stored, and
the log deduplicates on append, so an interrupted run never loses or duplicates a change.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tableferry.operators import changes, load
from tableferry.plans.tables import PlannedTable, TableName
from tableferry.runtime import run_steps_concurrently
from tableferry.sources.exports import unreadable_files_as_export_errors
from tableferry.sources.feeds import Feed, refresh_file_listing
from tableferry.storage.folders import Folder
from tableferry.storage.manifests import read_latest_manifest, publish_manifest
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.target import Failure, Target

# Quarantine areas in the target for row events that yield no log row and log rows that fail conversion.
UNUSABLE_EVENTS = "unusable_events"
MISFIT_CHANGES = "misfit_changes"


@dataclass(frozen=True, eq=False)
class ChangeSource:
    """The source of a table's log rows or row events, with an optional conversion plan.

    A ``Feed`` is read incrementally: only new and rewritten files. A DataFrame, such as one backed
    by a log table in a live database, is read in full each time.
    """

    feed: Feed | DataFrame
    table: PlannedTable | None = None
    max_long: int = load.MAX_LONG_BYTES


@dataclass(frozen=True)
class ChangeIngestor:
    """Ingests one table's source changes into its ``log``."""

    name: TableName
    key: Sequence[str]
    log: ChangeLog
    cursor: Folder
    target: Target

    def take(self, source: ChangeSource) -> None:
        """Ingest the currently available source changes that are not yet stored."""
        with unreadable_files_as_export_errors():
            if isinstance(source.feed, Feed):
                self._take_new_files(source)
            else:
                self._store(refresh_file_listing(source.feed), source)

    def _take_new_files(self, source: ChangeSource) -> None:
        cursor = read_latest_manifest(self.cursor)
        files = source.feed.files()
        seen_fingerprints = set(cursor.content.get("files", ()))
        if new_files := [
            file for file in files if file.fingerprint not in seen_fingerprints
        ]:
            self._store(source.feed.read(new_files), source)
            publish_manifest(
                self.cursor, cursor, {"files": [file.fingerprint for file in files]}
            )

    def _store(self, df: DataFrame, source: ChangeSource) -> None:
        steps, table = [], source.table
        if changes.is_event_format(df):
            columns = table.with_rows(df).columns if table else ()
            key_columns = [
                column.field.name for column in columns if column.plan.is_key
            ] or self.key
            unusable_log = ChangeLog(self.target.table(*self.name, UNUSABLE_EVENTS))
            steps.append(
                partial(unusable_log.append, changes.unusable_events(df, key_columns))
            )
            df = changes.capture(df, key_columns)
        if table:
            invalid_df = load.misfit_changes(table, df, source.max_long)
            steps.append(partial(self._quarantine, invalid_df))
            df = load.validate_changes(table, df, source.max_long)
        run_steps_concurrently(self.target.spark, partial(self.log.append, df), *steps)

    def _quarantine(self, invalid_df: DataFrame) -> None:
        if count := ChangeLog(self.target.table(*self.name, MISFIT_CHANGES)).append(
            invalid_df
        ):
            message = f"{count} log rows do not fit the plan; they are kept in {MISFIT_CHANGES}"
            self.target.log_failures([Failure("convert changes", *self.name, message)])
