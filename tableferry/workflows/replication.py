"""The replication lifecycle: change log setup, replica catch-up, cutover and cleanup."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tableferry.errors import PlanError, StateError
from tableferry.functions.sql import literal, quote_identifiers
from tableferry.operators import changes, load
from tableferry.plans.tables import PlannedTable, TableName
from tableferry.runtime import map_concurrently, run_steps_concurrently
from tableferry.sources.dictionary import DataDictionary
from tableferry.sources.feeds import Feed
from tableferry.storage.folders import ManagedDirectory
from tableferry.storage.parquet import write_to_new_dir
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.intake import ChangeSource, ChangeIngestor
from tableferry.workflows.replica import (
    KeyedTable,
    CatchUpProgress,
    Replica,
    TableVersion,
)
from tableferry.workflows.sequences import sync_changed_sequences
from tableferry.workflows.target import Failure, Target, utc_now

STATE_DIR = "replication"
FINISHED_MARKER = "_REPLICATION_FINISHED"
# The error table's ``_reason`` for a change that arrived after its window was applied.
LATE_ARRIVAL_REASON = "arrived behind the checkpoint"

_log = logging.getLogger(__name__)


def capture_events(
    events_df: DataFrame, key: Sequence[str], log: ChangeLog, dead_letter_log: ChangeLog
) -> None:
    """Append captured changes to ``log``, and unusable events to ``dead_letter_log``."""
    run_steps_concurrently(
        events_df.sparkSession,
        lambda: log.append(changes.capture(events_df, key)),
        lambda: dead_letter_log.append(changes.unusable_events(events_df, key)),
    )


class Replication:
    """Manages replication into one target. A new instance resumes from the state stored there.

    If ``sources`` is given, each catch-up and the cutover first ingest their new changes.
    Otherwise the caller appends to the logs. If a ``dictionary`` is given, each catch-up ends by
    syncing the sequences from it.

    If a table's changes cannot be read or replayed, the failure is logged and the table stalls
    while the others continue. Each later catch-up retries it from its high-water mark.
    """

    def __init__(
        self,
        target: Target,
        dictionary: DataDictionary | None = None,
        sources: Mapping[TableName, ChangeSource] | None = None,
    ) -> None:
        self.target = target
        self.dictionary = dictionary
        self.sources = sources
        self.replica = Replica(target, target.folder / STATE_DIR)
        self._own_state: ManagedDirectory | None = None

    @property
    def finished(self) -> bool:
        return self.target.folder.exists(FINISHED_MARKER)

    def start(self, tables: Mapping[TableName, KeyedTable]) -> dict[TableName, str]:
        """Initialize the checkpoint and empty logs, then snapshot the tables.

        Returns the rejection reason for each table that has no valid primary key.
        """
        key_errors = map_concurrently(self.target.spark, key_objection, tables.values())
        rejected = {name: reason for name, reason in zip(tables, key_errors) if reason}
        self.start_unchecked(
            {name: table for name, table in tables.items() if name not in rejected}
        )
        return rejected

    def start_unchecked(self, tables: Mapping[TableName, KeyedTable]) -> None:
        """Start replicating tables whose keys were already validated by ``key_objection``."""
        self.register(tables)
        self.replica.copy_bases(tables)

    def register(self, tables: Mapping[TableName, KeyedTable]) -> None:
        """Initialize the checkpoint and empty logs, which must exist before any table is copied."""
        if self.replica.started or self.finished:
            raise StateError(
                f"replication into {self.target.folder.path} was started before"
            )
        if not self.replica.state.exists():
            self._own_state = self.target.folder.create_child(STATE_DIR)
        for name, table in tables.items():
            self.log(name).table.create(changes.log_schema(table.rows.schema))
        self.replica.register(tables)

    def start_or_resume(self, tables: Mapping[TableName, KeyedTable]) -> None:
        """Run or resume ``start``. Raise ``PlanError`` if any of ``tables`` is not replicated."""
        self._require_unfinished()
        if not self.replica.started:
            self.start(tables)
        if missing := sorted(
            name for _, name in tables.keys() - self.replica.versions.keys()
        ):
            raise PlanError(
                f"replication was started without {', '.join(missing)}; check their keys"
            )
        self.replica.copy_bases(tables)

    def read(self, name: TableName) -> DataFrame:
        """Read a target table: as of the checkpoint during replication, otherwise as published."""
        if name in self.replica.versions and not self.finished:
            return self.replica.read(name)
        return self.target.table(*name).read()

    def log(self, name: TableName) -> ChangeLog:
        """Return the table's change log. Catch-ups never purge it."""
        self._require_unfinished()
        version = self.replica.versions.get(name)
        log_table = self.target.table(*name, area=f"{STATE_DIR}/logs")
        return ChangeLog(log_table, settled=version.log_version if version else 0)

    def catch_up(
        self, to_ts: datetime | None, strict: bool = False
    ) -> dict[TableName, CatchUpProgress]:
        """Advance all tables to ``to_ts`` and publish them with the new checkpoint.

        ``to_ts`` must be a safe watermark before this call, which reads the sources afterwards.
        For a quiesced source, pass ``None`` to use the time of its last change. The checkpoint
        never moves backwards, and late-arriving changes go to the error table. With ``strict``,
        a log row or a table that cannot be replayed raises an error, and nothing is published.
        """
        self._require_running()
        replica = self.replica

        def catch_up_table(name: TableName) -> CatchUpProgress:
            previous = replica.versions[name]
            version = self._take_in(name)
            from_ts = replica.reached(name)
            progress = CatchUpProgress(version)
            if to_ts is None or to_ts > from_ts:
                changes_df = changes.between(
                    self.log(name).read(from_ts, to_ts), from_ts, to_ts
                )
                progress = replica.advanced(name, version, changes_df, strict)
            return progress._replace(
                new_rows=version.logged_rows - previous.logged_rows,
                missed_rows=version.missed_rows - previous.missed_rows,
            )

        progress = replica.attempt(catch_up_table, strict)
        end_times = (
            [to_ts] if to_ts else [self.log(name).last_time() for name in progress]
        )
        replica.publish(progress, max([replica.checkpoint, *filter(None, end_times)]))
        self._conclude(progress)
        return progress

    def finish(self, strict: bool = False, replay_missed: bool = True) -> None:
        """Cut over: drain a quiesced source's logs, publish compacted tables and retire the state.

        With ``replay_missed``, a table with late-arriving changes is replayed from its initial
        snapshot. Tables that are still stalled are not published. Replay errors are kept per table
        in the ``replay_errors`` area. The logs and checkpoint are removed if this instance created
        them. Otherwise they are only marked as retired, and cleanup is left to the folder's owner.
        """
        self._require_running()
        replica = self.replica

        def drain_table(name: TableName) -> CatchUpProgress:
            version = self._take_in(name)
            version = replica.drain(
                name, version, self.log(name).read(), strict, replay_missed
            )
            self.target.table(*name, area="replay_errors").replace(
                replica.errors(name, version)
            )
            return CatchUpProgress(version)

        progress = replica.attempt(drain_table, strict)
        for name, (version, *_) in progress.items():
            if version.problem:
                self.target.table(*name).withdraw()
            else:
                self.target.table(*name).publish(
                    version.columns, {p: p for p in version.base}
                )
        self._conclude(progress)
        self.target.folder.add_text(FINISHED_MARKER, utc_now().isoformat())
        if self._own_state:
            self._own_state.remove()
        else:
            _log.warning("%s is retired and can be deleted", replica.state.path)

    def _take_in(self, name: TableName) -> TableVersion:
        """Ingest and count the table's new changes, writing late arrivals to the error table."""
        version = self.replica.versions[name]
        log = self.log(name)
        if self.sources is not None:
            if name not in self.sources:
                raise PlanError(f"no change log for {name[1]}")
            cursor_dir = self.target.table(*name, area=f"{STATE_DIR}/cursors").folder
            ChangeIngestor(name, version.key, log, cursor_dir, self.target).take(
                self.sources[name]
            )
        if (new_changes_df := log.unsettled()) is None:
            return version
        is_late = f"_time <= {literal(self.replica.reached(name))}"
        new_count, late_count = new_changes_df.selectExpr(
            "count(*)", f"count_if({is_late})"
        ).first()
        error_dirs = list(version.errors)
        if late_count:
            late_df = new_changes_df.filter(is_late).to(
                changes.log_schema(version.columns)
            )
            errors_df = late_df.withColumn("_reason", lit(LATE_ARRIVAL_REASON))
            error_dirs.append(
                write_to_new_dir(errors_df, self.replica.state).folder.name
            )
        return replace(
            version,
            log_version=log.table.version(),
            logged_rows=version.logged_rows + new_count,
            missed_rows=version.missed_rows + late_count,
            errors=error_dirs,
        )

    def _conclude(self, progress: Mapping[TableName, CatchUpProgress]) -> None:
        errors = {name: result.version.problem for name, result in progress.items()}
        failures = [
            Failure("replay changes", *n, error) for n, error in errors.items() if error
        ]
        self.target.log_failures(failures)
        if self.dictionary:
            sync_changed_sequences(self.dictionary.reopened(), self.target)

    def _require_running(self) -> None:
        self._require_unfinished()
        if not self.replica.started:
            raise StateError(
                f"replication into {self.target.folder.path} has not been started"
            )

    def _require_unfinished(self) -> None:
        if self.finished:
            raise StateError(f"replication into {self.target.folder.path} has finished")


def migrate_live(
    tables: Mapping[PlannedTable, Feed | DataFrame],
    watermarks: Iterable[datetime],
    target: Target,
    dictionary: DataDictionary | None = None,
) -> dict[TableName, DataFrame]:
    """Snapshot tables, capture their change events, catch up to each watermark, then cut over.

    ``tables`` maps each table to its events. The plan's flags, types and options apply to both
    snapshot and replayed rows. Returns the tables that reached cutover. If interrupted, calling
    this again resumes from the stored checkpoint.
    """
    migrated = {table.full_name: table for table in tables if table.plan.migrate}
    sources = {
        name: ChangeSource(tables[table], table) for name, table in migrated.items()
    }
    replication = Replication(target, dictionary, sources)
    if not replication.finished:
        replication.start_or_resume(
            {
                name: KeyedTable(load.scan_table(table), table.plan.key)
                for name, table in migrated.items()
            }
        )
        for watermark in watermarks:
            replication.catch_up(watermark)
        replication.finish()
    return {
        name: replication.read(name)
        for name in migrated
        if target.table(*name).exists()
    }


def key_objection(table: KeyedTable) -> str | None:
    """Return an error message if the primary key is missing, null or duplicated, else ``None``."""
    if not table.key:
        return "it has no primary key"
    key_columns = quote_identifiers(table.key)
    is_invalid = " OR ".join(
        ["_copies > 1", *(f"{name} IS NULL" for name in key_columns)]
    )
    counts_df = table.rows.groupBy(key_columns).agg(expr("count(*) AS _copies"))
    return (
        None
        if counts_df.filter(is_invalid).isEmpty()
        else "its key is null or repeated in some rows"
    )
