"""Migrate an entire live database according to its stored plan."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from tableferry.errors import OBJECT_ERRORS, CopyError, StateError, summarize_error
from tableferry.functions.charsets import get_charset
from tableferry.functions.names import fold
from tableferry.functions.types import FALLBACK_TYPE
from tableferry.operators import load
from tableferry.plans.tables import PlannedTable, TableName
from tableferry.runtime import map_concurrently, run_steps_concurrently
from tableferry.sources.exports import SourceTable, unreadable_files_as_export_errors
from tableferry.storage.key_ranges import in_key_order
from tableferry.storage.manifests import read_latest_manifest, publish_manifest
from tableferry.workflows.auditing import run_audit
from tableferry.workflows.copying import (
    COPY_OPERATION,
    FAILED,
    SKIPPED,
    StagedCopy,
    require_loadable,
    stage_table,
)
from tableferry.workflows.intake import ChangeSource
from tableferry.workflows.inventory import CREATED, complete_migration
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.replica import KeyedTable, CatchUpProgress
from tableferry.workflows.replication import (
    LATE_ARRIVAL_REASON,
    Replication,
    key_objection,
)
from tableferry.workflows.sequences import create_sequences
from tableferry.workflows.source import SourceDatabase
from tableferry.workflows.target import Failure, Target, utc_now

REPLICATED, REFUSED = "replicated", "refused"

_INVENTORY_STATUS_MAP = {
    REPLICATED: CREATED,
    REFUSED: FAILED,
    FAILED: FAILED,
    SKIPPED: SKIPPED,
}


class ReplicationSettings(NamedTuple):
    """Settings fixed at setup and used by all later steps.

    ``cluster`` shuffles each table into key order once, so that catch-ups can skip most files.
    """

    only_schemas: Sequence[str] | None = None
    charset: str = "UTF-8"
    national_charset: str = "UTF-16BE"
    geometry_type: str = FALLBACK_TYPE
    max_long: int = load.MAX_LONG_BYTES
    cluster: bool = False


class ReplicationReport(NamedTuple):
    """One table's replication result. The counts are set only if it was replicated."""

    schema_name: str
    table_name: str
    status: str
    target_rows: int | None = None
    error_rows: int | None = None
    failed_constraints: int | None = None


class StandbyDatabase:
    """A migrated database, queryable through ``inventory.open_migrated_database`` until cutover.

    Setup, catch-up and cutover share only the state persisted in the target, so each can run as a
    separate job. After setup, only the logs and current sequence values of ``source`` are read.
    """

    def __init__(self, source: SourceDatabase, target: Target) -> None:
        self.source, self.target = source, target
        self._folder = target.folder / "standby"
        self._record = read_latest_manifest(self._folder)

    def set_up(
        self, settings: ReplicationSettings = ReplicationSettings()
    ) -> dict[TableName, str]:
        """Plan, audit and copy the tables, create views, and validate indexes and constraints.

        The plan in the target folder determines tables, keys, types and options; it is created
        first if missing. Tables are skipped or failed as in ``migrate_offline``, and those without
        a change log or a usable key are refused. Failures are logged and do not stop other tables.
        Calling this again resumes unfinished work with the settings from the first call.
        Returns each table's status.
        """
        if "settings" not in self._record.content:
            for name in (settings.charset, settings.national_charset):
                get_charset(name)
            self._note(settings=settings._asdict())
        if "ready" not in self._record.content:
            prepared = self._preparation(self.source).store()
            if "tables" not in self._record.content:
                self._note_statuses(self._admit(prepared))
            self._note_statuses(self._copy_bases(prepared))
            self._complete(self.statuses)
            self._note(ready=True)
        return self.statuses

    def catch_up(
        self, cutoff_time: datetime | None
    ) -> dict[TableName, CatchUpProgress]:
        """Read and replay the current change logs; see ``Replication.catch_up``."""
        self._require_ready()
        return self.replication.catch_up(cutoff_time)

    def cut_over(self, replay_missed: bool = False) -> list[ReplicationReport]:
        """Apply the quiesced source's final changes, stop replication and validate the tables.

        Late-arriving changes behind the checkpoint stay in the error table, unless
        ``replay_missed`` is set to replay their tables from the start. Tables that are still
        stalled are marked as failed.
        """
        self._require_ready()
        target = self.target
        if not self.replication.finished:
            self.replication.finish(replay_missed=replay_missed)
        statuses = self.statuses
        for name, status in statuses.items():
            if status == REPLICATED and not target.table(*map(fold, name)).exists():
                statuses[name] = FAILED
        failed_constraints = self._complete(statuses)

        def build_report(name: TableName) -> ReplicationReport:
            normalized_name = tuple(map(fold, name))
            if statuses[name] != REPLICATED:
                return ReplicationReport(*normalized_name, statuses[name])
            errors_df = (
                target.table(*normalized_name, "replay_errors")
                .read()
                .filter(f"_reason <> '{LATE_ARRIVAL_REASON}'")
            )
            row_counts = (
                target.table(*normalized_name).read().count(),
                errors_df.count(),
            )
            return ReplicationReport(
                *normalized_name, REPLICATED, *row_counts, failed_constraints[name]
            )

        return map_concurrently(target.spark, build_report, statuses)

    @property
    def statuses(self) -> dict[TableName, str]:
        """The setup status of each exported table, keyed by its original source name."""
        return {
            tuple(name): status for name, status, _ in self._record.content["tables"]
        }

    @cached_property
    def replication(self) -> Replication:
        statuses = self.statuses
        max_long_bytes = self._settings.max_long
        logs = {
            n: log
            for n, log in self.source.logs.items()
            if statuses.get(n) == REPLICATED
        }
        sources = {
            table.full_name: ChangeSource(
                logs[table.source.full_name], table, max_long_bytes
            )
            for table in self._prepared.tables
            if table.source.full_name in logs
        }
        return Replication(self.target, self.source.dictionary, sources)

    @property
    def _settings(self) -> ReplicationSettings:
        return ReplicationSettings(**self._record.content["settings"])

    @cached_property
    def _prepared(self) -> PreparedMigration:
        """The stored plan and catalog, with empty placeholders for the tables found at setup."""
        empty_df = self.target.spark.range(0).select()
        table_entries = self._record.content["tables"]
        tables = [
            SourceTable(*name, empty_df, tuple(address))
            for name, _, address in table_entries
        ]
        return self._preparation(replace(self.source, tables=tables))

    def _preparation(self, source: SourceDatabase) -> PreparedMigration:
        settings = self._settings
        source = source.in_charsets(settings.charset, settings.national_charset)
        return PreparedMigration(
            source, self.target.folder, settings.only_schemas, settings.geometry_type
        )

    def _admit(self, prepared: PreparedMigration) -> dict[TableName, str]:
        """Check which tables can be replicated, while auditing them and creating sequences."""
        target, logs = self.target, self.source.logs
        name_counts = Counter(
            table.full_name for table in prepared.tables if table.plan.migrate
        )

        def check_eligibility(table: PlannedTable) -> str:
            if not table.plan.migrate:
                return SKIPPED
            with self._failing_alone(table):
                if name_counts[table.full_name] > 1:
                    raise CopyError(f"several tables would be named {table.name}")
                has_change_log = table.source.full_name in logs
                refusal_reason = (
                    key_objection(_to_keyed_table(table))
                    if has_change_log
                    else "it has no change log"
                )
                if not refusal_reason:
                    return REPLICATED
                require_loadable(table, self._settings.max_long)
                target.fail_tables(
                    [Failure("start replication", *table.full_name, refusal_reason)]
                )
                return REFUSED
            return FAILED

        statuses, *_ = run_steps_concurrently(
            target.spark,
            lambda: map_concurrently(target.spark, check_eligibility, prepared.tables),
            lambda: run_audit(prepared.tables, target, utc_now()),
            lambda: create_sequences(prepared.relation("catalog_sequences"), target),
        )
        return dict(
            zip((table.source.full_name for table in prepared.tables), statuses)
        )

    def _copy_bases(self, prepared: PreparedMigration) -> dict[TableName, str]:
        """Copy and validate each eligible table's initial snapshot, and return all statuses."""
        statuses = self.statuses
        settings = self._settings
        replica = self.replication.replica
        eligible_tables = (
            t for t in prepared.tables if statuses.get(t.source.full_name) == REPLICATED
        )
        tables = {table.full_name: table for table in eligible_tables}

        def stage_snapshot(name: TableName) -> StagedCopy | None:
            table = tables[name]
            destination = self.target.table(*name)
            with self._failing_alone(table):
                if not settings.cluster:
                    return stage_table(table, destination, settings.max_long)
                require_loadable(table, settings.max_long)
                write_result = destination.stage(in_key_order(*_to_keyed_table(table)))
                return StagedCopy(
                    write_result.schema,
                    [write_result.folder.name],
                    write_result.row_count,
                )
            return None

        if not replica.started:
            self.replication.register(
                {name: _to_keyed_table(table) for name, table in tables.items()}
            )
        replica.stage_bases(stage_snapshot)
        failed_names = (
            tables[name].source.full_name for name in tables.keys() - replica.versions
        )
        return statuses | dict.fromkeys(failed_names, FAILED)

    @contextmanager
    def _failing_alone(self, table: PlannedTable) -> Iterator[None]:
        """Log and suppress errors caused by the table's plan or data."""
        try:
            with unreadable_files_as_export_errors():
                yield
        except OBJECT_ERRORS as error:
            self.target.fail_tables(
                [Failure(COPY_OPERATION, *table.full_name, summarize_error(error))]
            )

    def _complete(self, statuses: dict[TableName, str]) -> Counter[TableName]:
        inventory_statuses = {
            name: _INVENTORY_STATUS_MAP[status] for name, status in statuses.items()
        }
        return complete_migration(self._prepared, inventory_statuses, self.target)

    def _note_statuses(self, statuses: dict[TableName, str]) -> None:
        tables = ((table.full_name, table.address) for table in self.source.tables)
        self._note(
            tables=[
                [name, statuses.get(name, SKIPPED), address] for name, address in tables
            ]
        )

    def _note(self, **updates: object) -> None:
        self._record = publish_manifest(
            self._folder, self._record, self._record.content | updates
        )

    def _require_ready(self) -> None:
        if "ready" not in self._record.content:
            raise StateError(f"no standby has been set up in {self.target.folder.path}")


def migrate_online(
    source: SourceDatabase,
    cutoff_times: Iterable[datetime],
    target: Target,
    only_schemas: Sequence[str] | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
    geometry_type: str = FALLBACK_TYPE,
    max_long_bytes: int = load.MAX_LONG_BYTES,
) -> list[ReplicationReport]:
    """Set up a ``StandbyDatabase``, catch up to each cutoff time and cut over, all in one run.

    The logs are reread after each cutoff time is yielded, and again at cutover, which also replays
    late-arriving changes that missed their window. After an interruption, calling this again
    resumes from the stored checkpoint with the same tables.
    """
    standby = StandbyDatabase(source, target)
    standby.set_up(
        ReplicationSettings(
            only_schemas, charset, national_charset, geometry_type, max_long_bytes
        )
    )
    if not standby.replication.finished:
        for cutoff_time in cutoff_times:
            standby.catch_up(cutoff_time)
    return standby.cut_over(replay_missed=True)


def _to_keyed_table(table: PlannedTable) -> KeyedTable:
    return KeyedTable(load.scan_table(table), table.plan.key)
