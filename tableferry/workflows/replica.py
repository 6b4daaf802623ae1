"""Replicated tables that advance together from one checkpoint to the next.

Rewriting a large table on every catch-up would cause heavy write amplification, so tables are
merge-on-read: each version is a base snapshot plus the changes applied since. A catch-up only scans
key columns and writes its own changes, which are compacted into the base when they grow large and
at cutover. Both steps skip files whose key range contains no changed key. A single manifest records
all versions and the checkpoint, so output from an interrupted run is never read.

Merging by key shuffles all pending changes on every read. To avoid this, a catch-up on a large
table also writes deletion vectors (``marks``) for superseded rows, and readers just scan the rest.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import (
    OBJECT_ERRORS,
    PlanError,
    ReplayError,
    StateError,
    summarize_error,
)
from tableferry.functions.sql import quote_identifiers
from tableferry.operators import skew
from tableferry.operators.changes import between, log_schema, require_key
from tableferry.operators.replay import (
    APPLIED,
    ERROR,
    IDLE,
    classify_changes,
    latest_change_per_key,
    merge,
)
from tableferry.operators.skew import KeyProfile, profile_keys
from tableferry.plans.tables import TableName
from tableferry.runtime import map_concurrently, union_all
from tableferry.storage.folders import Folder
from tableferry.storage.key_ranges import KeyedFiles, in_key_order
from tableferry.storage.manifests import (
    Manifest,
    read_latest_manifest,
    publish_manifest,
)
from tableferry.storage.parquet import read_parquet_dirs, write_to_new_dir
from tableferry.storage.row_marks import (
    PAGE_BYTES,
    PLACE,
    read_marks,
    read_with_places,
    toggled,
    unmarked,
)
from tableferry.workflows.catchup import write_journal
from tableferry.workflows.copying import StagedCopy
from tableferry.workflows.target import Target

# Earlier than any logged change.
FIRST_CHECKPOINT = datetime(2000, 1, 1)

# Pending changes are compacted into the base above this fraction of the table's rows, and into a
# single folder above this many folders.
MAX_PENDING_SHARE = 0.5
MAX_PENDING_FOLDERS = 32
# Below this size, joining all keys is cheaper than pre-filtering to the changed keys.
MIN_ROWS_TO_NARROW = 100_000
# Below this size, scanning all keys is cheaper than file pruning.
MIN_ROWS_TO_CHOOSE_FILES = 5_000_000
# Below this size, merging by key on read is cheaper than writing deletion vectors on each catch-up.
MIN_ROWS_TO_MARK = 500_000


class KeyedTable(NamedTuple):
    """A table to replicate: its initial snapshot and its primary key."""

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table version. ``base`` is in the table folder, the rest in the state folder."""

    key: list[str]
    schema: dict
    base: list[str] | None = None
    row_count: int = 0
    pending: list[str] = field(default_factory=list)
    pending_rows: int = 0
    pending_key_bytes: int = 0
    errors: list[str] = field(default_factory=list)
    judged_rows: int = 0
    # Base paths and row count of the initial snapshot.
    first_copy: tuple[list[str], int] | None = None
    # The last change log version seen, with its total and late-arriving row counts.
    log_version: int = 0
    logged_rows: int = 0
    missed_rows: int = 0
    # For a table that failed to advance with the checkpoint: the time it reached, and the error.
    stalled_at: str | None = None
    problem: str | None = None
    # Deletion vectors for all superseded rows in the base and pending changes, if maintained.
    marks: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def held_rows(self) -> int:
        """The number of logged changes deferred to a later window."""
        return self.logged_rows - self.missed_rows - self.judged_rows


class CatchUpProgress(NamedTuple):
    """A table's next version, with row counts for its window and for newly ingested changes."""

    version: TableVersion
    log_rows: int = 0
    error_rows: int = 0
    idle_rows: int = 0
    new_rows: int = 0
    missed_rows: int = 0


class Replica:
    """The replica state in the ``state`` folder, as loaded or last published by this instance."""

    def __init__(self, target: Target, state: Folder | None = None) -> None:
        self.target = target
        self.state = state or target.folder / "replica"
        self._adopt(read_latest_manifest(self.state))

    @property
    def started(self) -> bool:
        return self._manifest.version > 0

    @property
    def checkpoint(self) -> datetime:
        """The time up to which all changes have been applied."""
        if not self.started:
            raise StateError(f"replication has not been started in {self.state.path}")
        return datetime.fromisoformat(self._manifest.content["checkpoint"])

    @property
    def runs(self) -> int:
        """The number of published catch-up runs."""
        return self._manifest.content.get("runs", 0)

    def reached(self, name: TableName) -> datetime:
        """Return the table's high-water mark: the checkpoint, or the earlier time it stalled at."""
        stalled_at = self.versions[name].stalled_at
        return datetime.fromisoformat(stalled_at) if stalled_at else self.checkpoint

    def register(self, tables: Mapping[TableName, KeyedTable]) -> None:
        """Store the initial checkpoint and table metadata. Call ``copy_bases`` next."""
        if self.started:
            raise StateError(
                f"replication has already been started in {self.state.path}"
            )
        for name, table in tables.items():
            require_key(table.key, name[1])
        versions = {
            n: TableVersion(list(t.key), t.rows.schema.jsonValue())
            for n, t in tables.items()
        }
        self._publish(versions, FIRST_CHECKPOINT, runs=0)

    def copy_bases(self, tables: Mapping[TableName, KeyedTable]) -> None:
        """Write the initial snapshot of each registered table that does not have one yet."""

        def stage_snapshot(name: TableName) -> StagedCopy:
            written = self.target.table(*name).stage(tables[name].rows)
            return StagedCopy(written.schema, [written.folder.name], written.row_count)

        self.stage_bases(stage_snapshot)

    def stage_bases(self, copy: Callable[[TableName], StagedCopy | None]) -> None:
        """Write missing snapshots using ``copy``. Deregister a table if it returns ``None``."""
        versions = dict(self.versions)
        missing = [name for name, version in versions.items() if version.base is None]
        for name, staged in zip(
            missing, map_concurrently(self.target.spark, copy, missing)
        ):
            registered = versions.pop(name)
            if staged:
                base, count = snapshot = staged.folders, staged.row_count
                versions[name] = replace(
                    registered, base=base, row_count=count, first_copy=snapshot
                )
        if missing:
            self._publish(versions, self.checkpoint, self.runs)

    def read(self, name: TableName) -> DataFrame:
        """Read the table as of its high-water mark (see ``reached``)."""
        version = self.versions[name]
        return self._current(self._base(name, version), version)

    def errors(self, name: TableName, version: TableVersion | None = None) -> DataFrame:
        """Read the error table: all log rows that could not be applied, with their ``_reason``."""
        version = version or self.versions[name]
        schema = log_schema(version.columns).add("_reason", "string")
        return read_parquet_dirs(self.state, version.errors, schema)

    def catch_up(
        self, logs: Mapping[TableName, DataFrame], to_ts: datetime, strict: bool = False
    ) -> dict[TableName, CatchUpProgress]:
        """Apply all tables' changes up to ``to_ts`` and publish them with the new checkpoint.

        This is a no-op if ``to_ts`` is at or before the checkpoint. With ``strict``, a log row that
        cannot be applied raises ``ReplayError`` instead of going to the error table.
        """
        versions = self.versions
        if missing := versions.keys() - logs.keys():
            raise PlanError(
                f"no change log for {', '.join(name for _, name in sorted(missing))}"
            )
        if to_ts <= self.checkpoint:
            return {
                name: CatchUpProgress(version) for name, version in versions.items()
            }
        progress = self.attempt(
            lambda n: self.prepare(n, logs[n], to_ts, strict), strict=True
        )
        self.publish(progress, to_ts)
        return progress

    def attempt(
        self, step: Callable[[TableName], CatchUpProgress], strict: bool
    ) -> dict[TableName, CatchUpProgress]:
        """Run ``step`` for each table. Unless ``strict``, a data error only stalls that table."""

        def run_isolated(name: TableName) -> CatchUpProgress:
            try:
                result = step(name)
            except OBJECT_ERRORS as error:
                if strict or isinstance(error, StateError):
                    raise
                stall_info = {
                    "stalled_at": self.reached(name).isoformat(),
                    "problem": summarize_error(error),
                }
                return CatchUpProgress(replace(self.versions[name], **stall_info))
            return result._replace(
                version=replace(result.version, stalled_at=None, problem=None)
            )

        names = list(self.versions)
        return dict(
            zip(names, map_concurrently(self.target.spark, run_isolated, names))
        )

    def publish(
        self, progress: Mapping[TableName, CatchUpProgress], checkpoint: datetime
    ) -> None:
        """Atomically publish the results of ``attempt`` and the new checkpoint."""
        versions = {name: result.version for name, result in progress.items()}
        self._publish(versions, checkpoint, self.runs + 1)

    def prepare(
        self, name: TableName, log_df: DataFrame, to_ts: datetime, strict: bool = False
    ) -> CatchUpProgress:
        """Write one table's next version without publishing it."""
        changes_df = between(log_df, self.reached(name), to_ts)
        return self.advanced(name, self.versions[name], changes_df, strict)

    def drain(
        self,
        name: TableName,
        version: TableVersion,
        log_df: DataFrame,
        strict: bool,
        replay_missed: bool,
    ) -> TableVersion:
        """Apply all remaining changes and compact them into the base, without publishing.

        ``log_df`` must contain each change exactly once. If it has more changes before the
        checkpoint than were processed, some arrived too late for their window. In that case,
        ``replay_missed`` replays the full log from the initial snapshot.
        """
        from_ts = self.reached(name)
        if (
            replay_missed
            and between(log_df, FIRST_CHECKPOINT, from_ts).count() > version.judged_rows
        ):
            version = TableVersion(version.key, version.schema, *version.first_copy)
            from_ts = FIRST_CHECKPOINT
        remaining_df = between(log_df, from_ts, None)
        return self._folded(
            name, self.advanced(name, version, remaining_df, strict).version
        )

    def advanced(
        self,
        name: TableName,
        version: TableVersion,
        changes_df: DataFrame,
        strict: bool,
    ) -> CatchUpProgress:
        """Apply ``changes_df`` to ``version`` and write the next version without publishing it."""
        base = self._base(name, version)
        changes_df = changes_df.to(log_schema(version.columns))
        profile = profile_keys(changes_df, version.key)
        if not profile.row_count:
            return CatchUpProgress(version)
        if version.row_count > MIN_ROWS_TO_CHOOSE_FILES:
            base, _ = base.split(changes_df)
        use_deletion_vectors = version.marks or (
            not version.pending and version.row_count > MIN_ROWS_TO_MARK
        )
        with self.state.fresh_child("present") as temp_dir:
            if use_deletion_vectors:
                stored_df = union_all(self._with_places(base, version))
                positions_df = profile.narrow(
                    stored_df.select(*quote_identifiers(version.key), *PLACE)
                )
                deletion_vectors = read_marks(self.state, version.marks)
                existing_keys_df = write_to_new_dir(
                    unmarked(positions_df, deletion_vectors), temp_dir
                ).read()
            else:
                keys_df = base.read().select(quote_identifiers(version.key))
                if version.row_count > MIN_ROWS_TO_NARROW:
                    keys_df = profile.narrow(keys_df)
                existing_keys_df = self._merged(keys_df, version)
            classified_df = classify_changes(
                changes_df, existing_keys_df, version.key, profile
            )
            try:
                journal = write_journal(classified_df, version.key, self.state, strict)
            except ReplayError as error:
                raise ReplayError(f"{error} to {name[1]}") from None
            applied_dirs = journal.folders(APPLIED)
            if use_deletion_vectors and applied_dirs:
                version = replace(
                    version,
                    marks=self._next_marks(version, existing_keys_df, applied_dirs),
                )
        version = replace(
            version,
            row_count=version.row_count + journal.growth,
            pending=version.pending + applied_dirs,
            pending_rows=version.pending_rows + journal.counts[APPLIED],
            pending_key_bytes=version.pending_key_bytes + journal.key_bytes,
            errors=version.errors + journal.folders(ERROR),
            judged_rows=version.judged_rows + journal.written.row_count,
        )
        counts = journal.written.row_count, journal.counts[ERROR], journal.counts[IDLE]
        return CatchUpProgress(self._tidied(name, version), *counts)

    def _next_marks(
        self,
        version: TableVersion,
        existing_keys_df: DataFrame,
        applied_dirs: list[str],
    ) -> list[str]:
        """Extend the deletion vectors with the rows superseded by the changes in ``applied_dirs``.

        Vectors too large to broadcast are dropped; readers merge by key until the next compaction.
        """
        key = version.key
        schema = log_schema(version.columns)
        deletion_vectors = read_marks(self.state, version.marks)
        changes_df = read_with_places(self.state, applied_dirs, schema)
        superseded_df = existing_keys_df.join(
            changes_df.select(quote_identifiers(key)).distinct(), key, "left_semi"
        )
        # Keys containing nulls never match in the join, but their changes still supersede each other.
        has_null_key = " OR ".join(f"{name} IS NULL" for name in quote_identifiers(key))
        null_key_df = read_with_places(self.state, version.pending, schema).filter(
            has_null_key
        )
        candidates_df = changes_df.union(unmarked(null_key_df, deletion_vectors))
        # The latest change per key appears twice, so its toggles cancel out and it stays visible.
        position_dfs = (
            df.select(PLACE)
            for df in (
                superseded_df,
                candidates_df,
                latest_change_per_key(candidates_df, key),
            )
        )
        pages = write_to_new_dir(
            toggled(deletion_vectors, union_all(position_dfs)), self.state
        )
        if pages.row_count * PAGE_BYTES > skew.MAX_BROADCAST_BYTES:
            pages.folder.remove()
            return []
        return [pages.folder.name]

    def _folded(self, name: TableName, version: TableVersion) -> TableVersion:
        if not version.pending:
            return version
        affected_files, unaffected_files = self._base(name, version).split(
            self._pending(version, version.columns)
        )
        merged_df = self._current(affected_files, version, arrange=in_key_order)
        base = [
            *unaffected_files.paths,
            self.target.table(*name).stage(merged_df).folder.name,
        ]
        return replace(
            version,
            base=base,
            pending=[],
            pending_rows=0,
            pending_key_bytes=0,
            marks=[],
        )

    def _tidied(self, name: TableName, version: TableVersion) -> TableVersion:
        if version.pending_rows > MAX_PENDING_SHARE * version.row_count:
            return self._folded(name, version)
        if len(version.pending) > MAX_PENDING_FOLDERS:
            pending_df = self._pending(version, version.columns)
            compacted = write_to_new_dir(
                latest_change_per_key(pending_df, version.key), self.state
            )
            return replace(
                version,
                pending=[compacted.folder.name],
                pending_rows=compacted.row_count,
            )
        return version

    def _base(self, name: TableName, version: TableVersion) -> KeyedFiles:
        if version.base is None:
            raise StateError(f"the base copy of {name[1]} has not been completed")
        folder = self.target.table(*name).folder
        return KeyedFiles(folder, version.columns, version.key, version.base)

    def _pending(self, version: TableVersion, columns: StructType) -> DataFrame:
        return read_parquet_dirs(self.state, version.pending, log_schema(columns))

    def _current(
        self,
        base: KeyedFiles,
        version: TableVersion,
        arrange: Callable = lambda df, _key: df,
    ) -> DataFrame:
        """Read the ``base`` files with pending changes applied. See ``merge`` for ``arrange``."""
        if not version.marks:
            return self._merged(base.read(), version, arrange=arrange)
        deletion_vectors = read_marks(self.state, version.marks)
        base_df, upserts_df = (
            unmarked(df, deletion_vectors) for df in self._with_places(base, version)
        )
        return base_df.drop(*PLACE).union(arrange(upserts_df.drop(*PLACE), version.key))

    def _with_places(
        self, base: KeyedFiles, version: TableVersion
    ) -> tuple[DataFrame, DataFrame]:
        """Read base rows and pending upserts, even if superseded, with row positions (``PLACE``)."""
        base_df = read_with_places(base.folder, base.paths, base.schema)
        pending_df = read_with_places(
            self.state, version.pending, log_schema(base.schema)
        )
        return base_df, pending_df.filter("_op <> 'D'").select(
            quote_identifiers(base_df.columns)
        )

    def _merged(
        self, base: DataFrame, version: TableVersion, **merge_kwargs: Callable
    ) -> DataFrame:
        """Apply the pending changes to the base, or to a subset of its columns or files."""
        if not version.pending:
            return base
        pending_df = self._pending(version, base.schema)
        keys_df = pending_df.select(quote_identifiers(version.key))
        profile = KeyProfile(keys_df, version.pending_rows, version.pending_key_bytes)
        return merge(
            base,
            latest_change_per_key(pending_df, version.key),
            version.key,
            profile,
            **merge_kwargs,
        )

    def _adopt(self, manifest: Manifest) -> None:
        self._manifest = manifest
        self.versions: dict[TableName, TableVersion] = {
            tuple(name): TableVersion(**fields)
            for name, fields in manifest.content.get("tables", [])
        }

    def _publish(
        self,
        versions: Mapping[TableName, TableVersion],
        checkpoint: datetime,
        runs: int,
    ) -> None:
        tables = [[name, asdict(version)] for name, version in versions.items()]
        content = {"checkpoint": checkpoint.isoformat(), "runs": runs, "tables": tables}
        self._adopt(publish_manifest(self.state, self._manifest, content))


def start_replica(target: Target, tables: Mapping[TableName, KeyedTable]) -> Replica:
    """Register and snapshot the tables, for callers that manage their own change logs."""
    replica = Replica(target)
    replica.register(tables)
    replica.copy_bases(tables)
    return replica
