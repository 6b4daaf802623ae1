"""Replicate a table from a change log that may arrive out of order.

Checkpoint-based replication assumes that no older changes will arrive. A stream cannot, so it
retains the base snapshot and the full log. On-time changes are applied on top of the current
version. A late change triggers a replay of its key's history, so that it is applied in the correct
order. Either way, a step appends one net change per affected key, and retrying it is idempotent.

The log is stored twice: partitioned by day, to find the changes to apply when the horizon advances,
and bucketed by key hash like the base snapshot. A late change therefore reads one page each from
the log and the base, regardless of table size or stream age.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tableferry.operators import replay
from tableferry.operators.changes import between, log_schema, require_key
from tableferry.operators.skew import KeyProfile, profile_keys, skew_join
from tableferry.runtime import run_steps_concurrently
from tableferry.storage.folders import Folder
from tableferry.storage.tables import Table
from tableferry.streaming import buckets
from tableferry.streaming.batches import start_foreach_batch
from tableferry.streaming.buckets import BucketedTable
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.replica import FIRST_CHECKPOINT

# Above this many parts, the verdicts table is compacted to drop superseded net changes.
MAX_VERDICT_PARTS = 32
# The bucket count scales with the size of the base snapshot. It is capped for the log, since each
# batch adds a file to every bucket.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS, MAX_LOG_BUCKETS = 4, 1024
# Maximum number of keys for point lookups. Above this, their buckets are scanned instead.
MAX_LOOKUPS = 20_000


class StreamingReplica:
    """A replica stored under ``folder`` as a base snapshot, a change log and per-key net changes.

    Each row in ``verdicts`` is the net change that determines a key's state; a null ``_op`` means
    the base snapshot applies. For each key, the row with the highest ``_version`` takes precedence.
    """

    def __init__(self, folder: Folder, key: Sequence[str]) -> None:
        require_key(key)
        self.key = list(key)
        self.log = ChangeLog(Table(folder / "log"))
        self._folder = folder
        self._verdicts = Table(folder / "verdicts")

    @property
    def horizon(self) -> datetime:
        """The time up to which the changes received so far have been applied."""
        timestamp = self._verdicts.properties().get("horizon")
        return datetime.fromisoformat(timestamp) if timestamp else FIRST_CHECKPOINT

    def load(self, base_df: DataFrame) -> None:
        """Write the base snapshot if it does not already exist."""
        self.log.table.create(log_schema(base_df.schema))
        if not self._verdicts.exists():
            schema = log_schema(base_df.schema).add("_version", "integer")
            self._verdicts.publish(schema, {}, base_rows=str(base_df.count()))
        self._history.table.create(log_schema(base_df.schema))
        if not self._base.table.exists():
            self._base.append(base_df)

    def read(self) -> DataFrame:
        """Read the latest committed version by merging the net changes into the base snapshot."""
        latest_df = self._standing(self._verdicts.read())
        return replay.merge(
            self._base.read(), latest_df, self.key, profile_keys(latest_df, self.key)
        )

    def follow(
        self,
        log_df: DataFrame,
        get_horizon: Callable[[], datetime | None],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Apply a streaming log, calling ``get_horizon`` before each batch for a safe cutoff."""
        return start_foreach_batch(
            log_df,
            lambda batch_df: self.apply(batch_df, get_horizon()),
            self._folder / "progress",
            interval,
        )

    def apply(self, batch_df: DataFrame, horizon: datetime | None) -> None:
        """Log a batch and commit its changes, deferring those later than ``horizon``."""
        batch_df = batch_df.to(self.log.table.read([]).schema)
        run_steps_concurrently(
            batch_df.sparkSession,
            lambda: self.log.append(batch_df),
            lambda: self._history.append(batch_df),
        )
        self._correct(batch_df)
        self.advance(horizon)

    def advance(self, horizon: datetime | None) -> None:
        """Apply the logged changes between the current horizon and the new ``horizon``."""
        current_horizon = self.horizon
        if horizon is None or horizon <= current_horizon:
            return
        pending_df = between(
            self.log.read(current_horizon, horizon), current_horizon, horizon
        )
        profile = profile_keys(pending_df, self.key)
        latest_df = self._standing(profile.narrow(self._verdicts.read()))
        (base_df,) = self._around(profile, self._base)
        current_df = replay.merge(profile.narrow(base_df), latest_df, self.key)
        self._publish(
            replay.compact_changes(pending_df, current_df, self.key, profile), horizon
        )

    @cached_property
    def _base_rows(self) -> int:
        return int(self._verdicts.properties()["base_rows"])

    @cached_property
    def _base(self) -> BucketedTable:
        num_buckets = max(MIN_BUCKETS, self._base_rows // ROWS_PER_BUCKET)
        return BucketedTable(Table(self._folder / "base"), self.key, num_buckets)

    @cached_property
    def _history(self) -> BucketedTable:
        num_buckets = min(self._base.count, MAX_LOG_BUCKETS)
        return BucketedTable(Table(self._folder / "history"), self.key, num_buckets)

    def _around(self, profile: KeyProfile, *tables: BucketedTable) -> list[DataFrame]:
        """Read the profiled keys from each table by point lookup, bucket pruning or full scan.

        The results may also contain rows for other keys.
        """
        if profile.row_count <= min(
            MAX_LOOKUPS, self._base_rows // buckets.ROWS_PER_PAGE
        ):
            hashes = buckets.collect_key_hashes(profile.keys, self.key)
            return [table.look_up(hashes) for table in tables]
        # At ten or more changes per bucket, pruning would skip almost no buckets.
        prunable = (table for table in tables if profile.row_count < 10 * table.count)
        pruned_dfs = {table: table.read_around(profile.keys) for table in prunable}
        return [
            pruned_dfs[table] if table in pruned_dfs else table.read()
            for table in tables
        ]

    def _correct(self, batch_df: DataFrame) -> None:
        """Recompute the net change for each key that has a late-arriving change in the batch."""
        current_horizon = self.horizon
        late_df = between(batch_df, FIRST_CHECKPOINT, current_horizon)
        profile = profile_keys(late_df, self.key)
        if not profile.row_count:
            return
        base_df, history_df = self._around(profile, self._base, self._history)
        keys_df = profile.keys.distinct()
        eligible_df = between(history_df, FIRST_CHECKPOINT, current_horizon)
        if profile.few_keys is None:
            key_history_df = skew_join(eligible_df, keys_df, self.key, "left_semi")
        else:
            key_history_df = profile.narrow(eligible_df)
        net_changes_df = replay.compact_changes(key_history_df, base_df, self.key)
        self._publish(keys_df.join(net_changes_df, self.key, "left"), current_horizon)

    def _standing(self, net_changes_df: DataFrame) -> DataFrame:
        return replay.latest_change_per_key(
            net_changes_df, self.key, ["_version"]
        ).filter("_op IS NOT NULL")

    def _publish(self, net_changes_df: DataFrame, horizon: datetime) -> None:
        versioned_df = net_changes_df.selectExpr(
            "*", f"{self._verdicts.version()} AS _version"
        )
        self._verdicts.append(versioned_df, horizon=horizon.isoformat())
        if len(self._verdicts.parts()) > MAX_VERDICT_PARTS:
            latest_df = self._standing(self._verdicts.read())
            self._verdicts.replace(latest_df, **self._verdicts.properties())
