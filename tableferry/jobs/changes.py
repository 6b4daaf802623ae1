"""Jobs for the ledger's individual change data capture (CDC) steps: capture, inspect and replay."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.jobs.ledger import (
    ACCOUNT_LOG_NAMES,
    ACCOUNTS_PLAN,
    POSTING_LOG_NAMES,
    POSTINGS_PLAN,
    SCHEMAS,
    Ledger,
    as_account_events,
    open_target,
)
from tableferry.operators import (
    changes,
    horizon,
    lineage,
    profiling,
    replay,
    validation,
)
from tableferry.sources.feeds import read_feed
from tableferry.streaming.capture import start_capture_stream
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.replica import FIRST_CHECKPOINT
from tableferry.workflows.replication import capture_events
from tableferry.workflows.target import Target

WINDOW_START = datetime(2024, 5, 7)
WINDOW_END = datetime(2024, 5, 9)


def change_capture(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log account events and return the log rows. A key change becomes a delete and an insert."""
    change_log, dead_letter_log = _open_account_logs(open_target(spark, work_dir))
    capture_events(
        Ledger(spark, data_dir).account_events(),
        ACCOUNTS_PLAN.key,
        change_log,
        dead_letter_log,
    )
    captured_df = change_log.read().select(*ACCOUNT_LOG_NAMES, *ACCOUNTS_PLAN.names)
    return captured_df.withColumnsRenamed(ACCOUNT_LOG_NAMES)


def change_capture_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream deduplicated account events into the log and aggregate it by day and operation."""
    target = open_target(spark, work_dir)
    change_log, dead_letter_log = _open_account_logs(target)
    events_path = Ledger(spark, data_dir).path("account_events")
    checkpoint_dir = target.folder / "progress"
    events_df = as_account_events(
        read_feed(spark, events_path, SCHEMAS["account_events"])
    )
    query = start_capture_stream(
        events_df,
        ACCOUNTS_PLAN.key,
        change_log,
        dead_letter_log,
        checkpoint_dir / "capture",
    )
    query.awaitTermination()
    return profiling.daily_operations(change_log.read())


def change_window(
    spark: SparkSession,
    data_dir: str,
    from_ts: datetime = WINDOW_START,
    to_ts: datetime = WINDOW_END,
) -> DataFrame:
    """Return the deduplicated posting log rows for one catch-up window."""
    window_df = changes.change_window(
        Ledger(spark, data_dir).posting_log(), from_ts, to_ts
    )
    return window_df.drop("_step").withColumnsRenamed(POSTING_LOG_NAMES)


def change_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct postings changed per day, to size catch-ups and cutover."""
    return profiling.daily_key_counts(
        Ledger(spark, data_dir).posting_log(), POSTINGS_PLAN.key
    )


def safe_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest safe replay timestamp for each poll of open transactions."""
    return horizon.compute_safe_horizons(Ledger(spark, data_dir).export("txn_polls"))


def replication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required replication lag and the pending and missed change counts per poll."""
    ledger = Ledger(spark, data_dir)
    arrivals_df = ledger.export("posting_log").selectExpr(
        "log_seq AS _seq", "log_time AS _time", "arrived_at AS _arrived"
    )
    return horizon.compute_backlog(
        changes.deduplicate_changes(arrivals_df), ledger.export("txn_polls")
    )


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posting changes that cannot be applied, indicating a bad snapshot or a corrupt log."""
    ledger = Ledger(spark, data_dir)
    log_df = changes.between(ledger.posting_log(), FIRST_CHECKPOINT, None)
    classified_df = replay.classify_changes(
        log_df, ledger.export("src_postings"), POSTINGS_PLAN.key
    )
    return classified_df.filter("_reason IS NOT NULL").selectExpr(
        "_seq AS log_seq", "_time AS log_time", *POSTINGS_PLAN.key, "_reason AS reason"
    )


def catchup_net_changes(
    spark: SparkSession,
    data_dir: str,
    from_ts: datetime = WINDOW_START,
    to_ts: datetime = WINDOW_END,
) -> DataFrame:
    """Compact a window of the posting log to at most one change per key, for a single merge."""
    ledger = Ledger(spark, data_dir)
    log_df = changes.between(ledger.posting_log(), FIRST_CHECKPOINT, to_ts)
    net_changes_df = replay.compute_net_changes(
        ledger.export("src_postings"), log_df, POSTINGS_PLAN.key, since=from_ts
    )
    return net_changes_df.withColumnRenamed("_op", "op")


def catchup_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing accounts that postings reference after replay, which ignores foreign keys."""
    ledger = Ledger(spark, data_dir)
    key_columns = ACCOUNTS_PLAN.key
    exported_keys_df = ledger.export("src_accounts").select(*key_columns)
    account_keys_df = _get_keys_after_replay(
        exported_keys_df, changes.capture(ledger.account_events(), key_columns)
    )
    posting_keys_df = ledger.export("src_postings").select(*POSTINGS_PLAN.key)
    return (
        validation.count_orphans(
            _get_keys_after_replay(posting_keys_df, ledger.posting_log()),
            account_keys_df,
            key_columns,
        )
        .join(
            exported_keys_df.withColumn("was_exported", lit(True)),
            list(key_columns),
            "left",
        )
        .fillna({"was_exported": False})
    )


def key_move_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot account's key changes to map its original key to its latest key."""
    ledger = Ledger(spark, data_dir)
    lineage_df = lineage.key_lineage(
        ledger.export("src_accounts"), ledger.account_events(), ACCOUNTS_PLAN.key
    )
    return lineage_df.selectExpr(
        "account_id",
        "last_key.account_id AS last_account_id",
        "move_count",
        "is_deleted",
    )


def _open_account_logs(target: Target) -> tuple[ChangeLog, ChangeLog]:
    """Open the account change log and its dead-letter log for unusable events."""
    change_log, dead_letter_log = (
        ChangeLog(target.table("ledger", "src_accounts", area))
        for area in ("change_logs", "unusable_events")
    )
    return change_log, dead_letter_log


def _get_keys_after_replay(keys: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return the keys that exist after replaying the full log."""
    projected_log_df = log_df.select(*changes.LOG_COLUMNS, *keys.columns)
    return replay.replay(
        keys, changes.between(projected_log_df, FIRST_CHECKPOINT, None), keys.columns
    )
