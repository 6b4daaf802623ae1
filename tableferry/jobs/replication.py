"""Jobs that keep replicas of the ledger tables in sync until cutover."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import objects
from tableferry.functions.names import fold
from tableferry.functions.sql import literal, quote_identifier
from tableferry.functions.types import FALLBACK_TYPE
from tableferry.jobs.changes import WINDOW_END, WINDOW_START
from tableferry.jobs.ledger import (
    Ledger,
    as_posting_changes,
    open_source,
    open_target,
    value_total,
)
from tableferry.operators import changes, horizon
from tableferry.plans.sequences import synced_sequences
from tableferry.plans.tables import PlannedTable, TableName
from tableferry.runtime import report_frame, map_concurrently, union_all
from tableferry.sources.feeds import read_backlog
from tableferry.storage.key_ranges import in_key_order
from tableferry.storage.tables import Table
from tableferry.streaming.replica import StreamingReplica
from tableferry.workflows.catchup import catch_up_table
from tableferry.workflows.intake import ChangeSource
from tableferry.workflows.online import REPLICATED, ReplicationReport, migrate_online
from tableferry.workflows.replica import (
    FIRST_CHECKPOINT,
    KeyedTable,
    Replica,
    start_replica,
)
from tableferry.workflows.replication import Replication, migrate_live
from tableferry.workflows.sequences import sync_sequences

FEED_END = datetime(2024, 5, 13)


def catchup_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    from_ts: datetime = FIRST_CHECKPOINT,
    to_ts: datetime = WINDOW_END,
    strict: bool = False,
    inserts_win: bool = False,
    cluster: bool = False,
) -> DataFrame:
    """Merge a window of the change log into the postings table and return the new version.

    Starts from the version in ``work_dir`` if one exists, otherwise from the export.
    Changes already applied to that version are skipped. With ``cluster``, the export is first
    written in key order, so this and later windows rewrite only the affected files.
    """
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    postings = ledger.postings()
    target_table = target.table(*postings.full_name)
    error_table = target.table(*postings.full_name, area="replay_errors")
    if cluster and not target_table.exists():
        target_table.replace(in_key_order(postings.source.rows, postings.plan.key))
    current_df = target_table.read() if target_table.exists() else postings.source.rows
    changes_df = changes.between(ledger.posting_log(), from_ts, to_ts)
    return catch_up_table(
        current_df,
        changes_df,
        postings.plan.key,
        target_table,
        error_table,
        strict,
        inserts_win,
        to_ts,
    )


def catchup_sequences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync each migrated sequence to its current source value and return the values."""
    dictionary = Ledger(spark, data_dir).dictionary
    sync_sequences(dictionary, open_target(spark, work_dir))
    planned_df = objects.sequences(dictionary)
    current_df = objects.sequences(dictionary, "sequences_now")
    return synced_sequences(planned_df, current_df)


def replication_start(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create a snapshot and empty change log for each table with a valid key, and report status."""
    tables = _to_keyed_rows(*Ledger(spark, data_dir).tables())
    replication = Replication(open_target(spark, work_dir))
    rejected_tables = replication.start(tables)

    def build_status_row(name: TableName) -> tuple:
        table_info = name[1], ", ".join(tables[name].key)
        if name in rejected_tables:
            return *table_info, "refused", None, None, None
        row_counts = (
            replication.replica.read(name).count(),
            replication.log(name).read().count(),
        )
        return *table_info, "started", *row_counts, replication.replica.checkpoint

    schema = """table_name string, key_columns string, status string, base_rows bigint,
        log_rows bigint, checkpoint_ts timestamp_ntz"""
    return report_frame(
        spark, map_concurrently(spark, build_status_row, tables), schema
    )


def replication_catchup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync accounts, postings and sequences at each poll and report counts per table and window."""
    ledger = Ledger(spark, data_dir)
    tables = ledger.accounts(), ledger.postings()
    target = open_target(spark, work_dir)
    sources = _build_change_sources(ledger, *tables)
    replication = Replication(target, ledger.dictionary, sources)
    replication.start_or_resume(_to_keyed_rows(*tables))
    report_rows = []
    for polled_at, horizon_ts in horizon.poll_schedule(ledger.export("txn_polls")):
        from_ts = replication.replica.checkpoint
        for (_, name), result in replication.catch_up(horizon_ts).items():
            counts = (
                result.log_rows,
                result.error_rows,
                result.idle_rows,
                result.version.row_count,
            )
            report_rows.append(
                (polled_at, name, from_ts, replication.replica.checkpoint, *counts)
            )
    schema = """polled_at timestamp_ntz, table_name string, from_ts timestamp_ntz,
        to_ts timestamp_ntz, log_rows bigint, error_rows bigint, idle_rows bigint,
        table_rows bigint"""
    return report_frame(spark, report_rows, schema)


def replication_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate recovery from an interrupted catch-up and report what readers see after each phase.

    Each phase reopens the replica to simulate an application restart.
    """
    target = open_target(spark, work_dir)
    tables, logs = _get_replicated_tables(Ledger(spark, data_dir))
    start_replica(target, tables)
    first_table = next(iter(tables))
    phases = {
        "first": lambda replica: replica.catch_up(logs, WINDOW_START),
        "stopped": lambda replica: replica.prepare(
            first_table, logs[first_table], FEED_END
        ),
        "resumed": lambda replica: replica.catch_up(logs, FEED_END),
        "stale": lambda replica: replica.catch_up(logs, WINDOW_END),
    }
    phase_totals = []
    for phase, run_phase in phases.items():
        run_phase(Replica(target))
        phase_totals.append(
            _compute_control_totals(Replica(target)).selectExpr(
                f"'{phase}' AS phase", "*"
            )
        )
    return union_all(phase_totals)


def replication_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream changes into the postings replica up to the safe horizon and return the table."""
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    postings = ledger.postings()
    replica = StreamingReplica(
        target.table(*postings.full_name, "streamed").folder, postings.plan.key
    )
    replica.load(postings.source.rows)
    staging_table = Table(target.folder / "spool/posting_log")
    feed = read_backlog(
        ledger.export("posting_log"), "arrived_at", batches, staging_table
    )
    horizon_ts = horizon.latest_horizon(ledger.export("txn_polls"))
    replica.follow(as_posting_changes(feed), lambda: horizon_ts).awaitTermination()
    replica.advance(horizon_ts)
    return replica.read()


def replication_finish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync the postings, apply the remaining changes at cutover, and return the final table."""
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    postings = ledger.postings()
    replication = Replication(target, sources=_build_change_sources(ledger, postings))
    replication.start_or_resume(_to_keyed_rows(postings))
    if horizon_ts := horizon.latest_horizon(ledger.export("txn_polls")):
        replication.catch_up(horizon_ts)
    replication.finish()
    return target.table(*postings.full_name).read()


def live_migration(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate the accounts online: snapshot, capture changes, catch up at each poll, cut over."""
    ledger = Ledger(spark, data_dir)
    accounts = ledger.accounts()
    accounts = accounts.stripping_zeros(*accounts.plan.names)
    horizons = [
        poll.horizon_ts for poll in horizon.poll_schedule(ledger.export("txn_polls"))
    ]
    events = ledger.feeds()[accounts.source.full_name]
    target = open_target(spark, work_dir)
    migrate_live({accounts: events}, horizons, target)
    return target.table(*accounts.full_name).read()


def replicate_database(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    only_schemas: Sequence[str] | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
    geometry_type: str = FALLBACK_TYPE,
    source_id: int | None = None,
) -> DataFrame:
    """Migrate a database online using its stored plan and report on each table.

    Each replicated table reports its control column total and text byte count for reconciliation
    with the source after cutover.
    """
    source = open_source(spark, data_dir, source_id)
    target = open_target(spark, work_dir)
    ledger = Ledger(spark, data_dir)
    horizons = (
        poll.horizon_ts for poll in horizon.poll_schedule(ledger.export("txn_polls"))
    )
    reports = migrate_online(
        source, horizons, target, only_schemas, charset, national_charset, geometry_type
    )

    def build_report_row(report: ReplicationReport) -> tuple:
        schema_name, table_name, status, *counts, failed_constraints = report
        totals = None, None
        if status == REPLICATED:
            df = target.table(schema_name, table_name).read()
            totals = df.selectExpr(
                value_total(table_name, df), _text_bytes_sql(df)
            ).first()
        return table_name, status, *counts, *totals, failed_constraints

    schema = """table_name string, status string, target_rows bigint, error_rows bigint,
        value_total decimal(28,2), text_bytes bigint, failed_constraints bigint"""
    return report_frame(
        spark, map_concurrently(spark, build_report_row, reports), schema
    )


def _to_keyed_rows(*tables: PlannedTable) -> dict[TableName, KeyedTable]:
    return {
        table.full_name: KeyedTable(table.source.rows, table.plan.key)
        for table in tables
    }


def _build_change_sources(
    ledger: Ledger, *tables: PlannedTable
) -> dict[TableName, ChangeSource]:
    feeds = ledger.feeds()
    return {
        table.full_name: ChangeSource(feeds[table.source.full_name]) for table in tables
    }


def _get_replicated_tables(
    ledger: Ledger,
) -> tuple[dict[TableName, KeyedTable], dict[TableName, DataFrame]]:
    """Return the tables that have a change feed, along with their change logs."""
    logs = {tuple(map(fold, name)): log for name, log in ledger.change_logs().items()}
    return _to_keyed_rows(ledger.accounts(), ledger.postings()), logs


def _compute_control_totals(replica: Replica) -> DataFrame:
    tables = {name[1]: replica.read(name) for name in replica.versions}
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{literal(replica.checkpoint)} AS checkpoint_ts",
            "count(*) AS table_rows",
            value_total(name, df),
        )
        for name, df in tables.items()
    )


def _text_bytes_sql(rows: DataFrame) -> str:
    string_columns = (
        quote_identifier(name) for name, dtype in rows.dtypes if dtype == "string"
    )
    return " + ".join(
        ["0 * count(*)", *(f"nvl(sum(octet_length({c})), 0)" for c in string_columns)]
    )
