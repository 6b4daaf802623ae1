"""Jobs to start, refresh and cut over a standby, run separately with the same ``work_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.names import fold
from tableferry.functions.types import FALLBACK_TYPE
from tableferry.jobs.ledger import (
    CONTROL_COLUMNS,
    Ledger,
    open_logs,
    open_source,
    open_target,
    value_total,
)
from tableferry.operators import horizon, load
from tableferry.plans.tables import TableName
from tableferry.runtime import report_frame, map_concurrently
from tableferry.workflows.inventory import open_migrated_database
from tableferry.workflows.online import ReplicationSettings, StandbyDatabase
from tableferry.workflows.replica import FIRST_CHECKPOINT

REFRESH_SCHEMA = """run_no int, object_name string, to_ts timestamp_ntz, new_rows bigint,
    missed_rows bigint, window_rows bigint, held_rows bigint, row_count bigint,
    value_total decimal(28,2), problem string"""


def standby_start(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    source_id: int | None = None,
    only_schemas: Sequence[str] | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
    geometry_type: str = FALLBACK_TYPE,
    max_long: int = load.MAX_LONG_BYTES,
    cluster: bool = False,
) -> DataFrame:
    """Initialize a standby: copy tables, create views, and validate indexes and constraints."""
    settings = ReplicationSettings(
        only_schemas, charset, national_charset, geometry_type, max_long, cluster
    )
    standby = StandbyDatabase(
        open_source(spark, data_dir, source_id), open_target(spark, work_dir)
    )
    rows = (
        (*map(fold, name), status) for name, status in standby.set_up(settings).items()
    )
    return report_frame(
        spark, rows, "schema_name string, table_name string, status string"
    )


def standby_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    source_id: int | None = None,
    feed_dir: str | None = None,
    quiet: bool = False,
) -> DataFrame:
    """Run one catch-up to the latest polled safe horizon and report the standby's state.

    Polls and logs are read from ``feed_dir``, which defaults to ``data_dir``. If ``quiet`` is set,
    the source is treated as quiesced and all logged changes are applied. Each table reports its
    new, late-arriving (a subset of new), in-window and pending log row counts, or the ``problem``
    blocking it. Totals are also reported for views that have a control column.
    """
    feed_ledger = Ledger(spark, feed_dir or data_dir)
    horizon_ts = (
        None if quiet else horizon.latest_horizon(feed_ledger.export("txn_polls"))
    )
    target = open_target(spark, work_dir)
    standby = StandbyDatabase(
        open_logs(spark, data_dir, source_id, feed_dir or data_dir), target
    )
    progress = standby.catch_up(None if quiet else horizon_ts or FIRST_CHECKPOINT)

    replica = standby.replication.replica
    migrated_db = open_migrated_database(target)
    relations = {
        name: df for name, df in migrated_db.views.items() if name[1] in CONTROL_COLUMNS
    }
    relations |= {name: migrated_db.tables[name] for name in progress}

    def build_report_row(name: TableName) -> tuple:
        counts, problem = (None,) * 4, None
        if result := progress.get(name):
            counts = (
                result.new_rows,
                result.missed_rows,
                result.log_rows,
                result.version.held_rows,
            )
            problem = result.version.problem
        totals = (
            relations[name]
            .selectExpr("count(*)", value_total(name[1], relations[name]))
            .first()
        )
        to_ts = None if quiet else replica.checkpoint
        return replica.runs, name[1], to_ts, *counts, *totals, problem

    return report_frame(
        spark, map_concurrently(spark, build_report_row, relations), REFRESH_SCHEMA
    )


def standby_cut_over(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    source_id: int | None = None,
    feed_dir: str | None = None,
    replay_missed: bool = False,
) -> DataFrame:
    """Cut over once the source is quiesced: apply remaining changes and validate final tables."""
    source = open_logs(spark, data_dir, source_id, feed_dir or data_dir)
    reports = StandbyDatabase(source, open_target(spark, work_dir)).cut_over(
        replay_missed
    )
    schema = """schema_name string, table_name string, status string, target_rows bigint,
        error_rows bigint, failed_constraints bigint"""
    return report_frame(spark, reports, schema)
