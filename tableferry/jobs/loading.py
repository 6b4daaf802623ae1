"""Jobs that copy the ledger's tables, views and sequences to a target."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import objects
from tableferry.catalog.scope import filter_by_schemas
from tableferry.functions.types import FALLBACK_TYPE
from tableferry.jobs.ledger import ACCOUNTS, DOSSIERS, Ledger, open_source, open_target
from tableferry.operators import load, profiling, reconciliation
from tableferry.operators.changes import between
from tableferry.operators.replay import replay
from tableferry.plans.views import plan_views
from tableferry.runtime import report_frame
from tableferry.storage.tables import Table
from tableferry.workflows import copying, inventory, offline, sequences, views
from tableferry.workflows.catchup import applied_to
from tableferry.workflows.replica import FIRST_CHECKPOINT

REEXPORT_TIME = datetime(2024, 5, 11)
# Ledger columns known to contain unwanted NUL characters.
ZERO_PRONE_COLUMNS = ("account_code", "holder", "memo", "title")


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accounts with their planned column names and types, leaving values unchanged."""
    return load.scan_table(Ledger(spark, data_dir).accounts())


def scan_split_points(
    spark: SparkSession, data_dir: str, slices: int = 16
) -> DataFrame:
    """Compute ``account_id`` split points that balance a parallel copy of the skewed postings."""
    postings_df = Ledger(spark, data_dir).export("src_postings")
    return profiling.split_points(postings_df, "account_id", slices)


def strip_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip NUL characters from the dossiers' string columns.

    Values are returned hex-encoded because some are still invalid text after stripping.
    """
    string_columns = ("title", "shelf", "local_title", "seal")
    stripped_df = load.strip_zeros(
        Ledger(spark, data_dir).dossiers().stripping_zeros(*string_columns)
    )
    hex_exprs = (f"hex({column}) AS {column}_hex" for column in string_columns)
    return stripped_df.selectExpr("row_addr", *hex_exprs, "zeros_removed")


def table_copy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Atomically copy the postings with NUL characters stripped and return the written rows."""
    postings = Ledger(spark, data_dir).postings().stripping_zeros("channel", "memo")
    return copying.copy_table(
        postings, open_target(spark, work_dir).table(*postings.full_name)
    )


def reconcile_copy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    export: str = "postings_reexport",
    exported_at: datetime = REEXPORT_TIME,
) -> DataFrame:
    """Reconcile the copied postings with a later export and return unlogged differences.

    Reuse the copy in ``work_dir`` or create one, then replay the change log up to ``exported_at``
    before comparing. NUL characters are ignored because the load strips them intentionally.
    """
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    postings = ledger.postings().stripping_zeros("channel", "memo")
    table = target.table(*postings.full_name)
    target_df = table.read() if table.exists() else copying.copy_table(postings, table)
    log_df = between(
        ledger.posting_log(), max(FIRST_CHECKPOINT, applied_to(table)), exported_at
    )
    columns = postings.plan.names
    key = postings.plan.key
    expected_df = replay(
        target_df.select(*columns), load.scan_changes(postings, log_df), key
    )
    exported_df = load.scan_table(postings.with_rows(ledger.export(export)))
    return reconciliation.diff_tables(exported_df, expected_df, key)


def copy_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_long: int = load.MAX_LONG_BYTES,
) -> DataFrame:
    """Load valid dossiers, quarantine invalid ones for repair, and return the decoded text."""
    text_columns = ("title", "shelf", "local_title", "seal", "narrative", "form_xml")
    dossiers = Ledger(spark, data_dir).dossiers().stripping_zeros(*text_columns)
    target = open_target(spark, work_dir)
    name = dossiers.full_name
    quarantine = target.table(*name, area="quarantine")
    loaded_df = copying.copy_with_quarantine(
        dossiers, target.table(*name), quarantine, max_long
    )
    return loaded_df.select("row_addr", "dossier_id", *text_columns)


def migrate_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_long: int = load.MAX_LONG_BYTES,
) -> DataFrame:
    """Copy all tables, continuing on failure, and report the status of each."""
    tables = [
        t.stripping_zeros(*ZERO_PRONE_COLUMNS) for t in Ledger(spark, data_dir).tables()
    ]
    results = copying.copy_tables(tables, open_target(spark, work_dir), max_long)
    return report_frame(
        spark,
        (
            (
                *table.full_name,
                *status_and_counts,
                failure and failure.operation,
                failure and failure.error_message,
            )
            for table, *status_and_counts, failure in results
        ),
        """schema_name string, table_name string, status string, source_rows bigint,
        target_rows bigint, failed_operation string, error_message string""",
    )


def migrate_views(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recreate the ledger's views and return the branch totals from ``v_totals``.

    Return an empty DataFrame if that view could not be created.
    """
    ledger = Ledger(spark, data_dir)
    tables = {
        t.full_name: t.source.rows for t in (ledger.accounts(), ledger.postings())
    }
    definitions_df = filter_by_schemas(
        objects.views(ledger.home_dictionary()), ["LEDGER"]
    )
    view_plans = plan_views(definitions_df, ledger.edits())
    created_views = views.recreate_views(
        view_plans, tables, open_target(spark, work_dir)
    )
    if ("ledger", "v_totals") in created_views:
        return created_views["ledger", "v_totals"]
    schema = "branch string, row_total bigint, posting_total bigint, amount_total decimal(22,2)"
    return report_frame(spark, [], schema)


def migrate_sequences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Define a 64-bit target sequence for each source sequence and log any that are out of range."""
    sequences_df = objects.sequences(Ledger(spark, data_dir).dictionary)
    definitions_df = sequences.create_sequences(
        sequences_df, open_target(spark, work_dir)
    )
    return definitions_df.drop("cache_size", "last_number")


def migrate_database(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    only_schemas: Sequence[str] | None = None,
    max_long: int = load.MAX_LONG_BYTES,
    keep_layouts: bool = False,
    source_id: int | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
    geometry_type: str = FALLBACK_TYPE,
) -> DataFrame:
    """Migrate a database end to end, from planning to validation, and report per-table results."""
    source = open_source(spark, data_dir, source_id).in_charsets(
        charset, national_charset
    )
    reports = offline.migrate_offline(
        source,
        open_target(spark, work_dir),
        only_schemas,
        max_long,
        keep_layouts,
        geometry_type,
    )
    schema = """schema_name string, table_name string, status string, source_rows bigint,
        target_rows bigint, failed_constraints bigint"""
    return report_frame(spark, reports, schema).drop("schema_name")


def target_inventory(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Reopen a migrated database in a new session and list each object's migration status.

    If ``work_dir`` does not contain a migration yet, the database is migrated first.
    """
    target = open_target(spark, work_dir)
    if not target.objects.exists():
        schemas = [ACCOUNTS[0], DOSSIERS[0]] if source_id is None else None
        offline.migrate_offline(
            open_source(spark, data_dir, source_id), target, schemas
        )
    reopened_target = open_target(spark.newSession(), target.folder.path)
    Table(reopened_target.folder / "logs/inventory").replace(
        inventory.read_inventory(reopened_target)
    )
    return Table(target.folder / "logs/inventory").read()
