"""Audit whole schemas and track data cleanup progress across audit runs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tableferry.errors import OBJECT_ERRORS, ExportError, summarize_error
from tableferry.functions.charsets import get_charset
from tableferry.functions.names import fold
from tableferry.functions.sql import literal
from tableferry.operators.audit import audit_in_charsets, audit_table
from tableferry.plans.tables import PlannedTable
from tableferry.runtime import report_frame, map_concurrently, union_all
from tableferry.sources.exports import unreadable_files_as_export_errors
from tableferry.storage.parquet import WriteResult
from tableferry.storage.tables import TableGroup
from tableferry.workflows.target import Failure, Target

_TABLE_NAME_COLUMNS = ("schema_name", "table_name")
_AUDIT_BASE_SCHEMA = "log_time timestamp_ntz, schema_name string, table_name string"
ERRORS_SCHEMA = f"{_AUDIT_BASE_SCHEMA}, row_addr string, message string"
HISTORY_SCHEMA = f"{_AUDIT_BASE_SCHEMA}, errcount bigint"


def create_audit_logs(target: Target) -> None:
    """Create empty error log and audit history tables if they do not exist."""
    target.audit_errors.create(ERRORS_SCHEMA)
    target.audit_history.create(HISTORY_SCHEMA)


def run_audit(
    tables: Sequence[PlannedTable],
    target: Target,
    log_time: datetime,
    only_schemas: Sequence[str] | None = None,
) -> int:
    """Audit the tables, regardless of their migrate flags, and return the number of invalid rows.

    Overwrites the error log and appends a count to the history for each table with errors.
    ``log_time`` identifies the run, so a rerun does not duplicate history rows. Unreadable tables
    are recorded in the failure log, and the remaining tables are still audited.
    """
    failures = []

    def stage_errors(table: PlannedTable) -> WriteResult | None:
        metadata = zip(
            ("log_time", "schema_name", "table_name"), (log_time, *table.full_name)
        )
        metadata_exprs = (f"{literal(value)} AS {name}" for name, value in metadata)
        try:
            if not (exported := table.as_exported()).columns:
                raise ExportError(
                    "none of the planned columns can be read from the export"
                )
            with unreadable_files_as_export_errors():
                return target.audit_errors.stage(
                    audit_table(exported).selectExpr(*metadata_exprs, "*")
                )
        except OBJECT_ERRORS as error:
            failures.append(
                Failure("audit table", *table.full_name, summarize_error(error))
            )
            return None

    if only_schemas is not None:
        selected_schemas = set(map(fold, only_schemas))
        tables = [table for table in tables if table.schema_name in selected_schemas]
    staged = map_concurrently(target.spark, stage_errors, tables)
    tables_with_errors = [
        (table, result)
        for table, result in zip(tables, staged)
        if result and result.row_count
    ]
    target.audit_errors.adopt(
        *(result for _, result in tables_with_errors), schema=ERRORS_SCHEMA
    )
    counts = [
        (log_time, *table.full_name, result.row_count)
        for table, result in tables_with_errors
    ]
    target.audit_history.append(
        report_frame(target.spark, counts, HISTORY_SCHEMA), part=log_time.isoformat()
    )
    target.log_failures(failures)
    return sum(result.row_count for _, result in tables_with_errors)


def get_audit_history(target: Target) -> DataFrame:
    """Return the audit history with each run's total error count added as ``run_total``."""
    history_df = target.audit_history.read()
    totals_df = history_df.groupBy("log_time").agg(expr("sum(errcount) AS run_total"))
    return history_df.join(totals_df, "log_time")


def compare_charsets(
    tables: Sequence[PlannedTable],
    charsets: Sequence[str],
    national_charset: str,
    target: Target,
) -> TableGroup:
    """Audit the tables under each candidate database character set, reading each table once.

    Publishes the invalid rows as ``errors``, and the error count per character set and table as
    ``counts``. An unknown character set raises ``PlanError`` before any data is read.
    """
    candidates = {name: get_charset(name) for name in charsets}
    national_encoding = get_charset(national_charset)

    def find_errors(table: PlannedTable) -> DataFrame:
        table = replace(
            table, source=replace(table.source, national_charset=national_encoding)
        )
        name_exprs = (
            f"{literal(name)} AS {c}"
            for name, c in zip(table.full_name, _TABLE_NAME_COLUMNS)
        )
        errors_df = audit_in_charsets(table, candidates)
        return errors_df.selectExpr("charset", *name_exprs, "row_addr", "message")

    group = TableGroup(target.folder / "logs/charsets")
    errors = group.stage(union_all(map(find_errors, tables)))
    key_cols = ["charset", *_TABLE_NAME_COLUMNS]
    audited_df = report_frame(
        target.spark,
        ((charset, *table.full_name) for charset, table in product(candidates, tables)),
        ", ".join(f"{name} string" for name in key_cols),
    )
    error_counts_df = (
        group.read(errors).groupBy(key_cols).agg(count("*").alias("errcount"))
    )
    counts = group.stage(audited_df.join(error_counts_df, key_cols, "left").fillna(0))
    group.publish({"errors": errors, "counts": counts})
    return group
