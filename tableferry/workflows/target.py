"""The migration's target folder, which holds the migrated tables and their logs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.functions.sql import literal
from tableferry.runtime import report_frame
from tableferry.storage.folders import Folder
from tableferry.storage.tables import Table


class Failure(NamedTuple):
    """A failed operation on a single object."""

    operation: str
    schema_name: str
    object_name: str
    error_message: str
    failed_sql: str | None = None


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for log entries."""
    return datetime.now(UTC).replace(tzinfo=None)


def replace_rows_by_key(table: Table, df: DataFrame, keys_df: DataFrame) -> None:
    """Replace the table rows that match ``keys_df`` on all of its columns with the rows of ``df``.

    This lets runs over different schemas or sources share a table.
    """
    if table.exists():
        df = df.unionByName(table.read().join(keys_df, keys_df.columns, "left_anti"))
    table.replace(df)


class Target:
    """The tables under one target folder."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.spark = folder.spark
        self.sequences = Table(folder / "sequences")
        self.views = Table(folder / "views")
        self.objects = Table(folder / "logs/objects")
        self.failures = Table(folder / "logs/failures")
        self.violations = Table(folder / "logs/violations")
        self.audit_errors = Table(folder / "logs/audit_errors")
        self.audit_history = Table(folder / "logs/audit_history")
        self._appending = Lock()

    def table(self, schema_name: str, table_name: str, area: str = "tables") -> Table:
        """Return a migrated table or, for another ``area``, the table of rows excluded from it."""
        return Table(
            (self.folder / area).for_object(schema_name).for_object(table_name)
        )

    def log_failures(self, failures: Sequence[Failure]) -> None:
        """Append to the failure log, creating it even if there are no failures."""
        schema = ", ".join(f"{name} string" for name in Failure._fields)
        if failures:
            self.log_failure_rows(report_frame(self.spark, failures, schema))
        with self._appending:
            self.failures.create(f"log_time timestamp_ntz, {schema}")

    def fail_tables(self, failures: Sequence[Failure]) -> None:
        """Log table-level failures and unpublish any earlier run's output for those tables."""
        for failure in failures:
            self.table(failure.schema_name, failure.object_name).withdraw()
        self.log_failures(failures)

    def log_failure_rows(self, failures_df: DataFrame) -> None:
        """Append a DataFrame of any size with the fields of ``Failure`` to the failure log."""
        log_df = failures_df.selectExpr(
            f"{literal(utc_now())} AS log_time", *Failure._fields
        )
        with self._appending:
            self.failures.append(log_df)
