"""Audit changes on arrival to detect invalid rows before they fail a catch-up."""

from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.sql import quote_identifiers
from tableferry.operators.audit import find_invalid_rows
from tableferry.operators.changes import ORDER
from tableferry.plans.tables import PlannedTable
from tableferry.storage.folders import Folder
from tableferry.streaming.batches import start_foreach_batch
from tableferry.workflows.change_log import ChangeLog


def audit_changes(
    log_plan: PlannedTable,
    error_log: ChangeLog,
    checkpoint_dir: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Record the log position, row address and error for each insert or update with invalid text.

    ``log_plan`` is a table's plan over its streaming change log; see ``PlannedTable.with_rows``.
    """
    columns = [*ORDER, *quote_identifiers(log_plan.source.address), "_message"]
    invalid_df = find_invalid_rows(log_plan).filter("_op IN ('I', 'U')").select(columns)
    error_log.table.create(invalid_df.schema)
    return start_foreach_batch(invalid_df, error_log.append, checkpoint_dir, interval)
