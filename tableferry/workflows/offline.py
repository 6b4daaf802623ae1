"""Migrate a database in a single run while it receives no writes."""

from collections.abc import Sequence
from typing import NamedTuple

from tableferry.functions.types import FALLBACK_TYPE
from tableferry.operators.load import MAX_LONG_BYTES
from tableferry.plans.layouts import table_layouts
from tableferry.plans.tables import PlannedTable, TablePlan
from tableferry.runtime import run_steps_concurrently
from tableferry.workflows.auditing import run_audit
from tableferry.workflows.copying import COPIED, CopyResult, copy_tables
from tableferry.workflows.inventory import CREATED, complete_migration
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.sequences import create_sequences
from tableferry.workflows.source import SourceDatabase
from tableferry.workflows.target import Target, utc_now

MIGRATED = "migrated"


class TableReport(NamedTuple):
    """One table's migration result; ``failed_constraints`` is set only if it was migrated."""

    schema_name: str
    table_name: str
    status: str
    source_rows: int | None
    target_rows: int
    failed_constraints: int | None = None


def migrate_offline(
    source: SourceDatabase,
    target: Target,
    only_schemas: Sequence[str] | None = None,
    max_long_bytes: int = MAX_LONG_BYTES,
    keep_layouts: bool = False,
    geometry_type: str = FALLBACK_TYPE,
) -> list[TableReport]:
    """Plan, audit and copy tables, then create views and sequences and validate indexes and keys.

    Per-object failures are written to the failure log and do not stop the run. A rerun rebuilds
    the plan and reuses tables whose output would be unchanged. The staged catalog and plan are
    dropped at the end; tables and logs are retained. ``keep_layouts`` preserves the source's
    partitioning where the target supports it.
    """
    with target.folder.fresh_child("staging") as staging_dir:
        prepared = PreparedMigration(
            source, staging_dir, only_schemas, geometry_type
        ).store()
        run_audit(prepared.tables, target, utc_now())

        plans = {t.source: t.plan for t in prepared.tables}
        skip_plan = TablePlan((), migrate=False)
        tables = [
            PlannedTable(table, plans.get(table, skip_plan)) for table in source.tables
        ]
        layouts = (
            table_layouts(source.dictionary, source.table_names) if keep_layouts else {}
        )
        copy_results = dict(
            zip(
                source.table_names, copy_tables(tables, target, max_long_bytes, layouts)
            )
        )

        statuses = {
            name: CREATED if r.status == COPIED else r.status
            for name, r in copy_results.items()
        }
        failed_constraints, _ = run_steps_concurrently(
            target.spark,
            lambda: complete_migration(prepared, statuses, target),
            lambda: create_sequences(prepared.relation("catalog_sequences"), target),
        )
    return [
        _report(result, failed_constraints[name])
        for name, result in copy_results.items()
    ]


def _report(result: CopyResult, failed_constraints: int) -> TableReport:
    name = result.table.full_name
    if result.status != COPIED:
        return TableReport(*name, result.status, result.source_rows, 0)
    return TableReport(
        *name, MIGRATED, result.source_rows, result.target_rows, failed_constraints
    )
