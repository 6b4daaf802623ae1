"""Finalize a migration after its tables are loaded, and reopen it later.

The target stores an inventory with the status of every table, view, index and constraint. Another
session needs only that inventory, the tables and the view definitions.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.errors import OBJECT_ERRORS
from tableferry.functions.names import fold, folded_name
from tableferry.operators.routing import PARTITION, SUBPARTITION
from tableferry.plans.constraints import Constraint, Index
from tableferry.plans.tables import TableName
from tableferry.runtime import (
    collect_metadata,
    report_frame,
    map_concurrently,
    run_steps_concurrently,
)
from tableferry.sources.exports import SourceTable, find_field
from tableferry.workflows.constraints import build_rule_failure, validate_constraints
from tableferry.workflows.copying import FAILED
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.replication import Replication
from tableferry.workflows.target import Target, replace_rows_by_key
from tableferry.workflows.views import open_views, recreate_views

CREATED = "created"

_OBJECT_KEY_COLUMNS = ["kind", "schema_name", "table_name", "object_name"]
_OBJECT_SCHEMA = ", ".join(
    f"{name} string" for name in [*_OBJECT_KEY_COLUMNS, "status"]
)
_NORMALIZED_NAME_COLUMNS = ["folded_schema", "folded_name"]
_NORMALIZED_NAME_SCHEMA = "folded_schema string, folded_name string"


class MigratedDatabase(NamedTuple):
    """A target's tables and views, keyed by normalized name."""

    tables: dict[TableName, DataFrame]
    views: dict[TableName, DataFrame]


def complete_migration(
    prepared: PreparedMigration, table_statuses: Mapping[TableName, str], target: Target
) -> Counter[TableName]:
    """Recreate views, validate indexes and constraints, and record every object's status.

    ``table_statuses`` marks each exported table as created, failed or skipped. Indexes and
    constraints inherit their table's failed or skipped status. All failures are written to the
    failure log. Returns the number of failed constraints per table.
    """
    source_tables = [
        table
        for table in prepared.source.tables
        if table_statuses[table.full_name] == CREATED
    ]
    table_dfs = _read_stored_tables(
        target, (tuple(map(fold, table.full_name)) for table in source_tables)
    )
    loaded_tables = list(map(_with_stored_rows, source_tables, table_dfs.values()))
    views_df = prepared.views
    rule_statuses = {}

    def validate_rules() -> None:
        rule_lists = run_steps_concurrently(
            target.spark, lambda: prepared.constraints, lambda: prepared.indexes
        )
        rule_statuses.update(
            {rule: table_statuses[rule.table] for rules in rule_lists for rule in rules}
        )
        failed_rules = (rule for rule in rule_statuses if rule_statuses[rule] == FAILED)
        target.log_failures(
            [
                build_rule_failure(rule, "its table was not migrated")
                for rule in failed_rules
            ]
        )
        constraints = [
            rule
            for rule in rule_statuses
            if rule_statuses[rule] == CREATED and isinstance(rule, Constraint)
        ]
        results = validate_constraints(constraints, loaded_tables, target)
        rule_statuses.update(
            {result.constraint: FAILED for result in results if result.failed}
        )

    created_views, _ = run_steps_concurrently(
        target.spark,
        lambda: recreate_views(views_df, table_dfs, target),
        validate_rules,
    )

    schemas = prepared.only_schemas
    selected_names = (
        name for name in table_statuses if schemas is None or name[0] in schemas
    )
    status_rows = [
        *(("table", *name, name[1], table_statuses[name]) for name in selected_names),
        *(
            (_get_rule_kind(rule), *rule.table, rule.name, status)
            for rule, status in rule_statuses.items()
        ),
    ]
    objects_df = report_frame(target.spark, status_rows, _OBJECT_SCHEMA).union(
        _get_view_statuses(views_df, created_views)
    )
    replace_rows_by_key(
        target.objects, objects_df, objects_df.select(_OBJECT_KEY_COLUMNS)
    )
    return Counter(
        r.table
        for r in rule_statuses
        if rule_statuses[r] == FAILED and _get_rule_kind(r) == "constraint"
    )


def open_migrated_database(target: Target) -> MigratedDatabase:
    """Register a migrated database's tables and views in the target's session, and return them.

    Until cutover, all replicated tables are read as of the same catch-up.
    """
    created_df = target.objects.read().filter(
        f"kind = 'table' AND status = '{CREATED}'"
    )
    name_rows = collect_metadata(
        _with_normalized_names(created_df).select(_NORMALIZED_NAME_COLUMNS),
        "migrated tables",
    )
    tables = _read_stored_tables(target, map(tuple, name_rows))
    return MigratedDatabase(tables, open_views(target, tables))


def read_inventory(target: Target) -> DataFrame:
    """Return every object's ``status``, with a ``row_count`` for each readable table and view."""
    database = open_migrated_database(target)
    relations = {
        (kind, *name): df
        for kind, dfs_by_name in (("table", database.tables), ("view", database.views))
        for name, df in dfs_by_name.items()
    }

    def count_rows(relation_key: tuple) -> tuple:
        try:
            return *relation_key, relations[relation_key].count()
        except OBJECT_ERRORS:
            return *relation_key, None

    counts = map_concurrently(target.spark, count_rows, relations)
    counts_df = report_frame(
        target.spark, counts, f"kind string, {_NORMALIZED_NAME_SCHEMA}, size bigint"
    )
    return (
        _with_normalized_names(target.objects.read())
        .join(counts_df, ["kind", *_NORMALIZED_NAME_COLUMNS], "left")
        .selectExpr(
            *_OBJECT_KEY_COLUMNS,
            "status",
            f"IF(status = '{CREATED}', size, NULL) AS row_count",
        )
    )


def _get_rule_kind(rule: Constraint | Index) -> str:
    return "index" if isinstance(rule, Index) else "constraint"


def _read_stored_tables(
    target: Target, names: Iterable[TableName]
) -> dict[TableName, DataFrame]:
    replication = Replication(target)
    return {
        name: replication.read(name).drop(PARTITION, SUBPARTITION) for name in names
    }


def _with_stored_rows(table: SourceTable, rows: DataFrame) -> SourceTable:
    """Replace the exported rows with the stored rows, for validation against source constraints."""
    address_fields = [find_field(rows.schema, name) for name in table.address]
    if None in address_fields:
        address_sql = "_metadata.file_path || ':' || _metadata.row_index AS _place"
        return replace(
            table, rows=rows.selectExpr("*", address_sql), address=("_place",)
        )
    return replace(
        table, rows=rows, address=tuple(field.name for field in address_fields)
    )


def _with_normalized_names(objects_df: DataFrame) -> DataFrame:
    return objects_df.withColumns(
        dict(
            zip(
                _NORMALIZED_NAME_COLUMNS,
                map(folded_name, ("schema_name", "object_name")),
            )
        )
    )


def _get_view_statuses(
    views_df: DataFrame, created_views: Mapping[TableName, DataFrame]
) -> DataFrame:
    created_rows = ((*name, CREATED) for name in created_views)
    objects_df = views_df.selectExpr(
        "'view' AS kind",
        "schema_name",
        "view_name AS table_name",
        "view_name AS object_name",
    )
    created_df = report_frame(
        views_df.sparkSession, created_rows, f"{_NORMALIZED_NAME_SCHEMA}, status string"
    )
    return (
        _with_normalized_names(objects_df)
        .join(created_df, _NORMALIZED_NAME_COLUMNS, "left")
        .selectExpr(*_OBJECT_KEY_COLUMNS, f"nvl(status, '{FAILED}') AS status")
    )
