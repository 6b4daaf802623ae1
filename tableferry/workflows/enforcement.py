"""Load a database with all declared constraints enforced, quarantining invalid rows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tableferry.errors import CopyError
from tableferry.functions.sql import quote_identifier, quote_identifiers
from tableferry.operators.enforcement import BROKEN_RULES, WAVE, ConstraintEnforcement
from tableferry.plans.constraints import Constraint, UniqueIndex, not_null_checks
from tableferry.plans.tables import BoundColumn, PlannedTable, TableName, TablePlan
from tableferry.runtime import map_concurrently, run_steps_concurrently
from tableferry.sources.exports import SourceTable, row_address
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir
from tableferry.storage.tables import TableGroupMember, TableGroup
from tableferry.workflows.constraints import (
    group_constraints_by_scan,
    build_rule_failure,
    violations,
)
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.target import Target

LOADED, QUARANTINED = "loaded", "quarantined"
ROW_ADDRESS_COLUMN = "_row_addr"


def load_with_constraints(prepared: PreparedMigration, target: Target) -> None:
    """Load each exported row into either its target table or that table's quarantine.

    Keys, foreign keys, checks, unique indexes and NOT NULL constraints from the data dictionary
    are enforced after the plan's zero-byte stripping. A rule that cannot be evaluated is logged
    and skipped. Quarantined rows keep their exported values, plus ``ROW_ADDRESS_COLUMN``, ``WAVE``
    and ``BROKEN_RULES``. The staged rows are revalidated before all tables and quarantines are
    published in a single manifest.
    """
    spark = target.spark
    table_group = _get_enforced_table_group(target)
    source = prepared.source
    planned_by_source, constraints, indexes, not_null_rules = run_steps_concurrently(
        spark,
        lambda: {table.source: table.as_exported() for table in prepared.tables},
        lambda: prepared.constraints,
        lambda: [index for index in prepared.indexes if isinstance(index, UniqueIndex)],
        lambda: not_null_checks(
            prepared.relation("catalog_columns"), source.table_names
        ),
    )
    tables = [
        planned_by_source.get(table) or PlannedTable(table, TablePlan(()))
        for table in source.tables
    ]
    if len({table.full_name for table in tables}) < len(tables):
        raise CopyError("several tables would have the same name")

    with create_scratch_dir(spark, "enforcement") as scratch_dir:
        stripped_tables = {
            table.source.full_name: _strip_zero_bytes(table) for table in tables
        }
        enforcement = ConstraintEnforcement(
            stripped_tables, [*constraints, *indexes, *not_null_rules], scratch_dir
        )
        staged = map_concurrently(
            spark, lambda table: _stage_table(table, enforcement, table_group), tables
        )
    target.log_failures(
        [
            build_rule_failure(rule, reason)
            for rule, reason in enforcement.ignored.items()
        ]
    )

    loaded_tables = (
        replace(t.source, rows=table_group.read(members[LOADED]))
        for t, members in zip(tables, staged)
    )
    _assert_no_violations(
        enforcement.rules, {table.full_name: table for table in loaded_tables}, target
    )
    table_group.publish(
        {
            json.dumps([status, *table.full_name]): member
            for table, members in zip(tables, staged)
            for status, member in members.items()
        }
    )


def read_enforced_tables(
    target: Target, status: str = LOADED
) -> dict[TableName, DataFrame]:
    """Read the ``LOADED`` or ``QUARANTINED`` rows published by ``load_with_constraints``."""
    table_group = _get_enforced_table_group(target)
    members = (
        (json.loads(name), member) for name, member in table_group.members().items()
    )
    return {
        tuple(name): table_group.read(member)
        for (member_status, *name), member in members
        if member_status == status
    }


def _get_enforced_table_group(target: Target) -> TableGroup:
    return TableGroup(target.folder / "enforced")


def _get_zero_stripped_columns(table: PlannedTable) -> list[BoundColumn]:
    return [
        column for column in table.columns if column.charset and column.plan.strip_zeros
    ]


def _strip_zero_bytes(table: PlannedTable) -> SourceTable:
    """Strip zero bytes for validation, adding columns for the row address and original values."""
    column_exprs = {ROW_ADDRESS_COLUMN: row_address(table.source.address)}
    for n, column in enumerate(_get_zero_stripped_columns(table)):
        column_exprs[f"_exported_{n}"] = column.raw
        column_exprs[column.field.name] = column.value.cast(column.field.dataType)
    return replace(table.source, rows=table.source.rows.withColumns(column_exprs))


def _stage_table(
    table: PlannedTable, enforcement: ConstraintEnforcement, table_group: TableGroup
) -> dict[str, TableGroupMember]:
    """Write valid and quarantined rows in one pass, so each row goes to exactly one output."""
    is_valid = isnull(WAVE)
    columns = quote_identifiers(table.source.rows.columns)
    column_exprs = {
        c.field.name: when(is_valid, col(quote_identifier(c.field.name))).otherwise(
            col(f"_exported_{n}")
        )
        for n, c in enumerate(_get_zero_stripped_columns(table))
    }
    df = enforcement.marked(table.source.full_name).withColumns(column_exprs)
    df = df.select(*columns, ROW_ADDRESS_COLUMN, WAVE, BROKEN_RULES)
    routed_df = df.withColumn("_place", when(is_valid, LOADED).otherwise(QUARANTINED))
    folder = write_to_new_dir(routed_df, table_group.folder, ["_place"]).folder

    def build_member(status: str, template_df: DataFrame) -> TableGroupMember:
        has_rows = folder.exists(f"_place={status}")
        return TableGroupMember(
            template_df.schema, [f"{folder.name}/_place={status}"] if has_rows else []
        )

    return {
        LOADED: build_member(LOADED, df.select(columns)),
        QUARANTINED: build_member(QUARANTINED, df),
    }


def _assert_no_violations(
    rules: Sequence[Constraint], tables: Mapping[TableName, SourceTable], target: Target
) -> None:
    groups = group_constraints_by_scan(rules)
    first_violations = map_concurrently(
        target.spark, lambda group: violations(group, tables).first(), groups
    )
    if violated_names := sorted(row.constraint_name for row in first_violations if row):
        raise CopyError(f"the loaded rows still break {', '.join(violated_names)}")
