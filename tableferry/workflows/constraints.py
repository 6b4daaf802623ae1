"""Validate all constraints on the loaded tables, as the target would when adding them."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tableferry.errors import OBJECT_ERRORS, PlanError, summarize_error
from tableferry.functions.names import fold
from tableferry.functions.sql import literal, format_literals
from tableferry.operators import validation
from tableferry.plans.constraints import (
    Check,
    Constraint,
    ForeignKey,
    Index,
    Key,
    UniqueIndex,
)
from tableferry.plans.tables import TableName
from tableferry.runtime import map_concurrently
from tableferry.sources.exports import SourceTable, unreadable_files_as_export_errors
from tableferry.storage.parquet import write_to_new_dir
from tableferry.workflows.target import Failure, Target

VIOLATIONS_SCHEMA = (
    "schema_name string, table_name string, constraint_name string, row_addr string"
)


class ConstraintResult(NamedTuple):
    """A constraint's violation count, or the error that prevented its evaluation."""

    constraint: Constraint
    violating_rows: int | None
    error: str | None = None

    @property
    def failed(self) -> bool:
        return self.violating_rows != 0

    @property
    def problem(self) -> str:
        return self.error or f"{self.violating_rows} rows violate it"


def validate_constraints(
    constraints: Sequence[Constraint], tables: Sequence[SourceTable], target: Target
) -> list[ConstraintResult]:
    """Log each constraint's violating rows and record failed constraints in the failure log.

    New results replace any violations previously logged for the same constraint. All check
    constraints on a table share one scan. The tables themselves are not modified.
    """
    tables_by_name = {table.full_name: table for table in tables}
    violation_log = target.violations
    violation_log.create(VIOLATIONS_SCHEMA)
    replaced_parts = set(map(_part, constraints))
    parts = {
        part: folder
        for part, folder in violation_log.parts().items()
        if part not in replaced_parts
    }

    def validate_group(group: Sequence[Constraint]) -> list[ConstraintResult]:
        position_sql = f"array_position(array({format_literals(c.name for c in group)}), constraint_name) - 1"
        count_exprs = {
            f"count_{n}": expr(f"count_if(_number = {n})") for n in range(len(group))
        }
        try:
            with unreadable_files_as_export_errors():
                violations_df = violations(group, tables_by_name).withColumn(
                    "_number", expr(position_sql)
                )
                write_result = write_to_new_dir(
                    violations_df, violation_log.folder, ["_number"], **count_exprs
                )
        except OBJECT_ERRORS as error:
            if len(group) == 1:
                return [ConstraintResult(group[0], None, summarize_error(error))]
            return [
                result
                for constraint in group
                for result in validate_group([constraint])
            ]
        results = [
            ConstraintResult(c, write_result.metrics[name])
            for c, name in zip(group, count_exprs)
        ]
        for n, result in enumerate(results):
            if result.failed:
                parts[_part(result.constraint)] = (
                    f"{write_result.folder.name}/_number={n}"
                )
        return results

    results_by_group = map_concurrently(
        target.spark, validate_group, group_constraints_by_scan(constraints)
    )
    results = [result for group_results in results_by_group for result in group_results]
    violation_log.publish(StructType.fromDDL(VIOLATIONS_SCHEMA), parts)
    target.log_failures(
        [build_rule_failure(r.constraint, r.problem) for r in results if r.failed]
    )
    return results


def group_constraints_by_scan(
    constraints: Sequence[Constraint],
) -> list[list[Constraint]]:
    """Group check constraints by table for ``violations``; every other constraint is its own group."""
    groups = defaultdict(list)
    for constraint in constraints:
        groups[
            constraint.table if isinstance(constraint, Check) else constraint
        ].append(constraint)
    return list(groups.values())


def violations(
    group: Sequence[Constraint], tables: Mapping[TableName, SourceTable]
) -> DataFrame:
    """Return the rows that violate a single constraint, or any of several checks on one table."""
    constraint = group[0]
    table = _get_loaded_table(tables, constraint.table)
    match constraint:
        case Check():
            violations_df = validation.check_violations(table, group)
        case Key():
            violations_df = validation.key_violations(table, constraint)
        case UniqueIndex():
            violations_df = validation.index_violations(table, constraint)
        case ForeignKey():
            violations_df = validation.find_orphans(
                table, _get_loaded_table(tables, constraint.parent), constraint
            )
    name_sql = (
        "constraint_name" if isinstance(constraint, Check) else literal(constraint.name)
    )
    return violations_df.selectExpr(
        f"{literal(fold(table.schema_name))} AS schema_name",
        f"{literal(fold(table.name))} AS table_name",
        f"{name_sql} AS constraint_name",
        "row_addr",
    )


def build_rule_failure(rule: Constraint | Index, reason: str) -> Failure:
    """Build the failure log entry for a constraint or index."""
    return Failure(
        "create index" if isinstance(rule, Index) else "add constraint",
        *map(fold, rule.table),
        f"{rule.name}: {reason}",
        rule.condition if isinstance(rule, Check) else None,
    )


def _get_loaded_table(
    tables: Mapping[TableName, SourceTable], name: TableName | None
) -> SourceTable:
    if name not in tables:
        raise PlanError(f"it needs a table that was not loaded: {name}")
    return tables[name]


def _part(constraint: Constraint) -> str:
    return json.dumps([*constraint.table, constraint.kind, constraint.name])
