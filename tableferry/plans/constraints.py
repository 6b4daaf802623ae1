"""Per-table constraint definitions used to build validation checks.

Column and table names are spelled as in the source database.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.functions.expressions import translate_expression
from tableferry.functions.names import fold
from tableferry.plans.tables import (
    TableName,
    sort_by_ordinal,
    collect_metadata_by_table,
)
from tableferry.runtime import collect_metadata, report_frame, union_all


@dataclass(frozen=True)
class Key:
    """A primary or unique key."""

    name: str
    table: TableName
    columns: tuple[str, ...]
    is_primary: bool

    @property
    def kind(self) -> str:
        return "P" if self.is_primary else "U"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key; ``parent`` is ``None`` unless the data dictionary names exactly one table."""

    name: str
    table: TableName
    columns: tuple[str, ...]
    parent: TableName | None
    parent_columns: tuple[str, ...]
    kind = "R"


@dataclass(frozen=True)
class Check:
    """A check constraint whose condition is already in the target dialect."""

    name: str
    table: TableName
    condition: str | None
    kind = "C"


@dataclass(frozen=True)
class Index:
    """A standalone index; each entry is an expression in the target dialect."""

    name: str
    table: TableName
    entries: tuple[str, ...]


class UniqueIndex(Index):
    """An index that enforces uniqueness."""

    kind = "X"


Constraint = Key | ForeignKey | Check | UniqueIndex


def table_constraints(
    keys: DataFrame,
    foreign_keys: DataFrame,
    checks: DataFrame,
    tables: Iterable[TableName],
) -> list[Constraint]:
    """Build the constraints on ``tables`` from a single source's catalog DataFrames."""
    dfs_by_kind = {
        "key": keys,
        "foreign key": foreign_keys,
        "check": checks.withColumn("condition", translate_expression("check_text")),
    }
    combined = union_all(
        df.selectExpr("*", f"'{kind}' AS kind") for kind, df in dfs_by_kind.items()
    )
    return [
        _build_constraint(*group)
        for group in _group_metadata_rows(combined, tables, "constraint_name")
    ]


def checks_from_source(
    spark: SparkSession, table: TableName, conditions: Mapping[str, str]
) -> list[Check]:
    """Build checks from a mapping of constraint name to condition in the source dialect."""
    source_checks = report_frame(
        spark, conditions.items(), "name string, check_text string"
    )
    translated = source_checks.select("name", translate_expression("check_text"))
    return [
        Check(name, table, text)
        for name, text in collect_metadata(translated, "checks")
    ]


def not_null_checks(columns: DataFrame, tables: Iterable[TableName]) -> list[Check]:
    """Build a check, named like ``HOLDER NOT NULL``, for each non-nullable catalog column."""
    required_columns = collect_metadata_by_table(
        columns.filter("NOT nullable"), tables, "required columns"
    )
    return [
        Check(f"{name} NOT NULL", table, f'"{fold(name)}" IS NOT NULL')
        for table, rows in sorted(required_columns.items())
        for name in sorted({row.column_name for row in rows})
    ]


def table_indexes(
    index_expressions: DataFrame, tables: Iterable[TableName]
) -> list[Index]:
    """Build the index definitions for ``tables`` from a single source's catalog DataFrame."""
    entries = index_expressions.selectExpr(
        "*", """nvl(col_expression, concat('"', col_name, '"')) AS column_name"""
    ).withColumn("entry", translate_expression("column_name"))
    return [
        (UniqueIndex if rows[0].is_unique else Index)(
            name, table, tuple(r.entry for r in rows)
        )
        for table, name, rows in _group_metadata_rows(entries, tables, "index_name")
    ]


def _group_metadata_rows(
    df: DataFrame, tables: Iterable[TableName], name_col: str
) -> list[tuple[TableName, str, list[Row]]]:
    """Group metadata rows by constraint or index, sorting each group by column position."""
    grouped = defaultdict(list)
    for table, rows in collect_metadata_by_table(
        df, tables, "constraint columns"
    ).items():
        for row in rows:
            grouped[table, row[name_col]].append(row)
    return [
        (*group_key, sort_by_ordinal(grouped[group_key], "column_name"))
        for group_key in sorted(grouped)
    ]


def _build_constraint(table: TableName, name: str, rows: list[Row]) -> Constraint:
    first = rows[0]
    columns = tuple(row.column_name for row in rows)
    if first.kind == "check":
        return Check(name, table, first.condition)
    if first.kind == "key":
        return Key(name, table, columns, first.is_primary)
    parents = {(row.remote_schema, row.remote_table) for row in rows}
    parent = parents.pop() if len(parents) == 1 else None
    return ForeignKey(
        name, table, columns, parent, tuple(row.remote_column for row in rows)
    )
