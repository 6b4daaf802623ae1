"""Per-table migration plans, used to build each table's Spark expressions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StringType, StructField

from tableferry.errors import PlanError
from tableferry.functions.charsets import UTF_8, Charset
from tableferry.functions.names import fold
from tableferry.functions.sql import format_literals, quote_identifier
from tableferry.functions.types import (
    BINARY_TYPES,
    LARGE_OBJECT_TYPES,
    LONG_TYPES,
    NATIONAL_TYPE_PREFIXES,
    STRING_TYPE_PREFIXES,
)
from tableferry.runtime import collect_metadata
from tableferry.sources.exports import SourceTable

TableName = tuple[str, str]

_LIMITED_STRING_PATTERN = re.compile(
    r"(?i)(?:varchar|char|character|character varying) *\((\d{1,9})\)"
)


@dataclass(frozen=True)
class ColumnPlan:
    """Migration settings for a source column. Without ``spark_type``, it keeps its exported type."""

    source_name: str
    source_type: str
    spark_type: str | None = None
    nullable: bool = True
    is_key: bool = False
    strip_zeros: bool = False
    max_length: int | None = None

    @property
    def name(self) -> str:
        return fold(self.source_name)

    @property
    def is_string(self) -> bool:
        """Whether the column is stored as inline text rather than as a large object (LOB)."""
        return self.source_type.startswith(STRING_TYPE_PREFIXES)

    @property
    def is_national(self) -> bool:
        return self.source_type.startswith(NATIONAL_TYPE_PREFIXES)

    @property
    def is_long(self) -> bool:
        return self.source_type in LONG_TYPES

    @property
    def is_large(self) -> bool:
        return self.source_type in LARGE_OBJECT_TYPES


@dataclass(frozen=True)
class TablePlan:
    """A table's ordered column plans and whether to migrate the table."""

    columns: tuple[ColumnPlan, ...]
    migrate: bool = True

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.columns)

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.columns if column.is_key)

    def stripping_zeros(self, *names: str) -> TablePlan:
        """Return a copy with ``strip_zeros`` set on the given columns, ignoring unknown names."""
        columns = (
            replace(c, strip_zeros=True) if c.name in names else c for c in self.columns
        )
        return replace(self, columns=tuple(columns))


@dataclass(frozen=True)
class BoundColumn:
    """A column plan bound to its field in the export schema and, for text columns, its charset."""

    plan: ColumnPlan
    field: StructField
    charset: Charset | None

    @cached_property
    def raw(self) -> Column:
        return expr(quote_identifier(self.field.name))

    @cached_property
    def value(self) -> Column:
        """The exported value with the column's options applied."""
        should_strip = self.charset and self.plan.strip_zeros
        return self.charset.without_zeros(self.raw) if should_strip else self.raw


@dataclass(frozen=True, eq=False)
class PlannedTable:
    """A source table paired with its plan. Name properties return target identifiers."""

    source: SourceTable
    plan: TablePlan

    @property
    def schema_name(self) -> str:
        return fold(self.source.schema_name)

    @property
    def name(self) -> str:
        return fold(self.source.name)

    @property
    def full_name(self) -> TableName:
        return self.schema_name, self.name

    @cached_property
    def columns(self) -> list[BoundColumn]:
        """The bound columns. Raises ``PlanError`` if one is missing from the export."""
        return [self._bind(column) for column in self.plan.columns]

    def stripping_zeros(self, *names: str) -> PlannedTable:
        return replace(self, plan=self.plan.stripping_zeros(*names))

    def with_rows(self, df: DataFrame) -> PlannedTable:
        """Return a copy backed by another DataFrame with the table's columns, e.g. a change feed."""
        return replace(self, source=replace(self.source, rows=df))

    def only(self, *names: str) -> PlannedTable:
        """Return a copy with only the given columns."""
        selected_columns = (
            column for column in self.plan.columns if column.name in names
        )
        return replace(self, plan=replace(self.plan, columns=tuple(selected_columns)))

    def as_exported(self) -> PlannedTable:
        """Return a copy without the planned columns that are missing from the export."""
        exported_columns = (
            c for c in self.plan.columns if self.source.field(c.source_name)
        )
        return replace(self, plan=replace(self.plan, columns=tuple(exported_columns)))

    def _bind(self, column: ColumnPlan) -> BoundColumn:
        field = self.source.field(column.source_name)
        if field is None:
            raise PlanError(
                f"the export of {self.source.name} lacks column {column.source_name}"
            )
        charset = None
        if isinstance(field.dataType, StringType):
            charset = UTF_8
        elif (
            isinstance(field.dataType, BinaryType)
            and column.source_type not in BINARY_TYPES
        ):
            charset = (
                self.source.national_charset
                if column.is_national
                else self.source.charset
            )
        return BoundColumn(column, field, charset)


def collect_metadata_by_table(
    df: DataFrame,
    tables: Iterable[TableName],
    description: str,
    name_columns: tuple[str, str] = ("schema_name", "table_name"),
) -> dict[TableName, list[Row]]:
    """Collect a single source's catalog or plan rows for the given tables, grouped by table."""
    requested_tables = set(tables)
    if not requested_tables:
        return {}
    filters = (
        f"{column} IN ({format_literals(sorted(set(names)))})"
        for column, names in zip(name_columns, zip(*requested_tables))
    )
    rows_by_table = defaultdict(list)
    for row in collect_metadata(df.filter(" AND ".join(filters)), description):
        rows_by_table[row[name_columns[0]], row[name_columns[1]]].append(row)
    if len({row.source_id for group in rows_by_table.values() for row in group}) > 1:
        raise PlanError(
            f"the {description} come from several sources; select one first"
        )
    return {
        name: group for name, group in rows_by_table.items() if name in requested_tables
    }


def sort_by_ordinal(rows: Iterable[Row], name_col: str) -> list[Row]:
    """Sort metadata rows by ``ordinal``, with nulls last and ties broken by ``name_col``."""
    return sorted(
        rows,
        key=lambda row: (row.ordinal is None, row.ordinal or 0, row[name_col] or ""),
    )


def table_plans(
    plan_columns: DataFrame, tables: Iterable[TableName]
) -> dict[TableName, TablePlan]:
    """Build plans for the given tables from a single source's ``plan_columns``."""
    rows_by_table = collect_metadata_by_table(
        plan_columns, tables, "planned columns", ("orig_schema", "orig_table")
    )
    return {
        name: TablePlan(
            tuple(map(_build_column_plan, sort_by_ordinal(rows, "orig_column"))),
            rows[0].migrate,
        )
        for name, rows in rows_by_table.items()
    }


def bind_table_plan(
    source: SourceTable, plans: Mapping[TableName, TablePlan]
) -> PlannedTable:
    """Bind a source table to its plan, raising ``PlanError`` if it has none."""
    if source.full_name not in plans:
        raise PlanError(f"table {source.schema_name}.{source.name} is not in the plan")
    return PlannedTable(source, plans[source.full_name])


def _build_column_plan(row: Row) -> ColumnPlan:
    length_match = _LIMITED_STRING_PATTERN.fullmatch(row.target_type or "")
    return ColumnPlan(
        source_name=row.orig_column,
        source_type=row.orig_type or "",
        spark_type=row.spark_type,
        nullable=row.nullable,
        is_key=row.is_pkey,
        strip_zeros=_parse_options(row.column_options).get("strip_zeros") == "true",
        max_length=length_match and int(length_match[1]),
    )


def _parse_options(text: str | None) -> dict:
    """Parse user-entered options, returning an empty dict for anything but a JSON object."""
    try:
        options = json.loads(text or "")
    except ValueError:
        return {}
    return options if isinstance(options, dict) else {}
