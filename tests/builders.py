"""Builders for small test data dictionaries, tables and change logs, defined row by row."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.operators.changes import LOG_METADATA_SCHEMA
from tableferry.plans.migration import EDITS_SCHEMA
from tableferry.plans.tables import ColumnPlan, PlannedTable, TablePlan
from tableferry.runtime import report_frame
from tableferry.sources.dictionary import EXPORT_SCHEMAS, DataDictionary
from tableferry.sources.dictionary_views import EXPORT_VIEWS
from tableferry.sources.exports import SourceTable

ITEMS = "id bigint, label string"
DAY_ONE = datetime(2024, 3, 9)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return report_frame(spark, rows, schema)


def entry(
    view: str, name: str, owner: str = "APP", source_id: int = 1, **fields
) -> dict:
    return dict(
        source_id=source_id,
        dict_view=view,
        owner_name=owner,
        object_name=name,
        **fields,
    )


def table(name: str, **fields) -> dict:
    flags = {
        "temp_flag": "N",
        "secondary_flag": "N",
        "nested_flag": "NO",
        "dropped": "NO",
    }
    return entry("tables", name, **(flags | fields))


def column(
    table_name: str, name: str, data_type: str | None = "CLOB", **fields
) -> dict:
    defaults = {"column_name": name, "data_type": data_type, "nullable_flag": "Y"}
    return entry("tab_columns", table_name, **(defaults | fields))


def constraint(
    name: str, table_name: str, kind: str, *columns: str, **fields
) -> list[dict]:
    """Build the dictionary entries for an enforced constraint and its columns."""
    common_fields = {"table_name": table_name, "owner": fields.pop("owner", "APP")}
    defaults = {"constraint_type": kind, "status": "ENABLED", "validated": "VALIDATED"}
    column_entries = (
        entry(
            "cons_columns",
            name,
            column_name=column_name,
            ordinal=ordinal,
            **common_fields,
        )
        for ordinal, column_name in enumerate(columns, 1)
    )
    return [
        entry("constraints", name, **(common_fields | defaults | fields)),
        *column_entries,
    ]


def make_sequence_entry(
    name: str, last_number, view="sequences", step=1, low=1, high=10**28 - 1
) -> dict:
    fields = {
        "last_number": last_number,
        "increment_by": step,
        "min_value": low,
        "max_value": high,
    }
    return entry(
        view, name, **{k: v if v is None else Decimal(v) for k, v in fields.items()}
    )


def partitioned(
    table_name: str,
    method: str,
    key_columns: list[str],
    subpartition_method="NONE",
    **high_values,
):
    """Yield the entries for a table's top-level partitioning, with partitions in the given order."""
    yield entry(
        "part_tables",
        table_name,
        partitioning_type=method,
        subpartitioning_type=subpartition_method,
    )
    for ordinal, name in enumerate(key_columns, 1):
        yield entry(
            "part_key_columns",
            table_name,
            column_name=name,
            ordinal=ordinal,
            object_type="TABLE",
        )
    for ordinal, (name, high_value) in enumerate(high_values.items(), 1):
        fields = {"partition_name": name, "ordinal": ordinal, "high_value": high_value}
        yield entry("tab_partitions", table_name, **fields)


def dictionary(spark: SparkSession, *entries: dict) -> DataDictionary:
    def open_export(name: str) -> DataFrame:
        fields = StructType.fromDDL(EXPORT_SCHEMAS[name]).names
        rows = (row for row in entries if row["dict_view"] in EXPORT_VIEWS[name])
        return make_df(
            spark, EXPORT_SCHEMAS[name], *(tuple(map(row.get, fields)) for row in rows)
        )

    return DataDictionary(open_export)


def edits(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build ordered edits for schema ``app`` from (object, column, setting, old text, new text)."""
    return make_df(
        spark,
        EDITS_SCHEMA,
        *((index, 1, "app", *row) for index, row in enumerate(rows)),
    )


def planned(rows: DataFrame, *columns: ColumnPlan, name="T", migrate=True, **charsets):
    """Build a planned ``APP`` table with its first column, ``id``, as key and row identifier."""
    key_column = ColumnPlan("ID", "NUMBER", nullable=False, is_key=True)
    source = SourceTable("APP", name, rows, ("id",), **charsets)
    return PlannedTable(source, TablePlan((key_column, *columns), migrate))


def at(hours: float) -> datetime:
    """Return ``DAY_ONE`` plus ``hours``. DST starts that weekend in the test session's time zone."""
    return DAY_ONE + timedelta(hours=hours)


def make_item_log(
    spark: SparkSession, *changes: tuple, first_number: int = 0
) -> DataFrame:
    """Build an ``ITEMS`` change log from (operation, hours, id, label), numbered in input order."""
    rows = (
        (op, at(hours), seq_num, 0, *row)
        for seq_num, (op, hours, *row) in enumerate(changes, first_number)
    )
    return make_df(spark, f"{LOG_METADATA_SCHEMA}, {ITEMS}", *rows)


def apply_changes_sequentially(rows: dict, changes) -> tuple[dict, dict[int, str]]:
    """Apply ``make_item_log`` changes in time order and return the final rows and skip reasons."""
    rows, skip_reasons = dict(rows), {}
    for seq_num, (op, _, key, label) in sorted(
        enumerate(changes), key=lambda c: (c[1][1], c[0])
    ):
        if op not in ("I", "U", "D"):
            skip_reasons[seq_num] = "unknown operation"
        elif op == "I" and key in rows:
            skip_reasons[seq_num] = "duplicate insert"
        elif op != "I" and key not in rows:
            skip_reasons[seq_num] = "missing update" if op == "U" else "missing delete"
        elif op == "D":
            del rows[key]
        else:
            rows[key] = label
    return rows, skip_reasons
