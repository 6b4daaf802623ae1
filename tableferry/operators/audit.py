"""Audit tables for text that the target would reject: NUL characters and invalid encodings.

Each check is a single scan without a shuffle and reads only the columns it needs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, explode, expr

from tableferry.functions.charsets import Charset
from tableferry.functions.flags import any_of, concat_true_labels, label_conditions
from tableferry.functions.sql import literal, quote_identifiers
from tableferry.plans.tables import BoundColumn, PlannedTable
from tableferry.sources.exports import row_address

ZERO_FAULT = "zero byte"
INVALID_FAULT = "invalid byte"


def audited_columns(
    table: PlannedTable, large_objects: bool = False
) -> list[BoundColumn]:
    """Return the inline string columns, plus text LOB columns if ``large_objects`` is set."""
    return [
        c for c in table.columns if c.charset and (large_objects or c.plan.is_string)
    ]


def text_error_conditions(
    columns: Sequence[BoundColumn], as_loaded: bool = False
) -> dict[str, Column]:
    """Map each possible error's message fragment to its condition, in reporting order.

    ``as_loaded`` checks values after their column options are applied instead of as exported, and
    also flags well-formed byte sequences that do not map to any character.
    """
    conditions = {}
    for column in columns:
        value = column.value if as_loaded else column.raw
        name = column.plan.source_name
        is_invalid = (
            column.charset.is_undecodable if as_loaded else column.charset.is_invalid
        )
        conditions[f'{ZERO_FAULT} in "{name}" '] = column.charset.has_zero(value)
        conditions[f'{INVALID_FAULT} in "{name}" '] = is_invalid(value)
    return conditions


def find_invalid_rows(table: PlannedTable, large_objects: bool = False) -> DataFrame:
    """Return the exported rows that have text errors, with a ``_message`` listing them all."""
    conditions = text_error_conditions(audited_columns(table, large_objects))
    return table.source.rows.filter(any_of(conditions.values())).withColumn(
        "_message", concat_true_labels(conditions)
    )


def audit_table(table: PlannedTable, large_objects: bool = False) -> DataFrame:
    """Return each invalid row's address and error message; empty if there are no string columns."""
    return find_invalid_rows(table, large_objects).select(
        row_address(table.source.address), expr("_message AS message")
    )


def audit_in_charsets(
    table: PlannedTable, charsets: Mapping[str, Charset]
) -> DataFrame:
    """Run the ``audit_table`` checks with each named ``charset`` as the database's, in one scan.

    Columns whose encoding does not depend on the database charset, such as national character
    columns, are checked only once.
    """
    check_aliases, stack_rows = {}, []
    for name, charset in charsets.items():
        columns = audited_columns(
            replace(table, source=replace(table.source, charset=charset))
        )
        message_cols = [
            check_aliases.setdefault(column, f"_check_{len(check_aliases)}")
            for column in columns
        ]
        stack_rows.append(f"{literal(name)}, concat({', '.join(message_cols)})")
    check_exprs = (
        concat_true_labels(text_error_conditions([column])).alias(name)
        for column, name in check_aliases.items()
    )
    stack_sql = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (charset, message)"
    )
    checked_df = table.source.rows.select(
        row_address(table.source.address), *check_exprs
    )
    return checked_df.selectExpr("row_addr", stack_sql).filter("message <> ''")


def zero_bytes(table: PlannedTable, large_objects: bool = False) -> DataFrame:
    """Return one row per value that contains a NUL character."""
    columns = audited_columns(table, large_objects)
    return _flag_values(
        table, {c.plan.name: c.charset.has_zero(c.raw) for c in columns}
    )


def find_invalid_values(
    table: PlannedTable, national: bool, large_objects: bool = False
) -> DataFrame:
    """Return one row per malformed value in the database charset, or the ``national`` one."""
    columns = [
        c
        for c in audited_columns(table, large_objects)
        if c.plan.is_national == national
    ]
    return _flag_values(
        table, {c.plan.name: c.charset.is_invalid(c.raw) for c in columns}
    )


def explode_flags(
    df: DataFrame,
    conditions: Mapping[str, Column],
    keep_cols: Sequence[Column | str],
    label_col: str,
) -> DataFrame:
    """Return one row per input row and true condition, with ``keep_cols`` and the condition name."""
    matched_labels = array_compact(array(*label_conditions(conditions))).cast(
        "array<string>"
    )
    return df.filter(any_of(conditions.values())).select(
        *keep_cols, explode(matched_labels).alias(label_col)
    )


def _flag_values(table: PlannedTable, conditions: Mapping[str, Column]) -> DataFrame:
    return explode_flags(
        table.source.rows,
        conditions,
        quote_identifiers(table.source.address),
        "column_name",
    )
