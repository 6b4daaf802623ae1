"""Convert exported rows to the target schema without shuffles, truncation or silent nulls."""

import math
from collections import Counter
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    concat,
    expr,
    inline,
    lit,
    octet_length,
    raise_error,
    rtrim,
    struct,
    try_validate_utf8,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from tableferry.errors import PlanError
from tableferry.functions.flags import any_of, concat_true_labels
from tableferry.functions.sql import literal, quote_identifier, quote_identifiers
from tableferry.operators.audit import (
    ZERO_FAULT,
    audited_columns,
    text_error_conditions,
)
from tableferry.operators.changes import LOG_COLUMNS, INVALID_OP, ORDER
from tableferry.plans.tables import BoundColumn, PlannedTable
from tableferry.sources.exports import row_address

# The default size limit in bytes for LONG, LONG RAW and XMLTYPE values.
MAX_LONG_BYTES = 32767

REASON_COLUMN = "_reason"

_STRING_LENGTH_TYPE = "struct<column_name: string, char_count: int, max_length: int>"


def scan_table(table: PlannedTable) -> DataFrame:
    """Return the table with its target column names and types, in column order.

    Column options are applied and raw text is decoded. A value that cannot be decoded or does not
    fit its type fails the query.
    """
    address = row_address(table.source.address)
    return table.source.rows.select(
        [_convert_or_raise(c, address) for c in _target_columns(table)]
    )


def scan_changes(table: PlannedTable, changes: DataFrame) -> DataFrame:
    """Return the table's change log with its rows converted as in ``scan_table``."""
    columns = _target_columns(table.with_rows(changes))
    address = row_address(("_seq",))
    return changes.select(
        *LOG_COLUMNS, *(_convert_or_raise(column, address) for column in columns)
    )


def validate_changes(
    table: PlannedTable, changes: DataFrame, max_bytes: int = MAX_LONG_BYTES
) -> DataFrame:
    """Convert like ``scan_changes``, but mark ``misfit_changes`` as ``INVALID_OP`` without failing.

    An invalid key becomes null, so that deleting it cannot match another row.
    """
    log_table = table.with_rows(changes)

    def convert_value(column: BoundColumn) -> Column:
        converted, _ = convert_column(column)
        if column.plan.is_key:
            errors = _change_error_conditions(
                log_table.only(column.plan.name), max_bytes
            )
            converted = when(any_of(errors.values()), None).otherwise(converted)
        return converted.alias(column.plan.name)

    operation = when(
        _is_invalid_change(_change_error_conditions(log_table, max_bytes)), INVALID_OP
    ).otherwise(col("_op"))
    return changes.select(
        operation.alias("_op"), *ORDER, *map(convert_value, _target_columns(log_table))
    )


def misfit_changes(
    table: PlannedTable, changes: DataFrame, max_bytes: int = MAX_LONG_BYTES
) -> DataFrame:
    """Return the inserts and updates that have a null key or that a full load would reject.

    Rows keep their exported values and gain ``REASON_COLUMN``. A NUL character alone does not make
    a change invalid.
    """
    errors = _change_error_conditions(table.with_rows(changes), max_bytes)
    return changes.filter(_is_invalid_change(errors)).withColumn(
        REASON_COLUMN, concat_true_labels(errors)
    )


def validate_rows(table: PlannedTable, max_bytes: int = MAX_LONG_BYTES) -> DataFrame:
    """Return the target rows with their rejection reason in ``REASON_COLUMN`` (empty if valid).

    Address columns that are not source columns come first, so that reports can still identify rows.
    """
    columns = _target_columns(table)
    planned_names = {column.field.name for column in columns}
    return table.source.rows.select(
        *quote_identifiers(
            name for name in table.source.address if name not in planned_names
        ),
        *(convert_column(column)[0].alias(column.plan.name) for column in columns),
        concat_true_labels(_load_error_conditions(table, max_bytes)).alias(
            REASON_COLUMN
        ),
    )


def rejected_rows(table: PlannedTable, max_bytes: int = MAX_LONG_BYTES) -> DataFrame:
    """Return the rows that the target would reject, as exported, with ``REASON_COLUMN`` added."""
    errors = _load_error_conditions(table, max_bytes)
    rejected = table.source.rows.filter(any_of(errors.values()))
    return rejected.withColumn(REASON_COLUMN, concat_true_labels(errors))


def strip_zeros(table: PlannedTable) -> DataFrame:
    """Apply only the ``strip_zeros`` option to the export and add a ``zeros_removed`` count.

    Columns keep their exported names and types, and invalid bytes are left unchanged.
    """
    columns = [
        column for column in table.columns if column.charset and column.plan.strip_zeros
    ]
    counts = (zeroifnull(column.charset.zero_count(column.raw)) for column in columns)
    stripped = {
        column.field.name: column.value.cast(column.field.dataType)
        for column in columns
    }
    return table.source.rows.withColumns(
        stripped | {"zeros_removed": sum(counts, expr("0L"))}
    )


def value_sizes(table: PlannedTable, columns: Sequence[BoundColumn]) -> DataFrame:
    """Return the row address, ``column_name`` and ``size_bytes`` of each value in ``columns``."""
    map_args = ", ".join(
        f"{literal(column.plan.name)}, octet_length({quote_identifier(column.field.name)})"
        for column in columns
    )
    return table.source.rows.selectExpr(
        *quote_identifiers(table.source.address),
        f"explode(CAST(map({map_args}) AS MAP<STRING, BIGINT>)) AS (column_name, size_bytes)",
    )


def find_oversized_values(
    table: PlannedTable, max_bytes: int = MAX_LONG_BYTES
) -> DataFrame:
    """Find the values in LONG-like columns that exceed ``max_bytes``, with their full size."""
    long_columns = [column for column in table.columns if column.plan.is_long]
    return value_sizes(table, long_columns).filter(f"size_bytes > {max_bytes:d}")


def find_overlong_strings(table: PlannedTable) -> DataFrame:
    """Find the strings that would exceed their target type's character limit when loaded.

    Any one of them would fail the table load. As in a database, trailing spaces are ignored.
    """
    length_structs = [
        struct(lit(c.plan.name), _trimmed_length(c), lit(c.plan.max_length)).cast(
            _STRING_LENGTH_TYPE
        )
        for c in _length_limited_columns(table)
    ]
    lengths = inline(array(*length_structs).cast(f"array<{_STRING_LENGTH_TYPE}>"))
    lengths_df = table.source.rows.select(row_address(table.source.address), lengths)
    return lengths_df.filter("char_count > max_length")


def convert_column(column: BoundColumn) -> tuple[Column, Column | None]:
    """Return the target value and a failed-or-lossy cast condition (``None`` without a cast)."""
    value = column.value
    source_type = column.field.dataType
    if column.charset:
        value = column.charset.decoded(value)
        source_type = StringType()
    target_type = (
        _parse_type(column.plan.spark_type) if column.plan.spark_type else source_type
    )
    if target_type == source_type:
        return value, None
    converted = value.try_cast(target_type)
    return converted, value.isNotNull() & _is_lossy_cast(
        value, source_type, converted, target_type
    )


def _length_limited_columns(table: PlannedTable) -> list[BoundColumn]:
    return [c for c in table.columns if c.plan.max_length is not None]


def _trimmed_length(column: BoundColumn) -> Column:
    text = (
        column.charset.decoded(column.value)
        if column.charset
        else column.raw.cast("string")
    )
    return char_length(rtrim(try_validate_utf8(text)))


def _is_lossy_cast(
    value: Column, source_type: DataType, converted: Column, target_type: DataType
) -> Column:
    """Detect casts that fail, silently drop decimal places or overflow to infinity."""
    if isinstance(target_type, IntegralType | DecimalType) and isinstance(
        source_type, NumericType
    ):
        return ~converted.try_cast(source_type).eqNullSafe(value)
    if isinstance(target_type, DecimalType) and isinstance(source_type, StringType):
        exceeds_scale = value.rlike(rf"\.\d{{{target_type.scale}}}\d*[1-9]\d*\s*\z")
        return (
            converted.isNull()
            | exceeds_scale
            | (converted.cast("double") != value.try_cast("double"))
        )
    if isinstance(target_type, FloatType):
        overflows = (F.abs(converted) == math.inf) & (
            F.abs(value.try_cast("double")) < math.inf
        )
        return converted.isNull() | overflows
    return converted.isNull()


def _convert_or_raise(column: BoundColumn, address: Column) -> Column:
    value, is_invalid = convert_column(column)
    if column.charset and not isinstance(column.field.dataType, StringType):
        undecodable = column.charset.is_undecodable(column.value)
        is_invalid = undecodable if is_invalid is None else undecodable | is_invalid
    if is_invalid is not None:
        message = lit(f"{column.plan.source_name} does not fit its target type in row ")
        value = when(is_invalid, raise_error(concat(message, address))).otherwise(value)
    return value.alias(column.plan.name)


@cache
def _parse_type(name: str) -> DataType:
    return DataType.fromDDL(name)


def _target_columns(table: PlannedTable) -> list[BoundColumn]:
    """Return the planned columns, raising if their names collide (Spark is case-insensitive)."""
    name_counts = Counter(column.plan.name.lower() for column in table.columns)
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise PlanError(
            f"column names of {table.name} collide: {', '.join(duplicates)}"
        )
    return table.columns


def _load_error_conditions(table: PlannedTable, max_bytes: int) -> dict[str, Column]:
    errors = text_error_conditions(
        audited_columns(table, large_objects=True), as_loaded=True
    )
    for column in table.columns:
        name, (_, is_invalid) = column.plan.source_name, convert_column(column)
        if column.plan.is_long:
            errors[f'over {max_bytes} bytes in "{name}" '] = (
                octet_length(column.value) > max_bytes
            )
        if is_invalid is not None:
            errors[f'no {column.plan.spark_type} in "{name}" '] = is_invalid
    for column in _length_limited_columns(table):
        limit = column.plan.max_length
        errors[f'over {limit} characters in "{column.plan.source_name}" '] = (
            _trimmed_length(column) > limit
        )
    return errors


def _change_error_conditions(table: PlannedTable, max_bytes: int) -> dict[str, Column]:
    errors = _load_error_conditions(table, max_bytes)
    key_cols = (c for c in table.columns if c.plan.is_key)
    null_errors = {
        f'null in "{column.plan.source_name}" ': column.raw.isNull()
        for column in key_cols
    }
    return {
        label: errors[label] for label in errors if not label.startswith(ZERO_FAULT)
    } | null_errors


def _is_invalid_change(errors: dict[str, Column]) -> Column:
    return col("_op").isin("I", "U") & any_of(errors.values())
