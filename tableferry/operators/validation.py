"""Find constraint violations, since Parquet does not enforce constraints.

Nulls follow standard SQL: they violate a primary key, exempt a row from unique and foreign keys,
and pass check constraints. Only the row address and the constrained columns are read and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.types import BooleanType

from tableferry.errors import PlanError
from tableferry.functions.expressions import to_spark_sql
from tableferry.functions.sql import quote_identifier
from tableferry.operators.audit import explode_flags
from tableferry.operators.skew import skew_join
from tableferry.plans.constraints import Check, ForeignKey, Key, UniqueIndex
from tableferry.plans.tables import PlannedTable
from tableferry.sources.exports import SourceTable, row_address
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir


def not_null_violations(table: PlannedTable) -> DataFrame:
    """Return one row per null value in a column that the plan declares NOT NULL."""
    null_flags = {
        c.plan.name: isnull(c.raw) for c in table.columns if not c.plan.nullable
    }
    return explode_flags(
        table.source.rows,
        null_flags,
        [row_address(table.source.address)],
        "column_name",
    )


def find_violating_keys(table: SourceTable, key: Key) -> DataFrame:
    """Return violating key values as ``key_1``, ``key_2``, ..., with ``fault`` and ``row_count``."""
    keys_df, key_names = _select_keys(table, key_columns(table, key.columns))
    has_null = " OR ".join(f"{name} IS NULL" for name in key_names)
    return (
        _count_by_key(
            keys_df if key.is_primary else keys_df.filter(f"NOT ({has_null})"),
            key_names,
        )
        .filter(f"row_count > 1 OR {has_null}")
        .selectExpr(
            *key_names, f"IF({has_null}, 'null', 'duplicate') AS fault", "row_count"
        )
    )


def key_violations(table: SourceTable, key: Key) -> DataFrame:
    """Return the addresses of all rows with a duplicate key or a null in a primary key."""
    keys_df, key_names = _select_keys(table, key_columns(table, key.columns))
    duplicates = _find_duplicate_rows(keys_df, key_names).select(
        _format_row_address(table)
    )
    if not key.is_primary:
        return duplicates
    return duplicates.union(
        keys_df.filter(f"NOT ({_complete(key_names)})").select(
            _format_row_address(table)
        )
    )


def index_violations(table: SourceTable, index: UniqueIndex) -> DataFrame:
    """Return rows with a duplicate index entry ``key_1``, ``key_2``, ..., and its ``row_count``."""
    keys_df, key_names = _select_keys(
        table, [to_spark_sql(entry) for entry in index.entries]
    )
    return _find_duplicate_rows(keys_df, key_names).select(
        _format_row_address(table), *key_names, "row_count"
    )


def find_orphans(
    child: SourceTable, parent: SourceTable, foreign_key: ForeignKey
) -> DataFrame:
    """Return the addresses of child rows with no matching parent."""
    child_keys, key_names = _select_keys(child, key_columns(child, foreign_key.columns))
    parent_keys, _ = _select_keys(
        parent, key_columns(parent, foreign_key.parent_columns)
    )
    non_null_keys = child_keys.filter(_complete(key_names))
    return skew_join(non_null_keys, parent_keys, key_names, "left_anti").select(
        _format_row_address(child)
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count ``orphan_rows`` per missing parent key, aggregating child rows before the join."""
    key_names = [quote_identifier(name) for name in key]
    counts = (
        child.filter(_complete(key_names))
        .groupBy(key_names)
        .agg(F.expr("count(*) AS orphan_rows"))
    )
    return counts.join(parent, list(key), "left_anti")


def check_violation_condition(table: SourceTable, check: Check) -> Column:
    """Return a predicate for rows that violate ``check``; raise if it is invalid for the table."""
    if check.condition is None:
        raise PlanError(f"the dictionary holds no condition for {check.name}")
    condition = to_spark_sql(check.condition)
    # The filter rejects aggregates, which a projection alone would accept.
    (result_field,) = table.rows.filter(condition).selectExpr(f"({condition})").schema
    if not isinstance(result_field.dataType, BooleanType):
        raise PlanError(f"the condition of {check.name} is not a truth value")
    return F.expr(f"({condition}) IS FALSE")


def check_violations(table: SourceTable, checks: Sequence[Check]) -> DataFrame:
    """Return one row per source row and violated check, using a single scan."""
    violation_flags = {
        check.name: check_violation_condition(table, check) for check in checks
    }
    return explode_flags(
        table.rows, violation_flags, [row_address(table.address)], "constraint_name"
    )


def key_columns(table: SourceTable, source_names: Sequence[str]) -> list[str]:
    """Resolve data dictionary columns to quoted field names; raise if any is missing."""
    fields = [table.field(name) for name in source_names]
    if None in fields:
        raise PlanError(
            f"{table.name} lacks one of the columns {', '.join(source_names)}"
        )
    return [quote_identifier(field.name) for field in fields]


def _select_keys(
    table: SourceTable, expressions: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Select the address columns and ``expressions``, aliased as ``key_1``, ``key_2``, etc.

    Return the DataFrame and the key aliases.
    """
    key_exprs = {f"key_{i}": expr for i, expr in enumerate(expressions, 1)}
    columns = {
        f"_at_{i}": quote_identifier(name) for i, name in enumerate(table.address)
    } | key_exprs
    return table.rows.selectExpr(
        *(f"({sql}) AS {n}" for n, sql in columns.items())
    ), list(key_exprs)


def _format_row_address(table: SourceTable) -> Column:
    """Format the address of ``_select_keys`` rows. Deferred so only reported rows are formatted."""
    return row_address(tuple(f"_at_{i}" for i in range(len(table.address))))


def _complete(key_names: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in key_names)


def _count_by_key(keys_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    return keys_df.groupBy(*key_names).agg(F.expr("count(*) AS row_count"))


def _find_duplicate_rows(keys_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Return the rows with a duplicate non-null key.

    Duplicate keys are materialized first: usually there are none, which avoids a second scan.
    """
    non_null_keys = keys_df.filter(_complete(key_names))
    scratch_dir = create_scratch_dir(keys_df.sparkSession, "repeats")
    duplicates = write_to_new_dir(
        _count_by_key(non_null_keys, key_names).filter("row_count > 1"), scratch_dir
    )
    if not duplicates.row_count:
        return non_null_keys.filter("false").join(duplicates.read(), key_names)
    return skew_join(non_null_keys, duplicates.read(), key_names, "inner")
