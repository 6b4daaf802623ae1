"""Check, primary key, unique and foreign key constraints enforced by the source."""

from pyspark.sql import DataFrame

from tableferry.catalog.scope import (
    TABLE,
    get_permanent_tables,
    get_user_owned_rows,
    exclude_materialized_views,
)
from tableferry.sources.dictionary import DataDictionary

_CONSTRAINT_KEY = [*TABLE, "constraint_name"]
_OBJECT_AS_CONSTRAINT = (
    "source_id",
    "owner_name AS schema_name",
    "table_name",
    "object_name AS constraint_name",
)
_COMMON_COLUMNS = [*_CONSTRAINT_KEY, "is_deferrable", "is_deferred"]


def checks(dictionary: DataDictionary) -> DataFrame:
    """Return valid check constraints, including those on materialized views."""
    check_constraints = _get_enforced_constraints(
        dictionary,
        "constraint_type = 'C' AND invalid IS NULL",
        "sql_text AS check_text",
    )
    return check_constraints.join(get_permanent_tables(dictionary), TABLE, "left_semi")


def keys(dictionary: DataDictionary) -> DataFrame:
    """Return one row per column of each primary or unique key."""
    tables = exclude_materialized_views(
        get_permanent_tables(dictionary), dictionary, kinds=["mviews"]
    )
    return get_enforced_keys(dictionary).join(tables, TABLE, "left_semi")


def get_enforced_keys(dictionary: DataDictionary) -> DataFrame:
    """Return primary and unique key columns, including those of tables excluded from migration."""
    return (
        _get_enforced_constraints(
            dictionary, "constraint_type IN ('P', 'U')", "constraint_type"
        )
        .join(_get_constraint_columns(dictionary), _CONSTRAINT_KEY)
        .selectExpr(
            *_COMMON_COLUMNS,
            "column_name",
            "ordinal",
            "constraint_type = 'P' AS is_primary",
        )
    )


def foreign_keys(dictionary: DataDictionary) -> DataFrame:
    """Return one row per foreign key column, matched to its referenced column by ordinal."""
    fk_constraints = _get_enforced_constraints(
        dictionary,
        "constraint_type = 'R'",
        "delete_rule",
        "r_owner AS remote_schema",
        "r_constraint_name AS remote_key",
    )
    referenced_columns = dictionary.view("cons_columns").selectExpr(
        "source_id",
        "owner_name AS remote_schema",
        "object_name AS remote_key",
        "ordinal",
        "table_name AS remote_table",
        "column_name AS remote_column",
    )
    remote_fields = ["remote_schema", "remote_table", "remote_column"]
    return (
        fk_constraints.join(_get_constraint_columns(dictionary), _CONSTRAINT_KEY)
        .join(
            referenced_columns, ["source_id", "remote_schema", "remote_key", "ordinal"]
        )
        .select(
            *_COMMON_COLUMNS, "delete_rule", "column_name", "ordinal", *remote_fields
        )
    )


def _get_enforced_constraints(
    dictionary: DataDictionary, condition: str, *extra_exprs: str
) -> DataFrame:
    enforced_filter = f"status = 'ENABLED' AND validated = 'VALIDATED' AND {condition}"
    return get_user_owned_rows(dictionary, "constraints", enforced_filter).selectExpr(
        *_OBJECT_AS_CONSTRAINT,
        "deferrable_flag <=> 'DEFERRABLE' AS is_deferrable",
        "deferred_flag <=> 'DEFERRED' AS is_deferred",
        *extra_exprs,
    )


def _get_constraint_columns(dictionary: DataDictionary) -> DataFrame:
    constraint_columns = dictionary.view("cons_columns")
    return constraint_columns.selectExpr(
        *_OBJECT_AS_CONSTRAINT, "column_name", "ordinal"
    )
