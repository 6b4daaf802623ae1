"""Privileges on user tables granted between non-system users and roles."""

from pyspark.sql import DataFrame

from tableferry.catalog import objects
from tableferry.catalog.scope import (
    OBJECT_AS_TABLE,
    TABLE,
    is_user_schema,
    get_permanent_tables,
    get_user_owned_rows,
    exclude_materialized_views,
)
from tableferry.operators.skew import skew_join
from tableferry.sources.dictionary import DataDictionary


def table_privs(dictionary: DataDictionary) -> DataFrame:
    """Return table-level grants, treating a null ``dropped`` flag as not dropped."""
    tables = get_permanent_tables(dictionary, not_dropped="nvl(dropped, 'NO') = 'NO'")
    grants = _read_grants(dictionary, "tab_privs")
    return skew_join(
        grants, exclude_materialized_views(tables, dictionary), TABLE, "left_semi"
    )


def column_privs(dictionary: DataDictionary) -> DataFrame:
    """Return column-level grants."""
    grants = _read_grants(dictionary, "col_privs", "column_name")
    return skew_join(grants, objects.tables(dictionary), TABLE, "left_semi")


def _read_grants(dictionary: DataDictionary, view: str, *extra_exprs: str) -> DataFrame:
    user_filter = f"{is_user_schema('grantor')} AND {is_user_schema('grantee')}"
    return get_user_owned_rows(dictionary, view, user_filter).selectExpr(
        *OBJECT_AS_TABLE,
        *extra_exprs,
        "privilege",
        "grantor",
        "grantee",
        "grantable <=> 'YES' AS is_grantable",
    )
