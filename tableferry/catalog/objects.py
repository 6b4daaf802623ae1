"""Schemas, tables, columns, views, sequences and storage segments."""

from pyspark.sql import DataFrame

from tableferry.catalog.scope import (
    COLUMN_KEY,
    OBJECT_AS_TABLE,
    TABLE,
    get_permanent_tables,
    get_user_owned_rows,
    exclude_materialized_views,
)
from tableferry.sources.dictionary import DataDictionary, shared


def schemas(dictionary: DataDictionary) -> DataFrame:
    """Return user schemas, including empty ones."""
    users = get_user_owned_rows(dictionary, "users")
    return users.selectExpr("source_id", "owner_name AS schema_name").distinct()


@shared
def tables(dictionary: DataDictionary) -> DataFrame:
    """Return the regular tables in scope for migration."""
    return exclude_materialized_views(get_permanent_tables(dictionary), dictionary)


def table_comments(dictionary: DataDictionary) -> DataFrame:
    """Return the comment rows for ``tables``. The comment text may be null."""
    comments = dictionary.view("tab_comments").selectExpr(
        *OBJECT_AS_TABLE, "comment_text AS table_comment"
    )
    return comments.join(tables(dictionary), TABLE, "left_semi")


@shared
def columns(dictionary: DataDictionary) -> DataFrame:
    """Return user table and view columns. Types with an owner are qualified as ``OWNER.TYPE``."""
    user_views = get_user_owned_rows(dictionary, "views").selectExpr(*OBJECT_AS_TABLE)
    relations = exclude_materialized_views(
        get_permanent_tables(dictionary).union(user_views), dictionary
    )
    return get_all_columns(dictionary).join(relations, TABLE, "left_semi")


def get_all_columns(dictionary: DataDictionary) -> DataFrame:
    """Return all columns, including those of objects excluded from migration."""
    return dictionary.view("tab_columns").selectExpr(
        *OBJECT_AS_TABLE,
        "column_name",
        "ordinal",
        "nvl(concat(data_type_owner, '.', nvl(data_type, '')), data_type) AS type_name",
        "char_len",
        "data_precision",
        "data_scale",
        "nullable_flag <=> 'Y' AS nullable",
        "sql_text AS default_value",
    )


def column_comments(dictionary: DataDictionary) -> DataFrame:
    """Return the comment rows for ``columns``. The comment text may be null."""
    comments = dictionary.view("col_comments").selectExpr(
        *OBJECT_AS_TABLE, "column_name", "comment_text AS column_comment"
    )
    return comments.join(columns(dictionary), COLUMN_KEY, "left_semi")


def views(dictionary: DataDictionary) -> DataFrame:
    """Return user views with their full definitions."""
    return get_user_owned_rows(dictionary, "views").selectExpr(
        "source_id",
        "owner_name AS schema_name",
        "object_name AS view_name",
        "sql_text AS definition",
    )


def sequences(dictionary: DataDictionary, view: str = "sequences") -> DataFrame:
    """Return user sequences as of planning, or as of catch-up with ``view='sequences_now'``."""
    return get_user_owned_rows(dictionary, view).selectExpr(
        "source_id",
        "owner_name AS schema_name",
        "object_name AS sequence_name",
        "min_value",
        "max_value",
        "increment_by",
        "cycle_flag <=> 'Y' AS cyclical",
        "cache_size",
        "last_number",
    )


def segments(dictionary: DataDictionary) -> DataFrame:
    """Return the storage usage of user objects, one row per segment."""
    return get_user_owned_rows(dictionary, "segments").selectExpr(
        "source_id",
        "owner_name AS schema_name",
        "object_name AS segment_name",
        "segment_type",
        "size_bytes",
    )
