"""Standalone indexes, which do not back a constraint and must be recreated separately."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog import objects
from tableferry.catalog.scope import TABLE
from tableferry.sources.dictionary import DataDictionary, shared

_INDEX_KEY = [*TABLE, "index_name", "index_owner"]
_OBJECT_AS_INDEX = (
    "source_id",
    "table_owner AS schema_name",
    "table_name",
    "object_name AS index_name",
    "owner_name AS index_owner",
)


@shared
def index_expressions(dictionary: DataDictionary) -> DataFrame:
    """Return one row per index column, with its expression if it has one."""
    common_exprs = (*_OBJECT_AS_INDEX, "ordinal", "column_name AS col_name")
    indexed_columns = dictionary.view("ind_columns").selectExpr(
        *common_exprs, "descend <=> 'DESC' AS is_descending"
    )
    expressions = dictionary.view("ind_expressions").selectExpr(
        *common_exprs, "sql_text AS col_expression"
    )
    detail_columns = [
        "is_unique",
        "ordinal",
        "is_descending",
        "col_name",
        "col_expression",
    ]
    return (
        indexed_columns.join(_get_standalone_indexes(dictionary), _INDEX_KEY)
        .join(expressions, [*_INDEX_KEY, "ordinal", "col_name"], "left")
        .select(*TABLE, "index_name", *detail_columns)
    )


def index_columns(dictionary: DataDictionary) -> DataFrame:
    """Resolve each index column to a plain column name or an expression.

    The source stores a descending column as an expression that consists of its quoted name.
    """
    is_descending_column = (
        r"""(is_descending AND col_expression RLIKE r'\A"[^"]*"\z')"""
    )
    return index_expressions(dictionary).selectExpr(
        *TABLE,
        "index_name",
        "ordinal",
        "is_descending",
        f"col_expression IS NOT NULL AND NOT {is_descending_column} AS is_expression",
        f"""IF({is_descending_column}, replace(col_expression, '"'), nvl(col_expression, col_name))
            AS column_name""",
    )


def indexes(dictionary: DataDictionary) -> DataFrame:
    """Return one row per index.

    ``where_clause`` is always null because the source has no partial indexes.
    """
    return (
        index_expressions(dictionary)
        .selectExpr(
            *TABLE, "index_name", "is_unique", "CAST(NULL AS STRING) AS where_clause"
        )
        .distinct()
    )


def _get_standalone_indexes(dictionary: DataDictionary) -> DataFrame:
    candidates = (
        dictionary.view("indexes")
        .filter("index_type NOT IN ('LOB', 'DOMAIN') AND nvl(dropped, 'NO') = 'NO'")
        .selectExpr(*_OBJECT_AS_INDEX, "uniqueness <=> 'UNIQUE' AS is_unique")
        .join(objects.tables(dictionary), TABLE, "left_semi")
    )
    backs_constraint = expr("""
        i.source_id = c.source_id AND i.schema_name = c.owner_name
        AND i.table_name = c.table_name AND i.index_name = c.index_name
        AND (c.index_owner IS NULL OR c.index_owner = i.index_owner)""")
    constraints = dictionary.view("constraints")
    return candidates.alias("i").join(
        constraints.alias("c"), backs_constraint, "left_anti"
    )
