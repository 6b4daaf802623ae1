"""Translate catalog identifiers, data types and SQL expressions to the target dialect."""

from pyspark.sql import DataFrame

from tableferry.catalog.scope import SCHEMA_KEY
from tableferry.functions.expressions import translate_expression
from tableferry.functions.names import folded_name
from tableferry.functions.types import FALLBACK_TYPE, map_column_type, spark_type
from tableferry.runtime import union_all

# Maps each case-folded name column to the column that preserves the source identifier.
ORIGINAL_NAMES = {
    "schema_name": "orig_schema",
    "table_name": "orig_table",
    "column_name": "orig_column",
    "sequence_name": "orig_sequence",
}
SOURCE_TABLE = ["source_id", "orig_schema", "orig_table"]
COLUMN_NAMES = [
    *SOURCE_TABLE,
    "orig_column",
    "schema_name",
    "table_name",
    "column_name",
]


def with_folded_names(df: DataFrame) -> DataFrame:
    """Case-fold the name columns present in ``df``, keeping source identifiers as ``orig_*``."""
    renames = {
        name: orig for name, orig in ORIGINAL_NAMES.items() if name in df.columns
    }
    folded_columns = {name: folded_name(orig) for name, orig in renames.items()}
    return df.withColumnsRenamed(renames).withColumns(folded_columns)


def translate_names(columns: DataFrame) -> DataFrame:
    """Case-fold catalog column identifiers and flag name collisions without resolving them."""
    colliding_tables = (
        with_folded_names(
            columns.select("source_id", "schema_name", "table_name").distinct()
        )
        .selectExpr(
            *SOURCE_TABLE,
            "count(*) OVER (PARTITION BY source_id, schema_name, table_name) > 1 AS collides",
        )
        .filter("collides")
    )
    partition_cols = ", ".join([*SOURCE_TABLE, "column_name"])
    return (
        with_folded_names(columns)
        .join(colliding_tables, SOURCE_TABLE, "left")
        .selectExpr(
            *COLUMN_NAMES,
            "collides IS NOT NULL AS table_collides",
            f"count(*) OVER (PARTITION BY {partition_cols}) > 1 AS column_collides",
        )
    )


def translate_types(
    columns: DataFrame, geometry_type: str = FALLBACK_TYPE
) -> DataFrame:
    """Add ``target_type``, ``is_fallback`` and ``spark_type`` to catalog columns.

    Pass the target's geometry type if it has a spatial extension.
    """
    return (
        columns.withColumn("mapped", map_column_type(geometry_type))
        .selectExpr("* EXCEPT (mapped)", "mapped.*")
        .withColumn("spark_type", spark_type())
    )


def translate_expressions(
    columns: DataFrame, checks: DataFrame, views: DataFrame
) -> DataFrame:
    """Translate column defaults, check conditions and view definitions to the target dialect."""
    sources = {
        "default": (columns, "table_name", "column_name", "default_value"),
        "check": (checks, "table_name", "constraint_name", "check_text"),
        "view": (views, "view_name", "view_name", "definition"),
    }
    expressions = union_all(
        df.filter(f"{text_col} IS NOT NULL").selectExpr(
            *SCHEMA_KEY,
            f"'{kind}' AS kind",
            f"{object_col} AS object_name",
            f"{item_col} AS item_name",
            f"{text_col} AS source_text",
        )
        for kind, (df, object_col, item_col, text_col) in sources.items()
    )
    return expressions.withColumn(
        "translated", translate_expression("source_text")
    ).drop("source_text")
