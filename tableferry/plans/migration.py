"""Build the migration plan by applying user edits to the translated catalog.

Edits are stored separately and applied through joins, so the plan can be rebuilt from a fresh data
dictionary at any time without losing manual changes. Edits identify objects by their target names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tableferry.catalog import constraints, objects
from tableferry.catalog.scope import COLUMN_KEY, TABLE, filter_by_schemas
from tableferry.functions.expressions import translate_expression
from tableferry.functions.types import FALLBACK_TYPE, map_column_type, spark_type
from tableferry.plans.translation import COLUMN_NAMES, SOURCE_TABLE, with_folded_names
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.folders import Folder
from tableferry.storage.tables import Table

EDITS_SCHEMA = """edit_id bigint, source_id bigint, schema_name string, object_name string,
    column_name string, setting string, old_text string, new_text string"""


def plan_columns(
    dictionary: DataDictionary,
    edits: DataFrame | None = None,
    only_schemas: Sequence[str] | None = None,
    geometry_type: str = FALLBACK_TYPE,
) -> DataFrame:
    """Return one row per column of the tables to migrate, using each setting's latest valid edit."""
    primary_keys = (
        constraints.keys(dictionary)
        .filter("is_primary")
        .select(*COLUMN_KEY, "is_primary")
    )
    catalog_columns = (
        filter_by_schemas(objects.columns(dictionary), only_schemas)
        .join(objects.tables(dictionary), TABLE, "left_semi")
        .join(primary_keys.distinct(), COLUMN_KEY, "left")
    )
    plan = with_folded_names(catalog_columns).withColumns(
        {
            "target_type": map_column_type(geometry_type)["target_type"],
            "default_value": translate_expression("default_value"),
            "is_pkey": expr("is_primary IS NOT NULL"),
            "migrate": lit(True),
            "column_options": expr("CAST(NULL AS STRING)"),
        }
    )
    if edits is not None:
        plan = _apply_edits(plan, edits)
    settings = [
        "target_type",
        "nullable",
        "default_value",
        "is_pkey",
        "migrate",
        "column_options",
    ]
    return plan.withColumn("spark_type", spark_type()).selectExpr(
        *COLUMN_NAMES, "ordinal", *settings, "type_name AS orig_type", "spark_type"
    )


def store_plan(columns: DataFrame, folder: Folder) -> DataFrame:
    """Write the plan to the ``columns`` and ``tables`` tables, and return the stored columns."""
    stored_columns = Table(folder / "columns").replace(columns)
    tables = stored_columns.groupBy(
        *SOURCE_TABLE, "schema_name", "table_name", "migrate"
    ).agg(expr("count(*) AS column_count"), expr("bool_or(is_pkey) AS has_primary_key"))
    Table(folder / "tables").replace(tables)
    return stored_columns


def _apply_edits(plan: DataFrame, edits: DataFrame) -> DataFrame:
    edits = edits.withColumnRenamed("object_name", "table_name")
    latest_sql = "max_by(new_text, edit_id) FILTER (WHERE {}) AS {}"
    is_migrate_edit = "setting = 'migrate' AND new_text IN ('true', 'false')"
    table_edits = (
        edits.filter(is_migrate_edit)
        .groupBy(*TABLE)
        .agg(expr(latest_sql.format("true", "switch")))
    )
    column_edits = (
        edits.filter("setting IN ('type_name', 'options')")
        .groupBy(*COLUMN_KEY)
        .agg(
            expr(
                latest_sql.format(
                    "setting = 'type_name' AND new_text IS NOT NULL", "new_type"
                )
            ),
            expr(latest_sql.format("setting = 'options'", "new_options")),
        )
    )
    return (
        plan.join(table_edits, TABLE, "left")
        .join(column_edits, COLUMN_KEY, "left")
        .withColumns(
            {
                "migrate": expr("NOT switch <=> 'false'"),
                "target_type": expr("nvl(new_type, target_type)"),
                "column_options": expr("new_options"),
            }
        )
    )
