"""Recreate the source's views over the migrated tables.

Tables and views are registered as session-scoped temporary views, under a single identifier made of
the case-folded schema and object names: ``SELECT * FROM `ledger.v_totals```. No shared metastore is
modified. The definitions are stored in the target, so ``open_views`` can register them in any later
session.
"""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.errors import OBJECT_ERRORS, summarize_error
from tableferry.functions.expressions import (
    extract_referenced_relations,
    to_spark_sql,
    translate_expression,
)
from tableferry.functions.names import folded_name
from tableferry.functions.sql import quote_identifier
from tableferry.plans.tables import TableName
from tableferry.plans.views import plan_views, split_left_join
from tableferry.runtime import report_frame
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir
from tableferry.workflows.target import Target, replace_rows_by_key

_NAME_COLUMNS = ["schema_name", "object_name"]
_NAME_SCHEMA = "schema_name string, object_name string"

# The one-row table that the source's queries select constants from.
_DUAL, _DUAL_QUERY = "dual", "SELECT 'X' AS dummy"


def get_temp_view_name(name: TableName) -> str:
    """Return the quoted identifier used to query a migrated table or view."""
    return quote_identifier(".".join(name))


def recreate_views(
    views_df: DataFrame, tables: Mapping[TableName, DataFrame], target: Target
) -> dict[TableName, DataFrame]:
    """Register ``tables`` and one source's catalog or planned views, and return the created views.

    Views are resolved in dependency order: each iteration tries those that reference a relation
    added by the previous one. A view is therefore created right after its last dependency, and
    definitions unrelated to the migrated tables are never collected to the driver. Views that are
    not created are written to the failure log.
    """
    spark, created, errors = target.spark, {}, {}
    available = ChainMap(created, tables)
    with create_scratch_dir(spark, "views") as scratch:
        definitions_df = write_to_new_dir(
            _translate_definitions(views_df), scratch
        ).read()
        new_names, extra_condition = (
            list(tables),
            f"array_contains(mentions.object_name, '{_DUAL}')",
        )
        while new_names or extra_condition:
            candidates, new_names, extra_condition = (
                _iter_dependent_views(definitions_df, new_names, extra_condition),
                [],
                None,
            )
            for view in candidates:
                if (name := (view.schema_name, view.object_name)) not in available:
                    try:
                        created[name] = _analyze_view_query(spark, view, available)
                        new_names.append(name)
                    except OBJECT_ERRORS as error:
                        errors[name] = summarize_error(error)
        target.log_failure_rows(
            _build_view_failures(definitions_df, errors | dict.fromkeys(created))
        )
        creation_order = ((*name, position) for position, name in enumerate(created))
        created_df = definitions_df.join(
            report_frame(spark, creation_order, f"{_NAME_SCHEMA}, position int"),
            _NAME_COLUMNS,
        )
        replace_rows_by_key(
            target.views,
            created_df.drop("defect"),
            definitions_df.select(_NAME_COLUMNS),
        )
    _register_temp_views(available)
    return created


def open_views(
    target: Target, tables: Mapping[TableName, DataFrame]
) -> dict[TableName, DataFrame]:
    """Register ``tables`` and the views stored in the target, and return the views.

    Views whose dependencies are now missing or incompatible are skipped.
    """
    views = {}
    available = ChainMap(views, tables)
    for view in target.views.read().orderBy("position").toLocalIterator():
        with suppress(*OBJECT_ERRORS):
            views[view.schema_name, view.object_name] = _analyze_view_query(
                target.spark, view, available
            )
    _register_temp_views(available)
    return views


def _register_temp_views(relations: Mapping[TableName, DataFrame]) -> None:
    for name, df in relations.items():
        df.createOrReplaceTempView(get_temp_view_name(name))


def _translate_definitions(views_df: DataFrame) -> DataFrame:
    """Translate view definitions, extract references, and flag name collisions and missing SQL."""
    defect_expr = """CASE
        WHEN count(*) OVER (PARTITION BY schema_name, object_name) > 1
            THEN 'several views fold to this name'
        WHEN text IS NULL THEN 'the dictionary holds no definition' END AS defect"""
    planned_df = views_df if "split_join" in views_df.columns else plan_views(views_df)
    return (
        planned_df.select(
            folded_name("schema_name").alias("schema_name"),
            folded_name("view_name").alias("object_name"),
            translate_expression("definition").alias("text"),
            "split_join",
        )
        .selectExpr("*", defect_expr)
        .withColumn("mentions", extract_referenced_relations("text", "schema_name"))
    )


def _iter_dependent_views(
    definitions_df: DataFrame, names: Iterable[TableName], extra_condition: str | None
) -> Iterator[Row]:
    """Iterate over valid views that reference one of ``names`` or match ``extra_condition``.

    Rows are fetched one partition at a time.
    """
    valid_df = definitions_df.filter("defect IS NULL")
    dependents_df = (
        valid_df.selectExpr(
            "struct(schema_name, object_name) AS reader", "inline(mentions)"
        )
        .join(
            report_frame(definitions_df.sparkSession, names, _NAME_SCHEMA),
            _NAME_COLUMNS,
            "left_semi",
        )
        .select("reader.*")
        .union(valid_df.filter(extra_condition or "false").select(_NAME_COLUMNS))
    )
    return valid_df.join(dependents_df, _NAME_COLUMNS, "left_semi").toLocalIterator()


def _analyze_view_query(
    spark: SparkSession, view: Row, available: Mapping[TableName, DataFrame]
) -> DataFrame:
    """Analyze a view definition as a subquery, so that non-query statements are rejected.

    Each dependency becomes a CTE under its unqualified name, matching how the source resolves it in
    the view's schema. A relation from another schema keeps its qualified name only on a collision.
    """
    dependencies = (name for name in map(tuple, view.mentions) if name in available)
    aliases = {}
    input_dfs = {}
    ctes = {_DUAL: _DUAL_QUERY}
    for index, name in enumerate(
        sorted(dependencies, key=lambda name: name[0] != view.schema_name)
    ):
        aliases[name] = ".".join(name) if name[1] in aliases.values() else name[1]
        input_dfs[f"input_{index}"] = available[name]
        ctes[aliases[name]] = f"SELECT * FROM {{input_{index}}}"
    cte_sql = ", ".join(
        f"{_escape_format_braces(quote_identifier(alias))} AS ({sql})"
        for alias, sql in ctes.items()
    )
    view_sql = split_left_join(view.text) if view.split_join else view.text
    body = _escape_format_braces(
        to_spark_sql(view_sql, lambda *name: aliases.get(name))
    )
    statement = f"WITH {cte_sql} SELECT * FROM ({body})"
    view_df = (
        spark.sql(statement, **input_dfs)
        if input_dfs
        else spark.sql(statement.format())
    )
    # The optimizer folds constants, so a view that could never be read fails early here.
    view_df._jdf.queryExecution().assertOptimized()
    return view_df


def _escape_format_braces(sql: str) -> str:
    """Escape braces for the formatter that ``spark.sql`` uses to substitute DataFrames."""
    return sql.replace("{", "{{").replace("}", "}}")


def _build_view_failures(
    definitions_df: DataFrame, outcomes: Mapping[TableName, str | None]
) -> DataFrame:
    """Build failure log rows for all views that were not created.

    ``outcomes`` maps each attempted view to its error, or to ``None`` on success.
    """
    rows = ((*name, error, error is None) for name, error in outcomes.items())
    attempted_df = report_frame(
        definitions_df.sparkSession, rows, f"{_NAME_SCHEMA}, error string, done boolean"
    )
    return (
        definitions_df.join(attempted_df, _NAME_COLUMNS, "left")
        .filter("done IS NOT TRUE")
        .selectExpr(
            "'create view' AS operation",
            *_NAME_COLUMNS,
            "coalesce(defect, error, 'nothing that it reads has been migrated') AS error_message",
            "text AS failed_sql",
        )
    )
