"""Impact analysis: find the target objects that would break because the plan excludes a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog import code, constraints, objects
from tableferry.catalog.scope import OBJECT_AS_TABLE, TABLE
from tableferry.operators import graphs
from tableferry.operators.lookup import Lookup
from tableferry.plans.dependencies import mentions
from tableferry.runtime import union_all
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.folders import create_scratch_dir

_DEPENDANT_COLUMNS = ["kind", "schema_name", "table_name", "object_name"]


def plan_impact(dictionary: DataDictionary, plan: DataFrame) -> DataFrame:
    """Return one row for each pair of excluded table and dependent object.

    The reason is ``edited`` if an edit excluded the table, or ``unplanned`` if it was never in the
    plan. Views depend on the tables and views they reference as ``"SCHEMA"."NAME"``, triggers on
    their base objects, and foreign keys of migrated tables on the tables they reference.
    ``distance`` is the length of the shortest dependency path to the excluded table.
    """
    scratch_dir = create_scratch_dir(plan.sparkSession, "impact")
    key_exprs = ("source_id", "orig_schema AS schema_name", "orig_table AS table_name")
    migrate_flags = (
        dictionary.view("tables")
        .selectExpr(*OBJECT_AS_TABLE)
        .join(plan.selectExpr(*key_exprs, "migrate").distinct(), TABLE, "left")
        .selectExpr(f"{_node_sql('table_name')} AS node", "migrate")
    )
    table_lookup = Lookup.store(migrate_flags.distinct(), scratch_dir)
    excluded_tables = table_lookup.rows.filter("migrate IS NOT TRUE").selectExpr(
        "struct(node, IF(isnull(migrate), 'unplanned', 'edited') AS reason) AS origin",
        "node",
    )

    views = objects.views(dictionary).selectExpr(
        "*", f"{_node_sql('view_name')} AS node"
    )
    target_nodes = excluded_tables.select("node").union(views.select("node")).distinct()
    edges = mentions(views, target_nodes.selectExpr("node AS target", "node.*"))
    reversed_edges = edges.selectExpr("target AS node", "node AS target")
    dependent_views = graphs.shortest_distances(
        excluded_tables, reversed_edges, scratch_dir
    )

    missing_objects = Lookup.store(
        dependent_views.union(excluded_tables.selectExpr("*", "0 AS distance")),
        scratch_dir,
    )
    triggers = code.triggers(dictionary).selectExpr(
        "'trigger' AS kind",
        *TABLE,
        "trigger_name AS object_name",
        f"{_node_sql('table_name')} AS node",
    )
    foreign_keys = constraints.foreign_keys(dictionary).selectExpr(
        "'foreign key' AS kind",
        *TABLE,
        "constraint_name AS object_name",
        f"{_node_sql('remote_table', 'remote_schema')} AS node",
        f"{_node_sql('table_name')} AS child",
    )
    foreign_keys = table_lookup.select("node AS child", "migrate").join(
        foreign_keys, ["child"]
    )
    trigger_and_fk_impact = (
        missing_objects.join(
            union_all([triggers, foreign_keys.filter("migrate")]), ["node"]
        )
        .filter("kind = 'trigger' OR distance = 0")
        .groupBy("origin", *_DEPENDANT_COLUMNS)
        .agg(expr("min(distance) + 1 AS distance"))
    )
    view_impact = dependent_views.selectExpr(
        "origin", "'view'", "node.schema_name", "node.name", "node.name", "distance"
    )
    return trigger_and_fk_impact.union(view_impact).selectExpr(
        "origin.node.source_id",
        "origin.node.schema_name AS cause_schema",
        "origin.node.name AS cause_table",
        "origin.reason",
        *_DEPENDANT_COLUMNS,
        "distance",
    )


def _node_sql(name_col: str, schema_col: str = "schema_name") -> str:
    return f"struct(source_id, {schema_col} AS schema_name, {name_col} AS name)"
