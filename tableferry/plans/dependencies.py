"""Derive the migration order and grouping of objects from their dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog.scope import SCHEMA_KEY, TABLE
from tableferry.operators import graphs

_VIEW_KEY = [*SCHEMA_KEY, "view_name"]

# Two quoted identifiers joined by a dot. The lookahead lets matches overlap, as in "A"."B"."C".
_QUALIFIED_NAME_PATTERN = r"""r'(?=("[^"]*+"\."[^"]*+"))'"""


def table_load_order(tables: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Return each table's topological load level, so that parent tables load first.

    The level is null if the table is part of a dependency cycle or downstream of one.
    """
    nodes = tables.selectExpr(
        "*", f"{_node_id_sql('schema_name', 'table_name')} AS node"
    )
    edges = foreign_keys.selectExpr(
        "source_id",
        f"{_node_id_sql('schema_name', 'table_name')} AS node",
        f"{_node_id_sql('remote_schema', 'remote_table')} AS target",
    )
    return _with_levels(nodes, _induced_edges(edges, nodes)).selectExpr(
        *TABLE, "degree AS parent_count", "level AS load_level"
    )


def view_build_order(
    views: DataFrame, unbuildable_condition: str = "false"
) -> DataFrame:
    """Return each view's topological build level, so that its dependencies are built first.

    A view depends on the views its definition references as ``"SCHEMA"."VIEW"``. The level is null
    if the view is part of a cycle or downstream of one. Views matching ``unbuildable_condition``
    block their dependents in the same way as a cycle.
    """
    nodes = views.selectExpr("*", f"{_node_id_sql('schema_name', 'view_name')} AS node")
    targets = nodes.selectExpr(*SCHEMA_KEY, "view_name AS name", "node AS target")
    self_loops = nodes.filter(unbuildable_condition).selectExpr(
        "source_id", "node", "node AS target"
    )
    edges = mentions(nodes, targets).filter("node <> target").union(self_loops)
    return _with_levels(nodes, edges).selectExpr(
        *_VIEW_KEY, "degree AS views_read", "level AS build_level"
    )


def mentions(views: DataFrame, targets: DataFrame) -> DataFrame:
    """Return an edge from each view's ``node`` to each ``target`` its ``definition`` references.

    Targets are matched by their quoted ``schema_name`` and ``name``. Qualified names are extracted
    and used as a join key, which avoids scanning every definition once per target.
    """
    references = views.selectExpr(
        "source_id",
        "node",
        f"explode(array_distinct(regexp_extract_all(definition, {_QUALIFIED_NAME_PATTERN}))) AS mention",
    )
    qualified_targets = targets.selectExpr(
        "source_id",
        "target",
        """concat('"', schema_name, '"."', name, '"') AS spelling""",
        f"regexp_extract(spelling, {_QUALIFIED_NAME_PATTERN}) AS mention",
    )
    matches = references.join(qualified_targets, ["source_id", "mention"])
    # Identifiers containing a quote match only partially, so verify them against the definition.
    verified_matches = (
        matches.filter("mention <> spelling")
        .join(views, ["source_id", "node"])
        .filter("contains(definition, spelling)")
    )
    exact_matches = matches.filter("mention = spelling")
    return exact_matches.select(graphs.EDGE).union(verified_matches.select(graphs.EDGE))


def schema_groups(schemas: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Group schemas into foreign-key connected components, each named after its first member."""
    nodes = schemas.selectExpr("*", "schema_name AS node")
    edges = foreign_keys.selectExpr(
        "source_id", "schema_name AS node", "remote_schema AS target"
    )
    components = graphs.label_components(_induced_edges(edges, nodes))
    return nodes.join(components, ["source_id", "node"], "left").selectExpr(
        *SCHEMA_KEY, "nvl(component, node) AS group_name", "nvl(size, 1) AS group_size"
    )


def _node_id_sql(schema_col: str, name_col: str) -> str:
    return f"to_json(array({schema_col}, {name_col}))"


def _induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    targets = nodes.selectExpr("source_id", "node AS target")
    return (
        edges.filter("node <> target")
        .distinct()
        .join(nodes, ["source_id", "node"], "left_semi")
        .join(targets, ["source_id", "target"], "left_semi")
        .select(graphs.EDGE)
    )


def _with_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return nodes.join(
        graphs.compute_levels(edges), ["source_id", "node"], "left"
    ).withColumns(
        {
            "level": expr("IF(degree IS NULL, 0, level)"),
            "degree": expr("nvl(degree, 0)"),
        }
    )
