"""Dependency levels, distances and connected components of one graph per source database.

Edges are distinct rows of ``source_id``, ``node`` and ``target``. All graphs are processed together
by joins over materialized intermediate tables, so one source's graph may be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tableferry.operators.chains import resolve_chain_ends
from tableferry.operators.components import connected_components
from tableferry.operators.lookup import Lookup
from tableferry.runtime import union_all
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

EDGE = ["source_id", "node", "target"]
# Compact a search's partial results into one table once there are more than this many.
MAX_PARTS = 16


def compute_levels(edges: DataFrame) -> DataFrame:
    """Return the out-degree (``degree``) and longest path length (``level``) of each non-sink node.

    ``level`` is null for a node from which a cycle can be reached.
    """
    scratch = create_scratch_dir(edges.sparkSession, "graph")
    levels = _longest_paths(
        write_to_new_dir(_qualify_nodes(edges), scratch).read(), scratch
    )
    return levels.selectExpr("node.source_id", "node.name AS node", "degree", "level")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each edge endpoint with its component's smallest node (``component``) and ``size``."""
    scratch = create_scratch_dir(edges.sparkSession, "graph")
    members = connected_components(_qualify_nodes(edges), scratch).rows
    summaries = members.groupBy("root").agg(
        expr("min(node.name) AS component"), expr("count(*) AS size")
    )
    labelled = Lookup.store(summaries, scratch).join(members, ["root"])
    return labelled.selectExpr(
        "node.source_id", "node.name AS node", "component", "size"
    )


def shortest_distances(
    start_nodes: DataFrame, edges: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to each ``node`` one or more hops away.

    ``start_nodes`` maps each origin to its start node. Uses breadth-first search with path
    doubling: the edges are replaced by walks of twice the length as long as that adds no rows.
    Long chains therefore need few iterations, and hub nodes never cause a join explosion.
    """
    walks = Lookup.store(edges.select("node", "target").distinct(), scratch)
    stride = 1
    depth = 0
    frontier = start_nodes.selectExpr("origin", "node", "0 AS distance")
    visited = [frontier.limit(0)]
    while True:
        reached = (
            walks.join(frontier, ["node"])
            .groupBy("origin", col("target").alias("node"))
            .agg(expr(f"min(distance) + {stride} AS distance"))
        )
        discovered = write_to_new_dir(
            reached.join(union_all(visited), ["origin", "node"], "left_anti"), scratch
        )
        if not discovered.row_count:
            return union_all(visited)
        visited = [*visited, discovered.read()]
        depth = depth + stride
        if len(visited) > MAX_PARTS:
            visited = [write_to_new_dir(union_all(visited), scratch).read()]
        if depth == 2 * stride and _count_two_hop_walks(walks.rows) <= walks.row_count:
            doubled = walks.select("node AS target", "target AS end").join(
                walks.rows, ["target"]
            )
            walks = Lookup.store(
                doubled.selectExpr("node", "end AS target").distinct(), scratch
            )
            stride *= 2
        frontier = union_all(visited).filter(f"distance > {depth - stride}")


def _count_two_hop_walks(walks: DataFrame) -> float:
    endpoints = walks.selectExpr(
        "stack(2, node, true, target, false) AS (middle, leaves)"
    )
    pair_count = expr("double(count_if(leaves)) * count_if(NOT leaves) AS pairs")
    return (
        endpoints.groupBy("middle").agg(pair_count).agg(F.sum("pairs")).first()[0] or 0
    )


def _qualify_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "struct(source_id, node AS name) AS node",
        "struct(source_id, target AS name) AS target",
    )


def _longest_paths(edges: DataFrame, scratch: Folder) -> DataFrame:
    """Compute longest paths by policy iteration (Howard, 1960).

    Each node selects one outgoing edge. ``resolve_chain_ends`` measures the resulting paths, then
    every node with a deeper target switches to it. On convergence, the paths are the longest ones.
    Unlike a level-by-level topological sort, this does not need one iteration per edge of a chain.
    """
    targets = edges.selectExpr("target AS node").distinct()
    policy = (
        edges.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("max(target) AS next"))
    )
    while True:
        links = policy.selectExpr(
            "node", "next", "IF(isnull(next), 0d, 1d) AS weight", "0 AS payload"
        )
        chain_ends = resolve_chain_ends(links, scratch)
        depths = chain_ends.select(
            "node", "IF(endless, double('Infinity'), weight) AS depth"
        )
        best_targets = (
            depths.select("node AS target", "depth")
            .join(edges, ["target"])
            .groupBy("node")
            .agg(expr("max(struct(depth, target)) AS best"), expr("count(*) AS degree"))
        )
        compared = depths.join(policy, ["node"], skewed=False).join(
            best_targets, "node", "left"
        )
        state = write_to_new_dir(
            compared, scratch, switches=expr("count_if(best.depth + 1 > depth)")
        )
        if not state.metrics["switches"]:
            non_sinks = state.read().filter("degree > 0")
            return non_sinks.selectExpr(
                "node", "degree", "try_cast(depth AS INT) AS level"
            )
        policy = state.read().selectExpr(
            "node", "IF(best.depth + 1 > depth, best.target, next) AS next"
        )
