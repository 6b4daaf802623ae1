"""Connected components of a graph of any size, computed by joins over materialized tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.operators.lookup import Lookup
from tableferry.storage.folders import Folder
from tableferry.storage.parquet import write_to_new_dir


def connected_components(edges: DataFrame, folder: Folder) -> Lookup:
    """Label each ``node`` of the undirected edges (``node``, ``target``) with a ``root``.

    The root is an arbitrary member of the node's component, the same for all its members. Nodes may
    be of any orderable type, but must not be null. Self-loops are ignored.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration labels every node
    with its minimum-hash neighbour under a new seed, then merges nodes with the same label. This
    halves even a path graph, so the number of iterations is logarithmic.
    """
    remaining = write_to_new_dir(
        edges.select("node", "target").filter("node <> target"), folder
    )
    label_maps = []
    while remaining.row_count or not label_maps:
        with remaining.folder:
            edges = remaining.read()
            label_maps.append(
                Lookup.store(_min_hash_neighbours(edges, seed=len(label_maps)), folder)
            )
            remaining = write_to_new_dir(_merged(edges, label_maps[-1]), folder)
    remaining.folder.remove()
    roots = label_maps.pop()
    for label_map in reversed(label_maps):
        with roots.written.folder, label_map.written.folder:
            final_labels = roots.select("node AS root", "root AS final")
            labelled = final_labels.join(label_map.rows, ["root"], "left")
            roots = Lookup.store(
                labelled.selectExpr("node", "nvl(final, root) AS root"), folder
            )
    return roots


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = "array(node, target)"
    neighbours = edges.selectExpr(
        f"explode({endpoints}) AS end", f"{endpoints} AS ends"
    ).selectExpr("end AS node", "explode(ends) AS neighbour")
    return neighbours.groupBy("node").agg(
        expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS root")
    )


def _merged(edges: DataFrame, labels: Lookup) -> DataFrame:
    for endpoint in ("node", "target"):
        edges = labels.select(f"node AS {endpoint}", f"root AS {endpoint}_root").join(
            edges, [endpoint]
        )
    return (
        edges.filter("node_root <> target_root")
        .selectExpr(
            "least(node_root, target_root) AS node",
            "greatest(node_root, target_root) AS target",
        )
        .distinct()
    )
