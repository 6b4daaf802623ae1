"""Resolve linked chains to their terminal nodes by pointer jumping, in O(log length) passes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tableferry.operators.lookup import Lookup
from tableferry.storage.folders import Folder


def resolve_chain_ends(links: DataFrame, scratch_dir: Folder) -> Lookup:
    """Resolve each chain, given one row per ``node`` with ``next``, ``weight`` and ``payload``.

    ``next`` is another node, or null at the end of a chain. In the result, ``weight`` is the sum
    along the chain and ``payload`` comes from its terminal node. ``endless`` flags chains that lead
    into a cycle, whose ``weight`` and ``payload`` are undefined.

    Each pass points every node at its successor's successor, doubling the distance covered. If a
    pass resolves no chain, all remaining chains must lead into cycles.
    """
    state = _store(links, scratch_dir)
    while unresolved_count := state.written.metrics["open"]:
        previous_state = state
        state = _store(_jump_pointers(state), scratch_dir)
        previous_state.written.folder.remove()
        if state.written.metrics["open"] == unresolved_count:
            break
    return state.select("node", "weight", "payload", "next IS NOT NULL AS endless")


def _store(links: DataFrame, scratch_dir: Folder) -> Lookup:
    links = links.select("node", "next", "weight", "payload")
    return Lookup.store(links, scratch_dir, open=count("next"))


def _jump_pointers(links: Lookup) -> DataFrame:
    successors = links.select("node AS next", "struct(next, weight, payload) AS ahead")
    advanced_df = successors.join(
        links.rows.filter("next IS NOT NULL"), ["next"]
    ).selectExpr(
        "node", "ahead.next", "weight + ahead.weight AS weight", "ahead.payload"
    )
    # Without rebalancing, every pass would double the number of files.
    return (
        links.rows.filter("next IS NULL")
        .unionByName(advanced_df)
        .hint("rebalance", "node")
    )
