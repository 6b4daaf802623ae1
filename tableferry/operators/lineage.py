"""Track rows across primary key changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.functions.sql import quote_identifiers
from tableferry.operators.chains import resolve_chain_ends
from tableferry.operators.skew import with_last_preceding, with_range_buckets
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir


def key_lineage(
    table: DataFrame, events: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each row's key with its ``last_key`` struct, ``move_count`` and ``is_deleted``.

    An exit event is a key update (move) or a delete. A row's next exit event depends only on its
    current key and when it acquired that key. These events therefore form chains shared by all
    affected rows, and each row only needs the end of the chain that starts at its first exit event.
    """
    scratch = create_scratch_dir(table.sparkSession, "key-lineage")
    stored = write_to_new_dir(_key_exit_events(events, key_cols), scratch)
    exit_events = stored.read()
    chain_ends = resolve_chain_ends(
        _link_key_moves(
            with_range_buckets(exit_events, ["_time", "_seq"], stored.row_count)
        ),
        scratch,
    )
    first_exits = exit_events.groupBy("old_key").agg(
        expr("min_by(_seq, struct(_time, _seq)) AS node")
    )
    final_states = first_exits.join(chain_ends.rows, "node").selectExpr(
        "old_key.*", "weight AS _moves", "payload AS _end"
    )
    quoted_keys = quote_identifiers(key_cols)
    return (
        table.select(quoted_keys)
        .join(final_states, list(key_cols), "left")
        .selectExpr(
            *quoted_keys,
            f"nvl(_end.last_key, struct({', '.join(quoted_keys)})) AS last_key",
            "nvl(_moves, 0) AS move_count",
            "_end.is_delete IS TRUE AS is_deleted",
        )
    )


def _key_exit_events(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    quoted_keys = quote_identifiers(key_cols)
    has_old = " AND ".join(f"_old.{name} IS NOT NULL" for name in quoted_keys)
    has_new = " AND ".join(f"{name} IS NOT NULL" for name in quoted_keys)
    key_changed = " OR ".join(f"_old.{name} <> {name}" for name in quoted_keys)
    return (
        events.filter(
            f"{has_old} AND (_op = 'DELETE' OR _op = 'UPDATE' AND {has_new} AND ({key_changed}))"
        )
        .selectExpr(
            "_seq",
            "_time",
            "_op = 'DELETE' AS is_delete",
            f"struct({', '.join(f'_old.{name} AS {name}' for name in quoted_keys)}) AS old_key",
            f"struct({', '.join(quoted_keys)}) AS new_key",
        )
        .distinct()
    )


def _link_key_moves(exit_events: DataFrame) -> DataFrame:
    """Link each key update to the next exit event on its new key, scanning newest to oldest."""
    reverse_order = (
        "TIMESTAMP_NTZ '1970-01-01' - _time AS time_left",
        "~_seq AS seq_left",
    )
    old_key_events = exit_events.selectExpr(
        "*", *reverse_order, "old_key AS place", "_seq AS exit"
    )
    new_key_events = exit_events.filter("NOT is_delete").selectExpr(
        "*", *reverse_order, "new_key AS place", "NULL AS exit"
    )
    linked_events = with_last_preceding(
        old_key_events.unionByName(new_key_events),
        key=["place"],
        order=["time_left", "seq_left"],
        span=expr("-_run"),
        value="exit",
        result="next_exit",
    )
    return linked_events.filter("is_delete OR exit IS NULL").selectExpr(
        "_seq AS node",
        "IF(is_delete, NULL, next_exit) AS next",
        "IF(is_delete, 0L, 1L) AS weight",
        "struct(place AS last_key, is_delete) AS payload",
    )
