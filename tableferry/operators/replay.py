"""Replay a change log onto a table, with the same result as applying each change in order.

Last-write-wins alone would be wrong: an update to a missing key would create a row, and a duplicate
insert would overwrite the first. However, whether a key exists before a change depends only on the
latest preceding insert or delete, or on the base table if there is none. Replay uses this to
classify every change first, then keeps the latest *applied* change per key.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tableferry.errors import PlanError
from tableferry.functions.sql import literal, quote_identifiers
from tableferry.operators.changes import (
    INVALID_OP,
    ORDER,
    deduplicate_changes,
    require_key,
)
from tableferry.operators.skew import (
    KeyProfile,
    last_preceding_sql,
    with_last_preceding,
    profile_keys,
    with_range_buckets,
)

# Values of ``_outcome``. Idle changes are no-ops: updates and deletes with no matching row.
APPLIED, IDLE, ERROR = "applied", "idle", "error"


def classify_changes(
    changes: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Deduplicate ``changes`` and add ``_outcome``, plus a ``_reason`` for those not applied.

    Only the key columns of ``table`` are read; they must have the same types as in ``changes``.
    Callers that pass the changes' ``profile`` are responsible for pre-filtering a large table.
    """
    require_key(key)
    if profile is None:
        profile = profile_keys(changes, key)
        table = profile.narrow(table)
    existing_keys = table.select(quote_identifiers(key))
    if existing_keys.dtypes != changes.select(quote_identifiers(key)).dtypes:
        raise PlanError("the table and its log have different types in their key")
    flagged = changes.selectExpr(
        "*", "IF(_op IN ('I', 'D'), _op = 'I', NULL) AS _leaves_row"
    )
    if is_hot := profile.is_hot:
        runs = with_range_buckets(
            flagged.filter(is_hot), ["_time", "_seq"], profile.row_count
        )
        with_existence = _mark_row_exists_by_key(
            flagged.filter(f"NOT {is_hot}"), existing_keys, key
        ).unionByName(_mark_row_exists_by_run(runs, existing_keys.filter(is_hot), key))
    else:
        with_existence = _mark_row_exists_by_key(flagged, existing_keys, key)
    reason = f"""CASE
        WHEN _op = 'I' THEN IF(_finds_row, 'duplicate insert', NULL)
        WHEN _op = 'U' THEN IF(_finds_row, NULL, 'missing update')
        WHEN _op = 'D' THEN IF(_finds_row, NULL, 'missing delete')
        WHEN _op = '{INVALID_OP}' THEN 'value does not fit'
        ELSE 'unknown operation' END"""
    outcome = (
        f"IF(_reason IS NULL, '{APPLIED}', IF(_op IN ('U', 'D'), '{IDLE}', '{ERROR}'))"
    )
    with_reason = with_existence.selectExpr(
        *quote_identifiers(changes.columns), f"{reason} AS _reason"
    )
    return with_reason.selectExpr("*", f"{outcome} AS _outcome")


def convert_inserts_to_upserts(classified: DataFrame) -> DataFrame:
    """Turn duplicate inserts into updates, for a table that was copied after its log had begun."""
    is_duplicate = "_reason <=> 'duplicate insert'"
    overrides = {"_op": "'U'", "_outcome": f"'{APPLIED}'", "_reason": "NULL"}
    return classified.withColumns(
        {c: expr(f"IF({is_duplicate}, {v}, {c})") for c, v in overrides.items()}
    )


def applied(classified: DataFrame) -> DataFrame:
    """Return the applied changes without their classification columns."""
    return classified.filter(f"_outcome = '{APPLIED}'").drop("_outcome", "_reason")


def latest_change_per_key(
    applied_changes: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER
) -> DataFrame:
    """Return the latest applied change per key. Hot keys are aggregated before the shuffle."""
    non_key_columns = ", ".join(
        quote_identifiers(name for name in applied_changes.columns if name not in key)
    )
    return (
        applied_changes.groupBy(quote_identifiers(key))
        .agg(
            expr(
                f"max_by(struct({non_key_columns}), struct({', '.join(order)})) AS _last"
            )
        )
        .selectExpr(*quote_identifiers(key), "_last.*")
    )


def classify_and_mark_superseded(
    changes: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    profile: KeyProfile,
    upsert: bool,
) -> DataFrame:
    """Classify changes and set ``_overruled`` if a later change to the key is known to be applied.

    Without hot keys the changes are still sorted by key, so this needs no extra shuffle.
    """
    classified = classify_changes(changes, table, key, profile)
    next_applied = f"""lead(nullif(_outcome = '{APPLIED}', false)) IGNORE NULLS OVER ({_key_window_sql(key)})"""
    is_superseded = "false" if profile.is_hot else f"{next_applied} IS NOT NULL"
    classified = convert_inserts_to_upserts(classified) if upsert else classified
    return classified.selectExpr("*", f"{is_superseded} AS _overruled")


def select_final_applied_changes(
    classified: DataFrame, key: Sequence[str], profile: KeyProfile
) -> DataFrame:
    """Return the latest applied change per key from ``classify_and_mark_superseded`` output."""
    candidates = applied(classified).filter("NOT _overruled").drop("_overruled")
    return latest_change_per_key(candidates, key) if profile.is_hot else candidates


def compact_changes(
    changes: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Compact ``changes`` to the latest applied change for each affected key."""
    require_key(key)
    if profile is None:
        profile = profile_keys(changes, key)
        table = profile.narrow(table)
    return select_final_applied_changes(
        classify_and_mark_superseded(changes, table, key, profile, False), key, profile
    )


def merge(
    table: DataFrame,
    final_changes: DataFrame,
    key: Sequence[str],
    profile: KeyProfile | None = None,
    arrange: Callable[[DataFrame, Sequence[str]], DataFrame] = lambda df, _key: df,
) -> DataFrame:
    """Merge ``final_changes``, which must have at most one row per key, into ``table``.

    Given a ``profile`` of exactly the changed keys, unaffected rows skip the shuffle: all of them
    if the keys can be broadcast, otherwise only those that the key filter rules out.
    ``arrange`` may repartition the changed and shuffled rows.
    """
    columns = quote_identifiers(table.columns)
    join_keys = list(key)
    merged = final_changes.filter("_op <> 'D'").selectExpr(*columns)
    if profile and profile.few_keys is not None:
        unaffected = table.join(profile.few_keys, join_keys, "left_anti")
    else:
        candidates, unaffected = (
            profile.split(table) if profile else (table, table.filter("false"))
        )
        merged = (
            candidates.join(final_changes, join_keys, "left_anti")
            .selectExpr(*columns)
            .union(merged)
        )
    return unaffected.selectExpr(*columns).union(arrange(merged, key))


def replay(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply ``changes`` to ``table``, skipping any that cannot be applied."""
    return merge(table, compact_changes(changes, table, key), key)


def compute_net_changes(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    since: datetime = datetime.min,
) -> DataFrame:
    """Return the net changes after ``since``: ``_op`` and the new row for each changed key.

    ``changes`` must hold every change since the ``table`` snapshot. The result can be applied in
    any order to the table as of ``since``; changes that cancel out are dropped.
    """
    key_columns = quote_identifiers(key)
    columns = quote_identifiers(table.columns)
    row_struct = f"struct({', '.join(columns)})"
    latest_state = f"max_by(struct(IF(_op = 'D', NULL, {row_struct}) AS row), struct({', '.join(ORDER)}))"
    profile = profile_keys(changes, key)
    table = profile.narrow(table)
    return (
        applied(classify_changes(changes, table, key, profile))
        .groupBy(key_columns)
        .agg(
            expr(
                f"{latest_state} FILTER (WHERE _time <= {literal(since)}) AS _earlier"
            ),
            expr(f"{latest_state}.row AS _after"),
        )
        .join(
            table.selectExpr(*key_columns, f"{row_struct} AS _copied"),
            list(key),
            "left",
        )
        .selectExpr(
            *key_columns,
            "IF(_earlier IS NULL, _copied, _earlier.row) AS _before",
            "_after",
        )
        .filter("NOT _before <=> _after")
        .selectExpr(
            "IF(_after IS NULL, 'D', IF(_before IS NULL, 'I', 'U')) AS _op",
            *(
                column if column in key_columns else f"_after.{column}"
                for column in columns
            ),
        )
    )


def _key_window_sql(key: Sequence[str]) -> str:
    return (
        f"PARTITION BY {', '.join(quote_identifiers(key))} ORDER BY {', '.join(ORDER)}"
    )


def _mark_row_exists_by_key(
    changes: DataFrame, existing_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``_finds_row`` and deduplicate the changes, using a single shuffle and sort by key."""
    window = _key_window_sql(key)
    return (
        changes.join(
            existing_keys.selectExpr("*", "true AS _copied"), list(key), "left"
        )
        .selectExpr(
            *quote_identifiers(changes.columns),
            f"nvl({last_preceding_sql('_leaves_row', key, ORDER)}, _copied) AS _finds_row",
            f"lag(_seq) OVER ({window}) = _seq AND lag(_step) OVER ({window}) = _step AS _repeats",
        )
        .filter("_repeats IS NOT TRUE")
        .drop("_repeats")
    )


def _mark_row_exists_by_run(
    runs: DataFrame, existing_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``_mark_row_exists_by_key``, but avoid sending all changes of a hot key to one task."""
    return with_last_preceding(
        deduplicate_changes(runs),
        key=key,
        order=ORDER,
        span=col("_run"),
        value="_leaves_row",
        result="_finds_row",
        initial=existing_keys.selectExpr("*", "true AS _leaves_row"),
    ).drop("_run")
