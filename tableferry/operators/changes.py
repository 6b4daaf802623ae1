"""The change data capture (CDC) log format, and conversion of row events to log rows.

A change log has the table's columns, holding the row's full after-image, plus four metadata
columns. Their underscore prefix avoids collisions with normalized source column names:

``_op``    ``I``, ``U`` or ``D``; a ``D`` row holds only the key
``_time``  time of the change, according to the source's clock
``_seq``   sequence number, used to break timestamp ties and detect duplicate deliveries
``_step``  0, or 1 for the second row of a primary key update

Row events have a similar schema, but ``_op`` is the SQL operation name, there is no ``_step``, and
the ``_old`` struct holds the key before the change.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import PlanError
from tableferry.functions.sql import literal, quote_identifier

LOG_METADATA_SCHEMA = "_op string, _time timestamp_ntz, _seq bigint, _step int"
LOG_COLUMNS = ["_op", "_time", "_seq", "_step"]
# The order in which changes are applied.
ORDER = ["_time", "_seq", "_step"]
# The ``_op`` of an insert or update whose values the target cannot store. Applying it is a no-op.
INVALID_OP = "misfit"

_EVENT_COLUMNS = {"_op", "_time", "_seq", "_old"}


def log_schema(table_schema: StructType) -> StructType:
    """Return the schema of a table's change log."""
    return StructType(
        [*StructType.fromDDL(LOG_METADATA_SCHEMA), *table_schema.toNullable()]
    )


def require_key(key_cols: Sequence[str], table_name: str = "the table") -> None:
    """Raise ``PlanError`` if the table has no primary key for matching changes to rows."""
    if not key_cols:
        raise PlanError(f"{table_name} has no primary key, so it cannot be replicated")


def is_event_format(changes: DataFrame) -> bool:
    """Return whether ``changes`` contains row events rather than log rows."""
    return "_old" in changes.columns


def deduplication_key(changes: DataFrame) -> list[str]:
    """Return the columns that identify duplicate deliveries of a log row or row event."""
    return [name for name in ("_seq", "_step") if name in changes.columns]


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, with map-side deduplication before the shuffle."""
    return changes.dropDuplicates(deduplication_key(changes))


def between(
    change_log: DataFrame, from_ts: datetime, to_ts: datetime | None
) -> DataFrame:
    """Return rows after ``from_ts`` and through ``to_ts``, if given. The filter is pushed down."""
    upper_bound = f" AND _time <= {literal(to_ts)}" if to_ts else ""
    return change_log.filter(f"_time > {literal(from_ts)}{upper_bound}")


def change_window(
    change_log: DataFrame, from_ts: datetime, to_ts: datetime | None
) -> DataFrame:
    """Return deduplicated changes for one catch-up. Adjacent windows have no gaps or overlap."""
    return deduplicate_changes(between(change_log, from_ts, to_ts))


def capture(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Convert row events to log rows. A primary key update becomes a delete followed by an insert.

    The conversion is stateless, so it works for both batch and streaming and preserves duplicates.
    """
    is_key_update = (
        f"_op = 'UPDATE' AND NOT ({_all_key_columns_sql(key_cols, '_old.{0} = {0}')})"
    )
    ops_sql = f"""CASE
        WHEN {is_key_update} THEN array('D', 'I')
        ELSE array(left(_op, 1)) END"""
    value_exprs = (
        f"IF(_logged = 'D', {f'_old.{quote_identifier(name)}' if name in key_cols else 'NULL'}, {quote_identifier(name)})"
        f" AS {quote_identifier(name)}"
        for name in events.columns
        if name not in _EVENT_COLUMNS
    )
    return (
        events.filter(_is_valid_event_sql(key_cols))
        .selectExpr("*", f"posexplode({ops_sql}) AS (_step, _logged)")
        .selectExpr("_logged AS _op", *ORDER, *value_exprs)
    )


def unusable_events(events: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the invalid events that ``capture`` drops, each with a ``_reason``."""
    reason_sql = "IF(_op IN ('INSERT', 'UPDATE', 'DELETE'), 'missing key', 'unknown verb') AS _reason"
    return events.filter(f"NOT {_is_valid_event_sql(key_cols)}").selectExpr(
        "*", reason_sql
    )


def _is_valid_event_sql(key_cols: Sequence[str]) -> str:
    require_key(key_cols)
    has_old_key = _all_key_columns_sql(key_cols, "_old.{0} IS NOT NULL")
    has_new_key = _all_key_columns_sql(key_cols, "{0} IS NOT NULL")
    return f"""CASE _op
        WHEN 'INSERT' THEN {has_new_key}
        WHEN 'UPDATE' THEN {has_old_key} AND {has_new_key}
        WHEN 'DELETE' THEN {has_old_key}
        ELSE false END"""


def _all_key_columns_sql(key_cols: Sequence[str], condition_template: str) -> str:
    return " AND ".join(
        condition_template.format(quote_identifier(name)) for name in key_cols
    )
