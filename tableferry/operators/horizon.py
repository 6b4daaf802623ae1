"""Compute safe replication horizons and the backlog caused by open transactions on the source."""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tableferry.functions.sql import literal
from tableferry.operators.dominance import UNBOUNDED, count_dominated_points

POLLS_SCHEMA = "polled_at timestamp_ntz, start_time string"

# The source reports a transaction's start as MM/DD/YY HH24:MI:SS.
_START_TIME_PATTERN = r"r'\A(\d\d)/(\d\d)/(\d\d) ((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z'"

# Upper bounds (arrival time, event time) for each change count needed per poll.
_CORNERS = {
    "arrived": ("polled", UNBOUNDED),
    "safe": (UNBOUNDED, "horizon"),
    "made": (UNBOUNDED, "greatest(polled, horizon)"),
    "safe_arrived": ("polled", "horizon"),
    "made_arrived": ("polled", "greatest(polled, horizon)"),
}
# Bucket width of 2 ** 31 microseconds, about half an hour.
_SPAN_BITS = 31


class Poll(NamedTuple):
    polled_at: datetime
    horizon_ts: datetime


def compute_safe_horizons(polls: DataFrame) -> DataFrame:
    """For each poll of open transactions, return the time up to which all changes are committed.

    The horizon is one second (the resolution of the start times) before the oldest open transaction
    began, or before the poll if it found none.
    """
    iso_sql = f"regexp_replace(start_time, {_START_TIME_PATTERN}, '20$3-$1-$2 $4')"
    started_sql = f"IF(start_time RLIKE {_START_TIME_PATTERN}, try_cast({iso_sql} AS TIMESTAMP_NTZ), NULL)"
    return (
        polls.selectExpr("*", f"{started_sql} AS started")
        .groupBy("polled_at")
        .agg(
            expr("count(started) AS open_count"),
            expr("count(start_time) - count(started) AS unreadable_count"),
            expr("nvl(min(started), polled_at) - INTERVAL '1' SECOND AS horizon_ts"),
        )
    )


def poll_schedule(polls: DataFrame) -> Iterator[Poll]:
    """Return the polls and their horizons in time order, fetched lazily as catch-up progresses."""
    horizons = compute_safe_horizons(polls).select(*Poll._fields).orderBy("polled_at")
    return (Poll(*row) for row in horizons.toLocalIterator())


def latest_horizon(polls: DataFrame) -> datetime | None:
    """Return the latest safe horizon across all polls, or ``None`` if there are no polls."""
    return compute_safe_horizons(polls).agg(F.max("horizon_ts")).first()[0]


def compute_backlog(arrivals: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each poll's replication lag and change counts by state, scanning the changes once.

    ``arrivals`` has the event time (``_time``) and arrival time (``_arrived``) of each distinct
    change. A change that has arrived is ready if it occurred by the horizon, and held otherwise.
    One that has not arrived is missed if it occurred by the horizon, or else in flight if it
    occurred by the poll time.
    """
    stack_args = ", ".join(f"'{name}', {x}, {y}" for name, (x, y) in _CORNERS.items())
    corners = (
        compute_safe_horizons(polls)
        .selectExpr("*", _microseconds_sql("polled_at", "polled"))
        .selectExpr("*", _microseconds_sql("horizon_ts", "horizon"))
        .selectExpr(
            *Poll._fields, f"stack({len(_CORNERS)}, {stack_args}) AS (corner, x, y)"
        )
    )
    points = arrivals.selectExpr(
        _microseconds_sql("_arrived", "x"), _microseconds_sql("_time", "y")
    )
    count_exprs = (
        f"sum(points) FILTER (WHERE corner = '{name}') AS {name}" for name in _CORNERS
    )
    return (
        count_dominated_points(points, corners, _SPAN_BITS)
        .groupBy(*Poll._fields)
        .agg(*map(expr, count_exprs))
        .selectExpr(
            *Poll._fields,
            "CAST(floor(CAST(polled_at - horizon_ts AS DECIMAL(24, 6))) AS BIGINT) AS lag_seconds",
            "safe_arrived AS ready_rows",
            "arrived - safe_arrived AS held_rows",
            "made - made_arrived - (safe - safe_arrived) AS in_flight_rows",
            "safe - safe_arrived AS missed_rows",
        )
    )


def _microseconds_sql(timestamp_col: str, alias: str) -> str:
    seconds = f"CAST({timestamp_col} - {literal(datetime.min)} AS DECIMAL(18, 6))"
    return f"bigint({seconds} * 1000000) AS {alias}"
