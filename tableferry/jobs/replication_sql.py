"""DuckDB reference queries that compute the replication jobs' expected output from the exports."""

from tableferry.jobs.catalog_sql import SYSTEM
from tableferry.jobs.changes_sql import (
    ACCOUNT_HISTORY,
    POSTING_HISTORY,
    SAFE_HORIZON,
    accounts_at,
    postings_at,
)
from tableferry.jobs.planning_sql import folded
from tableferry.jobs.quality_sql import STRINGS, union_of
from tableferry.jobs.validation_sql import MIGRATE_CONSTRAINTS

_INITIAL_CHECKPOINT = "TIMESTAMP '2000-01-01'"


def _sequence_values_sql(dict_view: str) -> str:
    return f"""
    SELECT source_id, schema_name, sequence_name, max(last_number) AS number
    FROM (
        SELECT *, {folded("owner_name")} AS schema_name, {folded("object_name")} AS sequence_name
        FROM dict_objects WHERE dict_view = '{dict_view}' AND owner_name NOT IN {SYSTEM})
    GROUP BY ALL"""


CATCHUP_TABLE = postings_at("TIMESTAMP '2024-05-09'")

CATCHUP_SEQUENCES = f"""
SELECT source_id, schema_name, sequence_name, p.number AS planned_value,
    coalesce(n.number, p.number) AS current_value, n.number IS NOT NULL AS synced
FROM ({_sequence_values_sql("sequences")}) p
LEFT JOIN ({_sequence_values_sql("sequences_now")}) n USING (source_id, schema_name, sequence_name)"""

REPLICATION_START = union_of(
    f"""SELECT '{table}' AS table_name, '{", ".join(key_columns)}' AS key_columns,
        if(usable, 'started', 'refused') AS status, if(usable, size, NULL) AS base_rows,
        if(usable, 0::BIGINT, NULL) AS log_rows, if(usable, {_INITIAL_CHECKPOINT}, NULL) AS checkpoint_ts
    FROM (
        SELECT count(*) AS size, count(DISTINCT {" || ':' || ".join(key_columns)}) = size AS usable
        FROM {table})"""
    for table, key_columns in {
        "src_accounts": ["account_id"],
        "src_postings": ["account_id", "entry_no"],
        "src_dossiers": ["dossier_id"],
    }.items()
)

_CATCHUP_WINDOWS = f"""
    SELECT polled_at, lag(to_ts, 1, {_INITIAL_CHECKPOINT}) OVER (ORDER BY polled_at) AS from_ts, to_ts
    FROM (
        SELECT polled_at, greatest(max(horizon_ts) OVER (ORDER BY polled_at), {_INITIAL_CHECKPOINT}) AS to_ts
        FROM ({SAFE_HORIZON}))"""
REPLICATION_CATCHUP = union_of(
    f"""SELECT polled_at, '{table}' AS table_name, from_ts, to_ts,
        count(*) FILTER (log_time > from_ts) AS log_rows,
        count(*) FILTER (log_time > from_ts AND reason NOT LIKE 'missing%') AS error_rows,
        count(*) FILTER (log_time > from_ts AND reason LIKE 'missing%') AS idle_rows,
        count(*) FILTER (op = 'I' AND reason IS NULL)
            - count(*) FILTER (op = 'D' AND reason IS NULL) AS table_rows
    FROM ({_CATCHUP_WINDOWS}) LEFT JOIN ({history_sql}) ON log_time <= to_ts
    GROUP BY polled_at, from_ts, to_ts"""
    for table, history_sql in {
        "src_accounts": ACCOUNT_HISTORY,
        "src_postings": POSTING_HISTORY,
    }.items()
)

REPLICATION_RESTART = union_of(
    f"""SELECT unnest({phases}) AS phase, '{table}' AS table_name, {checkpoint_ts} AS checkpoint_ts,
        count(*) AS table_rows, coalesce(sum({control_column}), 0)::DECIMAL(28, 2) AS value_total
    FROM ({snapshot_at(checkpoint_ts)})"""
    for phases, checkpoint_ts in (
        (["first", "stopped"], "TIMESTAMP '2024-05-07'"),
        (["resumed", "stale"], "TIMESTAMP '2024-05-13'"),
    )
    for table, snapshot_at, control_column in (
        ("src_accounts", accounts_at, "balance"),
        ("src_postings", postings_at, "amount"),
    )
)

REPLICATION_STREAM = postings_at(
    f"(SELECT coalesce(max(horizon_ts), {_INITIAL_CHECKPOINT}) FROM ({SAFE_HORIZON}))"
)

REPLICATION_FINISH = postings_at()

_STRIP_NUL_EXPRS = (
    f"replace({column}, chr(0), '') AS {column}" for column in STRINGS["src_accounts"]
)
LIVE_MIGRATION = f"""
SELECT * REPLACE (tier::SMALLINT AS tier, visits::INT AS visits, {", ".join(_STRIP_NUL_EXPRS)})
FROM ({accounts_at()})"""

_FINAL_TABLES = f"""
    src_accounts AS (
        SELECT * REPLACE (replace(account_code, chr(0), '') AS account_code,
            replace(holder, chr(0), '') AS holder)
        FROM final_accounts),
    src_postings AS (SELECT * REPLACE (replace(memo, chr(0), '') AS memo) FROM final_postings)"""
_REPLICATED_TABLE_SUMMARY = union_of(
    f"""SELECT '{table}' AS table_name, 'replicated' AS status, count(*) AS target_rows,
        (FROM {table}_errors) AS error_rows, sum({control_column})::DECIMAL(28, 2) AS value_total,
        sum(strlen(concat({", ".join(STRINGS[table])})))::BIGINT AS text_bytes,
        (SELECT count(*) FROM ({MIGRATE_CONSTRAINTS}) verdicts
            WHERE verdicts.table_name = '{table}' AND violating_rows > 0) AS failed_constraints
    FROM {table}"""
    for table, control_column in (
        ("src_accounts", "balance"),
        ("src_postings", "amount"),
    )
)
# Assumes the plan edits strip NULs from only the columns above and the dossiers have invalid rows.
REPLICATE_DATABASE = f"""
WITH final_accounts AS ({accounts_at()}), final_postings AS ({postings_at()}),
    src_accounts_errors AS (SELECT count(*) FROM ({ACCOUNT_HISTORY}) WHERE reason NOT LIKE 'miss%'),
    src_postings_errors AS (SELECT count(*) FROM ({POSTING_HISTORY}) WHERE reason NOT LIKE 'miss%')
FROM (WITH {_FINAL_TABLES} FROM ({_REPLICATED_TABLE_SUMMARY}))
UNION ALL BY NAME SELECT 'src_dossiers' AS table_name, 'failed' AS status"""
