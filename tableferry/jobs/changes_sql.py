"""DuckDB reference queries that compute the CDC jobs' expected results from the exports."""

POSTING_KEY = "account_id, entry_no"
POSTING_COLUMNS = f"{POSTING_KEY}, booked_on, channel, amount, memo"
ACCOUNT_COLUMNS = """account_id, account_code, holder, branch, grade, tier, visits, balance, rate,
    score, opened_on, touched_at"""

CHANGE_CAPTURE = f"""
WITH feed AS (
    SELECT DISTINCT *, verb = 'UPDATE' AND account_id <> old_account_id AS moves
    FROM account_events)
SELECT event_no, if(moves, 1, 0) AS step_no, if(verb = 'INSERT' OR moves, 'I', 'U') AS op,
    event_time AS log_time, {ACCOUNT_COLUMNS}
FROM feed
WHERE account_id IS NOT NULL AND (verb = 'INSERT' OR verb = 'UPDATE' AND old_account_id IS NOT NULL)
UNION ALL BY NAME
SELECT event_no, 0 AS step_no, 'D' AS op, event_time AS log_time, old_account_id AS account_id
FROM feed WHERE old_account_id IS NOT NULL AND (verb = 'DELETE' OR moves)"""


def _history(table: str, key: str, columns: str, log_sql: str) -> str:
    """Build a query for a table's full change history.

    Exported rows become inserts at ``-infinity``, followed by the deduplicated change log.
    ``reason`` describes a row's replay conflict, or is null if there is none.
    """
    return f"""
    SELECT *, CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'unknown operation'
        WHEN op = 'I' AND present THEN 'duplicate insert'
        WHEN op = 'U' AND NOT present THEN 'missing update'
        WHEN op = 'D' AND NOT present THEN 'missing delete' END AS reason
    FROM (
        SELECT *, coalesce(lag(if(op IN ('I', 'D'), op, NULL) IGNORE NULLS)
            OVER (PARTITION BY {key} ORDER BY log_time, log_seq) = 'I', false) AS present
        FROM (
            SELECT 'I' AS op, TIMESTAMP '-infinity' AS log_time, 0 AS log_seq, {columns}
                FROM {table}
            UNION ALL SELECT DISTINCT op, log_time, log_seq, {columns} FROM ({log_sql})
                WHERE log_time > TIMESTAMP '2000-01-01'))"""


POSTING_HISTORY = _history(
    "src_postings", POSTING_KEY, POSTING_COLUMNS, "FROM posting_log"
)
ACCOUNT_HISTORY = _history(
    "src_accounts",
    "account_id",
    ACCOUNT_COLUMNS,
    f"SELECT *, event_no::HUGEINT * 2 + step_no AS log_seq FROM ({CHANGE_CAPTURE})",
)


def _snapshot_sql(history_sql: str, key: str, columns: str, until: str) -> str:
    return f"""
    SELECT {columns} FROM ({history_sql}) WHERE reason IS NULL AND log_time <= {until}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY log_time DESC, log_seq DESC) = 1
        AND op <> 'D'"""


def postings_at(until: str = "TIMESTAMP 'infinity'") -> str:
    """Build a query for the postings snapshot as of ``until`` (inclusive)."""
    return _snapshot_sql(POSTING_HISTORY, POSTING_KEY, POSTING_COLUMNS, until)


def accounts_at(until: str = "TIMESTAMP 'infinity'") -> str:
    """Build a query for the accounts snapshot as of ``until`` (inclusive)."""
    return _snapshot_sql(ACCOUNT_HISTORY, "account_id", ACCOUNT_COLUMNS, until)


CHANGE_CAPTURE_STREAM = f"""
SELECT log_time::DATE AS log_date, op, count(*) AS log_rows,
    count(*) FILTER (rows_of_event = 2) AS move_rows,
    min(log_time) AS first_time, max(log_time) AS last_time
FROM (SELECT *, count(*) OVER (PARTITION BY event_no) AS rows_of_event FROM ({CHANGE_CAPTURE}))
GROUP BY ALL"""

CHANGE_WINDOW = """
SELECT DISTINCT * EXCLUDE (arrived_at) FROM posting_log
WHERE log_time > TIMESTAMP '2024-05-07' AND log_time <= TIMESTAMP '2024-05-09'"""

SAFE_HORIZON = r"""
SELECT polled_at, count(started) AS open_count,
    count(*) FILTER (start_time IS NOT NULL AND started IS NULL) AS unreadable_count,
    coalesce(min(started), polled_at) - INTERVAL 1 SECOND AS horizon_ts
FROM (
    SELECT *, if(regexp_full_match(start_time, '\d\d/\d\d/\d\d \d\d:\d\d:\d\d'),
        try_strptime(start_time[:6] || '20' || start_time[7:], '%m/%d/%Y %H:%M:%S'), NULL)
        AS started
    FROM txn_polls)
GROUP BY polled_at"""

REPLICATION_BACKLOG = f"""
SELECT polled_at, horizon_ts,
    floor((epoch_us(polled_at) - epoch_us(horizon_ts)) / 1e6)::BIGINT AS lag_seconds,
    count(*) FILTER (arrived_at <= polled_at AND log_time <= horizon_ts) AS ready_rows,
    count(*) FILTER (arrived_at <= polled_at AND log_time > horizon_ts) AS held_rows,
    count(*) FILTER (arrived_at > polled_at AND log_time > horizon_ts AND log_time <= polled_at)
        AS in_flight_rows,
    count(*) FILTER (arrived_at > polled_at AND log_time <= horizon_ts) AS missed_rows
FROM ({SAFE_HORIZON}) LEFT JOIN (SELECT DISTINCT * FROM posting_log)
    ON least(arrived_at, log_time) <= greatest(polled_at, horizon_ts)
GROUP BY polled_at, horizon_ts"""

REPLAY_CONFLICTS = f"""
SELECT log_seq, log_time, {POSTING_KEY}, reason FROM ({POSTING_HISTORY}) WHERE reason IS NOT NULL"""

CATCHUP_NET_CHANGES = f"""
WITH earlier AS ({postings_at("TIMESTAMP '2024-05-07'")}),
later AS ({postings_at("TIMESTAMP '2024-05-09'")})
SELECT if(({POSTING_KEY}) IN (SELECT {POSTING_KEY} FROM earlier), 'U', 'I') AS op, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL BY NAME
SELECT 'D' AS op, {POSTING_KEY} FROM earlier ANTI JOIN later USING ({POSTING_KEY})"""

CATCHUP_ORPHANS = f"""
SELECT account_id, count(*) AS orphan_rows,
    account_id IN (SELECT account_id FROM src_accounts) AS was_exported
FROM ({postings_at()}) ANTI JOIN ({accounts_at()}) USING (account_id) GROUP BY account_id"""

KEY_MOVE_LINEAGE = """
WITH RECURSIVE exits AS (
    SELECT DISTINCT event_time, event_no, verb, old_account_id, account_id AS new_account_id
    FROM account_events WHERE verb = 'DELETE' OR verb = 'UPDATE' AND account_id <> old_account_id),
walk (account_id, held, moves, ended, at_time, at_no) AS (
    SELECT account_id, account_id, 0::BIGINT, false, TIMESTAMP '-infinity', 0::BIGINT
    FROM src_accounts
    UNION ALL
    SELECT account_id, if(verb = 'DELETE', held, new_account_id), moves + (verb = 'UPDATE')::INT,
        verb = 'DELETE', event_time, event_no
    FROM walk JOIN exits ON old_account_id = held AND (event_time, event_no) > (at_time, at_no)
    WHERE NOT ended
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_time, event_no) = 1)
SELECT account_id, arg_max(held, moves) AS last_account_id, max(moves) AS move_count,
    bool_or(ended) AS is_deleted
FROM walk GROUP BY account_id"""
