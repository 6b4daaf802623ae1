"""DuckDB reference queries that compute the partitioning jobs' expected results from the exports."""

from tableferry.jobs.catalog_sql import ORDERED_PARTITIONS, ORDERED_SUBPARTITIONS
from tableferry.jobs.changes_sql import postings_at
from tableferry.jobs.planning_sql import folded
from tableferry.jobs.quality_sql import HOME


def _declared_partitions_sql(partitions_sql: str, table: str) -> str:
    """Build a query for a ledger table's declared partitions.

    List bounds are parsed into string values (``listed``) and a NULL flag (``lists_null``).
    """
    return f"""
    SELECT *, array_to_string(bounds, ',') AS high_value,
        list_transform(regexp_extract_all(high_value, $$'((?:[^']|'')*)'$$, 1),
            lambda item: replace(item, $$''$$, $$'$$)) AS listed,
        contains(regexp_replace(high_value, $$'[^']*'$$, '', 'g'), 'NULL') AS lists_null
    FROM ({partitions_sql})
    WHERE source_id = {HOME} AND schema_name = 'LEDGER' AND table_name = '{table}'"""


def _timestamp_bound_sql(bound: str) -> str:
    return f"""CASE {bound} WHEN 'MINVALUE' THEN TIMESTAMP '-infinity'
        WHEN 'MAXVALUE' THEN TIMESTAMP 'infinity'
        ELSE try_cast(trim(string_split({bound}, '''')[2]) AS TIMESTAMP) END"""


def _matches_list_partition_sql(key: str) -> str:
    return (
        f"(is_default OR if({key} IS NULL, lists_null, list_contains(listed, {key})))"
    )


ROUTE_LIST = """
SELECT account_id, branch, CASE WHEN branch IN ('VELMAR', 'Port, Old', 'D''URN') THEN 'A_COAST'
    WHEN branch IN ('KROSTA', 'ZÜRNE') OR branch IS NULL THEN 'A_INLAND'
    ELSE 'A_REST' END AS partition_name
FROM src_accounts"""

ROUTE_RANGE = """
SELECT account_id, entry_no, booked_on, CASE WHEN year(booked_on) < 2022 THEN 'P_OLD'
    WHEN year(booked_on) = 2023 THEN if(month(booked_on) < 7, 'P_2023A', 'P_2023B')
    WHEN year(booked_on) < 2025 THEN 'P_' || year(booked_on) END AS partition_name
FROM src_postings"""

ROUTE_COMPOSITE = f"""
WITH ranges AS MATERIALIZED (
    SELECT *, {_timestamp_bound_sql("bounds[1]")} AS low, {_timestamp_bound_sql("bounds[2]")} AS high
    FROM ({_declared_partitions_sql(ORDERED_PARTITIONS, "SRC_POSTINGS")})),
lists AS MATERIALIZED ({_declared_partitions_sql(ORDERED_SUBPARTITIONS, "SRC_POSTINGS")})
SELECT account_id, entry_no, partition_name, (
    SELECT subpartition_name FROM lists
    WHERE lists.partition_name = p.partition_name AND {_matches_list_partition_sql("p.channel")}
    ORDER BY is_default, place LIMIT 1) AS subpartition_name
FROM (
    SELECT *, (
        SELECT partition_name FROM ranges WHERE booked_on >= low AND booked_on < high
        ORDER BY place LIMIT 1) AS partition_name
    FROM src_postings) p"""

MIGRATE_PARTITIONED = f"""
WITH regions AS MATERIALIZED ({_declared_partitions_sql(ORDERED_PARTITIONS, "SRC_ACCOUNTS")}),
placed (table_name, name) AS (
    SELECT 'src_accounts', (
        SELECT partition_name FROM regions WHERE {_matches_list_partition_sql("branch")}
        ORDER BY is_default, place LIMIT 1)
    FROM src_accounts
    UNION ALL SELECT 'src_postings', if(subpartition_name IS NULL, NULL, partition_name)
    FROM ({ROUTE_COMPOSITE}))
SELECT *, count(*) AS row_count
FROM (
    SELECT table_name, if(name IS NULL, 'rejected', 'partitioned') AS outcome,
        coalesce({folded("name")}, '') AS partition_name
    FROM placed
    UNION ALL SELECT 'src_dossiers', 'unpartitioned', '' FROM src_dossiers)
GROUP BY ALL"""

_YEAR_PARTITION = """CASE WHEN booked_on IS NULL THEN 'P_NULL' WHEN year(booked_on) < 2022 THEN 'P_OLD'
    WHEN year(booked_on) > 2023 THEN 'P_LAST' ELSE 'P_' || year(booked_on) END"""
CATCHUP_PARTITIONED = f"""
SELECT partition_name, count(*) FILTER (was = partition_name) AS rows_before,
    count(*) FILTER (now = partition_name AND was IS NULL) AS added,
    count(*) FILTER (was = partition_name AND now IS NULL) AS removed,
    count(*) FILTER (now = partition_name AND was <> now) AS moved_in,
    count(*) FILTER (was = partition_name AND was <> now) AS moved_out,
    count(*) FILTER (now = partition_name) AS rows_after
FROM (SELECT unnest(['P_OLD', 'P_2022', 'P_2023', 'P_LAST', 'P_NULL']) AS partition_name)
LEFT JOIN (
    FROM (SELECT account_id, entry_no, {_YEAR_PARTITION} AS was FROM src_postings)
    FULL JOIN (SELECT account_id, entry_no, {_YEAR_PARTITION} AS now FROM ({postings_at()}))
        USING (account_id, entry_no)
) ON partition_name IN (was, now)
GROUP BY partition_name"""
