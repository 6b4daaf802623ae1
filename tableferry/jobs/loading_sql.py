"""DuckDB reference queries that compute the loading jobs' expected results from the exports."""

from tableferry.jobs import catalog_sql as catalog
from tableferry.jobs.changes_sql import postings_at
from tableferry.jobs.planning_sql import folded
from tableferry.jobs.quality_sql import (
    NATIONAL,
    RAW_TEXT,
    SCHEMA_OF,
    STRINGS,
    code_units,
    is_faulty,
    union_of,
)
from tableferry.jobs.validation_sql import MIGRATE_CONSTRAINTS


def _stripped_hex_sql(column: str) -> str:
    return f"array_to_string({code_units(column, stripped=True)}, '')"


def _decode_sql(column: str) -> str:
    if column not in NATIONAL:
        return f"decode(unhex({_stripped_hex_sql(column)}))"
    # JSON escapes are UTF-16 code units, so the JSON parser can decode surrogate pairs.
    escaped_expr = (
        rf"regexp_replace({_stripped_hex_sql(column)}, '(....)', '\\u\1', 'g')"
    )
    return f"""json_extract_string('"' || {escaped_expr} || '"', '$')"""


SOURCE_SCAN = (
    "SELECT * REPLACE (tier::SMALLINT AS tier, visits::INT AS visits) FROM src_accounts"
)

_NUL_CHAR_COUNTS = (
    f"coalesce(len({code_units(column)}) - len({code_units(column, stripped=True)}), 0)"
    for column in STRINGS["src_dossiers"]
)
STRIP_ZEROS = f"""
SELECT row_addr, {", ".join(f"{_stripped_hex_sql(c)} AS {c}_hex" for c in STRINGS["src_dossiers"])},
    {" + ".join(_NUL_CHAR_COUNTS)} AS zeros_removed
FROM src_dossiers"""

_SELECT_WITHOUT_NUL_CHARS = """
SELECT * REPLACE (replace(channel, chr(0), '') AS channel, replace(memo, chr(0), '') AS memo)"""
TABLE_COPY = f"{_SELECT_WITHOUT_NUL_CHARS} FROM src_postings"

_CHANGED_COLUMN_EXPRS = (
    f"if(s.{column} IS DISTINCT FROM t.{column}, '{column}', NULL)"
    for column in ("booked_on", "channel", "amount", "memo")
)
RECONCILE_COPY = f"""
SELECT account_id, entry_no,
    if(t.entry_no IS NULL, 'missing', if(s.entry_no IS NULL, 'surplus', 'changed')) AS difference,
    if(difference = 'changed', concat_ws(', ', {", ".join(_CHANGED_COLUMN_EXPRS)}), NULL) AS changed_columns
FROM ({_SELECT_WITHOUT_NUL_CHARS} FROM postings_reexport) s
FULL JOIN ({_SELECT_WITHOUT_NUL_CHARS} FROM ({postings_at("TIMESTAMP '2024-05-11'")})) t
    USING (account_id, entry_no)
WHERE changed_columns IS DISTINCT FROM ''
"""

COPY_WITH_QUARANTINE = f"""
WITH sound AS MATERIALIZED (
    FROM src_dossiers
    WHERE NOT {is_faulty(RAW_TEXT, stripped=RAW_TEXT)}
        AND coalesce(length({_stripped_hex_sql("form_xml")}) / 2, 0) <= 32767
        AND coalesce(octet_length(scan_image), 0) <= 32767)
SELECT row_addr, dossier_id, {", ".join(f"{_decode_sql(column)} AS {column}" for column in RAW_TEXT)}
FROM sound"""

_STRIPPED_COLUMNS = ("account_code", "holder", "memo", "title")
_BAD_ROW_CONDITIONS = {
    "src_accounts": is_faulty(STRINGS["src_accounts"], _STRIPPED_COLUMNS),
    "src_postings": is_faulty(STRINGS["src_postings"], _STRIPPED_COLUMNS),
    "src_dossiers": f"""{is_faulty(RAW_TEXT, _STRIPPED_COLUMNS)}
        OR greatest(octet_length(form_xml), octet_length(scan_image)) > 32767""",
}
# Expected result of migrate_tables, excluding the error message because its wording is unspecified.
COPY_OUTCOMES = union_of(
    f"""SELECT '{SCHEMA_OF[table]}' AS schema_name, '{table}' AS table_name,
        if(bool_or({condition}), 'failed', 'copied') AS status, count(*) AS source_rows,
        if(status = 'copied', source_rows, 0) AS target_rows,
        if(status = 'failed', 'copy table data', NULL) AS failed_operation
    FROM {table}""" for table, condition in _BAD_ROW_CONDITIONS.items()
)

MIGRATE_VIEWS = """
SELECT branch, count(*) AS row_total, count(entry_no) AS posting_total,
    sum(amount)::DECIMAL(22, 2) AS amount_total
FROM src_accounts LEFT JOIN src_postings USING (account_id) GROUP BY branch"""

MIGRATE_SEQUENCES = f"""
SELECT *, coalesce(start_value BETWEEN min_value AND max_value AND increment_by <> 0, false)
    AS creatable
FROM (
    SELECT source_id, s.schema_name AS orig_schema, s.sequence_name AS orig_sequence,
        {folded("s.schema_name")} AS schema_name, {folded("s.sequence_name")} AS sequence_name,
        least(greatest(s.min_value, {-(2**63)}), {2**63 - 1})::BIGINT AS min_value,
        greatest(least(s.max_value, {2**63 - 1}), {-(2**63)})::BIGINT AS max_value,
        increment_by, cyclical, (last_number + increment_by)::DECIMAL(29, 0) AS start_value
    FROM ({catalog.CATALOG_SEQUENCES}) s)"""

# Assumes the plan edits strip NUL characters from _STRIPPED_COLUMNS and exclude no tables.
MIGRATE_DATABASE = f"""
SELECT table_name, if(o.status = 'copied', 'migrated', 'failed') AS status, source_rows,
    target_rows, if(o.status = 'copied', coalesce(failed, 0), NULL) AS failed_constraints
FROM ({COPY_OUTCOMES}) o LEFT JOIN (
    WITH src_accounts AS (
        SELECT * REPLACE (replace(account_code, chr(0), '') AS account_code) FROM src_accounts)
    SELECT table_name, count(*) AS failed FROM ({MIGRATE_CONSTRAINTS})
    WHERE violating_rows > 0 GROUP BY table_name
) USING (table_name)"""
