"""Expected results of the validation jobs, expressed as DuckDB SQL over the exports."""

from tableferry.jobs.catalog_sql import (
    CATALOG_CHECKS,
    CATALOG_FOREIGN_KEYS,
    CATALOG_KEYS,
)
from tableferry.jobs.quality_sql import ADDRESS, HOME, union_of

_NOT_NULL_COLUMNS = {
    "src_accounts": ("account_id", "holder", "balance", "opened_on"),
    "src_postings": ("account_id", "entry_no", "booked_on", "amount"),
    "src_dossiers": ("dossier_id", "title"),
}
VALIDATE_NOT_NULL = union_of(
    f"""SELECT '{table}' AS table_name, {ADDRESS[table]} AS row_addr, '{column}' AS column_name
    FROM {table} WHERE {column} IS NULL"""
    for table, columns in _NOT_NULL_COLUMNS.items()
    for column in columns
)

VALIDATE_KEYS = """
SELECT 'DOSSIERS_PK' AS constraint_name, dossier_id::VARCHAR AS key_1, NULL::VARCHAR AS key_2,
    if(dossier_id IS NULL, 'null', 'duplicate') AS fault, count(*) AS row_count
FROM src_dossiers GROUP BY dossier_id HAVING count(*) > 1 OR dossier_id IS NULL
UNION ALL
SELECT 'POSTINGS_PK', account_id::VARCHAR, entry_no::VARCHAR,
    if(account_id IS NULL OR entry_no IS NULL, 'null', 'duplicate') AS fault, count(*)
FROM src_postings GROUP BY account_id, entry_no HAVING count(*) > 1 OR fault = 'null'
UNION ALL
SELECT 'ACCOUNTS_CODE_UK', branch, account_code, 'duplicate', count(*)
FROM src_accounts WHERE branch IS NOT NULL AND account_code IS NOT NULL
GROUP BY branch, account_code HAVING count(*) > 1"""

VALIDATE_FOREIGN_KEYS = """
SELECT 'POSTINGS_ACCOUNT_FK' AS constraint_name, account_id || ':' || entry_no AS row_addr
FROM src_postings ANTI JOIN src_accounts USING (account_id)
UNION ALL
SELECT 'DOSSIERS_POSTING_FK', row_addr
FROM src_dossiers ANTI JOIN src_postings USING (account_id, entry_no)
WHERE account_id IS NOT NULL AND entry_no IS NOT NULL"""

VALIDATE_CHECKS = union_of(
    f"""SELECT '{name}' AS constraint_name, {ADDRESS[table]} AS row_addr
    FROM {table} WHERE NOT ({condition})"""
    for name, table, condition in (
        ("ACCOUNTS_RATE_CK", "src_accounts", "rate > 0"),
        ("ACCOUNTS_TIER_CK", "src_accounts", "tier BETWEEN 1 AND 9"),
        ("ACCOUNTS_TIME_CK", "src_accounts", "touched_at >= opened_on"),
        ("POSTINGS_AMOUNT_CK", "src_postings", "amount <> 0 OR channel = 'AUTO'"),
    )
)

# DuckDB maps case one character at a time, so the sharp s is expanded beforehand.
VALIDATE_UNIQUE_INDEX = """
SELECT account_id, upper(replace(replace(account_code, chr(0), ''), 'ß', 'ss')) AS index_value,
    count(*) OVER (PARTITION BY index_value) AS row_count
FROM src_accounts WHERE account_code IS NOT NULL QUALIFY row_count > 1"""


def _duplicate_count_sql(table: str, key: str) -> str:
    """Build a subquery that counts rows with a duplicate key, ignoring keys with a null part."""
    return f"""(
        SELECT coalesce(sum(copies), 0)::BIGINT
        FROM (SELECT {key}, count(*) AS copies FROM {table} GROUP BY ALL)
        WHERE copies > 1 AND COLUMNS(*) IS NOT NULL)"""


# SQL cannot evaluate conditions stored in a table, so the ledger's constraints are hardcoded by
# name. The data dictionary only determines which of them are enforced.
_KEY_VIOLATION_COUNTS = {
    "ACCOUNTS_PK": _duplicate_count_sql("src_accounts", "account_id"),
    "ACCOUNTS_CODE_UK": _duplicate_count_sql("src_accounts", "branch, account_code"),
    "POSTINGS_PK": _duplicate_count_sql("src_postings", "account_id, entry_no"),
    "DOSSIERS_PK": f"""{_duplicate_count_sql("src_dossiers", "dossier_id")}
        + (SELECT count(*) FROM src_dossiers WHERE dossier_id IS NULL)""",
}
_ENFORCED_CONSTRAINTS = union_of(
    f"""SELECT DISTINCT lower(table_name) AS table_name, constraint_name, {type_expr} AS constraint_type
    FROM ({relation}) WHERE source_id = {HOME} AND schema_name IN ('LEDGER', 'RECORDS')"""
    for relation, type_expr in (
        (CATALOG_KEYS, "if(is_primary, 'P', 'U')"),
        (CATALOG_FOREIGN_KEYS, "'R'"),
        (CATALOG_CHECKS, "'C'"),
    )
)
MIGRATE_CONSTRAINTS = f"""
SELECT *, CASE constraint_name
    {" ".join(f"WHEN '{name}' THEN {count_sql}" for name, count_sql in _KEY_VIOLATION_COUNTS.items())}
    ELSE (
        SELECT count(*) FROM ({VALIDATE_CHECKS} UNION ALL {VALIDATE_FOREIGN_KEYS}) v
        WHERE v.constraint_name = c.constraint_name) END AS violating_rows
FROM ({_ENFORCED_CONSTRAINTS}) c"""

MIGRATE_INDEXES = f"""
SELECT 'src_accounts' AS table_name, 'ACCOUNTS_CODE_UX' AS index_name,
    {_duplicate_count_sql("src_accounts", "upper(replace(account_code, 'ß', 'ss'))")} AS violating_rows
UNION ALL
SELECT 'src_postings', 'POSTINGS_RECENT_UX',
    {_duplicate_count_sql("src_postings", "account_id, booked_on, entry_no")}"""


def _is_duplicate_key_sql(*key_exprs: str) -> str:
    all_not_null = " AND ".join(f"{expr} IS NOT NULL" for expr in key_exprs)
    return f"{all_not_null} AND count(*) OVER (PARTITION BY {', '.join(key_exprs)}) > 1"


def _flag_violations_sql(
    table: str,
    source_sql: str,
    violations: dict[str, str],
    foreign_key: tuple[str, ...] = (),
) -> str:
    """Build a query that adds ``wave`` and ``broken_rules`` for direct and cascaded violations."""
    violations = violations | {
        f"{c.upper()} NOT NULL": f"t.{c} IS NULL" for c in _NOT_NULL_COLUMNS[table]
    }
    fk_name = ""
    parent_join = "CROSS JOIN (SELECT NULL::INT AS lost)"
    if foreign_key:
        fk_name, parent_table, join_key = foreign_key
        parent_join = f"""LEFT JOIN (SELECT {join_key}, true AS found, max(wave) + 1 AS lost FROM {parent_table}
            GROUP BY ALL) USING ({join_key})"""
        violations[fk_name] = (
            f"found IS NULL AND list_count([{join_key}]) = len([{join_key}])"
        )
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in violations.items()
    )
    return f"""
    SELECT *, if(own = [], lost, 0) AS wave, if(own = [], ['{fk_name}'], own) AS broken_rules
    FROM (SELECT *, list_sort(list_distinct([{rule_exprs}])) AS own FROM ({source_sql}) t {parent_join})"""


_VALIDATED_ACCOUNTS = _flag_violations_sql(
    "src_accounts",
    "SELECT * REPLACE (replace(account_code, chr(0), '') AS account_code) FROM src_accounts",
    {
        "ACCOUNTS_PK": _is_duplicate_key_sql("account_id"),
        "ACCOUNTS_CODE_UK": _is_duplicate_key_sql("branch", "account_code"),
        "ACCOUNTS_CODE_UX": _is_duplicate_key_sql(
            "upper(replace(account_code, 'ß', 'ss'))"
        ),
        "ACCOUNTS_RATE_CK": "NOT rate > 0",
        "ACCOUNTS_TIER_CK": "tier NOT BETWEEN 1 AND 9",
        "ACCOUNTS_TIME_CK": "touched_at < opened_on",
    },
)
_VALIDATED_POSTINGS = _flag_violations_sql(
    "src_postings",
    "FROM src_postings",
    {
        "POSTINGS_PK": _is_duplicate_key_sql("account_id", "entry_no"),
        "POSTINGS_RECENT_UX": _is_duplicate_key_sql(
            "account_id", "booked_on", "entry_no"
        ),
        "POSTINGS_AMOUNT_CK": "amount = 0 AND channel <> 'AUTO'",
    },
    ("POSTINGS_ACCOUNT_FK", "judged_src_accounts", "account_id"),
)
_VALIDATED_DOSSIERS = _flag_violations_sql(
    "src_dossiers",
    "FROM src_dossiers",
    {"DOSSIERS_PK": f"dossier_id IS NULL OR {_is_duplicate_key_sql('dossier_id')}"},
    ("DOSSIERS_POSTING_FK", "judged_src_postings", "account_id, entry_no"),
)
# As in MIGRATE_CONSTRAINTS, the ledger's constraints are hardcoded by name.
ENFORCE_CONSTRAINTS = f"""
WITH judged_src_accounts AS ({_VALIDATED_ACCOUNTS}), judged_src_postings AS ({_VALIDATED_POSTINGS}),
    judged_src_dossiers AS ({_VALIDATED_DOSSIERS})
""" + union_of(
    f"""SELECT '{table}' AS table_name, {address} AS row_addr, wave, broken_rules
    FROM judged_{table} WHERE wave IS NOT NULL""" for table, address in ADDRESS.items()
)
