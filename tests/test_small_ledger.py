"""Test the ledger jobs on a small synthetic dataset with hand-computed expected results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tableferry.jobs import changes, validation
from tableferry.jobs.ledger import SCHEMAS
from tests.builders import at, dictionary, entry, make_df, table
from tests.support import assert_rows

ACCOUNT = {"holder": "h", "branch": "B", "balance": Decimal(1), "opened_on": at(0)}
POSTING = {"entry_no": 1, "booked_on": at(0), "amount": Decimal(1)}
ROWS = {
    "src_accounts": [
        ACCOUNT | {"account_id": 1, "account_code": "x"},
        ACCOUNT
        | {"account_id": 2, "account_code": "x", "holder": None, "balance": None},
        ACCOUNT | {"account_id": 3, "account_code": "X"},
        ACCOUNT | {"account_id": 4},
        ACCOUNT | {"account_id": 5},
    ],
    "src_postings": [
        POSTING | {"account_id": 1},
        POSTING | {"account_id": 1, "entry_no": 2, "amount": None},
        *(POSTING | {"account_id": account_id} for account_id in (2, 3, 8, 9)),
    ],
    "src_dossiers": [
        {"row_addr": "a", "dossier_id": 7, "title": b"t"},
        {"row_addr": "b", "dossier_id": 7, "title": b""},
        {"row_addr": "c"},
    ],
    "account_events": [
        {
            "event_no": n,
            "event_time": at(n),
            "verb": op,
            "old_account_id": old_id,
            "account_id": new_id,
        }
        for n, (op, old_id, new_id) in enumerate(
            [
                ("UPDATE", 1, 6),
                ("DELETE", 2, None),
                ("INSERT", None, 2),
                ("DELETE", 3, None),
            ]
        )
    ],
    "posting_log": [
        {
            "log_seq": n,
            "log_time": at(n),
            "op": op,
            "account_id": account_id,
            "entry_no": entry_no,
        }
        for n, (op, account_id, entry_no) in enumerate(
            [("D", 3, 1), ("I", 9, 2), ("U", 8, 2)]
        )
    ],
}


def make_unique_index_entries(
    name: str, column: str, expression: str | None = None, **overrides
) -> list[dict]:
    table_fields = {
        "owner": "LEDGER",
        "table_owner": "LEDGER",
        "table_name": "SRC_ACCOUNTS",
    }
    column_fields = {"column_name": column, "ordinal": 1, **table_fields}
    return [
        entry(
            "indexes",
            name,
            **{"index_type": "NORMAL", "uniqueness": "UNIQUE"}
            | table_fields
            | overrides,
        ),
        entry("ind_columns", name, **column_fields),
        entry("ind_expressions", name, sql_text=expression, **column_fields),
    ]


@pytest.fixture(scope="module")
def ledger_dir(spark, tmp_path_factory) -> str:
    catalog = dictionary(
        spark,
        table("SRC_ACCOUNTS", owner="LEDGER"),
        *make_unique_index_entries("BY_ID", "ACCOUNT_ID"),
        *make_unique_index_entries("BY_CODE", "ACCOUNT_CODE"),
        *make_unique_index_entries("ANY_CASE", "HIDDEN$", 'UPPER("ACCOUNT_CODE")'),
        *make_unique_index_entries(
            "UNREADABLE", "HIDDEN$", 'NO_SUCH_FUNCTION("HOLDER")'
        ),
        *make_unique_index_entries("PLAIN", "BRANCH", uniqueness="NONUNIQUE"),
    )
    exports = {name: catalog.export(name) for name in ("dict_objects", "dict_columns")}
    for name, rows in ROWS.items():
        columns = StructType.fromDDL(SCHEMAS[name]).names
        exports[name] = make_df(
            spark, SCHEMAS[name], *(tuple(map(row.get, columns)) for row in rows)
        )
    export_dir = tmp_path_factory.mktemp("ledger")
    for name, rows in exports.items():
        pq.write_table(rows.toArrow(), export_dir / f"{name}.parquet")
    return str(export_dir)


def test_reports_not_null_violations(spark, ledger_dir):
    expected = [
        ("src_accounts", "2", "holder"),
        ("src_accounts", "2", "balance"),
        ("src_postings", "1:2", "amount"),
        ("src_dossiers", "c", "dossier_id"),
        ("src_dossiers", "c", "title"),
    ]
    assert_rows(validation.validate_not_null(spark, ledger_dir), expected)


def test_reports_key_constraint_violations(spark, ledger_dir):
    expected = [
        ("ACCOUNTS_CODE_UK", "B", "x", "duplicate", 2),
        ("DOSSIERS_PK", "7", None, "duplicate", 2),
        ("DOSSIERS_PK", None, None, "null", 1),
    ]
    assert_rows(validation.validate_keys(spark, ledger_dir), expected)


def test_counts_rows_violating_unique_indexes(spark, ledger_dir):
    expected = [("BY_ID", 0), ("BY_CODE", 2), ("ANY_CASE", 3), ("UNREADABLE", None)]
    assert_rows(
        validation.migrate_indexes(spark, ledger_dir).drop("table_name"), expected
    )


def test_reports_orphaned_postings_after_replay(spark, ledger_dir):
    expected = [(1, 2, True), (8, 1, False), (9, 2, False)]
    assert_rows(changes.catchup_orphans(spark, ledger_dir), expected)
