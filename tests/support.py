"""Helpers for building small inputs and comparing results."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Columns that identify a row or are mandatory in the exports.
NON_NULLABLE_COLUMNS = set(
    """source_id dict_view owner_name object_name column_name object_type partition_name
    subpartition_name segment_type procedure_name line_no privilege grantor grantee edit_id
    schema_name setting row_addr event_no event_time arrived_at verb log_seq op log_time
    polled_at note_id""".split()
)
KEYED_BY_ACCOUNT = {"src_accounts", "src_postings", "postings_reexport", "posting_log"}
EXPORTS_ALLOWING_DUPLICATES = {
    "dict_code",
    "dict_grants",
    "account_events",
    "posting_log",
    "txn_polls",
}
EXPORTS = sorted(
    {
        "dict_objects",
        "dict_columns",
        "dict_storage",
        "plan_edits",
        "src_dossiers",
        "legacy_notes",
    }
    | KEYED_BY_ACCOUNT
    | EXPORTS_ALLOWING_DUPLICATES
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per export."""
    connection = duckdb.connect()
    for name in EXPORTS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_to_hashable(tuple(row)) for row in rows)


def assert_rows(actual: DataFrame, expected: DataFrame | pa.Table | Iterable) -> None:
    """Assert that both sides have the same rows and duplicate counts, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus, e.g. {unexpected[:3]!r:.900}; "
        f"{len(missing)} missing, e.g. {missing[:3]!r:.900}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query, which must return rows."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert expected.num_rows
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows(actual, expected)


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool for each ``job_name`` in the module's selected tests.

    Jobs on small tables mostly wait, so running them sequentially would leave the machine idle.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    job_names = [
        t.callspec.params["job_name"] for t in tests if "job_name" in t.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, name) for name in dict.fromkeys(job_names)}
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_dirty_copy(source: Path, destination: Path) -> str:
    """Copy the exports, injecting random nulls and duplicate rows and shuffling the row order.

    The ledger's own dictionary entries and edits are left intact so it can still be migrated.
    """
    rng = random.Random(7)
    for name in EXPORTS:
        table = pq.read_table(source / f"{name}.parquet")
        required = NON_NULLABLE_COLUMNS | (
            {"account_id", "entry_no"} if name in KEYED_BY_ACCOUNT else set()
        )
        rows = list({tuple(row.values()): row for row in table.to_pylist()}.values())
        for row in rows:
            owner = row.get("owner_name") or row.get("schema_name", "").upper()
            if owner not in ("LEDGER", "RECORDS"):
                row.update(
                    {c: None for c in row if c not in required and rng.random() < 0.03}
                )
        if name in EXPORTS_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            dirty_table, destination / f"{name}.parquet", row_group_size=4096
        )
    return str(destination)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return "NaN" if value != value else value
