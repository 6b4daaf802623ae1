"""Test file skipping: catch-ups neither read nor rewrite files whose key range has no changes."""

import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry.jobs import replication, replication_sql
from tableferry.operators import skew
from tableferry.storage.tables import Table
from tableferry.workflows.replica import KeyedTable
from tableferry.workflows.replication import Replication
from tests.builders import apply_changes_sequentially, at, make_item_log
from tests.support import assert_matches_sql, assert_rows

A = ("app", "a")
BASE = dict.fromkeys(range(0, 200, 2), "base")
CHANGES = [
    ("U", 1, 40, "first"),
    ("D", 1, 58, None),
    ("I", 1, 45, "new"),
    ("I", 1, 999, "beyond"),
]


def make_ten_partition_df(spark):
    return spark.range(0, 200, 2, 10).selectExpr("id", "'base' AS label")


@contextmanager
def others_unreadable(table: Table):
    """Temporarily corrupt all of the table's data files except the one holding keys 40 to 58."""
    files = Path(table.folder.path).glob("data-*/*.parquet")
    backups = {
        f: f.read_bytes() for f in files if 40 not in pq.read_table(f)["id"].to_pylist()
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    yield {file.as_uri() for file in backups}
    for file, content in backups.items():
        file.write_bytes(content)


def test_catch_up_and_cutover_skip_unchanged_files(spark, target, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tableferry.workflows.replica.MIN_ROWS_TO_CHOOSE_FILES", 0)
    replication = Replication(target)
    first_change = ("U", 0.5, 42, "earlier")
    replication.start_unchecked({A: KeyedTable(make_ten_partition_df(spark), ["id"])})
    replication.log(A).append(make_item_log(spark, first_change, *CHANGES))
    replication.catch_up(at(0.5))
    with others_unreadable(target.table(*A)) as skipped_files:
        replication.catch_up(at(1))
        replication.finish()
    assert skipped_files < set(target.table(*A).read().inputFiles())
    assert_rows(
        target.table(*A).read(),
        apply_changes_sequentially(BASE, [first_change, *CHANGES])[0].items(),
    )


def test_clustered_catch_up_matches_reference_sql(spark, small_dir):
    result_df = replication.catchup_table(spark, small_dir, cluster=True)
    assert_matches_sql(result_df, small_dir, replication_sql.CATCHUP_TABLE)
