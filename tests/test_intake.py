"""Test that each catch-up reads the current logs. Corrupt files and bad values are synthetic."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry.errors import ExportError
from tableferry.operators.changes import LOG_METADATA_SCHEMA
from tableferry.operators.load import scan_table
from tableferry.plans.tables import ColumnPlan, TablePlan
from tableferry.sources.feeds import Feed
from tableferry.workflows.intake import MISFIT_CHANGES, ChangeSource
from tableferry.workflows.replica import KeyedTable
from tableferry.workflows.replication import (
    LATE_ARRIVAL_REASON,
    Replication,
    migrate_live,
)
from tests.builders import ITEMS, at, make_df, make_item_log, planned
from tests.support import assert_rows

A, B = ("app", "a"), ("app", "b")


class IngestionHarness:
    """Test harness that seeds each table with one row and logs each change batch to a new file."""

    def __init__(self, target, base_dir: Path, *names) -> None:
        self.spark = target.spark
        self.target = target
        self.logged = 0
        self.folders = {name: base_dir / f"log of {name[1]}" for name in names}
        for log_dir in self.folders.values():
            log_dir.mkdir()
        base_table = KeyedTable(make_df(self.spark, ITEMS, (1, "base")), ["id"])
        self.run().start_unchecked(dict.fromkeys(names, base_table))

    def run(self) -> Replication:
        """Return a new Replication instance, simulating an application restart."""
        feeds = {
            name: Feed(self.spark, str(log_dir))
            for name, log_dir in self.folders.items()
        }
        return Replication(
            self.target, sources={n: ChangeSource(f) for n, f in feeds.items()}
        )

    def log(self, name, *changes, file: str | None = None) -> None:
        log_df = make_item_log(self.spark, *changes, first_number=self.logged)
        pq.write_table(
            log_df.toArrow(), self.folders[name] / (file or f"[{self.logged}].parquet")
        )
        self.logged += len(changes)


def counts(progress) -> tuple:
    return (
        progress.new_rows,
        progress.missed_rows,
        progress.log_rows,
        progress.version.held_rows,
    )


def test_each_file_is_read_once_regardless_of_arrival_time(
    target, tmp_path, monkeypatch
):
    harness = IngestionHarness(target, tmp_path, A)
    opened = []
    original_read = Feed.read
    monkeypatch.setattr(
        Feed,
        "read",
        lambda feed, files: opened.extend(files) or original_read(feed, files),
    )
    assert counts(harness.run().catch_up(at(1))[A]) == (0, 0, 0, 0)
    harness.log(A, ("I", 2, 2, "between polls"), ("D", 4, 1, None))
    assert counts(harness.run().catch_up(at(3))[A]) == (2, 0, 1, 1)
    assert counts(harness.run().catch_up(at(3))[A]) == (0, 0, 0, 1)
    assert_rows(harness.run().read(A), [(1, "base"), (2, "between polls")])
    harness.log(A, ("I", 5, 3, "just in time"), file="[0].parquet")
    harness.run().finish()
    assert_rows(harness.run().read(A), [(2, "between polls"), (3, "just in time")])
    assert len(opened) == 2 and target.table(*A, "replay_errors").read().isEmpty()


@pytest.mark.parametrize("stop_at", ["intake", "replica"])
def test_crash_after_storing_changes_preserves_counts(
    target, tmp_path, monkeypatch, stop_at
):
    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    harness = IngestionHarness(target, tmp_path, A)
    harness.run().catch_up(at(3))
    harness.log(A, ("U", 3, 1, "too late"), ("I", 4, 2, "due"), ("I", 9, 3, "held"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            f"tableferry.workflows.{stop_at}.publish_manifest", raise_storage_error
        )
        harness.run().catch_up(at(5))
    assert counts(harness.run().catch_up(at(5))[A]) == (3, 1, 1, 1)
    assert_rows(harness.run().read(A), [(1, "base"), (2, "due")])
    assert_rows(
        harness.run().replica.errors(A).select("label", "_reason"),
        [("too late", LATE_ARRIVAL_REASON)],
    )


def test_unbounded_catch_up_ends_at_last_change(target, tmp_path, monkeypatch):
    monkeypatch.setattr("tableferry.workflows.change_log.MAX_PARTS_PER_DAY", 1)
    harness = IngestionHarness(target, tmp_path, A)
    for hours in (30, 31):
        harness.log(A, ("I", hours, hours, "new"))
        assert counts(harness.run().catch_up(None)[A]) == (1, 0, 1, 0)
        assert harness.run().replica.checkpoint == at(hours)
    harness.log(A, ("D", 30, 1, None))
    assert counts(harness.run().catch_up(None)[A]) == (1, 1, 0, 0)
    harness.run().finish(replay_missed=False)
    assert_rows(target.table(*A).read(), [(1, "base"), (30, "new"), (31, "new")])


def test_corrupt_log_stalls_its_table_until_repaired(target, tmp_path):
    harness = IngestionHarness(target, tmp_path, A, B)
    (harness.folders[A] / "first.parquet").write_text("not Parquet")
    harness.log(B, ("U", 1, 1, "healthy"))
    with pytest.raises(ExportError):
        harness.run().catch_up(at(2), strict=True)
    assert "first.parquet" in harness.run().catch_up(at(2))[A].version.problem
    assert_rows(harness.run().read(B), [(1, "healthy")])
    assert harness.run().replica.reached(A) < harness.run().replica.reached(B) == at(2)

    harness.log(A, ("U", 1, 1, "repaired"), file="first.parquet")
    (harness.folders[B] / "last.parquet").write_text("not Parquet")
    target.table(*B).replace(
        make_df(harness.spark, ITEMS, (0, "from an earlier migration"))
    )
    harness.run().finish(replay_missed=False)
    assert_rows(target.table(*A).read(), [(1, "repaired")])
    assert not target.table(*B).exists()
    failures_df = target.failures.read().select("operation", "object_name")
    assert_rows(failures_df, [("replay changes", "a"), ("replay changes", "b")])


def test_invalid_changes_are_quarantined_and_not_applied(spark, target):
    schema = "id decimal(9,1), label binary"
    plan = TablePlan(
        (
            ColumnPlan("ID", "NUMBER", "smallint", is_key=True),
            ColumnPlan("LABEL", "VARCHAR2", "string", max_length=4),
        )
    )
    table = replace(
        planned(make_df(spark, schema, (1, b"one"), (2, b"two"))), plan=plan
    )
    changes = [
        ("I", 70_000, b"wide"),
        ("I", 3, b"too long"),
        ("U", 3, b"none"),
        ("U", 1, b"\xff"),
        ("I", None, b"null"),
        ("D", Decimal("1.5"), None),
        ("D", 2, b"too long"),
        ("I", 4, b"a\0b     "),
    ]
    log_rows = ((op, at(1), seq, 0, *row) for seq, (op, *row) in enumerate(changes))
    log_df = make_df(spark, f"{LOG_METADATA_SCHEMA}, {schema}", *log_rows)
    replication = Replication(
        target, sources={A: ChangeSource(log_df.union(log_df), table)}
    )
    replication.start_unchecked({A: KeyedTable(scan_table(table), ["id"])})
    assert replication.catch_up(at(1))[A][1:4] == (8, 4, 2)
    replication.finish()
    assert_rows(target.table(*A).read(), [(1, "one"), (4, "a\0b     ")])
    assert_rows(
        target.table(*A, MISFIT_CHANGES).read().select("id", "label", "_reason"),
        [
            (70_000, b"wide", 'no smallint in "ID" '),
            (3, b"too long", 'over 4 characters in "LABEL" '),
            (1, b"\xff", 'invalid byte in "LABEL" '),
            (None, b"null", 'null in "ID" '),
        ],
    )
    assert_rows(target.failures.read().select("operation"), [("convert changes",)])


def test_live_migration_discovers_files_added_after_dataframe_creation(
    spark, target, tmp_path
):
    schema = f"_op string, _time timestamp_ntz, _seq bigint, _old struct<id: bigint>, {ITEMS}"
    table = planned(make_df(spark, ITEMS, (1, "base")), ColumnPlan("LABEL", "VARCHAR2"))

    def append_event(op: str, hours: int, old_id: int | None, *row) -> None:
        event_df = make_df(spark, schema, (op, at(hours), hours, {"id": old_id}, *row))
        event_df.write.mode("append").parquet(f"{tmp_path}/events")

    def horizons():
        append_event("UPDATE", 2, 2, 3, "moved")
        yield at(2)
        append_event("DELETE", 3, 1, None, None)

    append_event("INSERT", 1, None, 2, "new")
    tables = migrate_live(
        {table: spark.read.parquet(f"{tmp_path}/events")}, horizons(), target
    )
    assert_rows(tables["app", "t"], [(3, "moved")])
