"""Test replication from initial load to cutover, including restarts."""

import os

import pytest

from tableferry.errors import PlanError, ReplayError, StateError
from tableferry.plans.tables import ColumnPlan, PlannedTable, TablePlan
from tableferry.sources.exports import SourceTable
from tableferry.workflows.replica import (
    FIRST_CHECKPOINT,
    KeyedTable,
    Replica,
    start_replica,
)
from tableferry.workflows.replication import STATE_DIR, Replication, migrate_live
from tests.builders import ITEMS, apply_changes_sequentially, at, make_df, make_item_log
from tests.support import assert_rows

A, B = ("app", "a"), ("app", "b")
BASE = {key: "base" for key in range(20)}


def make_keyed_table(spark, rows=BASE.items()) -> KeyedTable:
    return KeyedTable(make_df(spark, ITEMS, *rows), ["id"])


@pytest.mark.parametrize(
    ("setting", "value", "pending"),
    [
        ("workflows.replica.MAX_PENDING_SHARE", 0, 0),
        ("workflows.replica.MAX_PENDING_FOLDERS", 1, 1),
        ("operators.skew.MAX_BROADCAST_BYTES", 0, 3),
        ("operators.skew.MIN_HOT_ROWS", 0, 3),
        ("workflows.replica.MIN_ROWS_TO_NARROW", 0, 3),
    ],
)
def test_replica_matches_reference_after_each_catch_up(
    spark, target, monkeypatch, setting, value, pending
):
    monkeypatch.setattr(f"tableferry.{setting}", value)
    log = [
        ("I", 1, 30, "new"),
        ("D", 1, 0, None),
        ("I", 2, 30, "again"),
        ("U", 2, 0, "stray"),
        ("U", 2, 30, None),
        ("D", 4, 30, None),
        ("I", 4, 0, "back"),
        ("?", 5, 1, ""),
    ]
    replica = start_replica(target, {A: make_keyed_table(spark)})
    for hour in range(1, 6):
        progress = replica.catch_up({A: make_item_log(spark, *log)}, at(hour))[A]
        expected, _ = apply_changes_sequentially(
            BASE, [change for change in log if change[1] <= hour]
        )
        assert_rows(Replica(target).read(A), expected.items())
        assert progress.version.row_count == len(expected)
    assert len(progress.version.pending) == pending
    errors_df = replica.errors(A).select("_seq", "_reason")
    assert_rows(errors_df, [(2, "duplicate insert"), (7, "unknown operation")])


def test_strict_failure_in_one_table_publishes_nothing(spark, target):
    replica = start_replica(
        target, {A: make_keyed_table(spark), B: make_keyed_table(spark)}
    )
    logs = {
        A: make_item_log(spark, ("D", 1, 0, None)),
        B: make_item_log(spark, ("I", 1, 0, "again")),
    }
    with pytest.raises(ReplayError, match="1 log rows cannot be applied to b"):
        replica.catch_up(logs, at(1), strict=True)
    with pytest.raises(PlanError, match="no change log for b"):
        replica.catch_up({A: logs[A]}, at(1))
    assert Replica(target).checkpoint == FIRST_CHECKPOINT
    assert_rows(Replica(target).read(A), BASE.items())


def test_only_one_concurrent_catch_up_is_published(spark, target):
    replica = start_replica(target, {A: make_keyed_table(spark)})
    logs = {A: make_item_log(spark)}
    stale_replica = Replica(target)
    replica.catch_up(logs, at(2))
    with pytest.raises(StateError, match="another run"):
        stale_replica.catch_up(logs, at(1))
    assert Replica(target).checkpoint == at(2)


def test_start_rejects_tables_without_valid_key_and_cannot_run_twice(spark, target):
    invalid_tables = {
        ("app", "keyless"): KeyedTable(make_df(spark, ITEMS), []),
        ("app", "null"): make_keyed_table(spark, [(None, "")]),
        ("app", "twice"): make_keyed_table(spark, [(1, "a"), (1, "b")]),
    }
    replication = Replication(target)
    assert (
        replication.start({A: make_keyed_table(spark), **invalid_tables}).keys()
        == invalid_tables.keys()
    )
    assert replication.log(A).read().columns == [
        "_op",
        "_time",
        "_seq",
        "_step",
        "id",
        "label",
    ]
    with pytest.raises(StateError, match="started before"):
        Replication(target).start({B: make_keyed_table(spark)})
    assert list(Replication(target).replica.versions) == [A]


@pytest.mark.parametrize("restarted", [False, True])
def test_cutover_drains_log_and_finalizes_state(spark, target, restarted):
    replication = Replication(target)
    replication.start(
        {A: make_keyed_table(spark, [(1, "a")]), B: make_keyed_table(spark)}
    )
    replication.log(A).append(
        make_item_log(spark, ("I", 1, 1, "x"), ("I", 1, 2, "b"), ("D", 99, 1, None))
    )
    replication.catch_up(at(1))
    assert replication.log(A).read().count() == 3
    (Replication(target) if restarted else replication).finish()
    assert os.path.exists((target.folder / STATE_DIR).path) == restarted
    assert_rows(target.table(*A).read(), [(2, "b")])
    assert_rows(target.table(*B).read(), BASE.items())
    assert_rows(target.table(*A, "replay_errors").read().select("label"), [("x",)])
    for invalid_call in (
        lambda: replication.catch_up(at(100)),
        Replication(target).finish,
    ):
        with pytest.raises(StateError, match="has finished"):
            invalid_call()


def test_cutover_applies_late_changes_older_than_checkpoint(spark, target):
    replication = Replication(target)
    with pytest.raises(StateError, match="not been started"):
        replication.finish()
    replication.start({A: make_keyed_table(spark, [(1, "a")])})
    replication.log(A).append(
        make_item_log(spark, ("U", 2, 2, "updated"), ("D", 2, 1, None))
    )
    replication.catch_up(at(3))
    assert replication.replica.read(A).isEmpty()
    replication.log(A).append(make_item_log(spark, ("I", 1, 2, "late"), first_number=2))
    Replication(target).finish()
    assert_rows(target.table(*A).read(), [(2, "updated")])


def test_live_migration_resumes_after_interruption(spark, target):
    schema = "ID decimal(9,0), LABEL binary"
    source_df = spark.sql("SELECT 1 AS ID, X'610062' AS LABEL").to(
        make_df(spark, schema).schema
    )
    plan = TablePlan(
        (
            ColumnPlan("ID", "NUMBER", "int", is_key=True),
            ColumnPlan("LABEL", "VARCHAR2", "string", strip_zeros=True),
        )
    )
    events_df = make_df(
        spark,
        f"_op string, _time timestamp_ntz, _seq bigint, _old struct<ID: decimal(9,0)>, {schema}",
        ("INSERT", at(1), 1, {"ID": None}, 4, b"four"),
        ("UPDATE", at(2), 2, {"ID": 4}, 99, b"mo\0ved"),
        ("LOCK", at(2), 3, {"ID": 1}, 1, None),
        ("INSERT", at(3), 4, {"ID": None}, 1, b"again"),
    )
    tables = {
        PlannedTable(SourceTable("APP", "A", source_df, ("ID",)), plan): events_df
    }

    def yield_watermark_then_interrupt():
        yield at(1)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        migrate_live(tables, yield_watermark_then_interrupt(), target)
    assert_rows(Replication(target).replica.read(A), [(1, "ab"), (4, "four")])
    for _ in range(2):
        assert_rows(
            migrate_live(tables, [at(1), at(2)], target)[A], [(1, "ab"), (99, "moved")]
        )
    assert_rows(target.table(*A, "unusable_events").read().select("_seq"), [(3,)])
    assert_rows(target.table(*A, "replay_errors").read().select("_seq"), [(4,)])


def test_failed_initial_load_can_be_retried(spark, target):
    failing_table = KeyedTable(
        make_keyed_table(spark).rows.filter("assert_true(id < 0) IS NULL"), ["id"]
    )
    replica = Replica(target)
    replica.register({A: failing_table})
    with pytest.raises(Exception, match="is not true"):
        replica.copy_bases({A: failing_table})
    with pytest.raises(StateError, match="not been completed"):
        Replica(target).read(A)
    Replica(target).copy_bases({A: make_keyed_table(spark)})
    assert_rows(Replica(target).read(A), BASE.items())
