"""Test that marking superseded rows in a large replica gives the same result as a merge by key."""

import random

import pytest

from tableferry.operators import skew
from tableferry.workflows import replica as replicas
from tableferry.workflows.replica import KeyedTable, Replica, start_replica
from tests.builders import ITEMS, apply_changes_sequentially, at, make_df, make_item_log
from tests.support import assert_rows

NAME = ("app", "items")


@pytest.fixture(autouse=True)
def small_tables_are_marked(monkeypatch):
    monkeypatch.setattr(replicas, "MIN_ROWS_TO_MARK", 0)


def started(spark, target, rows) -> Replica:
    return start_replica(
        target, {NAME: KeyedTable(make_df(spark, ITEMS, *rows).coalesce(2), ["id"])}
    )


def has_hash_shuffle(df) -> bool:
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_pending_changes_are_read_without_a_shuffle(spark, target, monkeypatch):
    monkeypatch.setattr(replicas, "MAX_PENDING_FOLDERS", 2)
    rng = random.Random(1)
    base = dict.fromkeys(range(10_000), "base")
    keys = [*range(0, 10_000, 97), *range(4090, 4100), *range(9990, 10_020)]
    log = [(rng.choice("IUD"), n % 4 + 1, rng.choice(keys), str(n)) for n in range(800)]
    replica = started(spark, target, base.items())
    for hour in range(1, 5):
        version = replica.catch_up({NAME: make_item_log(spark, *log)}, at(hour))[
            NAME
        ].version
        expected, _ = apply_changes_sequentially(
            base, [change for change in log if change[1] <= hour]
        )
        actual_df = Replica(target).read(NAME)
        assert version.pending and not has_hash_shuffle(actual_df)
        assert_rows(actual_df, expected.items())
    compacted = replica.drain(NAME, version, make_item_log(spark, *log), False, False)
    assert not compacted.pending and not compacted.marks
    target.table(*NAME).publish(
        compacted.columns, {path: path for path in compacted.base}
    )
    assert_rows(target.table(*NAME).read(), expected.items())


def test_null_and_duplicate_keys_match_merge_semantics(spark, target):
    replica = started(
        spark, target, [(None, "base"), *2 * [(n, "base") for n in range(10)]]
    )
    log_df = make_item_log(
        spark, ("I", 1, None, "first"), ("U", 1, 0, "both"), ("I", 2, None, "second")
    )
    for hour in (1, 2):
        replica.catch_up({NAME: log_df}, at(hour))
    unchanged_rows = [(None, "base"), *2 * [(n, "base") for n in range(1, 10)]]
    assert_rows(replica.read(NAME), [*unchanged_rows, (0, "both"), (None, "second")])


def test_falls_back_to_merge_when_marks_exceed_broadcast_limit(
    spark, target, monkeypatch
):
    monkeypatch.setattr(replicas, "MIN_ROWS_TO_CHOOSE_FILES", 0)
    base = dict.fromkeys(range(20), "base")
    log = [
        ("I", 1, 30, "new"),
        ("D", 2, 0, None),
        ("U", 2, 30, "newer"),
        ("U", 3, 1, "changed"),
    ]
    replica = started(spark, target, base.items())
    for hour in (1, 2, 3):
        replica.catch_up({NAME: make_item_log(spark, *log)}, at(hour))
        expected, _ = apply_changes_sequentially(
            base, [change for change in log if change[1] <= hour]
        )
        assert has_hash_shuffle(replica.read(NAME)) == (hour > 1)
        assert_rows(replica.read(NAME), expected.items())
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
