"""Test set-based CDC capture, replay and lineage against a sequential reference implementation."""

import random
from datetime import timedelta
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.errors import PlanError
from tableferry.operators import changes, replay
from tableferry.operators.lineage import key_lineage
from tableferry.operators.skew import KeyProfile
from tests.builders import ITEMS, apply_changes_sequentially, at, make_df, make_item_log
from tests.support import assert_rows

KEY = ["id"]
EVENTS_SCHEMA = (
    "_op string, _time timestamp_ntz, _seq bigint, _old struct<id: bigint>, " + ITEMS
)

CHANGES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("IIUUDX"),
        st.sampled_from([0, 0.001, 1, 2, 26, 26.5, 27]),
        st.integers(0, 7),
        st.sampled_from([None, "", "a", "b"]),
    ),
    min_size=30,
    max_size=60,
)
BASE = {0: "a", 1: None, 2: "b", 3: ""}


def events(spark, *rows):
    """Build CDC events from (op, hours, old id, new id, label) tuples, sequenced in input order."""
    indexed_rows = enumerate(rows)
    return make_df(
        spark,
        EVENTS_SCHEMA,
        *(
            (op, at(h), seq, {"id": old}, *new)
            for seq, (op, h, old, *new) in indexed_rows
        ),
    )


@pytest.mark.parametrize("hot", [None, "id >= 0", "id % 3 = 0"])
@pytest.mark.parametrize("hours_apart", [0, 0.007, 13.1])
def test_replay_matches_reference_for_all_histories_up_to_six_changes(
    spark, monkeypatch, hours_apart, hot
):
    histories = [
        ops
        for size in range(7)
        for ops in product("IUDx", repeat=size)
        for _ in range(2)
    ]
    base = {key: "base" for key in range(0, len(histories), 2)}
    log = [
        (op, step * hours_apart, key, None if step == 2 else f"{op}{step}")
        for key, ops in enumerate(histories)
        for step, op in enumerate(ops)
    ]
    expected_rows, expected_reasons = apply_changes_sequentially(base, log)
    base_df = make_df(spark, ITEMS, *base.items())
    log_df = make_item_log(spark, *log)
    log_df = log_df.union(log_df.filter("_seq % 5 = 0")).repartition(3)
    non_broadcast_profile = KeyProfile(log_df.select(KEY), len(log), 2**40, hot)
    monkeypatch.setattr(replay, "profile_keys", lambda *_: non_broadcast_profile)
    assert_rows(replay.replay(base_df, log_df, KEY), expected_rows.items())
    reasons_df = (
        replay.classify_changes(log_df, base_df, KEY).select("_seq", "_reason").dropna()
    )
    assert_rows(reasons_df, expected_reasons.items())


def test_long_histories_are_classified_across_runs(spark, small_keys_are_hot):
    rng = random.Random(1)
    ops = rng.choices("IDUX", weights=(2, 2, 30, 1), k=3000)
    log = [(op, rng.randrange(4), rng.randrange(6), str(n)) for n, op in enumerate(ops)]
    expected_rows, expected_reasons = apply_changes_sequentially(BASE, log)
    base_df = make_df(spark, ITEMS, *BASE.items())
    log_df = make_item_log(spark, *log).repartition(3)
    assert_rows(replay.replay(base_df, log_df, KEY), expected_rows.items())
    reasons_df = (
        replay.classify_changes(log_df, base_df, KEY).select("_seq", "_reason").dropna()
    )
    assert_rows(reasons_df, expected_reasons.items())


@given(CHANGES_STRATEGY, st.sampled_from([0, 1, 26.5]))
def test_replaying_adjacent_windows_matches_full_replay(spark, log, cutoff):
    state_df = make_df(spark, ITEMS, *BASE.items())
    duplicated_log_df = make_item_log(spark, *log).union(make_item_log(spark, *log))
    for window in ((at(-1), at(cutoff)), (at(cutoff), None)):
        replayed_df = replay.replay(
            state_df, changes.change_window(duplicated_log_df, *window), KEY
        )
        state_df = make_df(spark, ITEMS, *replayed_df.collect())
    assert_rows(state_df, apply_changes_sequentially(BASE, log)[0].items())


@given(CHANGES_STRATEGY, st.sampled_from([-1, 1, 26]))
def test_net_changes_match_snapshot_diff(spark, log, cutoff):
    before, _ = apply_changes_sequentially(
        BASE, [change for change in log if change[1] <= cutoff]
    )
    after, _ = apply_changes_sequentially(BASE, log)
    expected = [("D", key, None) for key in before.keys() - after.keys()]
    expected += [
        ("U" if k in before else "I", k, label)
        for k, label in after.items() - before.items()
    ]
    net_changes_df = replay.compute_net_changes(
        make_df(spark, ITEMS, *BASE.items()),
        make_item_log(spark, *log),
        KEY,
        at(cutoff),
    )
    assert_rows(net_changes_df, expected)


def test_change_window_excludes_start_and_includes_end(spark):
    log_df = make_item_log(spark, ("I", 1, 1, ""), ("I", 2, 2, ""))
    epsilon = timedelta(microseconds=1)
    assert_rows(changes.change_window(log_df, at(1), at(2)).select("id"), [(2,)])
    assert_rows(
        changes.change_window(log_df, at(1) - epsilon, at(2) - epsilon).select("id"),
        [(1,)],
    )


def test_replay_preserves_values_and_special_column_names(spark):
    columns = "'k' AS `a.b`, 1 AS `select`, %s AS op, TIMESTAMP_NTZ '-0043-03-15' AS `log time`"
    metadata_columns = (
        "'U' AS _op, TIMESTAMP_NTZ '2024-01-01' AS _time, 1L AS _seq, 0 AS _step"
    )
    base_df = spark.sql(f"SELECT {columns % '1d'}")
    log_df = spark.sql(f"SELECT {metadata_columns}, {columns % '-0d'}")
    replayed_df = replay.replay(
        base_df, changes.deduplicate_changes(log_df), ["a.b", "select"]
    )
    strings_df = replayed_df.selectExpr("string(op)", "string(`log time`)")
    assert_rows(strings_df, [("-0.0", "-0043-03-15 00:00:00")])


def test_replay_requires_primary_key(spark):
    with pytest.raises(PlanError, match="no primary key"):
        replay.replay(make_df(spark, ITEMS), make_item_log(spark), [])


def test_capture_converts_events_to_log_rows(spark):
    events_df = events(
        spark,
        ("INSERT", 0, 9, 1, "a"),
        ("UPDATE", 0, 1, 1, None),
        ("UPDATE", 0, 1, 2, "b"),
        ("DELETE", 0, 2, 9, "stale"),
        ("update", 0, 1, 1, ""),
        ("UPDATE", 0, None, 1, ""),
        ("UPDATE", 0, 1, None, ""),
        ("INSERT", 0, 1, None, ""),
        ("DELETE", 0, None, 1, ""),
    )
    assert_rows(
        changes.capture(events_df, KEY).drop("_time"),
        [
            ("I", 0, 0, 1, "a"),
            ("U", 1, 0, 1, None),
            ("D", 2, 0, 1, None),
            ("I", 2, 1, 2, "b"),
            ("D", 3, 0, 2, None),
        ],
    )
    assert_rows(
        changes.unusable_events(events_df, KEY).select("_seq", "_reason"),
        [(4, "unknown verb"), *((seq, "missing key") for seq in range(5, 9))],
    )


@pytest.mark.parametrize(("seed", "hot_from"), [(0, 0), (1, 0), (2, 10_000)])
def test_lineage_tracks_rows_through_key_changes(spark, monkeypatch, seed, hot_from):
    monkeypatch.setattr("tableferry.operators.skew.MIN_HOT_ROWS", hot_from)
    rng = random.Random(seed)
    keys = [*range(12), None]
    ops = ["UPDATE"] * 30 + ["INSERT", "update", "DELETE"]
    feed = [
        (rng.choice(ops), rng.randrange(40) ** 2 / 50, *rng.choices(keys, k=2), None)
        for _ in range(150)
    ]
    feed += [("UPDATE", 0, key, key + 1, None) for key in range(100, 200)]

    def trace_key(start_key: int) -> tuple:
        key, key_changes = start_key, 0
        for op, _, old_key, new_key, _ in sorted(feed, key=lambda event: event[1]):
            if old_key == key and op == "DELETE":
                return start_key, (key,), key_changes, True
            if old_key == key and op == "UPDATE" and new_key not in (None, key):
                key, key_changes = new_key, key_changes + 1
        return start_key, (key,), key_changes, False

    start_keys = [*range(14), 100, 150]
    events_df = events(spark, *feed)
    lineage_df = key_lineage(
        make_df(spark, "id bigint", *zip(start_keys)), events_df.union(events_df), KEY
    )
    assert_rows(lineage_df, map(trace_key, start_keys))
