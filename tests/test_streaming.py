"""Test that streaming matches batch results regardless of batching, arrival order or restarts."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tableferry.jobs import changes, replication, replication_sql
from tableferry.operators import skew
from tableferry.operators.changes import LOG_METADATA_SCHEMA
from tableferry.sources.feeds import read_backlog, read_feed
from tableferry.storage.tables import Table
from tableferry.streaming.batches import start_foreach_batch
from tableferry.streaming.replica import StreamingReplica
from tableferry.workflows.change_log import ChangeLog
from tests.builders import ITEMS, apply_changes_sequentially, at, make_df, make_item_log
from tests.support import assert_matches_sql, assert_rows

BASE = {0: "a", 1: "b", 2: None}


def generate_random_log(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice("IIUUDX"), rng.randrange(60), rng.randrange(9), str(seq))
        for seq in range(90)
    ]


def expected_state_at(log: list[tuple], hours: float):
    return apply_changes_sequentially(
        BASE, [change for change in log if change[1] <= hours]
    )[0].items()


def test_change_log_deduplicates_on_append(spark, folder, monkeypatch):
    monkeypatch.setattr("tableferry.workflows.change_log.MAX_PARTS_PER_DAY", 1)
    log = ChangeLog(Table(folder))
    changes_df = make_item_log(spark, *generate_random_log(0))
    batches = [
        changes_df.filter(condition)
        for condition in ("_seq < 50", "false", "_seq > 29", "true")
    ]
    assert [log.append(batch_df.union(batch_df)) for batch_df in batches] == [
        50,
        0,
        40,
        0,
    ]
    assert len(log.table.parts()) == 3
    assert_rows(log.read(), changes_df)
    assert_rows(log.read(at(25), at(26)), changes_df.filter("day(_time) = 10"))


@pytest.mark.parametrize(
    ("seed", "broadcast"), [(0, skew.MAX_BROADCAST_BYTES), (1, -1)]
)
def test_late_and_duplicate_batches_match_reference(
    spark, folder, monkeypatch, seed, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast)
    monkeypatch.setattr("tableferry.streaming.replica.MAX_VERDICT_PARTS", 2)
    monkeypatch.setattr("tableferry.streaming.buckets.MAX_PARTS_PER_BUCKET", 2)
    log = generate_random_log(seed)
    replica = StreamingReplica(folder, ["id"])
    replica.load(make_df(spark, ITEMS, *BASE.items()))
    batches = [
        make_item_log(spark, *log).filter(f"_seq % 3 = {batch_id}")
        for batch_id in range(3)
    ]
    replica.apply(batches[2], None)
    assert_rows(replica.read(), BASE.items())
    for batch_df, watermark in (
        (batches[0], at(40)),
        (batches[0], at(10)),
        (batches[1], None),
    ):
        replica.apply(batch_df, watermark)
    assert replica.horizon == at(40) and replica.log.read().count() == len(log)
    assert_rows(replica.read(), expected_state_at(log, 40))
    replica.advance(at(60))
    assert_rows(replica.read(), expected_state_at(log, 60))


def test_late_change_can_invalidate_applied_changes(spark, folder):
    replica = StreamingReplica(folder, ["id"])
    replica.load(make_df(spark, ITEMS, (1, "base")))
    replica.apply(
        make_item_log(spark, ("U", 5, 1, "new"), ("I", 5, 2, "second")), at(9)
    )
    replica.apply(
        make_item_log(spark, ("D", 1, 1, None), ("I", 1, 2, "first"), first_number=2),
        at(9),
    )
    assert_rows(replica.read(), [(2, "first")])


def test_late_change_reads_only_affected_bucket(spark, folder, tmp_path):
    replica = StreamingReplica(folder, ["id"])
    keys = range(40)
    replica.load(make_df(spark, ITEMS, *((key, "base") for key in keys)))
    replica.apply(
        make_item_log(spark, *(("U", 30, key, "new") for key in keys)), at(40)
    )
    unrelated_files = {
        file: file.read_bytes()
        for name in ("base", "history", "log")
        for file in (tmp_path / name).rglob("*.parquet")
        if name == "log" or 7 not in pq.read_table(file)["id"].to_pylist()
    }
    assert len(unrelated_files) > 6
    for file in unrelated_files:
        file.write_text("deliberately damaged, so that reading it would fail")
    replica.apply(make_item_log(spark, ("D", 1, 7, None), first_number=40), at(40))
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    assert_rows(replica.read(), [(key, "new") for key in keys if key != 7])


def test_point_lookups_match_reference(spark, folder, monkeypatch):
    monkeypatch.setattr("tableferry.streaming.buckets.ROWS_PER_PAGE", 2)
    monkeypatch.setattr("tableferry.streaming.buckets.HASHES_PER_SCAN", 4)
    base = BASE | dict.fromkeys(range(100, 400), "other")
    log = generate_random_log(2)
    replica = StreamingReplica(folder, ["id"])
    replica.load(make_df(spark, ITEMS, *base.items()))
    for batch_id in range(2):
        replica.apply(
            make_item_log(spark, *log).filter(f"_seq % 2 = {batch_id}"),
            at(30 + 30 * batch_id),
        )
    assert_rows(replica.read(), apply_changes_sequentially(base, log)[0].items())
    bloom_filter_query = f"""SELECT bool_and(bloom_filter_offset IS NOT NULL)
        FROM parquet_metadata('{folder.path}/base/**/*.parquet')
        WHERE path_in_schema LIKE '%hash'"""
    assert duckdb.sql(bloom_filter_query).fetchall() == [(True,)]


def test_backlog_streams_in_arrival_order_with_full_parallelism(spark, folder):
    hours = random.Random(1).sample(range(90), 90)
    df = make_df(
        spark,
        "hour int, arrived timestamp_ntz",
        *((h, at(h)) for h in hours),
        (-1, None),
    )
    export_df = Table(folder / "export").replace(df.repartition(2))
    staging_table = Table(folder / "spool")
    batches = []
    start_foreach_batch(
        read_backlog(export_df, "arrived", 3, staging_table),
        lambda batch_df: batches.append(sorted(row.hour for row in batch_df.collect())),
        folder / "progress",
        None,
    ).awaitTermination()
    assert batches == [list(range(-1, 30)), list(range(30, 60)), list(range(60, 90))]
    assert (
        len(staging_table.read().inputFiles()) == 3 * export_df.rdd.getNumPartitions()
    )


def test_stream_resumes_after_failure_between_log_append_and_publish(
    spark, folder, monkeypatch
):
    log = generate_random_log(5)
    feed_dir = (folder / "feed").path
    make_item_log(spark, *log).repartition(3).write.parquet(feed_dir)
    feed_df = read_feed(
        spark, feed_dir, f"{LOG_METADATA_SCHEMA}, {ITEMS}", files_per_batch=1
    )
    failing_replica = StreamingReplica(folder / "replica", ["id"])
    append_counts = []

    def append_then_fail_on_second_call(batch_df):
        append_counts.append(ChangeLog.append(failing_replica.log, batch_df))
        assert len(append_counts) < 2

    failing_replica.load(make_df(spark, ITEMS, *BASE.items()))
    monkeypatch.setattr(failing_replica.log, "append", append_then_fail_on_second_call)
    with pytest.raises(StreamingQueryException):
        failing_replica.follow(feed_df, lambda: at(50)).awaitTermination()

    resumed_replica = StreamingReplica(folder / "replica", ["id"])
    query = resumed_replica.follow(feed_df, lambda: at(50))
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [1, 2]
    assert_rows(resumed_replica.read(), expected_state_at(log, 50))


def test_restarting_completed_stream_is_idempotent(spark, small_dir, folder):
    for _ in range(2):
        actual_df = replication.replication_stream(spark, small_dir, folder.path)
        assert_matches_sql(actual_df, small_dir, replication_sql.REPLICATION_STREAM)
    commits_dir = folder / "streamed/ledger/src_postings/progress/commits"
    assert commits_dir.names() == ["0", "1", "2"]
