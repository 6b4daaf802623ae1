"""Test the safe horizon, replication backlog counts and migration sizing estimates."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from tableferry.jobs import changes, loading, quality
from tableferry.operators import horizon
from tests.builders import at, make_df
from tests.support import assert_rows, connect_duckdb, get_physical_plan

SECOND = timedelta(seconds=1)


def assert_quantile(
    sorted_values: list, value, quantile: float, tolerance: float
) -> None:
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) / len(sorted_values) <= quantile + tolerance
    )
    assert (
        bisect_right(sorted_values, value) / len(sorted_values) >= quantile - tolerance
    )


def test_safe_horizon_ignores_unparseable_start_times(spark):
    invalid_times = [
        "02/30/24 01:00:00",
        "13/01/24 01:00:00",
        "01/01/24 24:00:00",
        "01/01/24 01:00:60",
        "1/01/24 01:00:00",
        "01/01/2024 01:00:00",
        "01/01/24 01:00:00\n",
        "01/01/٢٤ 01:00:00",
        "",
    ]
    valid_times = ["01/01/99 00:00:00", "03/10/24 02:30:00", "03/10/24 02:30:00"]
    rows = [(at(30), text) for text in valid_times + invalid_times] + [(at(31), None)]
    assert_rows(
        horizon.compute_safe_horizons(make_df(spark, horizon.POLLS_SCHEMA, *rows)),
        [
            (at(30), 3, 9, datetime(2024, 3, 10, 2, 29, 59)),
            (at(31), 0, 0, at(31) - SECOND),
        ],
    )


@pytest.mark.parametrize("poll_count", [0, 5, 1300])
def test_backlog_counts(spark, poll_count):
    rng = random.Random(poll_count)
    starts = {at(hour): at(hour - rng.randint(-1, 4)) for hour in range(poll_count)}
    times = [
        at(hour) - SECOND * offset
        for hour in range(-2, poll_count + 2)
        for offset in range(3)
    ]
    log = [tuple(rng.choices(times, k=2)) for _ in range(500)]

    def expected_row(polled_at: datetime, safe_horizon: datetime) -> tuple:
        return (
            polled_at,
            safe_horizon,
            (polled_at - safe_horizon) // SECOND,
            sum(arrived <= polled_at and time <= safe_horizon for time, arrived in log),
            sum(arrived <= polled_at and time > safe_horizon for time, arrived in log),
            sum(
                arrived > polled_at and safe_horizon < time <= polled_at
                for time, arrived in log
            ),
            sum(arrived > polled_at and time <= safe_horizon for time, arrived in log),
        )

    polls = [
        (polled_at, f"{start:%m/%d/%y %H:%M:%S}") for polled_at, start in starts.items()
    ]
    backlog_df = horizon.compute_backlog(
        make_df(spark, "_time timestamp_ntz, _arrived timestamp_ntz", *log),
        make_df(spark, horizon.POLLS_SCHEMA, *polls),
    )
    assert_rows(
        backlog_df,
        [
            expected_row(polled_at, start - SECOND)
            for polled_at, start in starts.items()
        ],
    )


def test_backlog_scans_log_once(spark, small_dir):
    plan = get_physical_plan(changes.replication_backlog(spark, small_dir))
    assert plan.count("FileScan parquet [log_seq") == 1


def test_split_points_approximate_key_quantiles(spark, data_dir):
    keys = [
        key
        for (key,) in connect_duckdb(data_dir)
        .sql("SELECT account_id FROM src_postings ORDER BY 1")
        .fetchall()
    ]
    split_points = sorted(loading.scan_split_points(spark, data_dir).collect())
    assert [index for index, _ in split_points] == list(range(1, 16))
    assert [key for _, key in split_points] == sorted(key for _, key in split_points)
    for index, key in split_points:
        assert_quantile(keys, key, index / 16, 0.005)


def test_long_value_sizing_matches_sample_data(spark, data_dir):
    profiles = quality.long_value_sizing(spark, data_dir).collect()
    assert [profile.column_name for profile in profiles] == [
        "narrative",
        "form_xml",
        "scan_image",
    ]
    for name, count, max_size, oversized, *percentiles in profiles:
        query = f"SELECT octet_length({name}) FROM src_dossiers WHERE {name} IS NOT NULL ORDER BY 1"
        sizes = [size for (size,) in connect_duckdb(data_dir).sql(query).fetchall()]
        assert (count, max_size, oversized) == (
            len(sizes),
            sizes[-1],
            sum(s > 32767 for s in sizes),
        )
        for size, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert_quantile(sizes, size, quantile, 0.002)


def test_daily_distinct_key_estimates_are_within_tolerance(spark, data_dir):
    log = (
        connect_duckdb(data_dir)
        .sql("SELECT log_time, account_id, entry_no FROM posting_log")
        .fetchall()
    )
    days = sorted(changes.change_log_profile(spark, data_dir).collect())
    seen_keys = set()
    assert [day.log_date for day in days] == sorted({row[0].date() for row in log})
    for day in days:
        rows = [row for row in log if row[0].date() == day.log_date]
        keys = {row[1:] for row in rows}
        seen_keys |= keys
        assert day.last_time == max(rows)[0]
        assert (day.day_keys, day.total_keys) == pytest.approx(
            (len(keys), len(seen_keys)), 0.05, 2
        )
