"""Test that hot keys are split across tasks and redundant table scans are avoided."""

import json
import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import pytest

from tableferry.operators import skew
from tests.builders import make_df
from tests.skewed_workloads import ROWS_PER_GROUP
from tests.support import assert_rows


@pytest.fixture(scope="module")
def events(tmp_path_factory) -> list[dict]:
    log_dir = tmp_path_factory.mktemp("events")
    command = [sys.executable, "-m", "tests.skewed_workloads", str(log_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    (log_file,) = log_dir.glob("local-*")
    return list(map(json.loads, log_file.read_bytes().splitlines()))


@pytest.fixture(scope="module")
def task_metrics(events) -> dict[str, list[dict]]:
    """Return task metrics from the Spark event log, grouped by workload."""
    workload_by_stage = {}
    metrics_by_workload = defaultdict(list)
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            workload_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "workload"
            ]
        elif event["Event"] == "SparkListenerTaskEnd":
            metrics_by_workload[workload_by_stage[event["Stage ID"]]].append(
                event["Task Metrics"]
            )
    return metrics_by_workload


@pytest.fixture(scope="module")
def largest_shuffle_read(task_metrics) -> dict[str, int]:
    """Return the maximum number of shuffle records read by a single task in each workload."""
    return {
        workload: max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
        )
        for workload, tasks in task_metrics.items()
    }


def find_scan_nodes(events: list[dict], folder: str) -> list[dict]:
    """Return the scan nodes from all query plans whose location contains `folder`."""
    nodes = [
        e["sparkPlanInfo"] for e in events if e["Event"].endswith("SQLExecutionStart")
    ]
    for node in nodes:
        nodes += node["children"]
    return [node for node in nodes if folder in node["metadata"].get("Location", "")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, small_keys_are_hot, how):
    left_df = spark.range(3000).selectExpr(
        "id", "int(get(array(7, 8, id), int(id % 4))) AS k"
    )
    right_df = make_df(
        spark, "k bigint, v string", (7, "a"), (7, "b"), (2, "c"), (None, "d")
    )
    assert_rows(
        skew.skew_join(left_df, right_df, ["k"], how), left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize(("partitions", "hot_rows"), [(8, 0), (1000, 1000)])
def test_hot_key_threshold_scales_with_partition_size(
    spark, small_keys_are_hot, partitions, hot_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(200_000).selectExpr("IF(id % 200 = 0, -1, id) AS k")
    assert df.filter(skew.profile_keys(df, ["k"]).is_hot or "false").count() == hot_rows
