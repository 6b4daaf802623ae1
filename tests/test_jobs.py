"""Test behavior shared across jobs: scalable query plans, empty inputs and the CLI."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry import cli
from tableferry.jobs import changes, loading, loading_sql, quality, replication_sql
from tests.support import EXPORTS, assert_matches_sql, get_physical_plan, started_ahead

JOBS = cli.discover_jobs()

SINGLE_PASS_JOBS = """audit_table zero_bytes invalid_encoding invalid_national_encoding long_value_limit
    source_scan strip_zeros route_list route_range route_hash""".split()

# Expected row counts for jobs that report on a fixed set of tables, columns or partitions.
FIXED_REPORTS = {
    "catchup_partitioned": 5,
    "long_value_sizing": 3,
    "migrate_database": 3,
    "migrate_tables": 3,
    "replicate_database": 3,
    "replication_restart": 8,
    "replication_start": 3,
    "target_inventory": 3,
}


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("empty")
    for name in EXPORTS:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), export_dir / f"{name}.parquet")
    return str(export_dir)


@pytest.fixture(scope="module")
def on_empty_exports(request, spark, empty_dir):
    with started_ahead(request, lambda name: JOBS[name](spark, empty_dir)) as futures:
        yield futures


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_row_level_jobs_scan_once_without_a_shuffle(spark, small_dir, name):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "GreaterThan(log_time" in get_physical_plan(
        changes.change_window(spark, small_dir)
    )
    filtered_df = loading.source_scan(spark, small_dir).filter("branch = 'X'")
    assert "EqualTo(branch,X)" in get_physical_plan(filtered_df)
    assert "scan_image" not in get_physical_plan(quality.audit_table(spark, small_dir))


def test_cli_passes_options_and_writes_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    output = str(tmp_path / "result")
    cli.main(
        ["change_window", small_dir, "--to-ts", "2024-05-07 12:00", "--output", output]
    )
    max_log_time = (
        spark.read.parquet(output).selectExpr("string(max(log_time))").first()[0]
    )
    assert "2024-05-07" < max_log_time <= "2024-05-07 12:00:00"
    with pytest.raises(SystemExit, match="unsupported character set"):
        cli.main(["invalid_encoding", small_dir, "--charset", "EBCDIC"])


def test_readme_examples_run(spark, small_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {"spark": spark, "exports": small_dir, "work": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert_matches_sql(namespace["copy"], small_dir, loading_sql.TABLE_COPY)
    assert_matches_sql(
        namespace["current"], small_dir, replication_sql.REPLICATION_FINISH
    )
