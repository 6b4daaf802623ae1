"""Test that each job with a reference SQL query returns exactly the same rows as that query."""

from importlib import import_module

import pytest

from tableferry.cli import discover_jobs
from tableferry.jobs import loading, loading_sql
from tests.support import assert_matches_sql, started_ahead

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL_BY_JOB[name])

    with started_ahead(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("job_name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job_name):
    comparisons[job_name].result()


def test_copy_outcomes_match_reference_sql(spark, data_dir):
    report_df = loading.migrate_tables(spark, data_dir)
    assert_matches_sql(
        report_df.drop("error_message"), data_dir, loading_sql.COPY_OUTCOMES
    )
    assert all(
        bool(row.error_message) == (row.status == "failed")
        for row in report_df.collect()
    )
