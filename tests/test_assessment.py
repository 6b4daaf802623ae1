"""Tests that the cost estimate counts each migratable object once and avoids redundant scans."""

from tableferry.plans.assessment import cost_estimate
from tableferry.sources.dictionary import DataDictionary
from tests.builders import dictionary, entry, table
from tests.support import assert_rows


def estimate_tasks(spark, *entries):
    estimate_df = cost_estimate(dictionary(spark, *entries))
    return estimate_df.select(
        "task_type", "task_content", "task_unit", "migration_hours"
    )


def line(object_name, object_type, text):
    return entry(
        "source", object_name, object_type=object_type, line_no=1, line_text=text
    )


def test_counts_only_compiled_units_and_deduplicates_lines(spark):
    tasks_df = estimate_tasks(
        spark,
        entry("procedures", "F", object_type="FUNCTION"),
        *[line("F", "FUNCTION", "é" * 256)] * 2,
        line("F", "PROCEDURE", "a namesake that is not compiled"),
        entry("procedures", "P", object_type="PACKAGE"),
        line("P", "PACKAGE", "a specification"),
        line("P", "PACKAGE BODY", "x" * 513),
        entry("procedures", "Q", object_type="PACKAGE", procedure_name="MEMBER"),
        line("Q", "PACKAGE BODY", "only a member is listed"),
    )
    assert_rows(
        tasks_df,
        [("functions", 512, "characters", 1), ("packages", 513, "characters", 2)],
    )


def test_omits_tasks_without_input(spark):
    tasks_df = estimate_tasks(
        spark,
        table("T"),
        entry("segments", "GONE", segment_type="TABLE", size_bytes=5),
        entry("procedures", "F", object_type="FUNCTION"),
    )
    assert_rows(tasks_df, [("tables", 1, "count", 1)])


def test_null_segment_size_counts_as_zero(spark):
    tasks_df = estimate_tasks(
        spark, table("T"), entry("segments", "T", segment_type="TABLE")
    )
    assert_rows(
        tasks_df, [("tables", 1, "count", 1), ("data_migration", 0, "bytes", 0)]
    )


def test_scans_code_export_once(spark, small_dir, capsys):
    cost_estimate(DataDictionary.from_folder(spark, small_dir)).explain("formatted")
    assert capsys.readouterr().out.count("dict_code.parquet") == 1
