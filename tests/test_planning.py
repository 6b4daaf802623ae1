"""Test effort estimates, plan edits, sequences and target statements."""

import re

import duckdb
import pytest

from tableferry.catalog import objects
from tableferry.errors import PlanError
from tableferry.plans import assessment
from tableferry.plans.code import plan_code
from tableferry.plans.migration import plan_columns
from tableferry.plans.sequences import HIGHEST, LOWEST, synced_sequences
from tableferry.plans.tables import table_plans
from tableferry.storage.tables import Table
from tableferry.workflows.sequences import (
    create_sequences,
    sync_changed_sequences,
    sync_sequences,
)
from tests.builders import (
    column,
    constraint,
    dictionary,
    edits,
    entry,
    partitioned,
    make_sequence_entry,
    table,
)
from tests.support import assert_rows

INTEGER_TYPE_FIELDS = {"data_type": "NUMBER", "data_precision": 5, "data_scale": 0}


def function(
    name: str, source_text: str | None, object_type: str = "FUNCTION"
) -> list[dict]:
    procedure = entry("procedures", name, object_type=object_type.removesuffix(" BODY"))
    return [
        procedure,
        entry(
            "source", name, object_type=object_type, line_no=1, line_text=source_text
        ),
    ]


def trigger(name: str, body: str) -> dict:
    fields = {"base_object_type": "TABLE", "status": "ENABLED", "crossedition": "NO"}
    return entry(
        "triggers", name, table_owner="APP", trigger_type="X", sql_text=body, **fields
    )


def test_effort_is_summed_then_rounded_up_and_subtotalled(spark):
    source = dictionary(
        spark,
        *(table(f"T{i}") for i in range(11)),
        table("T0", owner="OTHER"),
        entry("segments", "T0", segment_type="TABLE", size_bytes=25 * 2**30),
        entry("segments", "T1", segment_type="TABLE", size_bytes=1),
        entry("segments", "T2", segment_type="TABLE PARTITION", size_bytes=2**40),
        *function("F", "ü" * 128),
        *function("G", "x" * 256),
        *function("P", "x" * 9000, "PACKAGE"),
        *function("P", None, "PACKAGE BODY"),
        trigger("TR", "x" * 120),
        entry("views", "V", sql_text="x" * 513),
    )
    report_df = assessment.cost_rollup(assessment.cost_estimate(source)).drop(
        "source_id"
    )
    assert_rows(
        report_df,
        [
            ("APP", 1, "data_migration", 25 * 2**30 + 1, "bytes", 2),
            ("APP", 2, "functions", 512, "characters", 1),
            ("APP", 3, "packages", 0, "characters", 0),
            ("APP", 4, "tables", 11, "count", 2),
            ("APP", 5, "triggers", 120, "characters", 1),
            ("APP", 6, "views", 513, "characters", 2),
            ("APP", 7, None, None, None, 8),
            ("OTHER", 1, "tables", 1, "count", 1),
            ("OTHER", 2, None, None, None, 1),
        ],
    )


def test_readiness_assessment_reports_issues_per_table(spark):
    source = dictionary(
        spark,
        *(table(name) for name in ("FINE", "HARD", "BARE")),
        table("SCRATCH", temp_flag="Y"),
        column("FINE", "ID", **INTEGER_TYPE_FIELDS),
        *constraint("FINE_PK", "FINE", "P", "ID"),
        *partitioned("FINE", "HASH", ["ID"], P1=None),
        *(
            column("HARD", *spec)
            for spec in [("A", "ROWID"), ("a", "LONG"), ("B", "LONG RAW")]
        ),
        *constraint("HARD_UK", "HARD", "U", "A"),
        *constraint("HARD_PK", "HARD", "P", "B", status="DISABLED"),
        *partitioned("HARD", "RANGE", ["A", "B"], P1="1, 2"),
        entry("segments", "FINE", segment_type="TABLE PARTITION", size_bytes=5),
        entry("segments", "FINE", segment_type="TABLE", size_bytes=2),
        entry("segments", "HARD", segment_type="INDEX", size_bytes=100),
    )
    assert_rows(
        assessment.assess_readiness(source).drop("source_id", "schema_name"),
        [
            ("FINE", True, 1, 0, 0, 0, False, 7),
            ("HARD", False, 3, 1, 2, 2, True, 0),
            ("BARE", False, 0, 0, 0, 0, False, 0),
        ],
    )


def test_latest_valid_edit_takes_precedence(spark):
    columns = (
        column("T", name, ordinal=ordinal)
        for name, ordinal in zip("ABCD", (None, 3, 2, 1))
    )
    source = dictionary(spark, table("T"), *columns, *constraint("PK", "T", "P", "D"))
    edits_df = edits(
        spark,
        ("t", "ignored", "migrate", None, "false"),
        ("t", None, "migrate", None, "yes"),
        ("t", "a", "type_name", None, "numeric(20, 4)"),
        ("t", "a", "type_name", None, None),
        ("t", "a", "options", None, '{"strip_zeros": "true"}'),
        ("t", "a", "options", None, None),
        ("t", "b", "options", None, '{"key": 1, "strip_zeros": "true"}'),
        ("t", "b", "type_name", None, "varchar(7)"),
        ("t", "c", "options", None, '{"strip_zeros'),
        ("t", "d", "options", None, '[{"strip_zeros": "true"}]'),
        ("T", "D", "type_name", None, "bigint"),
    )
    plan = table_plans(plan_columns(source, edits_df), [("APP", "T")])["APP", "T"]
    assert not plan.migrate and plan.key == ("d",)
    assert [
        (c.name, c.spark_type, c.strip_zeros, c.max_length) for c in plan.columns
    ] == [
        ("d", "string", False, None),
        ("c", "string", False, None),
        ("b", "string", True, 7),
        ("a", "decimal(20,4)", False, None),
    ]


def test_schema_filter_matches_source_names_case_sensitively(spark):
    source = dictionary(spark, table("T"), column("T", "A"))
    counts = [
        plan_columns(source, None, schemas).count()
        for schemas in (None, ["APP"], ["app"], [])
    ]
    assert counts == [1, 1, 0, 0]


def test_rejects_plan_with_multiple_sources(spark):
    rows = [
        row
        for n in (1, 2)
        for row in (table("T", source_id=n), column("T", "A", source_id=n))
    ]
    with pytest.raises(PlanError, match="several sources"):
        table_plans(plan_columns(dictionary(spark, *rows)), [("APP", "T")])


@pytest.mark.parametrize("edits_per_pass", [2, 100])
def test_code_edits_are_applied_sequentially(spark, edits_per_pass):
    source = dictionary(
        spark,
        *function("F", "aaa.A"),
        *function("G", None),
        *function("H", "a"),
        trigger("F", "b"),
    )
    replacements = [
        ("aa", "b"),
        ("b", "$1"),
        ("", "x"),
        ("a", None),
        (".", ""),
        ("absent", "x"),
        ("1", "2"),
    ]
    edits_df = edits(
        spark,
        *(("f", None, "replace", *pair) for pair in replacements),
        ("g", "c", "replace", "a", "b"),
    )
    assert_rows(
        plan_code(source, edits_df, edits_per_pass).drop("source_id", "orig_schema"),
        [
            ("function", "F", "$2aA", 5),
            ("trigger", "F", "$2", 5),
            ("function", "G", None, 1),
            ("function", "H", "a", 0),
        ],
    )


def test_invalid_sequences_are_logged_as_failures(spark, target):
    source = dictionary(
        spark,
        make_sequence_entry("FINE", 1, step=5),
        make_sequence_entry("DOWN", -7, step=-1, low=None, high=-1),
        make_sequence_entry("OUTGROWN", HIGHEST),
        make_sequence_entry("STUCK", 5, step=0),
        make_sequence_entry("UNKNOWN", None),
    )
    assert create_sequences(objects.sequences(source), target).count() == 5
    sequences_df = target.sequences.read().select(
        "sequence_name", "min_value", "max_value", "start_value"
    )
    assert_rows(sequences_df, [("fine", 1, HIGHEST, 6), ("down", LOWEST, -1, -8)])
    assert_rows(
        target.failures.read().select("object_name"),
        zip(["outgrown", "stuck", "unknown"]),
    )


def test_sequences_sync_to_current_source_values(spark, target):
    current = "sequences_now"
    source = dictionary(
        spark,
        *(
            make_sequence_entry(name, last)
            for name, last in [("A", 5), ("a", 9), ("GONE", 3), ("B", 1)]
        ),
        *(
            make_sequence_entry(name, last, current)
            for name, last in [("A", 2), ("NEW", 1), ("B", 10**28 - 1)]
        ),
    )
    synced_df = synced_sequences(
        objects.sequences(source), objects.sequences(source, current)
    )
    expected = [("a", 9, 2, True), ("gone", 3, 3, False), ("b", 1, 10**28 - 1, True)]
    assert_rows(synced_df.drop("source_id", "schema_name"), expected)

    create_sequences(objects.sequences(source), target)
    for version in (2, 3):
        sync_sequences(source, target)
        assert target.sequences.version() == version
        assert_rows(
            target.sequences.read().select(
                "orig_sequence", "last_number", "start_value"
            ),
            [("A", 2, 3), ("a", 2, 3), ("GONE", 3, 4), ("B", 1, 2)],
        )


def test_exhausted_or_out_of_range_sequences_are_logged_once(spark, target):
    last_values = {"FINE": 8, "FULL": 9, "WRAPS": 9, "BEYOND": 10, "BELOW": 0}
    source = dictionary(
        spark,
        *(
            make_sequence_entry(n, 1, high=9)
            | {"cycle_flag": "NY"[n in ("WRAPS", "BEYOND")]}
            for n in last_values
        ),
        *(
            make_sequence_entry(name, last, "sequences_now")
            for name, last in last_values.items()
        ),
    )
    for _ in range(2):
        sync_changed_sequences(source, target)
    start_values_df = target.sequences.read().select("orig_sequence", "start_value")
    assert_rows(start_values_df, zip(last_values, [9, 2, 1, 2, 2]))
    failures_df = (
        target.failures.read()
        .filter("operation = 'sync sequence'")
        .select("object_name")
    )
    assert_rows(failures_df, zip(["full", "beyond", "below"]))
