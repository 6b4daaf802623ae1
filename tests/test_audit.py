"""Tests for text audit reports and audit history. All corrupted text is synthetic."""

import pytest

from tableferry.errors import PlanError
from tableferry.functions.charsets import get_charset
from tableferry.operators import audit
from tableferry.plans.tables import ColumnPlan, bind_table_plan
from tableferry.workflows.auditing import get_audit_history, run_audit
from tests.builders import ITEMS, at, make_df, planned
from tests.support import assert_rows

LABEL = ColumnPlan("LABEL", "VARCHAR2")


@pytest.fixture
def notes(spark):
    df = make_df(
        spark,
        "id bigint, head binary, `Odd.Name` binary, body binary",
        (1, b"has\0zero\0", b"gr\xfcn", None),
        (2, None, b"", b"\0"),
        (3, "genuine �".encode(), b"\0cut \xe2\x82", None),
    )
    column_types = {"HEAD": "VARCHAR2", "Odd.Name": "CHAR", "BODY": "CLOB"}
    return planned(df, *(ColumnPlan(*column) for column in column_types.items()))


def test_reports_one_message_per_invalid_row(notes):
    assert_rows(
        audit.audit_table(notes),
        [
            ("1", 'zero byte in "HEAD" invalid byte in "Odd.Name" '),
            ("3", 'zero byte in "Odd.Name" invalid byte in "Odd.Name" '),
        ],
    )


def test_checks_lob_columns_when_requested(notes):
    assert_rows(
        audit.zero_bytes(notes, True), [(1, "head"), (2, "body"), (3, "Odd.Name")]
    )


def test_table_without_string_columns_passes_audit(spark):
    numeric_table = planned(spark.range(3))
    assert (
        audit.audit_table(numeric_table).isEmpty()
        and audit.zero_bytes(numeric_table).isEmpty()
    )


def test_table_missing_from_plan_raises(notes):
    with pytest.raises(PlanError, match="not in the plan"):
        bind_table_plan(notes.source, {})


def test_validates_against_database_charset(spark):
    df = make_df(spark, "id bigint, label binary", (1, b"gr\xfcn"), (2, b"\x81"))
    legacy_table = planned(df, LABEL, charset=get_charset("WE8MSWIN1252"))
    assert_rows(audit.find_invalid_values(legacy_table, national=False), [(2, "label")])


def test_audit_overwrites_error_log_and_appends_to_history(spark, target):
    def make_table(name, *labels):
        return planned(
            make_df(spark, ITEMS, *enumerate(labels)), LABEL, name=name, migrate=False
        )

    assert (
        run_audit(
            [make_table("A", "\0", "\0", "ok"), make_table("B", "\0")], target, at(1)
        )
        == 3
    )
    for _ in range(2):
        assert (
            run_audit(
                [make_table("A", "ok", "\0"), make_table("B", "\\0")], target, at(2)
            )
            == 1
        )
    assert_rows(
        target.audit_errors.read(), [(at(2), "app", "a", "1", 'zero byte in "LABEL" ')]
    )
    assert (
        run_audit([make_table("A", "\0")], target, at(3), only_schemas=["ELSEWHERE"])
        == 0
    )
    assert target.audit_errors.read().isEmpty()
    assert_rows(
        get_audit_history(target).drop("schema_name"),
        [(at(1), "a", 2, 3), (at(1), "b", 1, 3), (at(2), "a", 1, 1)],
    )
