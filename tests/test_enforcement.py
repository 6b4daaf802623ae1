"""Tests that quarantine waves match an iterative pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from tableferry.errors import CopyError
from tableferry.operators import skew
from tableferry.operators.enforcement import BROKEN_RULES, WAVE, ConstraintEnforcement
from tableferry.plans.constraints import Check, ForeignKey, Key
from tableferry.sources.exports import SourceTable
from tableferry.workflows.enforcement import (
    QUARANTINED,
    read_enforced_tables,
    load_with_constraints,
)
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.source import SourceDatabase
from tests.builders import column, constraint, dictionary, edits, make_df, table
from tests.support import assert_rows

STAFF, DESKS = ("APP", "STAFF"), ("APP", "DESKS")
RULES = [
    Key("PK", STAFF, ("ID",), is_primary=True),
    Check("CK", STAFF, "team <> 0"),
    ForeignKey("BOSS", STAFF, ("BOSS",), STAFF, ("ID",)),
    ForeignKey("TEAM", DESKS, ("TEAM",), STAFF, ("TEAM",)),
]


def reference_quarantine(staff: list[tuple], desks: list[tuple]) -> tuple[list, list]:
    id_counts = Counter(row[0] for row in staff)
    wave = 0
    statuses = [(None, None)] * (len(staff) + len(desks))
    while True:
        remaining_staff = [
            row
            for row, (quarantine_wave, _) in zip(staff, statuses)
            if quarantine_wave is None
        ]
        ids, teams = (
            {None, *(row[col_idx] for row in remaining_staff)} for col_idx in (0, 2)
        )
        violations = [
            {
                "BOSS": boss not in ids,
                "CK": team == 0,
                "PK": id_ is None or id_counts[id_] > 1,
            }
            for id_, boss, team in staff
        ] + [{"TEAM": team not in teams} for (team,) in desks]
        to_quarantine = [
            i
            for i, flags in enumerate(violations)
            if any(flags.values()) and statuses[i][0] is None
        ]
        if not to_quarantine:
            annotated_rows = [
                (*row, *status) for row, status in zip(staff + desks, statuses)
            ]
            return annotated_rows[: len(staff)], annotated_rows[len(staff) :]
        for row_idx in to_quarantine:
            statuses[row_idx] = wave, [
                rule for rule, violated in violations[row_idx].items() if violated
            ]
        wave += 1


@pytest.mark.parametrize("broadcast", [skew.MAX_BROADCAST_BYTES, 0])
def test_quarantine_cascades_through_hierarchies_and_shared_parent_keys(
    spark, folder, monkeypatch, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast)
    rng = random.Random(1)
    staff = [(n, n // 4 or None, rng.choice([None, *range(25)])) for n in range(1, 60)]
    staff += [staff[1], (None, 1, 3), (70, 99, 0), (71, 72, 30), (72, 71, 30)]
    desks = [(team,) for team in [None, *range(32), 3]]
    tables = {
        STAFF: SourceTable(
            *STAFF, make_df(spark, "id bigint, boss int, team int", *staff), ("id",)
        ),
        DESKS: SourceTable(*DESKS, make_df(spark, "team smallint", *desks), ("team",)),
    }
    enforcement = ConstraintEnforcement(tables, RULES, folder)
    expected = reference_quarantine(staff, desks)
    assert {row[-2] for rows in expected for row in rows} == {None, 0, 1, 2, 3}
    for name, rows in zip(tables, expected):
        assert_rows(enforcement.marked(name), rows)


@pytest.fixture
def prepared(spark, target) -> PreparedMigration:
    """Return a prepared migration whose source rows contain synthetic NUL characters."""
    catalog = dictionary(
        spark,
        *map(table, ("STAFF", "ABSENT")),
        column("STAFF", "ID", "NUMBER"),
        column("STAFF", "NAME", "VARCHAR2", nullable_flag="N"),
        column("STAFF", "UNEXPORTED", "NUMBER", nullable_flag="N"),
        *constraint("NAME_UK", "STAFF", "U", "NAME"),
        *constraint("POSITIVE", "STAFF", "C", sql_text='"ID" > 0'),
        *constraint("DIVIDING", "STAFF", "C", sql_text='1 / "ID" > 0'),
        *constraint("ABSENT_PK", "ABSENT", "P", "ID"),
        *constraint(
            "TO_ABSENT",
            "STAFF",
            "R",
            "ID",
            r_owner="APP",
            r_constraint_name="ABSENT_PK",
        ),
    )
    rows = [(0, None), (1, "a\0"), (2, "a"), (3, "b\0")]
    tables = [
        SourceTable(*STAFF, make_df(spark, "id bigint, name string", *rows), ("id",)),
        SourceTable(*DESKS, make_df(spark, "team int", (None,)), ("team",)),
    ]
    strip_zeros_edits = edits(
        spark, ("staff", "name", "options", None, '{"strip_zeros": "true"}')
    )
    return PreparedMigration(
        SourceDatabase(catalog, tables, strip_zeros_edits), target.folder
    )


def test_rows_are_loaded_with_zeros_stripped_or_quarantined_unchanged(prepared, target):
    load_with_constraints(prepared, target)
    loaded = read_enforced_tables(target)
    quarantined = read_enforced_tables(target, QUARANTINED)
    assert_rows(loaded["app", "staff"], [(3, "b")])
    assert_rows(loaded["app", "desks"], [(None,)])
    assert_rows(
        quarantined["app", "staff"].select("id", "name", WAVE, BROKEN_RULES),
        [
            (0, None, 0, ["NAME NOT NULL", "POSITIVE"]),
            (1, "a\0", 0, ["NAME_UK"]),
            (2, "a", 0, ["NAME_UK"]),
        ],
    )
    skipped_constraints_df = target.failures.read().selectExpr(
        "substring_index(error_message, ':', 1)"
    )
    assert_rows(
        skipped_constraints_df, zip(["DIVIDING", "TO_ABSENT", "UNEXPORTED NOT NULL"])
    )


def test_publishes_nothing_if_stored_rows_violate_constraint(
    prepared, target, monkeypatch
):
    original = ConstraintEnforcement._offending_values
    monkeypatch.setattr(
        ConstraintEnforcement,
        "_offending_values",
        lambda *args: original(*args).limit(0),
    )
    with pytest.raises(CopyError, match="still break NAME_UK"):
        load_with_constraints(prepared, target)
    assert not read_enforced_tables(target) and not read_enforced_tables(
        target, QUARANTINED
    )
