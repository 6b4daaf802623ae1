"""Test impact analysis: which objects depend on excluded tables, and at what distance."""

import random
from itertools import pairwise

import pytest

from tableferry.operators import graphs
from tableferry.plans.impact import plan_impact
from tableferry.plans.migration import plan_columns
from tests.builders import column, constraint, dictionary, edits, entry, make_df, table
from tests.support import assert_rows


def breadth_first_search(start: int, edges: list[tuple]):
    visited, frontier, distance = set(), {start}, 0
    while frontier := {target for node, target in edges if node in frontier} - visited:
        visited, distance = visited | frontier, distance + 1
        yield from ((start, node, distance) for node in frontier)


def generate_random_edges() -> list[tuple]:
    rng = random.Random(1)
    return [(rng.randrange(30), rng.randrange(30)) for _ in range(70)]


@pytest.mark.parametrize(
    "edges", [[*pairwise(range(200)), (199, 3)], generate_random_edges()]
)
def test_shortest_distances_match_breadth_first_search(
    spark, folder, monkeypatch, edges
):
    monkeypatch.setattr(graphs, "MAX_PARTS", 4)
    starts_df = make_df(
        spark, "origin int, node int", *((start, start) for start in (0, 7, 999))
    )
    result_df = graphs.shortest_distances(
        starts_df, make_df(spark, "node int, target int", *edges), folder
    )
    assert_rows(
        result_df,
        [row for start in (0, 7) for row in breadth_first_search(start, edges)],
    )
    assert len(folder.names()) < 30


def test_reports_views_triggers_and_foreign_keys_depending_on_excluded_tables(spark):
    def make_view(name: str, *dependencies: str) -> dict:
        return entry(
            "views",
            name,
            sql_text=" -- ".join(f'"APP"."{dep}"' for dep in dependencies),
        )

    def make_trigger(name: str, table_name: str) -> dict:
        fields = {"base_object_type": "VIEW", "status": "ENABLED", "crossedition": "NO"}
        return entry(
            "triggers",
            name,
            table_owner="APP",
            table_name=table_name,
            trigger_type="",
            **fields,
        )

    referenced_key = {"r_owner": "APP", "r_constraint_name": "OUT_PK"}
    source = dictionary(
        spark,
        *map(table, ("OUT", "IN", 'NO "COLUMNS"')),
        *(column(name, "A") for name in ("OUT", "IN")),
        *constraint("OUT_PK", "OUT", "P", "A", "B"),
        *constraint("FROM_IN", "IN", "R", "A", "B", **referenced_key),
        *constraint("FROM_OUT", "OUT", "R", "A", "B", **referenced_key),
        make_view("FIRST", "OUT", "THIRD"),
        make_view("SECOND", "FIRST", "SECOND"),
        make_view("THIRD", "SECOND", "FIRST"),
        make_view("QUOTED", 'NO "COLUMNS"'),
        make_view("SAFE", "IN", "out"),
        *(make_trigger(f"ON_{name}", name) for name in ("OUT", "SECOND", "SAFE")),
    )
    plan = plan_columns(source, edits(spark, ("out", None, "migrate", None, "false")))
    assert_rows(
        plan_impact(source, plan).drop("source_id", "cause_schema", "schema_name"),
        [
            ("OUT", "edited", "foreign key", "IN", "FROM_IN", 1),
            ("OUT", "edited", "trigger", "OUT", "ON_OUT", 1),
            ("OUT", "edited", "view", "FIRST", "FIRST", 1),
            ("OUT", "edited", "view", "SECOND", "SECOND", 2),
            ("OUT", "edited", "view", "THIRD", "THIRD", 2),
            ("OUT", "edited", "trigger", "SECOND", "ON_SECOND", 3),
            ('NO "COLUMNS"', "unplanned", "view", "QUOTED", "QUOTED", 1),
        ],
    )
