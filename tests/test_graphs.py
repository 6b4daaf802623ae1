"""Test dependency ordering with broadcast and shuffle joins against a pure-Python reference."""

import random
from collections import Counter

import pytest

from tableferry.catalog import constraints, objects
from tableferry.operators import chains, graphs, skew
from tableferry.plans.dependencies import (
    schema_groups,
    table_load_order,
    view_build_order,
)
from tests.builders import constraint, dictionary, entry, make_df, table
from tests.support import assert_rows

EDGES_SCHEMA = "source_id bigint, node string, target string"


@pytest.fixture(params=[skew.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", request.param)


def sample_graphs() -> dict[int, set[tuple[str, str]]]:
    rng = random.Random(3)
    names = [f"n{i}" for i in range(70)] + ["é", "😀", "￿", "Z"]
    rng.shuffle(names)
    chain = set(zip(names, names[1:]))
    edge_sets = [
        chain | {(name, names[-1]) for name in names[:-1]},
        chain | {(names[40], names[30])},
        {("😀", "￿"), ("￿", "😀")},
        *(
            {tuple(rng.sample(names[:30], 2)) for _ in range(size)}
            for size in (8, 20, 30, 45)
        ),
        {tuple(sorted(rng.sample(names[:25], 2))) for _ in range(90)},
    ]
    return dict(enumerate(edge_sets))


def make_edges_df(spark):
    rows = [
        (source_id, *edge)
        for source_id, edges in sample_graphs().items()
        for edge in edges
    ]
    return make_df(spark, EDGES_SCHEMA, *rows)


def compute_longest_paths(edges) -> dict[str, int | None]:
    nodes = {node for edge in edges for node in edge}
    lengths = dict.fromkeys(nodes, 0)
    for _ in nodes:
        for node, target in edges:
            lengths[node] = max(lengths[node], lengths[target] + 1)
    return {
        node: length if length < len(nodes) else None
        for node, length in lengths.items()
    }


def test_levels_match_longest_paths(spark, either_join):
    expected = [
        (source_id, node, degree, level)
        for source_id, edges in sample_graphs().items()
        for node, level in compute_longest_paths(edges).items()
        if (degree := sum(node == start for start, _ in edges))
    ]
    assert_rows(graphs.compute_levels(make_edges_df(spark)), expected)


def test_labels_connected_components(spark, either_join):
    expected = []
    for source_id, edges in sample_graphs().items():
        labels = {node: node for edge in edges for node in edge}
        for _ in labels:
            for src, dst in edges:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
        sizes = Counter(labels.values())
        expected += [
            (source_id, node, label, sizes[label]) for node, label in labels.items()
        ]
    assert_rows(graphs.label_components(make_edges_df(spark)), expected)


def test_resolves_long_chains_and_detects_cycles(
    spark, folder, small_keys_are_hot, either_join
):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    fan_in = [(node, 150) for node in range(1000, 1500)]
    cyclic = [(-1, -2), (-2, -3), (-3, -2), (-4, -4)]
    rows = (
        (node, next_node, 1, f"end {node}")
        for node, next_node in chain + fan_in + cyclic
    )
    links_df = make_df(spark, "node int, next int, weight int, payload string", *rows)
    ends_df = chains.resolve_chain_ends(links_df, folder).rows
    assert_rows(ends_df.filter("endless").select("node"), zip([-1, -2, -3, -4]))
    assert_rows(
        ends_df.filter("NOT endless").drop("endless"),
        [
            (node, min(node + 1, 300) if node < 300 else 152, "end 0")
            for node, _ in chain + fan_in
        ],
    )


def test_view_dependencies_require_exact_references(spark):
    definitions = {
        "BASE": 'mentions itself: "APP"."BASE"',
        "EMPTY": None,
        "LOOSE": 'APP.BASE "APP" . "BASE" "app"."base" "APP"."QUO"',
        "STRAY_QUOTE": 'x" "DB"."APP"."BASE"."COLUMN" "APP"."BASE" "APP"."EMPTY"',
        'QUO"TED': '"APP"."STRAY_QUOTE"',
        "TOP": '"APP"."QUO"TED"',
    }
    source = dictionary(
        spark, *(entry("views", n, sql_text=t) for n, t in definitions.items())
    )
    assert_rows(
        view_build_order(objects.views(source)).drop("source_id", "schema_name"),
        [
            ("BASE", 0, 0),
            ("EMPTY", 0, 0),
            ("LOOSE", 0, 0),
            ("STRAY_QUOTE", 2, 1),
            ('QUO"TED', 1, 2),
            ("TOP", 1, 3),
        ],
    )


def test_foreign_keys_determine_load_order_and_schema_groups(spark):
    tables = [
        "A.ROOT",
        "A.TREE",
        "B.CHILD",
        "B.LEAF",
        "C.HEN",
        "C.EGG",
        "C.CHICK",
        "D.ALONE",
    ]
    references = [
        ("A.TREE", "A.TREE"),
        ("B.CHILD", "A.ROOT"),
        ("B.CHILD", "A.ROOT"),
        ("B.LEAF", "B.CHILD"),
        ("B.LEAF", "A.ROOT"),
        ("C.HEN", "C.EGG"),
        ("C.EGG", "C.HEN"),
        ("C.CHICK", "C.EGG"),
        ("D.ALONE", "SYS.OWN"),
    ]
    entries = [entry("users", name, owner=name) for name in ("A", "B", "C", "D", "SYS")]
    for owner, name in (
        qualified_name.split(".") for qualified_name in [*tables, "SYS.OWN"]
    ):
        entries += [
            table(name, owner=owner),
            *constraint(name, name, "P", "ID", owner=owner),
        ]
    for i, (child, parent) in enumerate(references):
        owner, name = child.split(".")
        referenced_key = dict(zip(("r_owner", "r_constraint_name"), parent.split(".")))
        entries += constraint(f"FK{i}", name, "R", "ID", owner=owner, **referenced_key)
    source = dictionary(spark, *entries)
    foreign_keys = constraints.foreign_keys(source)
    assert_rows(
        table_load_order(objects.tables(source), foreign_keys).drop(
            "source_id", "schema_name"
        ),
        [
            *((name, 0, 0) for name in ("ROOT", "TREE", "ALONE")),
            ("CHILD", 1, 1),
            ("LEAF", 2, 2),
            *((name, 1, None) for name in ("HEN", "EGG", "CHICK")),
        ],
    )
    assert_rows(
        schema_groups(objects.schemas(source), foreign_keys).drop("source_id"),
        [("A", "A", 2), ("B", "A", 2), ("C", "C", 1), ("D", "D", 1)],
    )
