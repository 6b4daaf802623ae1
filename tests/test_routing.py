"""Test routing rows to partitions using partition keys and data dictionary bounds."""

import os
import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tableferry.errors import PlanError
from tableferry.jobs import partitioning
from tableferry.operators.routing import PARTITION, SUBPARTITION, assign_partitions
from tableferry.plans.layouts import (
    BoundKeyword,
    PartitionLayout,
    PartitionScheme,
    parse_bound,
    table_layouts,
)
from tableferry.sources.exports import SourceTable
from tableferry.workflows.partitioned import (
    PartitionedReplica,
    load_partitioned_tables,
    write_partitioned,
)
from tests.builders import ITEMS, dictionary, make_df, make_item_log, partitioned
from tests.support import assert_rows

BY_ID = PartitionScheme(
    "RANGE", ("ID",), {"LOW": "10", "MID": "100", "TOP": "MAXVALUE"}
)


def route_keys_to_partitions(
    spark, key_type: str, method: str, bounds: dict, keys
) -> dict:
    df = make_df(spark, f"position int, k {key_type}", *enumerate(keys))
    routed_df = assign_partitions(
        df, PartitionLayout(PartitionScheme(method, ("K",), bounds))
    ).orderBy("position")
    return dict(zip(keys, (name for (name,) in routed_df.select(PARTITION).collect())))


@pytest.mark.parametrize(
    ("text", "key_type", "items"),
    [
        ("'a, b' ,'it''s', NULL,''", StringType(), ["a, b", "it's", None, ""]),
        ("'DEFAULT'", StringType(), ["DEFAULT"]),
        ("-1, 2.5, 1E3, '4'", LongType(), [-1, Decimal("2.5"), 1000, 4]),
        ("MAXVALUE", LongType(), [BoundKeyword.MAXVALUE]),
        (
            "TO_DATE(' 2023-01-01 06:00:00', 'A', 'B=C')",
            TimestampNTZType(),
            [datetime(2023, 1, 1, 6)],
        ),
        (
            "TIMESTAMP' 2023-01-01 06:00:00 +02:00'",
            TimestampNTZType(),
            [datetime(2023, 1, 1, 4)],
        ),
        ("TO_DATE(' 2023-02-30 00:00:00', 'A')", TimestampNTZType(), []),
        ("'open, 'b'", StringType(), []),
        ("( 'a', 1 )", StringType(), []),
        ("1,", LongType(), []),
        ("'x'", LongType(), []),
        (None, LongType(), []),
    ],
)
def test_bounds_are_parsed_as_literals(text, key_type, items):
    assert parse_bound(text, key_type) == items


def test_list_partitions(spark):
    bounds = {
        "REST": "DEFAULT",
        "A": "'x', 'y,z'",
        "BAD": "'w",
        "B": "'x', NULL, '😀', '￿'",
    }
    expected = {"x": "A", "y,z": "A", None: "B", "😀": "B", "￿": "B"}
    unmatched_keys = ["X", "x ", "y", "w", "", "NULL", "DEFAULT"]
    keys = [*expected, *unmatched_keys]
    assert route_keys_to_partitions(
        spark, "string", "LIST", bounds, keys
    ) == expected | dict.fromkeys(unmatched_keys, "REST")
    del bounds["REST"]
    assert route_keys_to_partitions(
        spark, "string", "LIST", bounds, keys
    ) == expected | dict.fromkeys(unmatched_keys)


@pytest.mark.parametrize(
    ("key_type", "bounds", "expected"),
    [
        (
            "int",
            BY_ID.partitions,
            {-5: "LOW", 9: "LOW", 10: "MID", 100: "TOP", None: None},
        ),
        ("int", {"A": "1.5", "B": "99999999999"}, {1: "A", 2: "B"}),
        ("bigint", {"A": str(2**62 + 1)}, {2**62: "A", 2**62 + 1: None}),
        (
            "float",
            {"A": "0.1", "B": "MAXVALUE"},
            {0.0: "A", 0.1: "B", float("nan"): "B"},
        ),
        ("string", {"A": "'M'", "B": "'a'"}, {"": "A", "M": "B", "Z": "B", "a": None}),
        ("binary", {"A": "'é'"}, {b"z": "A", "é".encode(): None}),
        (
            "int",
            {"A": "10", "B": None, "C": "30", "D": "40"},
            {5: "A", 15: None, 25: None, 35: "D"},
        ),
        ("int", {"A": "20", "B": "10", "C": "30"}, {5: "A", 15: "A", 25: "C"}),
        ("int", {"A": "MINVALUE", "B": "MAXVALUE", "C": "5"}, {1: "B", 9: "B"}),
        (
            "timestamp",
            {"A": "DATE '2024-01-01'"},
            {
                datetime(2023, 12, 31, 23, tzinfo=UTC): "A",
                datetime(2024, 1, 1, tzinfo=UTC): None,
            },
        ),
    ],
)
def test_range_partitions(spark, key_type, bounds, expected):
    assert (
        route_keys_to_partitions(spark, key_type, "RANGE", bounds, list(expected))
        == expected
    )


@pytest.mark.parametrize("parents", [4, 700])
@pytest.mark.parametrize("method", ["LIST", "RANGE", "HASH"])
def test_subpartitions_differ_per_parent(spark, method, parents):
    rng = random.Random(parents)
    bounds_by_parent = {
        f"P{n}": sorted(rng.sample(range(9), n % 4)) for n in range(parents)
    }
    parent_scheme = PartitionScheme(
        "RANGE", ("ID",), {name: str(n + 1) for n, name in enumerate(bounds_by_parent)}
    )
    subpartition_schemes = {
        parent: PartitionScheme(
            method, ("K",), {f"{parent}_{bound}": str(bound) for bound in bounds}
        )
        for parent, bounds in bounds_by_parent.items()
        if bounds
    }
    keys = [None, *range(9)]
    df = make_df(
        spark, "id int, k int", *((n, k) for n in range(parents + 1) for k in keys)
    )
    remainders = {
        size: route_keys_to_partitions(
            spark, "int", "HASH", dict.fromkeys("012"[:size]), keys
        )
        for size in (1, 2, 3)
    }

    def build_expected_row(row_id, key):
        parent = f"P{row_id}" if row_id < parents else None
        bounds = bounds_by_parent.get(parent, [])
        if method == "HASH":
            matches = bounds and [bounds[int(remainders[len(bounds)][key])]]
        else:
            matches = [
                v
                for v in bounds
                if key is not None and (key == v if method == "LIST" else key < v)
            ]
        return row_id, key, parent, f"{parent}_{matches[0]}" if matches else None

    routed_df = assign_partitions(
        df.repartition(2), PartitionLayout(parent_scheme, subpartition_schemes)
    )
    assert_rows(routed_df, [build_expected_row(*row) for row in df.collect()])
    assert (
        routed_df.filter(f"{SUBPARTITION} IS NULL").count()
        == routed_df.toArrow()[3].null_count
    )


def test_unnamed_partition_does_not_match_orphaned_subpartitions(spark):
    scheme = PartitionScheme("LIST", ("ID",), {None: "0"})
    orphan_scheme = PartitionScheme("LIST", ("ID",), {"S": "0"})
    assert_rows(
        assign_partitions(
            spark.range(1), PartitionLayout(scheme, {None: orphan_scheme})
        ),
        [(0, None, None)],
    )


def test_unsupported_schemes_are_rejected(spark):
    for scheme in (
        PartitionScheme("RANGE", ("ID", "ID"), {}),
        PartitionScheme("HASH", ("ABSENT",), {"A": None}),
    ):
        with pytest.raises(PlanError):
            assign_partitions(spark.range(1), PartitionLayout(scheme))


def test_hash_partitions_are_balanced_and_depend_only_on_key(spark, data_dir):
    routed_df = partitioning.route_hash(spark, data_dir)
    keys = routed_df.drop("entry_no").distinct().collect()
    assert (
        routed_df.count()
        == spark.read.parquet(f"{data_dir}/src_postings.parquet").count()
    )
    assert len({(key.account_id, key.channel) for key in keys}) == len(keys) >= 2000
    assert all(key.partition_name == f"H{key.remainder + 1}" for key in keys)
    key_counts = Counter(key.remainder for key in keys)
    assert all(
        0.08 < key_counts[remainder] / len(keys) < 0.17 for remainder in range(8)
    )
    for column in ("account_id", "channel"):
        assert len({(key[column], key.remainder) for key in keys}) > len(
            {key[column] for key in keys}
        )


@pytest.mark.parametrize("spare_lists", [0, 40])
def test_write_creates_subpartition_dirs_and_rejects_unmatched_rows(
    spark, target, spare_lists
):
    list_bounds = {"01": "'a'", **{f"S{i}": f"'s{i}'" for i in range(spare_lists)}}
    layout = PartitionLayout(
        BY_ID, {"LOW": PartitionScheme("LIST", ("LABEL",), list_bounds)}
    )
    table = target.table("app", "t")
    rejects = target.table("app", "t", "rejects")
    matched_rows = [(1, "a", "LOW", "01")]
    unmatched_rows = [(2, "b", "LOW", None), (None, "a", None, None)]
    for rows in (matched_rows, unmatched_rows, matched_rows + unmatched_rows):
        write_partitioned(
            make_df(spark, ITEMS, *(row[:2] for row in rows)), layout, table, rejects
        )
        assert_rows(table.read(), [row for row in rows if row in matched_rows])
        assert_rows(rejects.read(), [row for row in rows if row in unmatched_rows])
    (part_dir,) = table.parts().values()
    assert os.path.isdir(
        f"{table.folder.path}/{part_dir}/{PARTITION}=LOW/{SUBPARTITION}=01"
    )


def test_unsupported_layout_falls_back_to_unpartitioned_load(spark, target):
    catalog = dictionary(
        spark,
        *partitioned("ONE", "LIST", ["ID"], Odd="1, 3", EVEN="2", even="4"),
        *partitioned("TWO", "RANGE", ["ID", "LABEL"], P="1, 'a'"),
    )
    df = make_df(spark, ITEMS, *((key, "") for key in range(5)))
    tables = [SourceTable("APP", name, df, ("id",)) for name in ("ONE", "TWO")]
    layouts = table_layouts(catalog, [table.full_name for table in tables])
    assert_rows(
        load_partitioned_tables(tables, layouts, target).drop("schema_name"),
        [
            ("one", "partitioned", "Odd", 2),
            ("one", "partitioned", "even", 2),
            ("one", "rejected", "", 1),
            ("two", "unpartitioned", "", 5),
        ],
    )
    assert_rows(target.failures.read().select("object_name"), [("two",)])


def test_catch_up_moves_rows_without_rewriting_unaffected_partitions(spark, target):
    scheme = PartitionScheme(
        "LIST", ("LABEL",), {name: f"'{name.lower()}'" for name in "ABCD"}
    )
    replica = PartitionedReplica(target.table("app", "t"), ["id"], scheme)
    replica.load(make_df(spark, ITEMS, (1, "a"), (2, "b"), (3, "c"), (4, "b")))
    parts_before = replica.table.parts()
    changes = [
        ("U", 1, 1, "b"),
        ("D", 1, 2, None),
        ("I", 1, 5, "d"),
        ("D", 2, 5, None),
        ("I", 1, 6, "b"),
    ]
    assert_rows(
        replica.catch_up(make_item_log(spark, *changes)),
        [
            ("A", 1, 0, 0, 0, 1, 0),
            ("B", 2, 1, 1, 1, 0, 3),
            ("C", 1, 0, 0, 0, 0, 1),
            ("D", *6 * [0]),
        ],
    )
    assert_rows(
        replica.table.read(),
        [(1, "b", "B"), (4, "b", "B"), (6, "b", "B"), (3, "c", "C")],
    )
    assert (
        replica.table.parts().keys() == {"B", "C"}
        and replica.table.parts()["C"] == parts_before["C"]
    )
