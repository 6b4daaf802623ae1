"""Test copying tables and whole databases. All corrupted text is synthetic."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tableferry.errors import ExportError, PlanError
from tableferry.jobs import loading, quality
from tableferry.operators import load
from tableferry.operators.reconciliation import diff_tables
from tableferry.operators.routing import PARTITION
from tableferry.plans.tables import ColumnPlan
from tableferry.sources.dictionary import EXPORT_SCHEMAS
from tableferry.sources.exports import SourceTable
from tableferry.workflows.offline import migrate_offline
from tableferry.workflows.source import SourceDatabase, get_export_name
from tests.builders import (
    ITEMS,
    column,
    constraint,
    dictionary,
    edits,
    entry,
    make_df,
    partitioned,
    planned,
    table,
)
from tests.support import assert_rows

LABEL = ColumnPlan("LABEL", "VARCHAR2", "string")


def items(spark, *labels, **options):
    return planned(make_df(spark, ITEMS, *enumerate(labels)), LABEL, **options)


def cast_with_plan(spark, export_type: str, value, spark_type: str):
    df = make_df(spark, f"id bigint, v {export_type}", (7, value), (8, None))
    return planned(df, ColumnPlan("V", "ANY", spark_type))


@pytest.mark.parametrize(
    ("exported", "value", "spark_type", "expected"),
    [
        ("decimal(9,2)", Decimal("12.00"), "smallint", 12),
        ("bigint", 2**62 + 1, "decimal(38,10)", 2**62 + 1),
        ("string", "1.500", "decimal(4,1)", Decimal("1.5")),
        ("binary", b"42", "int", 42),
        ("float", float("nan"), "double", float("nan")),
        ("string", "0044-03-15 02:30:00", "timestamp_ntz", datetime(44, 3, 15, 2, 30)),
    ],
)
def test_casts_compatible_values_to_target_type(
    spark, exported, value, spark_type, expected
):
    assert_rows(
        load.scan_table(cast_with_plan(spark, exported, value, spark_type)),
        [(7, expected), (8, None)],
    )


def test_rejects_plan_with_missing_or_colliding_columns(spark):
    with pytest.raises(PlanError, match="lacks column LABEL"):
        load.scan_table(planned(spark.range(1), LABEL))
    with pytest.raises(PlanError, match="collide: id"):
        load.scan_table(planned(spark.range(1), ColumnPlan("id", "NUMBER")))


def test_database_migration_continues_after_failures(spark, target):
    names = ("PARENT", "CHILD", "BROKEN", "UNWANTED")
    integer_fields = {
        "data_type": "NUMBER",
        "data_precision": 4,
        "data_scale": 0,
        "ordinal": 1,
    }
    catalog = dictionary(
        spark,
        *(table(name) for name in names),
        *(column(name, "ID", **integer_fields) for name in names),
        *(column(name, "LABEL", "VARCHAR2", ordinal=2) for name in names),
        *constraint("PARENT_PK", "PARENT", "P", "ID"),
        *constraint("PARENT_UK", "PARENT", "U", "LABEL"),
        *constraint("BROKEN_PK", "BROKEN", "P", "ID"),
        *constraint(
            "TO_PARENT",
            "CHILD",
            "R",
            "ID",
            r_owner="APP",
            r_constraint_name="PARENT_PK",
        ),
        *constraint(
            "TO_BROKEN",
            "CHILD",
            "R",
            "ID",
            r_owner="APP",
            r_constraint_name="BROKEN_PK",
        ),
        *partitioned("PARENT", "RANGE", ["ID"], FIRST="1"),
        entry(
            "views",
            "PAIRS",
            sql_text="SELECT child.label FROM parent JOIN child USING (id)",
        ),
    )
    labels_by_table = {
        "PARENT": ["a", "a\0"],
        "CHILD": ["c"],
        "BROKEN": ["\0"],
        "UNWANTED": ["\0"],
        "X": [""],
    }
    tables = [
        SourceTable("APP", name, make_df(spark, ITEMS, *enumerate(labels)), ("id",))
        for name, labels in labels_by_table.items()
    ]
    edits_df = edits(
        spark,
        ("parent", "label", "options", None, '{"strip_zeros": "true"}'),
        ("unwanted", None, "migrate", None, "false"),
    )
    source = SourceDatabase(catalog, tables, edits_df)
    for _ in range(2):
        assert [
            report[1:] for report in migrate_offline(source, target, keep_layouts=True)
        ] == [
            ("parent", "migrated", 2, 2, 1),
            ("child", "migrated", 1, 1, 1),
            ("broken", "failed", 1, 0, None),
            ("unwanted", "skipped", 1, 0, None),
            ("x", "skipped", 1, 0, None),
        ]
    partitioned_df = target.table("app", "parent").read().select("id", PARTITION)
    assert_rows(partitioned_df, [(0, "FIRST"), (1, None)])
    assert target.table("app", "child").read().dtypes == [
        ("id", "smallint"),
        ("label", "string"),
    ]
    assert_rows(spark.table("`app.pairs`"), [("c",)])
    audit_errors_df = target.audit_errors.read().select("table_name")
    assert_rows(audit_errors_df, zip(["parent", "broken", "unwanted"]))
    assert_rows(
        target.failures.read().select("operation", "object_name"),
        2
        * [
            ("copy table data", "broken"),
            ("add constraint", "broken"),
            ("add constraint", "parent"),
            ("add constraint", "child"),
        ],
    )
    assert not [name for name in target.folder.names() if name.startswith("staging")]


def test_migrates_arbitrary_source_from_discovered_exports(spark, target, tmp_path):
    special_name = ("Other.One", "_ITEMS/1")
    export_dir = tmp_path / "exports"
    table_names = [("APP", "ITEMS"), ("APP", "TWIN"), ("ELSE", "TWIN"), special_name]
    catalog = dictionary(
        spark,
        *(table(name, owner=owner) for owner, name in table_names),
        *(column(name, "ID", "NUMBER", owner=owner) for owner, name in table_names),
        *(column(name, "LABEL", "CHAR", owner=owner) for owner, name in table_names),
        *constraint("PK", "ITEMS", "P", "ID"),
    )
    export_dfs = {name: catalog.export(name) for name in EXPORT_SCHEMAS} | {
        "items": make_df(spark, ITEMS, (7, "\0")),
        "app.twin": make_df(spark, ITEMS, (1, ""), (1, "\0")),
        get_export_name(special_name): make_df(spark, ITEMS, (1, "fine")),
        "unrelated": spark.range(1),
    }
    for name, df in export_dfs.items():
        df.coalesce(1).write.parquet(f"{export_dir}/{name}.parquet")
    report_df = loading.migrate_database(
        spark, str(export_dir), target.folder.path, source_id=1
    )
    assert_rows(
        report_df.select("table_name", "status"),
        [("items", "failed"), ("twin", "failed"), ("_items/1", "migrated")],
    )
    addresses = dict(
        target.audit_errors.read().select("table_name", "row_addr").collect()
    )
    assert addresses["items"] == "7" and addresses["twin"].endswith(".parquet:1")

    with pytest.raises(ExportError, match="no table of source 2"):
        loading.migrate_database(spark, str(export_dir), source_id=2)
    spark.range(1).write.parquet(f"{export_dir}/twin.parquet")
    with pytest.raises(ExportError, match="cannot tell"):
        SourceDatabase.from_folder(spark, str(export_dir), 1)


def test_finds_strings_exceeding_declared_column_length(spark, data_dir):
    expected = []
    for row in (
        spark.read.parquet(f"{data_dir}/src_dossiers.parquet")
        .dropna(subset="shelf")
        .collect()
    ):
        text = row.shelf.decode(errors="ignore")
        if text.encode() == row.shelf and len(text.rstrip(" ")) > 8:
            expected.append(
                ("src_dossiers", row.row_addr, "shelf", len(text.rstrip(" ")), 8)
            )
    assert expected
    assert_rows(
        quality.overlong_strings(spark, data_dir).filter("column_name = 'shelf'"),
        expected,
    )


def test_diff_tables_classifies_differences(spark):
    schema = "id bigint, a string, `b.c` string"
    common = [(1, "x", None), (None, "x", "y"), (6, "p", "q"), (6, "r", "s")]
    source_df = make_df(
        spark, schema, *common, (2, "x", ""), (3, "x", None), (4, "", ""), (7, "", "")
    )
    copy_df = make_df(
        spark,
        schema,
        *common,
        (2, "x", None),
        (3, None, "x"),
        (5, "", ""),
        *2 * [(7, "", "")],
    )
    assert_rows(
        diff_tables(source_df, copy_df, ["id"]),
        [
            (2, "changed", "b.c"),
            (3, "changed", "a, b.c"),
            (4, "missing", None),
            (5, "surplus", None),
            (7, "count", None),
        ],
    )


def test_reconciliation_accepts_correct_copy_and_detects_injected_change(
    spark, small_dir, target
):
    def reconcile_with_initial_export():
        return loading.reconcile_copy(
            spark, small_dir, target.folder.path, "src_postings", datetime(2024, 5, 1)
        )

    assert_rows(reconcile_with_initial_export(), [])
    target_table = target.table("ledger", "src_postings")
    account_id, entry_no, *_ = target_table.read().first()
    memo_expr = f"IF(account_id = {account_id} AND entry_no = {entry_no}, 'planted', memo) AS memo"
    target_table.replace(target_table.read().selectExpr("* EXCEPT (memo)", memo_expr))
    assert_rows(
        reconcile_with_initial_export(), [(account_id, entry_no, "changed", "memo")]
    )
