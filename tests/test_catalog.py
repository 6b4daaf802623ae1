"""Tests for catalog edge cases that the sample exports rarely cover."""

import pytest

from tableferry.catalog import code, constraints, grants, indexes, objects, partitions
from tableferry.catalog.scope import SYSTEM_OWNERS
from tableferry.errors import ExportError
from tableferry.jobs import catalog
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.folders import Folder
from tableferry.workflows.staging import (
    RELATIONS,
    register_catalog,
    stage_catalog,
    get_stored_catalog,
)
from tests.builders import column, constraint, dictionary, entry, partitioned, table
from tests.support import assert_rows


def test_system_owner_filter_uses_exact_match(spark):
    owners = (*SYSTEM_OWNERS, "sys", "SYS_APP")
    source = dictionary(spark, *(entry("users", name, owner=name) for name in owners))
    assert len(set(SYSTEM_OWNERS)) == 64
    assert_rows(objects.schemas(source), [(1, "sys"), (1, "SYS_APP")])


def test_table_and_view_with_same_name_do_not_duplicate_columns(spark):
    source = dictionary(
        spark,
        table("T"),
        entry("views", "T"),
        column("T", "A", None, data_type_owner="GEO"),
    )
    assert_rows(
        objects.columns(source).select("column_name", "type_name"), [("A", "GEO.")]
    )


def test_null_dropped_flag_is_accepted_only_for_table_grants(spark):
    grant = {"privilege": "SELECT", "grantor": "APP", "grantee": "CLERK"}
    source = dictionary(
        spark,
        table("T", dropped=None),
        *2 * [entry("tab_privs", "T", **grant)],
        entry("col_privs", "T", column_name="A", **grant),
    )
    assert grants.table_privs(source).count() == 2
    assert grants.column_privs(source).isEmpty() and objects.tables(source).isEmpty()


def test_foreign_key_columns_are_matched_by_position(spark):
    source = dictionary(
        spark,
        *constraint("P_PK", "P", "P", "B", "A", owner="SYS"),
        *constraint(
            "C_FK", "C", "R", "X", "Y", "Z", r_owner="SYS", r_constraint_name="P_PK"
        ),
    )
    pairs_df = constraints.foreign_keys(source).select(
        "column_name", "remote_table", "remote_column"
    )
    assert_rows(pairs_df, [("X", "P", "B"), ("Y", "P", "A")])


def test_index_expression_is_plain_column_only_for_single_descending_identifier(spark):
    table_fields = {"table_owner": "APP", "table_name": "T"}
    cases = [
        ("DESC", '"A"'),
        ("ASC", '"A"'),
        ("DESC", '"A"\n'),
        ("DESC", '"A"+"B"'),
        (None, None),
    ]
    entries = [table("T"), entry("indexes", "IX", index_type="NORMAL", **table_fields)]
    for ordinal, (sort_order, expression) in enumerate(cases):
        column_fields = {
            "column_name": f"C{ordinal}",
            "ordinal": ordinal,
            **table_fields,
        }
        entries.append(entry("ind_columns", "IX", descend=sort_order, **column_fields))
        entries.append(
            entry("ind_expressions", "IX", sql_text=expression, **column_fields)
        )
    index_columns_df = indexes.index_columns(dictionary(spark, *entries))
    assert_rows(
        index_columns_df.select("column_name", "is_expression"),
        [
            ("A", False),
            ('"A"', True),
            ('"A"\n', True),
            ('"A"+"B"', True),
            ("C4", False),
        ],
    )


def test_code_is_assembled_in_line_order_across_blocks(spark):
    def make_line(name, line_no, text):
        return entry(
            "source", name, object_type="FUNCTION", line_no=line_no, line_text=text
        )

    line_numbers = range(-1500, 3000)
    lines = [
        make_line("BIG", line_no, f"{line_no % 7}\n")
        for line_no in reversed(line_numbers)
    ]
    source = dictionary(
        spark,
        *(
            entry("procedures", name, object_type="FUNCTION")
            for name in ("BIG", "BIG", "BLANK")
        ),
        make_line("BIG", None, "last"),
        make_line("BIG", 5000, None),
        *lines,
        *lines[:10],
        make_line("BLANK", 1, None),
        make_line("UNCOMPILED", 1, "x"),
    )
    expected_text = "".join(f"{line_no % 7}\n" for line_no in line_numbers) + "last"
    functions_df = code.functions(source).select("function_name", "source_text")
    assert_rows(functions_df, [("BIG", expected_text), ("BLANK", None)])


def test_derives_partition_bounds_from_high_values(spark):
    source = dictionary(
        spark,
        *partitioned("L", "LIST", ["A"], L1="1, 'a,b',", L2="", L3=None, L4="DEFAULT"),
        *partitioned("R", "RANGE", ["A"], R3="10", R2=None, R1="100"),
        entry("tab_partitions", "R", partition_name="R0", high_value="MAXVALUE"),
        entry(
            "tab_partitions", "R", partition_name="R9", ordinal=90_000, high_value="500"
        ),
        *partitioned("H", "HASH", ["B", "A"], H1=None, H2=None),
        *partitioned("WIDE", "RANGE", ["A", "B"], W1="1, 1"),
        *partitioned("REF", "REFERENCE", ["A"], F1=None),
    )
    partitions_df = partitions.partitions(source)
    assert_rows(
        partitions_df.select("partition_name", "partition_key", "is_default", "bounds"),
        [
            ("L1", "A", False, ["1", " 'a", "b'", ""]),
            ("L2", "A", False, []),
            ("L3", "A", False, None),
            ("L4", "A", True, ["DEFAULT"]),
            ("R3", "A", False, ["MINVALUE", "10"]),
            ("R2", "A", False, ["10", None]),
            ("R1", "A", False, [None, "100"]),
            ("R9", "A", False, ["100", "500"]),
            ("R0", "A", False, ["500", "MAXVALUE"]),
            ("H1", "B, A", False, ["0"]),
            ("H2", "B, A", False, ["1"]),
        ],
    )


def test_missing_export_column_raises(spark, small_dir, tmp_path):
    objects_df = spark.read.parquet(f"{small_dir}/dict_objects.parquet")
    objects_df.drop("dropped").write.parquet(str(tmp_path / "dict_objects.parquet"))
    with pytest.raises(ExportError, match="dropped"):
        objects.schemas(DataDictionary.from_folder(spark, str(tmp_path)))


def test_registered_catalog_is_queryable_with_sql(spark):
    register_catalog(dictionary(spark, table("T")))
    query = (
        "SELECT table_name, task_type FROM catalog_tables NATURAL JOIN cost_estimate"
    )
    assert_rows(spark.sql(query), [("T", "tables")])


def test_restaging_overwrites_catalog(spark, small_dir, target):
    catalog.catalog_stage(spark, small_dir, target.folder.path)
    sizes_df = catalog.catalog_stage(
        spark, small_dir, target.folder.path, only_schemas=["RECORDS"]
    )
    assert sizes_df.select("relation_name").distinct().count() == len(RELATIONS) == 27
    stored_df = get_stored_catalog(target.folder).read("catalog_tables")
    assert_rows(stored_df, [(1, "RECORDS", "SRC_DOSSIERS")])
    assert (
        target.audit_errors.read().isEmpty() and target.audit_history.read().isEmpty()
    )


def test_catalog_is_published_atomically(spark, target, monkeypatch):
    published_counts = []
    original_add_text = Folder.add_text

    def spy_add_text(folder, *args):
        published_counts.append(len(get_stored_catalog(target.folder).members()))
        original_add_text(folder, *args)

    monkeypatch.setattr(Folder, "add_text", spy_add_text)
    stage_catalog(dictionary(spark, table("T"), column("T", "A")), target)
    assert set(published_counts) == {0}
    assert get_stored_catalog(target.folder).members().keys() == set(RELATIONS)


def test_lists_only_triggers_supported_by_target(spark):
    def make_trigger(name: str, trigger_type: str, **overrides) -> dict:
        defaults = {
            "base_object_type": "TABLE",
            "status": "ENABLED",
            "crossedition": "NO",
        }
        defaults |= {
            "table_owner": "APP",
            "table_name": "T",
            "triggering_event": "INSERT",
        }
        return entry(
            "triggers",
            name,
            "OTHER",
            trigger_type=trigger_type,
            sql_text="x",
            **defaults | overrides,
        )

    source = dictionary(
        spark,
        make_trigger("ROW", "BEFORE EACH ROW", when_clause="w", referencing_names="r"),
        make_trigger("ONCE", "AFTER STATEMENT"),
        make_trigger("ON_VIEW", "INSTEAD OF", base_object_type="VIEW"),
        make_trigger("COMPOUND", "COMPOUND"),
        make_trigger("OFF", "AFTER EACH ROW", status="DISABLED"),
        make_trigger("EDITION", "AFTER EACH ROW", crossedition="FORWARD"),
        make_trigger("LOGON", "AFTER EVENT", base_object_type="DATABASE"),
        make_trigger("SYSTEM", "AFTER EACH ROW", table_owner="SYS"),
    )
    assert_rows(
        code.trigger_rows(source),
        [
            (1, "APP", "T", "ROW", "BEFORE EACH ROW", "INSERT", "w", "r", "x"),
            (1, "APP", "T", "ONCE", "AFTER STATEMENT", "INSERT", None, None, "x"),
            (1, "APP", "T", "ON_VIEW", "INSTEAD OF", "INSERT", None, None, "x"),
        ],
    )
    assert_rows(
        code.triggers(source).select("trigger_name", "trigger_type", "for_each_row"),
        [
            ("ROW", "BEFORE", True),
            ("ONCE", "AFTER", False),
            ("ON_VIEW", "INSTEAD OF", False),
        ],
    )


def test_packages_are_assembled_once_regardless_of_member_count(spark):
    lines = [
        ("PACKAGE", 1, "spec"),
        ("PACKAGE BODY", 10, "end"),
        ("PACKAGE BODY", 2, "body\n"),
    ]
    source = dictionary(
        spark,
        *(
            entry("procedures", name, object_type="PACKAGE", procedure_name=member)
            for name, member in [
                ("P", None),
                ("P", "F"),
                ("P", "F"),
                ("MEMBERS_ONLY", "F"),
            ]
        ),
        *(
            entry(
                "source", name, object_type=object_type, line_no=line_no, line_text=text
            )
            for name in ("P", "P", "MEMBERS_ONLY")
            for object_type, line_no, text in [*lines, ("FUNCTION", 1, "namesake")]
        ),
    )
    assert_rows(code.package_lines(source), [(1, "APP", "P", *line) for line in lines])
    expected_parts = [(False, "spec"), (True, "body\nend")]
    assert_rows(
        code.packages(source), [(1, "APP", "P", *part) for part in expected_parts]
    )
