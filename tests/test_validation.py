"""Tests for constraint validation and view recreation."""

from datetime import date, datetime

from tableferry.catalog import objects
from tableferry.plans.constraints import Check, ForeignKey, Key, UniqueIndex
from tableferry.sources.exports import SourceTable
from tableferry.workflows.constraints import validate_constraints
from tableferry.workflows.views import recreate_views
from tests.builders import ITEMS, dictionary, entry, make_df
from tests.support import assert_rows

CHILD = ("APP", "CHILD")
PARENT = ("OTHER", "PARENT")


def test_validates_each_constraint_independently(spark, target):
    child_df = make_df(
        spark,
        "id bigint, a int, b string, x double",
        (1, 1, "k", 1.0),
        (2, 1, "k", float("nan")),
        (3, None, "k", None),
        (4, None, "k", 0.0),
        (5, 1, "K", -1.0),
    )
    parent_df = make_df(spark, "a bigint, b string", (1, "k"), (1, "k"), (None, "K"))
    tables = [
        SourceTable(*CHILD, child_df, ("id",)),
        SourceTable(*PARENT, parent_df, ("a", "b")),
    ]
    violating_ids = {
        Key("PK", CHILD, ("A", "B"), is_primary=True): "1234",
        Key("UK", CHILD, ("A", "B"), is_primary=False): "12",
        Key("SOUND", CHILD, ("ID",), is_primary=True): "",
        ForeignKey("FK", CHILD, ("A", "B"), PARENT, ("A", "B")): "5",
        UniqueIndex("UX", CHILD, ('"a"', 'upper("b")')): "125",
        Check("POSITIVE", CHILD, '"x" > 0'): "45",
        Check("UNKNOWN_PASSES", CHILD, "a = 1 OR b <> 'k'"): "",
    }
    unevaluable = [
        Key("NO_COLUMN", CHILD, ("GONE",), is_primary=True),
        ForeignKey("NO_PARENT", CHILD, ("A",), ("APP", "GONE"), ("A",)),
        *(
            Check(f"CK{i}", CHILD, condition)
            for i, condition in enumerate(
                [
                    None,
                    '"x > 0',
                    "gone > 0",
                    "a + 1",
                    "count(*) > 0",
                    "1 / x > 0",
                    "b > 0",
                ]
            )
        ),
    ]
    results = validate_constraints([*violating_ids, *unevaluable], tables, target)
    expected_counts = {
        constraint: len(ids) for constraint, ids in violating_ids.items()
    }
    actual_counts = {result.constraint: result.violating_rows for result in results}
    assert actual_counts == expected_counts | dict.fromkeys(unevaluable)
    assert_rows(
        target.violations.read(),
        [
            ("app", "child", c.name, row_id)
            for c, ids in violating_ids.items()
            for row_id in ids
        ],
    )
    assert target.failures.read().count() == 5 + len(unevaluable)


def test_date_formats_and_like_patterns_follow_standard_sql_semantics(spark, target):
    rows = [
        (1, datetime(1999, 12, 31, 23, 30), r"C:\x"),
        (2, datetime(2000, 1, 2), "C:%"),
    ]
    table = SourceTable(
        *CHILD, make_df(spark, "id int, t timestamp_ntz, p string", *rows), ("id",)
    )
    violating_ids = {
        "t >= to_date('2000-01-01', 'YYYY-MM-DD')": "1",
        "t < TO_TIMESTAMP(concat(' 1999-12-31', ' 23:45'), 'SYYYY-MM-DD HH24:MI')": "2",
        "t >= to_date('02-jan-2000', 'dd-mon-yyyy') AND p NOT IN ('a', 'YYYY')": "1",
        "to_char(t, 'DD.MM.YY') = '31.12.99'": "2",
        r"p LIKE 'C:\%'": "2",
        r"p LIKE 'C:\%' ESCAPE '\'": "1",
        "t > to_date('1', 'J')": None,
        "t > to_date('2000-13-01', 'YYYY-MM-DD')": None,
        "t > to_date('2000', 'YY' || 'YY')": "1",
        "t > to_date('2000', upper('yyyy'))": None,
    }
    checks = [Check(condition, CHILD, condition) for condition in violating_ids]
    results = validate_constraints(checks, [table], target)
    assert [r.violating_rows for r in results] == [
        ids and 1 for ids in violating_ids.values()
    ]
    violations_df = target.violations.read().select("constraint_name", "row_addr")
    assert_rows(violations_df, [item for item in violating_ids.items() if item[1]])


def test_rerun_overwrites_violations_only_for_validated_constraints(spark, target):
    check = Check("RULE", CHILD, "id > 1")
    index = UniqueIndex("RULE", CHILD, ("label",))
    for constraint, rows, expected_ids in [
        (check, [(1, "a")], "1"),
        (index, [(2, "a"), (3, "a")], "123"),
        (check, [(4, "a")], "23"),
    ]:
        table = SourceTable(*CHILD, make_df(spark, ITEMS, *rows), ("id",))
        validate_constraints([constraint], [table], target)
        assert_rows(target.violations.read().select("row_addr"), zip(expected_ids))


def test_creates_views_in_dependency_order(spark, target):
    valid = {
        "A_TOP": 'SELECT count(*) AS "N" FROM "APP"."MIDDLE" WHERE "MIDDLE"."LABEL" <> \'it\'\'s\'',
        "MIDDLE": "SELECT items.label FROM items LEFT JOIN other.items o ON o.id = app.items.id",
        "NAMESAKE": "SELECT id AS reader, '{0}' AS braces FROM items",
        "READER": "SELECT reader FROM namesake -- not from loop_1",
        "DATED": "SELECT TO_DATE(id + 10 || '.02.2024', 'DD.MM.YYYY') AS day FROM items",
        "TODAY": "SELECT SYSDATE AS today, '{0}' AS braces FROM dual",
    }
    invalid = {
        "LOOP_1": "SELECT * FROM loop_2",
        "LOOP_2": "SELECT * FROM loop_1",
        "OLD_STYLE": "SELECT 1 FROM items a, items b WHERE a.id = b.id(+)",
        "ON_BROKEN": "SELECT * FROM old_style",
        "COMMAND": "DROP VIEW items",
        "SCRIPT": "SELECT TRANSFORM(id) USING 'cat' FROM items",
        "NO_SUCH_DAY": "SELECT TO_DATE('30.02.2024', 'DD.MM.YYYY') AS day FROM items",
        "BLANK": None,
        "TWIN": "SELECT * FROM items",
        "twin": "SELECT * FROM items",
    }
    catalog = dictionary(
        spark, *(entry("views", n, sql_text=t) for n, t in (valid | invalid).items())
    )
    tables = {
        ("app", "items"): make_df(spark, ITEMS, (1, "it's"), (2, "its")),
        ("other", "items"): make_df(spark, ITEMS, (2, "x"), (2, "y")),
    }
    created = recreate_views(objects.views(catalog), tables, target)
    assert {name.upper() for _, name in created} == valid.keys()
    assert {created["app", name].first().braces for name in ("today", "namesake")} == {
        "{0}"
    }
    assert_rows(created["app", "dated"], [(date(2024, 2, 11),), (date(2024, 2, 12),)])
    assert spark.sql("SELECT n FROM `app.a_top`").first().n == 2
    assert_rows(
        target.failures.read().select("object_name"), zip(map(str.lower, invalid))
    )
