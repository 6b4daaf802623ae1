"""Tests for offline and live migration of a table with all column types and unusual identifiers."""

import pytest

from tableferry.operators.reconciliation import diff_tables
from tableferry.sources.exports import SourceTable
from tableferry.storage.tables import Table
from tableferry.workflows.offline import migrate_offline
from tableferry.workflows.preparation import PreparedMigration
from tableferry.workflows.replication import Replication, migrate_live
from tableferry.workflows.source import SourceDatabase
from tests.builders import at, column, constraint, dictionary, entry, table
from tests.support import assert_rows

NAME = ("BÜRO", "Odd Table$1")
KEY = ("Key.Time", "KEY RAW", "ORDER")

# Column name -> (source type, precision, scale, SQL for an exported value, target type).
COLUMNS = {
    "Key.Time": (
        "TIMESTAMP(6) WITH LOCAL TIME ZONE",
        None,
        6,
        "timestamp_micros(1)",
        "timestamp",
    ),
    "KEY RAW": ("RAW", None, None, "X'00FF'", "binary"),
    "ORDER": ("NUMBER", 5, 0, "CAST(%d AS DECIMAL(5))", "int"),
    "NAME": ("NVARCHAR2", None, None, "encode('Ābc😀', 'UTF-16BE')", "string"),
    "ANY_NUMBER": ("NUMBER", None, None, "1234567890.0123456789", "decimal(38,10)"),
    "ROUGH": ("FLOAT", 5, None, "2.5", "float"),
    "PRECISE": ("BINARY_DOUBLE", None, None, "double('NaN')", "double"),
    "IDES": (
        "DATE",
        None,
        None,
        "TIMESTAMP_NTZ '-0043-03-15 11:30:00'",
        "timestamp_ntz",
    ),
    "WAIT": (
        "INTERVAL DAY(2) TO SECOND(6)",
        2,
        6,
        "INTERVAL 36 HOURS",
        "interval day to second",
    ),
    "TERM": (
        "INTERVAL YEAR(2) TO MONTH",
        2,
        0,
        "INTERVAL 14 MONTHS",
        "interval year to month",
    ),
    "STORY": ("CLOB", None, None, "binary(repeat('ü', 50000))", "string"),
    "IMAGE": ("BLOB", None, None, "X'C000'", "binary"),
}


def row_sql(order_key: int) -> str:
    select_exprs = (f"{spec[3]} AS `{name}`" for name, spec in COLUMNS.items())
    return ", ".join(select_exprs) % order_key


def cast_to_strings(df):
    """Cast columns to hex strings, since Python cannot represent BC dates or month intervals."""
    return df.selectExpr(*(f"hex(string(`{name}`))" for name in df.columns))


@pytest.fixture
def source(spark, folder) -> SourceDatabase:
    owner, name = NAME
    columns = (
        column(
            name,
            col_name,
            data_type,
            owner=owner,
            ordinal=i,
            data_precision=precision,
            data_scale=scale,
        )
        for i, (col_name, (data_type, precision, scale, *_)) in enumerate(
            COLUMNS.items()
        )
    )
    catalog = dictionary(
        spark,
        table(name, owner=owner),
        *columns,
        *constraint("PK", name, "P", *KEY, owner=owner),
        *constraint(
            "SELF", name, "R", *KEY, owner=owner, r_owner=owner, r_constraint_name="PK"
        ),
        *constraint(
            "CK", name, "C", owner=owner, sql_text='"ORDER" > 0 AND "IDES" < SYSDATE'
        ),
        entry("views", "V", owner, sql_text=f'SELECT "ORDER" FROM "{owner}"."{name}"'),
    )
    export_df = Table(folder / "export").replace(spark.sql(f"SELECT {row_sql(1)}"))
    return SourceDatabase(catalog, [SourceTable(*NAME, export_df, KEY)])


def test_offline_migration_converts_all_column_types(spark, source, target):
    assert migrate_offline(source, target) == [
        ("büro", "Odd Table$1", "migrated", 1, 1, 0)
    ]
    stored_df = target.table("büro", "Odd Table$1").read()
    assert [dtype for _, dtype in stored_df.dtypes] == [
        spec[4] for spec in COLUMNS.values()
    ]
    actual_df = stored_df.selectExpr(
        "name", "string(any_number)", "string(ides)", "string(term)"
    )
    expected = (
        "1234567890.0123456789",
        "-0043-03-15 11:30:00",
        "INTERVAL '1-2' YEAR TO MONTH",
    )
    assert_rows(actual_df, [("Ābc😀", *expected)])
    assert_rows(spark.table("`büro.v`"), [(1,)])
    assert target.failures.read().isEmpty()


def test_live_migration_returns_to_initial_state_when_changes_cancel_out(
    spark, source, target
):
    changes = [("INSERT", 3, 3), ("INSERT", 4, 4), ("UPDATE", 4, 4), ("UPDATE", 4, 99)]
    changes += [("DELETE", 99, 99), ("DELETE", 3, 3)]
    events_sql = " UNION ALL ".join(
        f"""SELECT '{op}' AS _op, TIMESTAMP_NTZ '{at(hour)}' AS _time, {hour}L AS _seq,
            struct({row_sql(old_key)}) AS _old, {row_sql(new_key)}"""
        for hour, (op, old_key, new_key) in enumerate(changes, 1)
    )
    (planned_table,), snapshots, snapshot_keys = (
        PreparedMigration(source, target.folder).tables,
        [],
        [],
    )

    def iter_horizons():
        for hour in (0, 2, 4, 5):
            yield at(hour)
            snapshots.append(Replication(target).replica.read(planned_table.full_name))
            snapshot_keys.append(
                sorted(key for (key,) in snapshots[-1].select("order").collect())
            )

    (final_df,) = migrate_live(
        {planned_table: spark.sql(events_sql)}, iter_horizons(), target
    ).values()
    assert snapshot_keys == [[1], [1, 3, 4], [1, 3, 99], [1, 3]]
    assert_rows(cast_to_strings(final_df), cast_to_strings(snapshots[0]))
    assert diff_tables(snapshots[0], final_df, planned_table.plan.key).isEmpty()
