"""Offline and online migration tests for a small shop database. Corrupt text and files are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry import cli
from tableferry.errors import PlanError, StateError
from tableferry.jobs import loading, quality, replication, standby
from tableferry.operators.horizon import POLLS_SCHEMA
from tableferry.sources.dictionary import EXPORT_SCHEMAS
from tableferry.storage.folders import Folder
from tableferry.workflows.inventory import open_migrated_database
from tableferry.workflows.online import migrate_online
from tableferry.workflows.replication import STATE_DIR, Replication
from tableferry.workflows.source import SourceDatabase
from tableferry.workflows.target import Target
from tests.builders import (
    at,
    column,
    constraint,
    dictionary,
    edits,
    entry,
    make_df,
    make_sequence_entry,
    table,
)
from tests.support import assert_rows

ROWS = "id bigint, label binary"
LOG_SCHEMA = f"log_seq bigint, op string, log_time timestamp_ntz, {ROWS}"
TABLES = {
    "GOODS": [(1, b"caf\xe9\0"), (2, b"tea")],
    "KEYLESS": [(1, b"x"), (1, b"x")],
    "UNLOGGED": [(1, b"x")],
    "UNWANTED": [(1, b"\x81")],
    "WORDY": [(1, b"far too long")],
}
EDITS = [
    ("goods", "label", "options", None, '{"strip_zeros": "true"}'),
    ("unwanted", None, "migrate", None, "false"),
]
WIN1252_SOURCE = {"source_id": 1, "charset": "WE8MSWIN1252"}


def index(name: str, table_name: str, uniqueness: str) -> list[dict]:
    table_ref = {"table_owner": "APP", "table_name": table_name}
    index_entry = entry(
        "indexes", name, index_type="NORMAL", uniqueness=uniqueness, **table_ref
    )
    return [
        index_entry,
        entry("ind_columns", name, column_name="LABEL", ordinal=1, **table_ref),
    ]


def export(folder: Path, **dataframes) -> None:
    folder.mkdir(exist_ok=True)
    for name, df in dataframes.items():
        pq.write_table(df.toArrow(), folder / f"{name.lower()}.parquet")


@pytest.fixture
def shop(spark, tmp_path) -> Path:
    id_attrs = {
        "data_type": "NUMBER",
        "data_precision": 4,
        "data_scale": 0,
        "ordinal": 1,
    }
    recent_view_sql = (
        "SELECT label FROM goods WHERE TO_DATE('2024-01-01', 'YYYY-MM-DD') < SYSDATE"
    )
    catalog = dictionary(
        spark,
        *(table(name) for name in [*TABLES, "SITES"]),
        *(column(name, "ID", **id_attrs) for name in TABLES),
        *(column(name, "LABEL", "VARCHAR2", ordinal=2, char_len=8) for name in TABLES),
        column("SITES", "PLACE", "SDO_GEOMETRY", data_type_owner="MDSYS"),
        *(
            row
            for name in TABLES
            if name != "KEYLESS"
            for row in constraint(f"{name}_PK", name, "P", "ID")
        ),
        *constraint("SMALL_CK", "GOODS", "C", sql_text='"ID" < 3'),
        *index("PLAIN_IX", "KEYLESS", "NONUNIQUE"),
        *index("UNIQUE_IX", "KEYLESS", "UNIQUE"),
        *index("WORDY_IX", "WORDY", "NONUNIQUE"),
        entry("views", "A_COUNT", sql_text="SELECT count(*) AS n FROM recent"),
        entry("views", "RECENT", sql_text=recent_view_sql),
        entry("views", "WORDS", sql_text="SELECT label FROM wordy"),
        make_sequence_entry("IDS", 2),
        make_sequence_entry("IDS", 40, "sequences_now"),
    )
    export_dir = tmp_path / "exports"
    export(
        export_dir,
        **{name: catalog.export(name) for name in EXPORT_SCHEMAS},
        **{name: make_df(spark, ROWS, *rows) for name, rows in TABLES.items()},
        plan_edits=edits(spark, *EDITS),
        txn_polls=make_df(spark, POLLS_SCHEMA, (at(2), None)),
    )
    changes = [
        (1, "I", at(1), 3, b"\0th\xe9"),
        (2, "I", at(3), 1, b"x"),
        (3, "D", at(4), 2, None),
    ]
    logged_tables = (name for name in TABLES if name != "UNLOGGED")
    export(
        export_dir / "logs",
        **dict.fromkeys(logged_tables, make_df(spark, LOG_SCHEMA, *changes)),
    )
    return export_dir


def test_new_session_reads_tables_views_and_statuses_without_exports(
    spark, shop, target
):
    loading.migrate_database(spark, str(shop), target.folder.path, **WIN1252_SOURCE)
    session = spark.newSession()
    report = loading.target_inventory(
        session, "no exports are needed", target.folder.path
    )
    assert_rows(
        report.select("kind", "object_name", "status", "row_count"),
        [
            ("table", "GOODS", "created", 2),
            ("table", "KEYLESS", "created", 2),
            ("table", "UNLOGGED", "created", 1),
            ("table", "UNWANTED", "skipped", None),
            ("table", "WORDY", "failed", None),
            ("view", "A_COUNT", "created", 1),
            ("view", "RECENT", "created", 2),
            ("view", "WORDS", "failed", None),
            ("index", "PLAIN_IX", "created", None),
            ("index", "UNIQUE_IX", "failed", None),
            ("index", "WORDY_IX", "failed", None),
            ("constraint", "GOODS_PK", "created", None),
            ("constraint", "SMALL_CK", "created", None),
            ("constraint", "UNLOGGED_PK", "created", None),
            ("constraint", "UNWANTED_PK", "skipped", None),
            ("constraint", "WORDY_PK", "failed", None),
        ],
    )
    assert_rows(
        target.failures.read().select("operation", "object_name"),
        [
            ("copy table data", "wordy"),
            ("add constraint", "wordy"),
            ("create index", "wordy"),
            ("create index", "keyless"),
            ("create view", "words"),
        ],
    )
    open_migrated_database(Target(Folder(session, target.folder.path)))
    assert_rows(session.sql("SELECT * FROM `app.recent`"), [("café",), ("tea",)])


def test_rerun_copies_only_failed_edited_or_reexported_tables(spark, shop, target):
    def migrate_and_get_unmigrated() -> dict:
        report = loading.migrate_database(
            spark, str(shop), target.folder.path, **WIN1252_SOURCE
        )
        return {
            row.table_name: row.status
            for row in report.collect()
            if row.status != "migrated"
        }

    for corrupt_path in ("wordy.parquet", "logs/goods.parquet"):
        (shop / corrupt_path).write_text("not Parquet")
    with (shop / "unlogged.parquet").open("r+b") as file:
        file.write(b"PAR1" + 120 * b"\xff")
    assert migrate_and_get_unmigrated() == {
        "unlogged": "failed",
        "unwanted": "skipped",
        "wordy": "failed",
    }
    assert target.failures.read().filter("operation = 'audit table'").count() == 2

    export(
        shop,
        plan_edits=edits(spark, *EDITS, ("keyless", "id", "type_name", None, "text")),
        wordy=make_df(spark, ROWS, (1, b"short")),
        unlogged=make_df(spark, ROWS, (1, b"y")),
    )
    assert migrate_and_get_unmigrated() == {"unwanted": "skipped"}
    assert_rows(
        target.table("app", "keyless").read().drop("row_addr"), 2 * [("1", "x")]
    )
    assert_rows(target.table("app", "unlogged").read(), [(1, "y")])
    assert target.table("app", "goods").version() == 1


def test_export_missing_planned_column_fails_only_its_table(spark, small_dir, tmp_path):
    for file in Path(small_dir).iterdir():
        if file.stem != "src_postings":
            (tmp_path / file.name).symlink_to(file)
    postings = spark.read.parquet(f"{small_dir}/src_postings.parquet")
    export(tmp_path, src_postings=postings.drop("memo"))
    report = loading.migrate_database(spark, str(tmp_path)).filter(
        "table_name <> 'src_dossiers'"
    )
    assert_rows(
        report.selectExpr("table_name", "status", "source_rows > 0"),
        [("src_accounts", "migrated", True), ("src_postings", "failed", True)],
    )


def test_cutover_removes_state_and_can_be_rerun(spark, shop, target):
    for _ in range(2):
        report = replication.replicate_database(
            spark, str(shop), target.folder.path, **WIN1252_SOURCE
        )
        assert_rows(report.dropna().select("table_name", "target_rows"), [("goods", 2)])
        assert not target.folder.exists(STATE_DIR)


def test_changes_logged_during_migration_are_replicated(spark, shop, target):
    def write_change_log(*changes: tuple) -> None:
        export(shop / "logs", goods=make_df(spark, LOG_SCHEMA, *changes))

    def iter_horizons():
        yield at(4)
        write_change_log(
            (4, "I", at(5), 5, b"between"), (5, "I", at(5), 70_000, b"misfit")
        )
        yield at(5)
        write_change_log((6, "D", at(6), 1, None), (7, "U", at(6), 3, b"far too long"))

    for name in ("unlogged", "unwanted"):
        (shop / f"logs/{name}.parquet").write_text("not Parquet")
    source = SourceDatabase.from_folder(spark, str(shop), 1)
    reports = migrate_online(source, iter_horizons(), target, charset="WE8MSWIN1252")
    assert [
        report[1:5] for report in reports if report.table_name in ("goods", "unlogged")
    ] == [
        ("goods", "replicated", 2, 3),
        ("unlogged", "failed", None, None),
    ]
    assert_rows(target.table("app", "goods").read(), [(3, "thé"), (5, "between")])
    assert list(open_migrated_database(target).tables) == [("app", "goods")]


def test_standby_is_queryable_between_separate_job_runs(
    spark, shop, target, monkeypatch
):
    def refresh(**options):
        report = standby.standby_refresh(spark, *folders, source_id=1, **options)
        return tuple(report.drop("object_name", "value_total", "problem").first())

    def read_recent_view():
        return open_migrated_database(
            Target(Folder(spark.newSession(), folders[1]))
        ).views["app", "recent"]

    folders = str(shop), target.folder.path
    with pytest.raises(StateError, match="no standby"):
        refresh()
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    options = f"--work-dir {folders[1]} --source-id 1 --charset WE8MSWIN1252 --cluster"
    cli.main(["standby_start", folders[0], *options.split()])
    for name in TABLES:
        (shop / f"{name.lower()}.parquet").unlink()
    assert_rows(read_recent_view(), [("café",), ("tea",)])
    assert (
        target.objects.read().filter("object_name = 'SMALL_CK'").first().status
        == "created"
    )

    assert refresh() == (1, at(2) - timedelta(seconds=1), 3, 0, 1, 2, 3)
    assert_rows(read_recent_view(), [("café",), ("tea",), ("thé",)])
    export(shop / "logs", goods=make_df(spark, LOG_SCHEMA, (4, "D", at(1), 1, None)))
    assert refresh(quiet=True) == (2, None, 1, 1, 2, 0, 2)
    assert not Replication(target).finished

    report = standby.standby_cut_over(spark, *folders, source_id=1)
    assert_rows(report.dropna(), [("app", "goods", "replicated", 2, 1, 1)])
    assert_rows(read_recent_view(), [("café",), ("thé",)])
    with pytest.raises(StateError, match="has finished"):
        refresh()


def test_audits_any_planned_table_using_source_charset(spark, shop):
    def audit(name: str, **options):
        return quality.audit_table(spark, str(shop), name, **options)

    assert_rows(audit("APP.GOODS", **WIN1252_SOURCE), [("1", 'zero byte in "LABEL" ')])
    expected_errors = 'zero byte in "LABEL" invalid byte in "LABEL" '
    assert_rows(audit("app.goods", source_id=1), [("1", expected_errors)])
    with pytest.raises(PlanError, match="not in the plan"):
        audit("APP.OTHER", **WIN1252_SOURCE)


def test_sample_ledger_inventory_reports_statuses_and_row_counts(spark, small_dir):
    inventory = {
        row.object_name: row
        for row in loading.target_inventory(spark, small_dir).collect()
    }
    expected_created = (
        "SRC_ACCOUNTS SRC_POSTINGS V_ACTIVITY V_TOTALS ACCOUNTS_PK POSTINGS_RECENT_UX"
    )
    expected_failed = "SRC_DOSSIERS DOSSIERS_PK DOSSIERS_POSTING_FK V_SHELVED V_OLD_STYLE ACCOUNTS_CODE_UX"
    assert len(inventory) == 19
    assert {inventory[name].status for name in expected_created.split()} == {"created"}
    assert {inventory[name].status for name in expected_failed.split()} == {"failed"}
    branches = (
        spark.read.parquet(f"{small_dir}/src_accounts.parquet")
        .select("branch")
        .distinct()
    )
    assert inventory["V_TOTALS"].row_count == branches.count()
