"""Schemas, plans and readers for the ledger exports used by the table and replication jobs."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import ExportError
from tableferry.functions.names import fold
from tableferry.operators.changes import capture
from tableferry.operators.horizon import POLLS_SCHEMA
from tableferry.plans.migration import EDITS_SCHEMA
from tableferry.plans.tables import ColumnPlan, PlannedTable, TableName, TablePlan
from tableferry.runtime import report_frame
from tableferry.sources.dictionary import DataDictionary
from tableferry.sources.exports import (
    SourceTable,
    export_path,
    read_export,
    read_table_export,
)
from tableferry.sources.feeds import Feed
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.workflows.source import SourceDatabase, read_plan_edits
from tableferry.workflows.target import Target

_ACCOUNT_SCHEMA = """account_id bigint, account_code string, holder string, branch string, grade string,
    tier decimal(4,0), visits decimal(9,0), balance decimal(14,2), rate float, score double,
    opened_on timestamp_ntz, touched_at timestamp_ntz"""
_POSTING_SCHEMA = """account_id bigint, entry_no bigint, booked_on timestamp_ntz, channel string,
    amount decimal(12,2), memo string"""

SCHEMAS = {
    "src_accounts": _ACCOUNT_SCHEMA,
    "src_postings": _POSTING_SCHEMA,
    "postings_reexport": _POSTING_SCHEMA,
    "src_dossiers": """row_addr string, dossier_id bigint, account_id bigint, entry_no bigint,
        title binary, shelf binary, local_title binary, seal binary, narrative binary,
        form_xml binary, scan_image binary, filed_at timestamp_ltz""",
    "account_events": f"""event_no bigint, event_time timestamp_ntz, arrived_at timestamp_ntz,
        verb string, old_account_id bigint, {_ACCOUNT_SCHEMA}""",
    "posting_log": f"""log_seq bigint, op string, log_time timestamp_ntz, arrived_at timestamp_ntz,
        {_POSTING_SCHEMA}""",
    "legacy_notes": "note_id bigint, body binary",
    "txn_polls": POLLS_SCHEMA,
    "plan_edits": EDITS_SCHEMA,
}

# (schema, table) identifiers as they appear in the source database.
ACCOUNTS = ("LEDGER", "SRC_ACCOUNTS")
POSTINGS = ("LEDGER", "SRC_POSTINGS")
DOSSIERS = ("RECORDS", "SRC_DOSSIERS")
NOTES = ("RECORDS", "LEGACY_NOTES")

ACCOUNTS_PLAN = TablePlan(
    (
        ColumnPlan("ACCOUNT_ID", "NUMBER(18)", "bigint", nullable=False, is_key=True),
        ColumnPlan("ACCOUNT_CODE", "VARCHAR2", "string"),
        ColumnPlan("HOLDER", "VARCHAR2", "string", nullable=False),
        ColumnPlan("BRANCH", "VARCHAR2", "string"),
        ColumnPlan("GRADE", "CHAR", "string"),
        ColumnPlan("TIER", "NUMBER(4)", "smallint"),
        ColumnPlan("VISITS", "NUMBER(9)", "int"),
        ColumnPlan("BALANCE", "NUMBER(14,2)", "decimal(14,2)", nullable=False),
        ColumnPlan("RATE", "BINARY_FLOAT", "float"),
        ColumnPlan("SCORE", "BINARY_DOUBLE", "double"),
        ColumnPlan("OPENED_ON", "DATE", "timestamp_ntz", nullable=False),
        ColumnPlan("TOUCHED_AT", "TIMESTAMP(6)", "timestamp_ntz"),
    )
)
POSTINGS_PLAN = TablePlan(
    (
        ColumnPlan("ACCOUNT_ID", "NUMBER(18)", "bigint", nullable=False, is_key=True),
        ColumnPlan("ENTRY_NO", "NUMBER(18)", "bigint", nullable=False, is_key=True),
        ColumnPlan("BOOKED_ON", "DATE", "timestamp_ntz", nullable=False),
        ColumnPlan("CHANNEL", "VARCHAR2", "string"),
        ColumnPlan("AMOUNT", "NUMBER(12,2)", "decimal(12,2)", nullable=False),
        ColumnPlan("MEMO", "VARCHAR2", "string"),
    )
)
DOSSIERS_PLAN = TablePlan(
    (
        ColumnPlan("DOSSIER_ID", "NUMBER(18)", "bigint", nullable=False, is_key=True),
        ColumnPlan("ACCOUNT_ID", "NUMBER(18)", "bigint"),
        ColumnPlan("ENTRY_NO", "NUMBER(18)", "bigint"),
        ColumnPlan("TITLE", "VARCHAR2", "string", nullable=False),
        ColumnPlan("SHELF", "CHAR", "string"),
        ColumnPlan("LOCAL_TITLE", "NVARCHAR2", "string"),
        ColumnPlan("SEAL", "NCHAR", "string"),
        ColumnPlan("NARRATIVE", "CLOB", "string"),
        ColumnPlan("FORM_XML", "SYS.XMLTYPE", "string"),
        ColumnPlan("SCAN_IMAGE", "LONG RAW", "binary"),
        ColumnPlan("FILED_AT", "TIMESTAMP(6) WITH TIME ZONE", "timestamp_ltz"),
    )
)
NOTES_PLAN = TablePlan(
    (
        ColumnPlan("NOTE_ID", "NUMBER(18)", "bigint", nullable=False, is_key=True),
        ColumnPlan("BODY", "VARCHAR2", "string"),
    )
)

# Columns summed as control totals, for a quick comparison of two snapshots of a table or view.
CONTROL_COLUMNS = {
    "src_accounts": "balance",
    "src_postings": "amount",
    "v_activity": "amount",
}

# Mappings from the standard change log columns to each feed's column names.
POSTING_LOG_NAMES = {"_seq": "log_seq", "_op": "op", "_time": "log_time"}
ACCOUNT_LOG_NAMES = {
    "_seq": "event_no",
    "_step": "step_no",
    "_op": "op",
    "_time": "log_time",
}


class Ledger:
    """Reader for the ledger exports in a directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.dictionary = DataDictionary.from_folder(spark, data_dir)

    def path(self, name: str) -> str:
        return export_path(self.data_dir, name)

    def export(self, name: str) -> DataFrame:
        return read_export(self.spark, self.path(name), SCHEMAS[name])

    def accounts(self) -> PlannedTable:
        source = SourceTable(*ACCOUNTS, self.export("src_accounts"), ACCOUNTS_PLAN.key)
        return PlannedTable(source, ACCOUNTS_PLAN)

    def postings(self) -> PlannedTable:
        return with_postings_plan(self.export("src_postings"))

    def dossiers(self) -> PlannedTable:
        """Return the legacy dossiers table, which has raw-byte text and an unreliable key."""
        source = SourceTable(*DOSSIERS, self.export("src_dossiers"), ("row_addr",))
        return PlannedTable(source, DOSSIERS_PLAN)

    def notes(self) -> PlannedTable:
        """Return the notes table, whose free text is raw bytes in legacy client encodings."""
        source = SourceTable(*NOTES, self.export("legacy_notes"), NOTES_PLAN.key)
        return PlannedTable(source, NOTES_PLAN)

    def tables(self) -> list[PlannedTable]:
        return [self.accounts(), self.postings(), self.dossiers()]

    def sources(self) -> list[SourceTable]:
        return [table.source for table in self.tables()]

    def posting_log(self) -> DataFrame:
        return as_posting_changes(self.export("posting_log"))

    def account_events(self) -> DataFrame:
        return as_account_events(self.export("account_events"))

    def database(self) -> SourceDatabase:
        """Build the source database for dictionary-driven jobs, which tolerate invalid exports."""

        def read_source_table(
            name: TableName, row_id_columns: tuple[str, ...]
        ) -> SourceTable:
            export_name = fold(name[1])
            df = read_table_export(
                self.spark, self.path(export_name), SCHEMAS[export_name]
            )
            return SourceTable(*name, df, row_id_columns)

        tables = [
            read_source_table(ACCOUNTS, ACCOUNTS_PLAN.key),
            read_source_table(POSTINGS, POSTINGS_PLAN.key),
            read_source_table(DOSSIERS, ("row_addr",)),
        ]
        logs = {
            n: log
            for n, log in self.feeds().items()
            if Folder(self.spark, log.path).exists()
        }
        return SourceDatabase(self.home_dictionary(), tables, self.edits(), logs)

    def edits(self) -> DataFrame:
        """Return a built-in plan edit followed by any user edits.

        The built-in edit splits the ``v_activity`` join, which is skewed by one hot account key.
        """
        skew_edit = (
            -(2**63),
            self._home,
            "ledger",
            "v_activity",
            None,
            "split_join",
            None,
            "true",
        )
        builtin_edits_df = report_frame(self.spark, [skew_edit], EDITS_SCHEMA)
        user_edits_df = read_plan_edits(self.spark, self.data_dir)
        return (
            builtin_edits_df
            if user_edits_df is None
            else builtin_edits_df.union(user_edits_df)
        )

    def feeds(self) -> dict[TableName, Feed]:
        """Return the account event and posting log feeds, keyed by table name."""

        def build_feed(name: str, transform: Callable[[DataFrame], DataFrame]) -> Feed:
            return Feed(self.spark, self.path(name), transform, SCHEMAS[name])

        return {
            ACCOUNTS: build_feed("account_events", as_account_events),
            POSTINGS: build_feed("posting_log", as_posting_changes),
        }

    def change_logs(self) -> dict[TableName, DataFrame]:
        """Return the current change log for each table that has a change feed."""
        account_changes_df = capture(self.account_events(), ACCOUNTS_PLAN.key)
        return {ACCOUNTS: account_changes_df, POSTINGS: self.posting_log()}

    def home_dictionary(self) -> DataDictionary:
        """Return the data dictionary of the ledger's source database.

        This is the source with the lowest ``source_id`` that has objects in the ledger schema.
        """
        return self.dictionary.of_source(self._home)

    @cached_property
    def _home(self) -> int | None:
        objects_df = self.dictionary.export("dict_objects").filter(
            f"owner_name = '{ACCOUNTS[0]}'"
        )
        return objects_df.selectExpr("min(source_id)").first()[0]


def with_postings_plan(df: DataFrame) -> PlannedTable:
    """Attach the postings table plan to a DataFrame with the postings columns."""
    return PlannedTable(SourceTable(*POSTINGS, df, POSTINGS_PLAN.key), POSTINGS_PLAN)


def as_posting_changes(feed: DataFrame) -> DataFrame:
    """Convert a batch or streaming posting feed to the change log schema."""
    metadata_exprs = (
        f"{feed_column} AS {name}" for name, feed_column in POSTING_LOG_NAMES.items()
    )
    return feed.selectExpr(*metadata_exprs, "0 AS _step", *POSTINGS_PLAN.names)


def as_account_events(feed: DataFrame) -> DataFrame:
    """Convert a batch or streaming account feed to the row event schema."""
    return feed.selectExpr(
        "verb AS _op",
        "event_time AS _time",
        "event_no AS _seq",
        "struct(old_account_id AS account_id) AS _old",
        *ACCOUNTS_PLAN.names,
    )


def value_total(name: str, df: DataFrame) -> str:
    """Build SQL for the exact control total of a table or view (0 if it has no control column)."""
    column = (
        CONTROL_COLUMNS[name] if CONTROL_COLUMNS.get(name) in df.columns else "NULL"
    )
    total_expr = f"nvl(sum(CAST({column} AS DECIMAL(28, 2))), 0)"
    return f"CAST({total_expr} AS DECIMAL(28, 2)) AS value_total"


def open_source(
    spark: SparkSession, data_dir: str, source_id: int | None
) -> SourceDatabase:
    """Open database ``source_id`` with its exported tables, or the ledger if the ID is None."""
    if source_id is not None:
        source = SourceDatabase.from_folder(spark, data_dir, source_id)
        if not source.tables:
            raise ExportError(f"{data_dir} holds no table of source {source_id}")
        return source
    return Ledger(spark, data_dir).database()


def open_logs(
    spark: SparkSession, data_dir: str, source_id: int | None, feed_dir: str
) -> SourceDatabase:
    """Open a source database with the change logs in ``feed_dir`` and no table exports.

    ``source_id`` selects the database as in ``open_source``.
    """
    ledger = Ledger(spark, data_dir)
    if source_id is None:
        return SourceDatabase(
            ledger.home_dictionary(), (), logs=Ledger(spark, feed_dir).feeds()
        )
    return SourceDatabase.from_logs(
        ledger.dictionary.of_source(source_id), Folder(spark, feed_dir)
    )


def open_target(spark: SparkSession, work_dir: str | None) -> Target:
    """The target in ``work_dir``, or in a new folder under ``spark.checkpoint.dir``."""
    return Target(
        Folder(spark, work_dir) if work_dir else create_scratch_dir(spark, "target")
    )
