"""Data quality jobs that find and profile values the target would reject."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.charsets import get_charset
from tableferry.functions.sql import literal
from tableferry.jobs.ledger import (
    SCHEMAS,
    Ledger,
    as_posting_changes,
    with_postings_plan,
    open_source,
    open_target,
)
from tableferry.operators import audit, load, profiling
from tableferry.operators.charset_detection import propose_repairs
from tableferry.runtime import report_frame, union_all
from tableferry.sources.feeds import read_feed
from tableferry.streaming.audit import audit_changes
from tableferry.workflows.auditing import compare_charsets, run_audit
from tableferry.workflows.change_log import ChangeLog
from tableferry.workflows.preparation import PreparedMigration

AUDIT_TIME = datetime(2024, 5, 1)
LEGACY_CHARSETS = ("shift_jis", "gbk", "euc-jp", "windows-1252")


def zero_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account strings containing NUL characters, which the target cannot store."""
    return audit.zero_bytes(Ledger(spark, data_dir).accounts())


def invalid_encoding(
    spark: SparkSession, data_dir: str, charset: str = "UTF-8"
) -> DataFrame:
    """Find dossier strings and narratives that are invalid in the database character set."""
    dossiers = Ledger(spark, data_dir).dossiers().only("title", "shelf", "narrative")
    source = replace(dossiers.source, charset=get_charset(charset))
    return audit.find_invalid_values(
        replace(dossiers, source=source), national=False, large_objects=True
    )


def invalid_national_encoding(
    spark: SparkSession, data_dir: str, charset: str = "UTF-16BE"
) -> DataFrame:
    """Find invalidly encoded values in dossier columns that use the national character set."""
    dossiers = Ledger(spark, data_dir).dossiers()
    source = replace(dossiers.source, national_charset=get_charset(charset))
    return audit.find_invalid_values(replace(dossiers, source=source), national=True)


def audit_table(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    work_dir: str | None = None,
    source_id: int | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
) -> DataFrame:
    """Return each row of a table whose strings would fail the migration, with an error message.

    ``table`` has the form SCHEMA.TABLE and must be in the plan stored in ``work_dir`` or, if there
    is none, the plan derived from the data dictionary. Defaults to the ledger's dossiers table.
    """
    if table is None:
        planned_table = Ledger(spark, data_dir).dossiers()
    else:
        source = open_source(spark, data_dir, source_id)
        target = open_target(spark, work_dir)
        planned_table = PreparedMigration(source, target.folder).table(
            *table.partition(".")[::2]
        )
    db_encoding = get_charset(charset)
    national_encoding = get_charset(national_charset)
    source_table = replace(
        planned_table.source, charset=db_encoding, national_charset=national_encoding
    )
    return audit.audit_table(replace(planned_table, source=source_table))


def audit_schemas(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    only_schemas: Sequence[str] | None = None,
    log_time: datetime = AUDIT_TIME,
    source_id: int | None = None,
    charset: str = "UTF-8",
    national_charset: str = "UTF-16BE",
) -> DataFrame:
    """Audit the string columns in the plan, then overwrite and return the error log."""
    source = open_source(spark, data_dir, source_id).in_charsets(
        charset, national_charset
    )
    target = open_target(spark, work_dir)
    run_audit(
        PreparedMigration(source, target.folder).tables, target, log_time, only_schemas
    )
    return target.audit_errors.read()


def audit_charsets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    charsets: Sequence[str] | None = None,
    national_charset: str = "UTF-16BE",
    source_id: int | None = None,
) -> DataFrame:
    """Return the rows that would fail migration under each candidate database character set.

    Defaults to four common legacy character sets and the ledger's dossiers and notes tables.
    The errors and their counts are written to ``logs/charsets``.
    """
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    if source_id is None:
        tables = [ledger.dossiers(), ledger.notes()]
    else:
        migration = PreparedMigration(
            open_source(spark, data_dir, source_id), target.folder
        )
        tables = [table.as_exported() for table in migration.tables]
    logs = compare_charsets(
        tables, charsets or LEGACY_CHARSETS, national_charset, target
    )
    return logs.read("errors").drop("schema_name")


def audit_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Audit the posting log stream for text that would fail a catch-up and return the errors."""
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    feed = read_feed(spark, ledger.path("posting_log"), SCHEMAS["posting_log"])
    change_log = with_postings_plan(as_posting_changes(feed))
    error_log = ChangeLog(
        target.table(*change_log.full_name, area="logs/change_errors")
    )
    audit_changes(
        change_log, error_log, target.folder / "progress/audit"
    ).awaitTermination()
    return error_log.read().selectExpr(
        "_seq AS log_seq",
        "_time AS log_time",
        *change_log.plan.key,
        "_message AS message",
    )


def long_value_limit(
    spark: SparkSession, data_dir: str, max_long: int = load.MAX_LONG_BYTES
) -> DataFrame:
    """Find dossier XML and long binary values that exceed the load size limit."""
    return load.find_oversized_values(Ledger(spark, data_dir).dossiers(), max_long)


def long_value_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile dossier LOB sizes to help choose a size limit before loading."""
    dossiers = Ledger(spark, data_dir).dossiers()
    return profiling.size_profile(dossiers.only("narrative", "form_xml", "scan_image"))


def charset_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the likely character set of each malformed dossier string and suggest a repair."""
    return propose_repairs(Ledger(spark, data_dir).dossiers())


def overlong_strings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Find strings that exceed their planned column length and would fail the table load."""
    source = open_source(spark, data_dir, source_id)
    target = open_target(spark, work_dir)
    violation_dfs = [
        load.find_overlong_strings(table.as_exported()).selectExpr(
            f"{literal(table.name)} AS table_name", "*"
        )
        for table in PreparedMigration(source, target.folder).tables
    ]
    schema = """table_name string, row_addr string, column_name string, char_count int,
        max_length int"""
    return union_all([report_frame(spark, [], schema), *violation_dfs])
