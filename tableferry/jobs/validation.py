"""Jobs that validate the ledger's rows against its constraints."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.names import fold
from tableferry.functions.sql import literal
from tableferry.jobs.ledger import (
    ACCOUNTS,
    DOSSIERS,
    POSTINGS,
    Ledger,
    open_source,
    open_target,
)
from tableferry.operators import load, validation
from tableferry.operators.enforcement import BROKEN_RULES, WAVE
from tableferry.plans.constraints import (
    ForeignKey,
    Key,
    UniqueIndex,
    checks_from_source,
)
from tableferry.runtime import report_frame, map_concurrently, union_all
from tableferry.workflows.constraints import (
    ConstraintResult,
    validate_constraints,
    violations,
)
from tableferry.workflows.enforcement import (
    ROW_ADDRESS_COLUMN,
    QUARANTINED,
    read_enforced_tables,
    load_with_constraints,
)
from tableferry.workflows.preparation import PreparedMigration

KEYS = (
    Key("ACCOUNTS_CODE_UK", ACCOUNTS, ("BRANCH", "ACCOUNT_CODE"), is_primary=False),
    Key("POSTINGS_PK", POSTINGS, ("ACCOUNT_ID", "ENTRY_NO"), is_primary=True),
    Key("DOSSIERS_PK", DOSSIERS, ("DOSSIER_ID",), is_primary=True),
)
FOREIGN_KEYS = (
    ForeignKey(
        "POSTINGS_ACCOUNT_FK", POSTINGS, ("ACCOUNT_ID",), ACCOUNTS, ("ACCOUNT_ID",)
    ),
    ForeignKey(
        "DOSSIERS_POSTING_FK",
        DOSSIERS,
        ("ACCOUNT_ID", "ENTRY_NO"),
        POSTINGS,
        ("ACCOUNT_ID", "ENTRY_NO"),
    ),
)
# CHECK conditions in the source SQL dialect.
CHECKS = {
    ACCOUNTS: {
        "ACCOUNTS_RATE_CK": '"RATE" > 0',
        "ACCOUNTS_TIER_CK": "tier BETWEEN 1 AND 9",
        "ACCOUNTS_TIME_CK": '"TOUCHED_AT" >= "OPENED_ON"',
    },
    POSTINGS: {"POSTINGS_AMOUNT_CK": """ "AMOUNT" <> 0 OR "CHANNEL" = 'AUTO' """},
}
CODE_INDEX = UniqueIndex("ACCOUNTS_CODE_UX", ACCOUNTS, ('upper("account_code")',))


def validate_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NOT NULL violations across all tables."""
    return union_all(
        validation.not_null_violations(table).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in Ledger(spark, data_dir).tables()
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate primary or unique keys, with a row count for each."""
    sources = {source.full_name: source for source in Ledger(spark, data_dir).sources()}
    return union_all(
        validation.find_violating_keys(sources[key.table], key).selectExpr(
            f"'{key.name}' AS constraint_name",
            "string(key_1) AS key_1",
            f"string({'key_2' if len(key.columns) > 1 else 'NULL'}) AS key_2",
            "fault",
            "row_count",
        )
        for key in KEYS
    )


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows: postings without an account and dossiers without a posting."""
    sources = {source.full_name: source for source in Ledger(spark, data_dir).sources()}
    orphan_dfs = map_concurrently(
        spark, lambda key: violations([key], sources), FOREIGN_KEYS
    )
    return union_all(orphan_dfs).select("constraint_name", "row_addr")


def validate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and postings for which a translated CHECK condition evaluates to false."""
    ledger = Ledger(spark, data_dir)
    return union_all(
        validation.check_violations(
            source,
            checks_from_source(spark, source.full_name, CHECKS[source.full_name]),
        )
        for source in (ledger.accounts().source, ledger.postings().source)
    ).select("constraint_name", "row_addr")


def validate_unique_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with case-insensitive duplicate codes after the load strips NUL characters."""
    accounts = Ledger(spark, data_dir).accounts().stripping_zeros("account_code")
    loaded_table = replace(accounts.source, rows=load.scan_table(accounts))
    return validation.index_violations(loaded_table, CODE_INDEX).selectExpr(
        "bigint(row_addr) AS account_id", "key_1 AS index_value", "row_count"
    )


def migrate_constraints(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Count violating rows for each data dictionary constraint and log the failed constraints."""
    source = open_source(spark, data_dir, source_id)
    target = open_target(spark, work_dir)
    constraints = PreparedMigration(source, target.folder).constraints
    return _report(spark, validate_constraints(constraints, source.tables, target))


def migrate_indexes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Count the rows that would prevent creating each unique index in the data dictionary."""
    source = open_source(spark, data_dir, source_id)
    target = open_target(spark, work_dir)
    indexes = [
        i
        for i in PreparedMigration(source, target.folder).indexes
        if isinstance(i, UniqueIndex)
    ]
    report_df = _report(spark, validate_constraints(indexes, source.tables, target))
    return report_df.selectExpr(
        "table_name", "constraint_name AS index_name", "violating_rows"
    )


def enforce_constraints(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Load only rows that satisfy every declared constraint and return the quarantined rows.

    Wave 0 holds direct violations; later waves hold rows orphaned by the preceding wave.
    """
    source = open_source(spark, data_dir, source_id)
    target = open_target(spark, work_dir)
    load_with_constraints(PreparedMigration(source, target.folder), target)
    return union_all(
        quarantined_df.selectExpr(
            f"{literal(table_name)} AS table_name",
            f"{ROW_ADDRESS_COLUMN} AS row_addr",
            f"{WAVE} AS wave",
            f"{BROKEN_RULES} AS broken_rules",
        )
        for (_, table_name), quarantined_df in read_enforced_tables(
            target, QUARANTINED
        ).items()
    )


def _report(spark: SparkSession, verdicts: Sequence[ConstraintResult]) -> DataFrame:
    return report_frame(
        spark,
        (
            (fold(c.table[1]), c.name, c.kind, violation_count)
            for c, violation_count, _ in verdicts
        ),
        "table_name string, constraint_name string, constraint_type string, violating_rows bigint",
    )
