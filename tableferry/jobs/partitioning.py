"""Jobs that assign the ledger's rows to partitions."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.ledger import POSTINGS, Ledger, open_source, open_target
from tableferry.operators.changes import between
from tableferry.operators.routing import (
    PARTITION,
    SUBPARTITION,
    hash_partition_sql,
    assign_partitions,
)
from tableferry.plans.layouts import PartitionLayout, PartitionScheme, table_layouts
from tableferry.workflows.partitioned import (
    PartitionedReplica,
    load_partitioned_tables,
    write_partitioned,
)
from tableferry.workflows.replica import FIRST_CHECKPOINT

BY_REGION = PartitionScheme(
    "LIST",
    ("branch",),
    {
        "A_COAST": "'VELMAR', 'Port, Old', 'D''URN'",
        "A_INLAND": "'KROSTA', 'ZÜRNE', NULL",
        "A_REST": "DEFAULT",
    },
)
BY_PERIOD = PartitionScheme(
    "RANGE",
    ("booked_on",),
    {
        "P_OLD": "DATE '2022-01-01'",
        "P_2022": "DATE '2023-01-01'",
        "P_2023A": "DATE '2023-07-01'",
        "P_2023B": "DATE '2024-01-01'",
        "P_2024": "DATE '2025-01-01'",
    },
)
BY_YEAR = PartitionScheme(
    "RANGE",
    ("booked_on",),
    {
        "P_OLD": "DATE '2022-01-01'",
        "P_2022": "DATE '2023-01-01'",
        "P_2023": "DATE '2024-01-01'",
        "P_LAST": "MAXVALUE",
    },
)
BY_ACCOUNT_AND_CHANNEL = PartitionScheme(
    "HASH", ("account_id", "channel"), {f"H{bucket}": None for bucket in range(1, 9)}
)

_NAME = f"{PARTITION} AS partition_name"


def route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a regional list partition by branch, or to the default partition."""
    routed_df = assign_partitions(
        Ledger(spark, data_dir).export("src_accounts"), PartitionLayout(BY_REGION)
    )
    return routed_df.selectExpr("account_id", "branch", _NAME)


def route_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to a range partition by booking date, or null if no range matches."""
    routed_df = assign_partitions(
        Ledger(spark, data_dir).export("src_postings"), PartitionLayout(BY_PERIOD)
    )
    return routed_df.selectExpr("account_id", "entry_no", "booked_on", _NAME)


def route_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-partition postings by account and channel for an even, deterministic distribution."""
    scheme = BY_ACCOUNT_AND_CHANNEL
    routed_df = assign_partitions(
        Ledger(spark, data_dir).export("src_postings"), PartitionLayout(scheme)
    )
    remainder_expr = (
        f"{hash_partition_sql(scheme.key, len(scheme.partitions))} AS remainder"
    )
    return routed_df.selectExpr(
        "account_id", "entry_no", "channel", remainder_expr, _NAME
    )


def route_composite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the postings using the composite partition layout from the data dictionary.

    Return each posting's key, partition and subpartition.
    """
    ledger = Ledger(spark, data_dir)
    target = open_target(spark, work_dir)
    postings = ledger.postings()
    empty_layout = PartitionLayout(PartitionScheme("RANGE", ("booked_on",), {}))
    layout = table_layouts(ledger.home_dictionary(), [POSTINGS]).get(
        POSTINGS, empty_layout
    )
    written_df = write_partitioned(
        postings.source.rows,
        layout,
        target.table(*postings.full_name),
        target.table(*postings.full_name, area="rejects"),
    )
    return written_df.selectExpr(
        *postings.plan.key, _NAME, f"{SUBPARTITION} AS subpartition_name"
    )


def migrate_partitioned(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    source_id: int | None = None,
) -> DataFrame:
    """Load all tables using their declared partition layouts and return row counts.

    Tables with unsupported layouts are loaded unpartitioned.
    """
    source = open_source(spark, data_dir, source_id)
    layouts = table_layouts(source.dictionary, source.table_names)
    return load_partitioned_tables(
        source.tables, layouts, open_target(spark, work_dir)
    ).drop("schema_name")


def catchup_partitioned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the change log onto a postings replica partitioned by year.

    Return the number of rows added, removed and moved for each partition.
    """
    ledger = Ledger(spark, data_dir)
    postings = ledger.postings()
    table = open_target(spark, work_dir).table(*postings.full_name)
    replica = PartitionedReplica(table, postings.plan.key, BY_YEAR, catch_all="P_NULL")
    replica.load(postings.source.rows)
    return replica.catch_up(between(ledger.posting_log(), FIRST_CHECKPOINT, None))
