"""Load tables into one folder per partition and update them incrementally."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tableferry.errors import PlanError
from tableferry.functions.names import fold, folded_name_sql
from tableferry.functions.sql import literal, quote_identifiers
from tableferry.operators import replay
from tableferry.operators.routing import (
    PARTITION,
    SUBPARTITION,
    output_partition_columns,
    rebalance_for_write,
    assign_partitions,
)
from tableferry.operators.skew import profile_keys
from tableferry.plans.layouts import PartitionLayout, PartitionScheme
from tableferry.plans.tables import TableName
from tableferry.runtime import (
    collect_metadata,
    report_frame,
    map_concurrently,
    union_all,
)
from tableferry.sources.exports import SourceTable
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import DATA_PREFIX, write_to_new_dir
from tableferry.storage.tables import Table
from tableferry.workflows.target import Failure, Target

_MOVEMENT_COUNT_COLUMNS = ("added", "removed", "moved_in", "moved_out")


def write_partitioned(
    df: DataFrame, layout: PartitionLayout, destination: Table, rejects: Table
) -> DataFrame:
    """Write rows by partition and subpartition, and return all rows with their partition columns.

    Rows with no matching partition or subpartition go to ``rejects`` instead. Both outputs are
    staged in one scan, and each folder is then moved to its table.
    """
    routed_df = assign_partitions(df, layout)
    partition_columns = output_partition_columns(layout)
    has_partition = col(partition_columns[-1]).isNotNull()
    staging_dir = destination.stage(
        rebalance_for_write(routed_df, layout).withColumn("_fits", has_partition),
        ["_fits", *partition_columns],
    ).folder
    for table, subdir in ((rejects, "_fits=false"), (destination, "_fits=true")):
        parts = {}
        if staging_dir.exists(subdir):
            data_dir = table.folder.fresh_child(DATA_PREFIX)
            staging_dir.hand_over(subdir, data_dir)
            parts[data_dir.name] = data_dir.name
        table.publish(routed_df.schema, parts)
    staging_dir.remove()
    return destination.read().unionByName(rejects.read())


def load_partitioned_tables(
    tables: Sequence[SourceTable],
    layouts: Mapping[TableName, PartitionLayout],
    target: Target,
) -> DataFrame:
    """Load each table with its layout and return row counts by outcome and top-level partition.

    A table without a usable layout is loaded unpartitioned and recorded in the failure log.
    """
    if not tables:
        raise PlanError("there are no tables to load")
    failures = []

    def load_table(table: SourceTable) -> DataFrame:
        name = fold(table.schema_name), fold(table.name)
        try:
            if not (layout := layouts.get(table.full_name)):
                raise PlanError("it has no partitioning that the target supports")
            destination = target.table(*name)
            rejects = target.table(*name, area="rejects")
            stored_df = write_partitioned(table.rows, layout, destination, rejects)
            leaf_column = SUBPARTITION if layout.nested else PARTITION
            outcome_sql = f"IF({leaf_column} IS NULL, 'rejected', 'partitioned')"
            partition_sql = f"IF({leaf_column} IS NULL, '', {PARTITION})"
        except PlanError as error:
            failures.append(
                Failure("partition table", *name, f"loaded unpartitioned: {error}")
            )
            stored_df = target.table(*name).replace(table.rows)
            outcome_sql, partition_sql = "'unpartitioned'", "''"
        return stored_df.selectExpr(
            f"{literal(name[0])} AS schema_name",
            f"{literal(name[1])} AS table_name",
            f"{outcome_sql} AS outcome",
            f"{partition_sql} AS source_name",
        )

    assignments_df = union_all(map_concurrently(target.spark, load_table, tables))
    target.log_failures(failures)
    normalized_name = expr(f"{folded_name_sql('source_name')} AS partition_name")
    return (
        assignments_df.groupBy(assignments_df.columns)
        .count()
        .groupBy("schema_name", "table_name", "outcome", normalized_name)
        .agg(expr("sum(count) AS row_count"))
    )


class PartitionedReplica:
    """A partitioned replica that rewrites only the affected partitions on each catch-up.

    Rows that match no partition in ``scheme`` go to ``catch_all``, or raise an error if it is unset.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        scheme: PartitionScheme,
        catch_all: str | None = None,
    ) -> None:
        self.table = table
        self.key = list(key)
        self.scheme = scheme
        self.catch_all = catch_all
        self.names = [*scheme.partitions, *([catch_all] if catch_all else [])]

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot."""
        self.table.put_parts(self._routed(df), col(PARTITION), drop=self.names)

    def catch_up(self, changes_df: DataFrame) -> DataFrame:
        """Apply ``changes_df``, publish all affected partitions atomically, and return a report.

        For each partition, the report gives row counts before and after, and the number of keys
        inserted, deleted, moved in from another partition or moved out to one.
        """
        spark = changes_df.sparkSession
        before_df = self.table.read()
        profile = profile_keys(changes_df, self.key)
        origins_df = profile.narrow(before_df).select(
            *quote_identifiers(self.key), col(PARTITION).alias("_origin")
        )
        compacted_df = replay.compact_changes(changes_df, origins_df, self.key, profile)
        compacted_df = self._routed(compacted_df, unless="_op = 'D'")
        with create_scratch_dir(spark, "moves") as scratch_dir:
            movements_df = write_to_new_dir(
                compacted_df.join(origins_df, self.key, "left"), scratch_dir
            ).read()
            counts_by_partition = {
                row[0]: row[1:]
                for row in collect_metadata(
                    _count_row_movements(movements_df), "partitions"
                )
            }
            merged_df = replay.merge(
                self.table.read(counts_by_partition), movements_df, self.key
            )
            self.table.put_parts(merged_df, col(PARTITION), drop=counts_by_partition)
        return self._report(before_df, counts_by_partition)

    def _report(
        self, before_df: DataFrame, counts_by_partition: Mapping[str, tuple]
    ) -> DataFrame:
        schema = ", ".join(
            [
                f"{PARTITION} string",
                *(f"{name} bigint" for name in _MOVEMENT_COUNT_COLUMNS),
            ]
        )
        rows = [
            (name, *counts_by_partition.get(name, [0] * len(_MOVEMENT_COUNT_COLUMNS)))
            for name in self.names
        ]
        report_df = report_frame(before_df.sparkSession, rows, schema)
        for count_column, snapshot_df in (
            ("rows_before", before_df),
            ("rows_after", self.table.read()),
        ):
            counts_df = snapshot_df.groupBy(PARTITION).agg(
                expr(f"count(*) AS {count_column}")
            )
            report_df = report_df.join(counts_df, PARTITION, "left")
        return report_df.fillna(0).selectExpr(
            f"{PARTITION} AS partition_name",
            "rows_before",
            *_MOVEMENT_COUNT_COLUMNS,
            "rows_after",
        )

    def _routed(self, df: DataFrame, unless: str = "false") -> DataFrame:
        coalesce_args = f"{PARTITION}, {literal(self.catch_all)}, raise_error('a row fits no partition')"
        partition_expr = expr(f"IF({unless}, NULL, coalesce({coalesce_args}))")
        return (
            assign_partitions(df, PartitionLayout(self.scheme))
            .drop(SUBPARTITION)
            .withColumn(PARTITION, partition_expr)
        )


def _count_row_movements(movements_df: DataFrame) -> DataFrame:
    """Compute the ``_MOVEMENT_COUNT_COLUMNS`` for each partition affected by a change."""
    unpivot_sql = f"stack(2, _origin, {PARTITION}, false, {PARTITION}, _origin, true)"
    return (
        movements_df.selectExpr(f"{unpivot_sql} AS (here, there, enters)")
        .filter("here IS NOT NULL")
        .groupBy("here")
        .agg(
            expr("count_if(enters AND there IS NULL) AS added"),
            expr("count_if(NOT enters AND there IS NULL) AS removed"),
            expr("count_if(enters AND there <> here) AS moved_in"),
            expr("count_if(NOT enters AND there <> here) AS moved_out"),
        )
    )
