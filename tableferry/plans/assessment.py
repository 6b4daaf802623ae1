"""Estimate migration effort and identify the tables that need attention first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tableferry.catalog import code, constraints, objects, partitions
from tableferry.catalog.scope import OBJECT_AS_TABLE, SCHEMA_KEY, TABLE
from tableferry.functions.names import folded_name
from tableferry.functions.sql import format_literals
from tableferry.functions.types import LONG_TYPES, map_column_type
from tableferry.runtime import union_all
from tableferry.sources.dictionary import DataDictionary

# Task type -> (unit, units per hour). Despite the label, code is measured in UTF-8 bytes.
HOURLY_RATES = {
    "tables": ("count", 10),
    "data_migration": ("bytes", 25 * 2**30),
    "functions": ("characters", 512),
    "triggers": ("characters", 512),
    "packages": ("characters", 512),
    "views": ("characters", 512),
}


def cost_estimate(dictionary: DataDictionary) -> DataFrame:
    """Estimate hours per schema and task type, rounding up once after summing."""
    code_task = "IF(unit_type = 'PACKAGE', 'packages', 'functions')"
    measures = [
        (_table_tasks(dictionary), "task_type", "amount"),
        (code.get_unit_sizes(dictionary), code_task, "size_bytes"),
        (code.triggers(dictionary), "'triggers'", "octet_length(trigger_body)"),
        (objects.views(dictionary), "'views'", "octet_length(definition)"),
    ]
    amounts = union_all(
        df.selectExpr(
            *SCHEMA_KEY, f"{task} AS task_type", f"nvl({amount}, 0L) AS amount"
        )
        for df, task, amount in measures
    )
    rate_cases = " ".join(
        f"WHEN '{task}' THEN struct('{unit}' AS unit, {per_hour}L AS per_hour)"
        for task, (unit, per_hour) in HOURLY_RATES.items()
    )
    hours = "int(ceil(CAST(task_content AS DECIMAL(19)) / rate.per_hour)) AS migration_hours"
    return (
        amounts.groupBy(*SCHEMA_KEY, "task_type")
        .agg(expr("sum(amount) AS task_content"))
        .withColumn("rate", expr(f"CASE task_type {rate_cases} END"))
        .selectExpr(
            *SCHEMA_KEY, "task_type", "task_content", "rate.unit AS task_unit", hours
        )
    )


def cost_rollup(estimate: DataFrame) -> DataFrame:
    """Return the estimate as numbered report lines, ending each schema with an hours subtotal."""
    task_columns = ["task_type", "task_content", "task_unit"]
    line_number = "row_number() OVER (PARTITION BY source_id, schema_name ORDER BY task_type NULLS LAST)"
    return (
        estimate.groupingSets(
            [[*SCHEMA_KEY, *task_columns], SCHEMA_KEY], *SCHEMA_KEY, *task_columns
        )
        .agg(expr("sum(migration_hours) AS migration_hours"))
        .selectExpr(
            *SCHEMA_KEY,
            f"{line_number} AS report_line",
            *task_columns,
            "migration_hours",
        )
    )


def assess_readiness(dictionary: DataDictionary) -> DataFrame:
    """Report each table's size and its migration or replication blockers.

    Metrics for all tables are unioned and aggregated once, rather than joined one by one.
    """
    segment_types = ("TABLE", "TABLE PARTITION", "TABLE SUBPARTITION")
    metrics = [
        objects.tables(dictionary).selectExpr(*TABLE, "true AS is_table"),
        constraints.get_enforced_keys(dictionary).select(*TABLE, "is_primary"),
        _column_stats(objects.get_all_columns(dictionary)),
        dictionary.view("part_tables").selectExpr(
            *OBJECT_AS_TABLE, "true AS has_layout"
        ),
        partitions.get_migratable_partitions(dictionary, partitions.TOP).selectExpr(
            *TABLE, "true AS keeps_layout"
        ),
        _table_segments(dictionary, *segment_types),
    ]
    count_columns = (
        "column_count",
        "fallback_columns",
        "colliding_columns",
        "long_columns",
    )
    aggregations = [
        "count(is_table) > 0 AS is_table",
        "count_if(is_primary) > 0 AS has_primary_key",
        *(f"nvl(sum({name}), 0) AS {name}" for name in count_columns),
        "count(has_layout) > 0 AND count(keeps_layout) = 0 AS loses_partitioning",
        "nvl(sum(size_bytes), 0) AS table_bytes",
    ]
    aggregated = union_all(metrics).groupBy(*TABLE).agg(*map(expr, aggregations))
    return aggregated.filter("is_table").drop("is_table")


def _table_tasks(dictionary: DataDictionary) -> DataFrame:
    """Return the ``amount`` of work to create each table and, if it has segments, copy its data."""
    tables = objects.tables(dictionary).selectExpr(*TABLE, "1L AS tables")
    segments = _table_segments(dictionary, "TABLE").fillna({"size_bytes": 0})
    tasks = "stack(2, 'tables', tables, 'data_migration', size_bytes) AS (task_type, amount)"
    return (
        union_all([tables, segments])
        .groupBy(*TABLE)
        .agg(expr("sum(tables) AS tables"), expr("sum(size_bytes) AS size_bytes"))
        .filter("tables > 0")
        .selectExpr(*SCHEMA_KEY, tasks)
        .filter("amount IS NOT NULL")
    )


def _column_stats(columns: DataFrame) -> DataFrame:
    """Count columns per table and case-folded name; columns that share a folded name collide."""
    return (
        columns.groupBy(*TABLE, folded_name("column_name").alias("folded"))
        .agg(
            expr("count(*) AS column_count"),
            count_if(map_column_type()["is_fallback"]).alias("fallback_columns"),
            expr("IF(count(*) > 1, count(*), 0) AS colliding_columns"),
            expr(
                f"count_if(type_name IN ({format_literals(LONG_TYPES)})) AS long_columns"
            ),
        )
        .drop("folded")
    )


def _table_segments(dictionary: DataDictionary, *segment_types: str) -> DataFrame:
    return (
        objects.segments(dictionary)
        .filter(f"segment_type IN ({format_literals(segment_types)})")
        .selectExpr(*SCHEMA_KEY, "segment_name AS table_name", "size_bytes")
    )
