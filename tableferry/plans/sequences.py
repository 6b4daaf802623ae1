"""Define target sequences and synchronize their values during replication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.plans.translation import with_folded_names

# The range of the target's 64-bit sequences.
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_SEQUENCE_KEY = ["source_id", "schema_name", "sequence_name"]


def target_sequences(sequences: DataFrame) -> DataFrame:
    """Return a definition for each catalog sequence, starting one increment after its last value.

    Bounds are clamped to 64 bits, but the start value is not: a sequence that exceeds the target's
    range is marked as not ``creatable`` to avoid generating duplicate values.
    """
    definitions = with_folded_names(sequences).selectExpr(
        "source_id",
        "orig_schema",
        "orig_sequence",
        "schema_name",
        "sequence_name",
        _clamp_bound_sql("min_value", LOWEST),
        _clamp_bound_sql("max_value", HIGHEST),
        "increment_by",
        "cyclical",
        "cache_size",
        "last_number",
        "last_number + increment_by AS start_value",
    )
    is_creatable = "start_value BETWEEN min_value AND max_value AND increment_by <> 0"
    return definitions.selectExpr("*", f"({is_creatable}) IS TRUE AS creatable")


def synced_sequences(planned_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each planned sequence with its current source value, matched on case-folded names.

    A sequence missing from the source keeps its planned value. If names collide after case folding,
    the maximum value is used so that none of the sequences generates a duplicate.
    """
    values_df = planned_df.selectExpr(
        *_SEQUENCE_KEY, "last_number", "true AS is_planned"
    ).unionByName(
        current_df.selectExpr(*_SEQUENCE_KEY, "last_number", "false AS is_planned")
    )
    return (
        with_folded_names(values_df)
        .groupBy(*_SEQUENCE_KEY)
        .agg(
            expr("bool_or(is_planned) AS is_planned"),
            expr("max(last_number) FILTER (WHERE is_planned) AS planned_value"),
            expr("max(last_number) FILTER (WHERE NOT is_planned) AS source_value"),
        )
        .filter("is_planned")
        .selectExpr(
            *_SEQUENCE_KEY,
            "planned_value",
            "nvl(source_value, planned_value) AS current_value",
            "source_value IS NOT NULL AS synced",
        )
    )


def advance_sequences(definitions: DataFrame, current_df: DataFrame) -> DataFrame:
    """Advance the target sequence definitions past the current source values.

    Names are matched as in ``synced_sequences``. A sequence is left unchanged if it is missing from
    the source or cannot advance within its bounds. In the latter case, the source value is reported
    in the ``rejected`` column.
    """
    source_values = (
        with_folded_names(current_df)
        .groupBy(*_SEQUENCE_KEY)
        .agg(expr("max(last_number) AS now"))
    )
    next_value_sql = """CASE
        WHEN now NOT BETWEEN min_value AND max_value THEN NULL
        WHEN now + increment_by BETWEEN min_value AND max_value THEN now + increment_by
        WHEN cyclical AND now IS NOT NULL THEN IF(increment_by > 0, min_value, max_value) END"""
    return (
        definitions.join(source_values, _SEQUENCE_KEY, "left")
        .withColumn("next", expr(next_value_sql))
        .withColumns(
            {
                "last_number": expr("IF(isnull(next), last_number, now)"),
                "start_value": expr("nvl(next, start_value)"),
                "rejected": expr("IF(isnull(next), now, NULL)"),
            }
        )
        .select(*definitions.columns, "rejected")
    )


def _clamp_bound_sql(bound: str, default: int) -> str:
    return f"bigint(least(greatest(nvl({bound}, {default}), {LOWEST}), {HIGHEST})) AS {bound}"
