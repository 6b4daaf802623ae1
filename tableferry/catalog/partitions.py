"""Partitions and subpartitions, with source high values converted to target partition bounds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog.scope import OBJECT_AS_TABLE, TABLE, get_user_owned_rows
from tableferry.operators.skew import with_last_preceding
from tableferry.sources.dictionary import DataDictionary

PARTITIONS_PER_SPAN = 4096

_SUPPORTED = "IN ('LIST', 'RANGE', 'HASH')"


@dataclass(frozen=True)
class PartitionLevel:
    """Data dictionary views and columns for the partition or subpartition level."""

    entries_view: str
    keys_view: str
    type_column: str
    names: tuple[str, ...]


TOP = PartitionLevel(
    "tab_partitions", "part_key_columns", "partitioning_type", ("partition_name",)
)
SUBPARTITION_LEVEL = PartitionLevel(
    "tab_subpartitions",
    "subpart_key_columns",
    "subpartitioning_type",
    ("partition_name", "subpartition_name"),
)


def partition_columns(
    dictionary: DataDictionary, level: PartitionLevel = TOP
) -> DataFrame:
    """Return one row per partition and key column for list, range and hash partitioned tables."""
    detail_columns = [
        "column_name",
        "column_ordinal",
        "partition_type",
        "ordinal",
        "high_value",
    ]
    return (
        _entries(dictionary, level)
        .join(_get_key_columns(dictionary, level), TABLE)
        .select(*TABLE, *level.names, *detail_columns)
    )


def subpartition_columns(dictionary: DataDictionary) -> DataFrame:
    """Return one row per subpartition and key column."""
    return partition_columns(dictionary, SUBPARTITION_LEVEL)


def get_migratable_partitions(
    dictionary: DataDictionary, level: PartitionLevel
) -> DataFrame:
    """Return one row per partition supported by the target, with ``key_columns`` in key order.

    The target supports composite keys only for hash partitions; the source allows up to 16 columns.
    """
    key_struct = "struct(isnull(column_ordinal), column_ordinal, column_name)"
    partition_keys = (
        _get_key_columns(dictionary, level)
        .groupBy(*TABLE, "partition_type")
        .agg(expr(f"array_sort(collect_list({key_struct})).column_name AS key_columns"))
        .filter("partition_type = 'HASH' OR size(key_columns) = 1")
    )
    return _entries(dictionary, level).join(partition_keys, TABLE)


def partitions(dictionary: DataDictionary, level: PartitionLevel = TOP) -> DataFrame:
    """Return each partition with its ``bounds``.

    Bounds are the listed values for LIST, the lower and upper bound for RANGE and the remainder for
    HASH. List values are split at every comma, even inside quotes, so that joining them with
    commas reproduces the source text.
    """
    # Wrap in structs so a null parent name still forms a group and a null high value still counts
    # as a preceding value.
    partition_rows = get_migratable_partitions(dictionary, level).selectExpr(
        "*",
        f"struct({', '.join([*TABLE, *level.names[:-1]])}) AS parent",
        "struct(high_value) AS upper",
        f"nvl(CAST(ordinal AS BIGINT), {2**31}) AS position",
    )
    with_lower_bounds = with_last_preceding(
        partition_rows,
        key=["parent"],
        order=["position", level.names[-1]],
        span=expr(f"position DIV {PARTITIONS_PER_SPAN}"),
        value="upper",
        result="lower",
    )
    return with_lower_bounds.selectExpr(
        *TABLE,
        *level.names,
        "partition_type",
        "array_join(key_columns, ', ') AS partition_key",
        "partition_type = 'LIST' AND high_value <=> 'DEFAULT' AS is_default",
        """CASE partition_type
            WHEN 'LIST' THEN IF(high_value = '', array(), split(high_value, ',', -1))
            WHEN 'RANGE' THEN array(IF(lower IS NULL, 'MINVALUE', lower.high_value), high_value)
            ELSE array(CAST(ordinal - 1L AS STRING)) END AS bounds""",
    )


def subpartitions(dictionary: DataDictionary) -> DataFrame:
    """Return each subpartition with its ``bounds``. Range bounds restart within each parent."""
    return partitions(dictionary, SUBPARTITION_LEVEL)


def _entries(dictionary: DataDictionary, level: PartitionLevel) -> DataFrame:
    partition_rows = dictionary.view(level.entries_view)
    return partition_rows.selectExpr(
        *OBJECT_AS_TABLE, *level.names, "ordinal", "high_value"
    )


def _get_key_columns(dictionary: DataDictionary, level: PartitionLevel) -> DataFrame:
    supported_filter = (
        f"partitioning_type {_SUPPORTED} AND {level.type_column} {_SUPPORTED}"
    )
    tables = get_user_owned_rows(
        dictionary, "part_tables", supported_filter
    ).selectExpr(*OBJECT_AS_TABLE, f"{level.type_column} AS partition_type")
    return (
        dictionary.view(level.keys_view)
        .filter("object_type = 'TABLE'")
        .selectExpr(*OBJECT_AS_TABLE, "column_name", "ordinal AS column_ordinal")
        .join(tables, TABLE)
    )
