"""Assign rows to list, range and hash partitions.

A layout is compiled to a few literal arrays, so routing needs no join or shuffle and is unaffected
by key skew. Each row needs only a binary search, regardless of the number of partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    TimestampType,
)

from tableferry.errors import PlanError
from tableferry.functions.sql import (
    Scalar,
    literal,
    format_literals,
    quote_identifier,
    quote_identifiers,
)
from tableferry.operators.search import with_bucket_index
from tableferry.plans.layouts import (
    BoundKeyword,
    PartitionLayout,
    PartitionScheme,
    parse_bound,
)
from tableferry.sources.exports import find_field

PARTITION = "_partition"
SUBPARTITION = "_subpartition"

MAX_FOLDERS_WITHOUT_SHUFFLE = 32


@dataclass(frozen=True)
class _KeyInterval:
    """Partition indexes for keys equal to ``cut`` and for keys between it and the next boundary.

    A scheme's first interval has ``cut=None``, representing the null key, which sorts first.
    """

    cut: Scalar
    on: int | None
    after: int | None


def assign_partitions(df: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Add ``PARTITION`` and ``SUBPARTITION``; each is null if the row has no match."""
    routed = _route_by_scheme(
        df.selectExpr("*", "0 AS _parent"), [layout.top], PARTITION
    )
    if not layout.nested or not layout.top.partitions:
        return routed.selectExpr(
            "* EXCEPT (_parent)", f"string(NULL) AS {SUBPARTITION}"
        )
    empty_scheme = replace(next(iter(layout.nested.values())), partitions={})
    schemes = {**layout.nested, None: empty_scheme}
    nested_schemes = [
        schemes.get(parent, empty_scheme) for parent in layout.top.partitions
    ]
    return _route_by_scheme(routed, nested_schemes, SUBPARTITION).drop("_parent")


def output_partition_columns(layout: PartitionLayout) -> list[str]:
    """Return the columns to partition by when writing routed rows."""
    return [PARTITION, SUBPARTITION] if layout.nested else [PARTITION]


def rebalance_for_write(routed: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Rebalance if there are too many partition directories for every task to write to each one.

    Spark splits oversized shuffle partitions, so a large partition is still written in parallel.
    """
    needs_rebalance = layout.leaf_count > MAX_FOLDERS_WITHOUT_SHUFFLE
    return (
        routed.hint("rebalance", *output_partition_columns(layout))
        if needs_rebalance
        else routed
    )


def hash_partition_sql(key: Sequence[str], modulus: int | str) -> str:
    """Build SQL for a key's hash partition: stable across runs, but not the source's own hash."""
    # Spark's hash skips nulls, so (x, null) and (null, x) would always collide without the flags.
    hash_inputs = ", ".join(
        f"{quote_identifier(name)}, isnull({quote_identifier(name)})" for name in key
    )
    return f"CAST(pmod(xxhash64({hash_inputs}), {modulus}) AS INT)"


def _key_fields(df: DataFrame, scheme: PartitionScheme) -> list[StructField]:
    if scheme.method != "HASH" and (
        scheme.method not in ("LIST", "RANGE") or len(scheme.key) != 1
    ):
        raise PlanError(
            f"cannot partition by {scheme.method} on {', '.join(scheme.key)}"
        )
    fields = [find_field(df.schema, name) for name in scheme.key]
    if None in fields:
        raise PlanError(
            f"the partition key {', '.join(scheme.key)} is not among the columns"
        )
    return fields


def _route_by_scheme(
    df: DataFrame, schemes: Sequence[PartitionScheme], output_col: str
) -> DataFrame:
    """Route each row using ``schemes[_parent]``, then set ``_parent`` to its partition's index."""
    first = schemes[0]
    if any(
        (scheme.method, scheme.key) != (first.method, first.key) for scheme in schemes
    ):
        raise PlanError(
            "all partitions must be subpartitioned by the same method and key"
        )
    fields = _key_fields(df, first)
    partition_counts = [len(scheme.partitions) for scheme in schemes]
    columns = quote_identifiers(name for name in df.columns if name != "_parent")
    if first.method == "HASH":
        modulus = _array_lookup_sql(
            [count or None for count in partition_counts], "_parent"
        )
        local_index = hash_partition_sql([field.name for field in fields], modulus)
    else:
        key = quote_identifier(fields[0].name)
        key_type = fields[0].dataType
        intervals = [_build_intervals(scheme, key_type) for scheme in schemes]
        boundaries = [
            [_typed_literal(interval.cut, key_type) for interval in group]
            for group in intervals
        ]
        df = with_bucket_index(df, "_at", key, boundaries, choice="_parent")
        on, after = zip(
            *(
                (interval.on, interval.after)
                for group in intervals
                for interval in group
            )
        )
        local_index = f"IF({key} <=> _at_cut, {_array_lookup_sql(on, '_at')}, {_array_lookup_sql(after, '_at')})"
    global_index = f"{_array_lookup_sql(list(accumulate(partition_counts, initial=0)), '_parent')} + {local_index}"
    partition_names = format_literals(
        name for scheme in schemes for name in scheme.partitions
    )
    indexed = df.selectExpr(*columns, f"{global_index} AS _parent")
    return indexed.selectExpr(
        "*", f"string(get(array({partition_names}), _parent)) AS {output_col}"
    )


def _array_lookup_sql(values: Sequence[int | None], index: str) -> str:
    return f"int(get(array({format_literals(values)}), {index}))"


def _build_intervals(scheme: PartitionScheme, key_type: DataType) -> list[_KeyInterval]:
    bounds = [parse_bound(text, key_type) for text in scheme.partitions.values()]
    return (
        _build_list_intervals(bounds)
        if scheme.method == "LIST"
        else _build_range_intervals(bounds)
    )


def _build_list_intervals(bounds: Sequence[list]) -> list[_KeyInterval]:
    partition_by_value = {}
    for partition_index, items in enumerate(bounds):
        if items == [BoundKeyword.DEFAULT] or not any(
            isinstance(item, BoundKeyword) for item in items
        ):
            for item in items:
                partition_by_value.setdefault(item, partition_index)
    default = partition_by_value.pop(BoundKeyword.DEFAULT, None)
    null_interval = _KeyInterval(None, partition_by_value.pop(None, default), default)
    return [
        null_interval,
        *(
            _KeyInterval(value, partition_by_value[value], default)
            for value in sorted(partition_by_value)
        ),
    ]


def _build_range_intervals(bounds: Sequence[list]) -> list[_KeyInterval]:
    """Build the key intervals for range partitions.

    An unparseable bound leaves both adjacent partitions empty. Overlaps go to the first partition.
    """
    upper_bounds = [items[0] if len(items) == 1 else None for items in bounds]
    boundaries = sorted(
        {upper for upper in upper_bounds if not isinstance(upper, BoundKeyword | None)}
    )
    bucket_after = {
        bound: bucket
        for bucket, bound in enumerate(
            [BoundKeyword.MINVALUE, *boundaries, BoundKeyword.MAXVALUE]
        )
    }
    partition_by_bucket = {}
    for partition_index, (lower, upper) in enumerate(
        pairwise([BoundKeyword.MINVALUE, *upper_bounds])
    ):
        if lower in bucket_after and upper in bucket_after:
            for bucket in range(bucket_after[lower], bucket_after[upper]):
                partition_by_bucket.setdefault(bucket, partition_index)
    intervals = (
        _KeyInterval(bound, partition_by_bucket.get(i), partition_by_bucket.get(i))
        for i, bound in enumerate(boundaries, 1)
    )
    return [_KeyInterval(None, None, partition_by_bucket.get(0)), *intervals]


def _typed_literal(value: Scalar, key_type: DataType) -> str:
    """Return a SQL literal that compares with the key as it would in the source database."""
    if isinstance(key_type, TimestampType) and isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.isoformat(' ')}Z'"
    if isinstance(key_type, BinaryType | FloatType | DoubleType) and value is not None:
        return f"CAST({literal(str(value))} AS {key_type.simpleString()})"
    return literal(value)
