"""Skew-aware joins and window operations that stay parallel when the data has hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tableferry.functions.sql import (
    literal,
    format_literals,
    quote_identifier,
    quote_identifiers,
)
from tableferry.operators import key_filter
from tableferry.operators.search import with_bucket_index
from tableferry.runtime import collect_metadata

# A key is hot if its row count exceeds both MIN_HOT_ROWS and half an average shuffle partition.
# That fraction is clamped to [1/MOST_SHARES, 1/FEWEST_SHARES] and determines the sketch size.
MIN_HOT_ROWS = 10_000
FEWEST_SHARES, MOST_SHARES = 100, 20_000

# Limits for splitting a hot key: salts for joins, range buckets (runs) for window operations.
SALTS = 1024
RUNS_PER_TASK = 16
MAX_RUNS = 8192

# Key sets up to this measured size are broadcast to avoid shuffling the table.
MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_HASHED_KEY = 48

_FIXED_WIDTH = (IntegralType, DateType, TimestampNTZType, TimestampType)


@dataclass(frozen=True)
class KeyProfile:
    """Key statistics collected in one pass, used only to decide how to distribute work."""

    # The key columns, the row count, and the total key size according to ``key_bytes_sql``.
    keys: DataFrame
    row_count: int
    key_bytes: int
    # SQL predicate matching the rows of all hot keys, or None if there are none.
    is_hot: str | None = None

    @property
    def few_keys(self) -> DataFrame | None:
        """The keys with a broadcast hint, or ``None`` if they exceed the broadcast threshold."""
        return broadcast(self.keys) if self.key_bytes <= MAX_BROADCAST_BYTES else None

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the profiled keys without a shuffle.

        If the keys are too large to broadcast, the result may include false positives.
        """
        if self.few_keys is None:
            return self.split(table)[0]
        return table.join(self.few_keys, self.keys.columns, "left_semi")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into rows that may match the keys and rows that definitely do not."""
        key = self.keys.columns
        types_match = table.select(quote_identifiers(key)).dtypes == self.keys.dtypes
        if types_match and key_filter.is_filter_selective(self.row_count):
            return key_filter.split_by_keys(table, self.keys, key, self.row_count)
        return table, table.filter("false")


def profile_keys(rows: DataFrame, key: Sequence[str]) -> KeyProfile:
    """Collect key statistics and detect hot keys in one pass, using a fixed-size sketch."""
    key_hash = f"xxhash64({', '.join(quote_identifiers(key))})"
    k = min(max(FEWEST_SHARES, 2 * _shuffle_partition_count(rows)), MOST_SHARES)
    top_k_sql = f"approx_top_k({key_hash}, {k}, {5 * k})"
    stats = rows.selectExpr("count(*)", f"sum({key_bytes_sql(rows, key)})", top_k_sql)
    row_count, key_bytes, top_k = stats.first()
    hot_hashes = [
        value for value, count in top_k if count > max(MIN_HOT_ROWS, row_count / k)
    ]
    is_hot = f"{key_hash} IN ({format_literals(hot_hashes)})" if hot_hashes else None
    return KeyProfile(
        rows.select(quote_identifiers(key)), row_count, key_bytes or 0, is_hot
    )


def key_bytes_sql(rows: DataFrame, key: Sequence[str]) -> str:
    """Build SQL that estimates the bytes a row's key would occupy in a hash table."""
    variable_width = (
        name for name in key if not isinstance(rows.schema[name].dataType, _FIXED_WIDTH)
    )
    widths = (
        f"nvl(octet_length(string({name})), 0)"
        for name in quote_identifiers(variable_width)
    )
    return " + ".join([f"{BYTES_PER_HASHED_KEY + 8 * len(key)}L", *widths])


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join ``rows`` to ``other`` (inner, left, left_semi or left_anti), salting hot keys.

    Each hot key is spread over up to ``SALTS`` salt values, and only its matching rows in
    ``other`` are replicated. The result is the same as an unsalted join.
    """
    rows, other = with_common_types(rows, other, on)
    join_keys = list(on)
    if is_hot := profile_keys(rows, on).is_hot:
        salt_count = min(SALTS, _shuffle_partition_count(rows))
        # The partition ID spreads identical rows too and, unlike a random salt, is stable on retry.
        salt = f"pmod(hash(*, spark_partition_id()), {salt_count})"
        rows = rows.selectExpr("*", f"IF({is_hot}, {salt}, 0) AS _salt")
        other = other.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {salt_count - 1}, 0))) AS _salt"
        )
        join_keys.append("_salt")
    if how in ("left_semi", "left_anti"):
        other = other.select(quote_identifiers(join_keys)).distinct()
    return rows.join(other, join_keys, how).drop("_salt")


def with_range_buckets(
    rows: DataFrame, order: Sequence[str], row_count: int
) -> DataFrame:
    """Add ``_run``, a range bucket over ``order`` to use as ``span`` in ``with_last_preceding``.

    Boundaries are sampled, as in range partitioning, so buckets are similar in size even with
    bursts or tied timestamps. ``row_count`` covers the whole job, of which ``rows`` is a subset.
    """
    if row_count <= MIN_HOT_ROWS:
        return rows.selectExpr("*", "0 AS _run")
    fraction = (
        min(MAX_RUNS, RUNS_PER_TASK * _shuffle_partition_count(rows), row_count)
        / row_count
    )
    sampled = collect_metadata(
        rows.select(*order).sample(fraction, seed=0), "cuts between runs"
    )
    boundaries = ["NULL"]
    for bound in sorted(set(sampled)):
        boundaries.append(
            f"struct({', '.join(f'{literal(bound[name])} AS {name}' for name in order)})"
        )
    return with_bucket_index(
        rows, "_run", f"struct({', '.join(order)})", [boundaries]
    ).drop("_run_cut")


def with_last_preceding(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    span: Column,
    value: str,
    result: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add ``result``: the last non-null ``value`` in the preceding rows with the same key.

    A window partitioned by key alone would sort a hot key in one task. Instead, ``span`` splits
    each key's rows into buckets that are scanned in parallel, and only one summary row per bucket
    enters the per-key window. ``span`` must be non-null and non-decreasing in ``order``.
    ``initial`` optionally gives each key's value before its first row. Key columns must not be null.
    """
    bucketed = rows.withColumn("_span", span)
    sort_key = f"IF(isnull({quote_identifier(value)}), NULL, struct({', '.join(quote_identifiers(order))}))"
    end_values = bucketed.groupBy(*quote_identifiers(key), "_span").agg(
        expr(
            f"max_by({quote_identifier(value)}, {sort_key}) AS {quote_identifier(value)}"
        )
    )
    if initial is not None:
        # Initial rows get a null span, which sorts before every bucket.
        end_values = end_values.unionByName(initial, allowMissingColumns=True)
    start_values = end_values.selectExpr(
        *quote_identifiers(key),
        "_span",
        f"{last_preceding_sql(value, key, ['_span'])} AS _opening",
    ).filter("_opening IS NOT NULL")
    preceding_in_bucket = last_preceding_sql(value, [*key, "_span"], order)
    return bucketed.join(start_values, [*key, "_span"], "left").selectExpr(
        *quote_identifiers(rows.columns),
        f"nvl({preceding_in_bucket}, _opening) AS {quote_identifier(result)}",
    )


def last_preceding_sql(value: str, key: Sequence[str], order: Sequence[str]) -> str:
    """Build the single-window SQL form of ``with_last_preceding``, for keys known not to be hot."""
    return f"""last({quote_identifier(value)}) IGNORE NULLS OVER (
        PARTITION BY {", ".join(quote_identifiers(key))} ORDER BY {", ".join(quote_identifiers(order))}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def with_common_types(
    rows: DataFrame, other: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to the common type the join would use, so equal values get equal hashes."""
    mismatched = [
        name for name in on if rows.schema[name].dataType != other.schema[name].dataType
    ]
    if not mismatched:
        return rows, other
    common_schema = (
        rows.select(quote_identifiers(mismatched))
        .union(other.select(quote_identifiers(mismatched)))
        .schema
    )
    casts = {
        field.name: col(quote_identifier(field.name)).cast(field.dataType)
        for field in common_schema
    }
    return rows.withColumns(casts), other.withColumns(casts)


def _shuffle_partition_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
