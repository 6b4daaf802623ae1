"""Per-table partition layouts and parsing of SQL partition bounds."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from enum import Enum

from pyspark.sql import Row
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.catalog import partitions
from tableferry.functions.sql import Scalar
from tableferry.plans.tables import (
    TableName,
    sort_by_ordinal,
    collect_metadata_by_table,
)
from tableferry.sources.dictionary import DataDictionary

_STRING_PATTERN = r"(?:[^']|'')*"
_NUMBER_PATTERN = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:E[-+]?\d{1,3})?"
_LITERAL_PATTERN = re.compile(
    rf"""\s*(?: (?P<word>NULL|DEFAULT|MINVALUE|MAXVALUE)
              | (?P<number>{_NUMBER_PATTERN})
              | (?:N|DATE\s*|TIMESTAMP\s*)?'(?P<string>{_STRING_PATTERN})'
              | TO_(?:DATE|TIMESTAMP)\s*\(\s*'(?P<time>[^']*)'(?:\s*,\s*'{_STRING_PATTERN}')*\s*\)
        )\s*(?:,(?=.)|\Z)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)


class BoundKeyword(Enum):
    """SQL keywords that can appear in a partition bound instead of a literal."""

    DEFAULT = "DEFAULT"
    MINVALUE = "MINVALUE"
    MAXVALUE = "MAXVALUE"


@dataclass(frozen=True)
class PartitionScheme:
    """One level of partitioning: LIST, RANGE or HASH on ``key``.

    ``partitions`` maps each partition name to its high value as SQL text, in data dictionary order.
    A range partition's lower bound is the previous partition's upper bound; a hash partition's
    remainder is its position.
    """

    method: str
    key: tuple[str, ...]
    partitions: Mapping[str, str | None]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's top-level partition scheme and the subpartition scheme of each partition."""

    top: PartitionScheme
    nested: Mapping[str, PartitionScheme] = field(default_factory=dict)

    @property
    def leaf_count(self) -> int:
        return sum(len(s.partitions) for s in self.nested.values()) or len(
            self.top.partitions
        )


def parse_bound(
    high_value: str | None, key_type: DataType
) -> list[Scalar | BoundKeyword]:
    """Parse a high value into keywords and ``key_type`` values; return ``[]`` if null or invalid."""
    values, position = [], 0
    while position < len(high_value or ""):
        match = _LITERAL_PATTERN.match(high_value, position)
        if not match:
            return []
        text = match[match.lastgroup]
        try:
            values.append(
                _parse_keyword(text)
                if match["word"]
                else _parse_value(text.replace("''", "'"), key_type)
            )
        except ValueError:
            return []
        position = match.end()
    return values


def table_layouts(
    dictionary: DataDictionary, tables: Iterable[TableName]
) -> dict[TableName, PartitionLayout]:
    """Return the target-compatible partition layouts of the given tables from a single source."""
    partitions_df, subpartitions_df = (
        partitions.get_migratable_partitions(dictionary, level).selectExpr(
            "*", f"{flag} AS is_nested"
        )
        for level, flag in (
            (partitions.TOP, "false"),
            (partitions.SUBPARTITION_LEVEL, "true"),
        )
    )
    metadata_df = partitions_df.unionByName(subpartitions_df, allowMissingColumns=True)
    rows_by_table = collect_metadata_by_table(metadata_df, tables, "partitions")
    return {
        name: _build_layout(rows)
        for name, rows in rows_by_table.items()
        if not all(r.is_nested for r in rows)
    }


def _build_layout(rows: list[Row]) -> PartitionLayout:
    subpartitions = defaultdict(list)
    for row in rows:
        if row.is_nested:
            subpartitions[row.partition_name].append(row)
    return PartitionLayout(
        _build_scheme([row for row in rows if not row.is_nested], "partition_name"),
        {
            parent: _build_scheme(group, "subpartition_name")
            for parent, group in subpartitions.items()
        },
    )


def _build_scheme(rows: list[Row], name_col: str) -> PartitionScheme:
    bounds = {row[name_col]: row.high_value for row in sort_by_ordinal(rows, name_col)}
    return PartitionScheme(rows[0].partition_type, tuple(rows[0].key_columns), bounds)


def _parse_keyword(text: str) -> BoundKeyword | None:
    return None if text.upper() == "NULL" else BoundKeyword(text.upper())


def _parse_value(text: str, key_type: DataType) -> Scalar:
    if isinstance(key_type, NumericType):
        if not re.fullmatch(_NUMBER_PATTERN, text.strip(), re.IGNORECASE):
            raise ValueError(f"not a number: {text}")
        return Decimal(text)
    if isinstance(key_type, DateType | TimestampNTZType | TimestampType):
        dt = datetime.fromisoformat(re.sub(r"\s+(?=[-+]\d\d:\d\d$)", "", text.strip()))
        return dt.replace(tzinfo=None) - dt.utcoffset() if dt.tzinfo else dt
    return text
