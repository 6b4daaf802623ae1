"""Quoting and escaping helpers for building Spark SQL safely."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

# The dollar sign is escaped because Spark expands ${...} before it parses a statement.
_STRING_ESCAPES = str.maketrans(
    {"\\": "\\\\", "'": "\\'", "$": "\\u0024", "\0": "\\u0000"}
)

Scalar = str | int | Decimal | datetime | None


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that dots, spaces and keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Apply ``quote_identifier`` to each name."""
    return [quote_identifier(name) for name in names]


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Datetimes are independent of the session time zone."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case Decimal():
            return f"{value:f}"
        case _:
            return str(value)


def format_literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))
