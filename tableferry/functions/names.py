"""Case-fold and truncate source identifiers for the target."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_NAME_BYTES = 63


def folded_name_sql(name: str) -> str:
    """Build the SQL for ``folded_name``, for use inside a larger expression."""
    return truncate_name_sql(f"IF({name} = upper({name}), lower({name}), {name})")


def truncate_name_sql(name: str, max_bytes: int = MAX_NAME_BYTES) -> str:
    """Build SQL that truncates a name to ``max_bytes`` without splitting a code point."""
    # The prefix ends with either the first character that exceeds the limit or the padding space.
    prefix_sql = f"string(substring(binary({name} || ' '), 1, {max_bytes + 1}))"
    return f"substring({name}, 1, char_length({prefix_sql}) - 1)"


def folded_name(column: str) -> Column:
    """Convert a source identifier to its target form.

    The source stores unquoted identifiers in upper case and the target in lower case, so all-upper
    names are lowercased. Any other name was explicitly quoted and keeps its case. The result is
    truncated to the target's 63-byte limit without splitting a code point.
    """
    return expr(folded_name_sql(column))


def fold(name: str) -> str:
    """Apply the ``folded_name`` rules to a Python string."""
    folded = name.lower() if name == name.upper() else name
    return folded.encode()[:MAX_NAME_BYTES].decode(errors="ignore")
