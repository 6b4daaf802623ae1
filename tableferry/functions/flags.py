"""Helpers for evaluating multiple row-level checks in a single pass."""

import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none.

    Builds a balanced tree, since chaining a thousand columns would overflow the analyser's stack.
    """
    level = list(conditions) or [lit(False)]
    while len(level) > 1:
        unpaired = level[-1:] if len(level) % 2 else []
        level = [*map(operator.or_, level[::2], level[1::2]), *unpaired]
    return level[0]


def label_conditions(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, holding its label when true and null otherwise."""
    return [when(condition, label) for label, condition in conditions.items()]


def concat_true_labels(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the labels of all true conditions, or return an empty string if none is true."""
    return concat_ws("", *label_conditions(conditions))
