"""Comparing two versions of a table, such as a source and its copy, before signing off."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.functions.sql import literal, quoted, quoted_all


def differences(source: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key on which the tables disagree: the ``difference`` and any ``changed_columns``.

    A key is ``missing`` from the target, ``surplus`` there, has another ``count`` of rows, or has
    ``changed`` values. Both sides must have the same column types. Values are compared by 64-bit
    hashes, so large objects are never shuffled, and repeated keys are summed up before the shuffle.
    """
    values = [name for name in source.columns if name not in key]
    hashes = {
        f"_hash_{number}": f"xxhash64({quoted(name)}, isnull({quoted(name)}))"
        for number, name in enumerate(values)
    }
    # Equal hashes cancel out under XOR even on one side; a sum of their top bits notices that.
    differs = "bit_xor({0}) <> 0 OR sum(_sign * shiftright({0}, 40)) <> 0 AS {0}"
    source_side, target_side = (
        rows.selectExpr(
            *quoted_all(key),
            f"{sign} AS _sign",
            *(f"{sql} AS {name}" for name, sql in hashes.items()),
        )
        for rows, sign in ((source, 1), (target, -1))
    )
    changed = "".join(
        f", IF({h}, {literal(name)}, NULL)" for h, name in zip(hashes, values)
    )
    difference = """CASE
        WHEN target_rows = 0 THEN 'missing'
        WHEN source_rows = 0 THEN 'surplus'
        WHEN source_rows <> target_rows THEN 'count'
        WHEN _changed <> '' THEN 'changed' END"""
    return (
        source_side.union(target_side)
        .groupBy(quoted_all(key))
        .agg(
            expr("count_if(_sign > 0) AS source_rows"),
            expr("count_if(_sign < 0) AS target_rows"),
            *(expr(differs.format(name)) for name in hashes),
        )
        .selectExpr("*", f"concat_ws(', '{changed}) AS _changed")
        .selectExpr(
            *quoted_all(key),
            f"{difference} AS difference",
            "IF(source_rows = target_rows, _changed, NULL) AS changed_columns",
        )
        .filter("difference IS NOT NULL")
    )
