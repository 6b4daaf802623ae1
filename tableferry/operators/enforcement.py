"""Find the rows that must be rejected for the remaining rows to satisfy every constraint.

Rejections cascade in waves. Wave 0 contains the rows that violate a constraint in the full tables,
including every row with a duplicate key. Each later wave contains the rows whose last parent was
rejected in the previous wave. Rows are matched by value, never by id: each key and foreign key has
a materialized table of violating values and their wave, and only these tables grow between waves.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    when,
)

from tableferry.errors import OBJECT_ERRORS, PlanError, summarize_error
from tableferry.functions.expressions import to_spark_sql
from tableferry.functions.flags import any_of
from tableferry.functions.sql import quote_identifiers
from tableferry.operators import key_filter, skew
from tableferry.operators.lookup import Lookup
from tableferry.operators.validation import check_violation_condition, key_columns
from tableferry.plans.constraints import Check, Constraint, ForeignKey, Key, UniqueIndex
from tableferry.plans.tables import TableName
from tableferry.runtime import map_concurrently, union_all
from tableferry.sources.exports import SourceTable
from tableferry.storage.folders import Folder

WAVE, BROKEN_RULES = "_wave", "_broken_rules"


class ConstraintEnforcement:
    """Evaluates ``rules`` on ``tables``, recording any that cannot be evaluated in ``ignored``."""

    def __init__(
        self,
        tables: Mapping[TableName, SourceTable],
        rules: Sequence[Constraint],
        scratch: Folder,
    ) -> None:
        self.ignored: dict[Constraint, str] = {}
        self._tables, self._scratch = tables, scratch
        self._conditions: dict[Constraint, Column] = {}
        self._condemning: dict[Constraint, Lookup] = {}
        groups = [
            [r for r in rules if isinstance(r, Check) and r.table == name]
            for name in tables
        ]
        groups += [[rule] for rule in rules if not isinstance(rule, Check)]
        map_concurrently(scratch.spark, self._evaluate, filter(None, groups))
        self.rules = [rule for rule in rules if rule not in self.ignored]
        self._follow_references()

    def marked(self, table_name: TableName) -> DataFrame:
        """Return the table with ``WAVE`` (null for valid rows) and that wave's ``BROKEN_RULES``."""
        df = self._tables[table_name].rows
        waves = []
        lookups = []
        columns = quote_identifiers(df.columns)
        for index, rule in enumerate(
            rule for rule in self.rules if rule.table == table_name
        ):
            if rule in self._conditions:
                waves.append((rule.name, when(self._conditions[rule], 0)))
            if (violations := self._condemning.get(rule)) and violations.row_count:
                *key_cols, wave = (
                    f"_{index}_{column}" for column in violations.rows.columns
                )
                key_specs = zip(key_cols, self._entries(rule), violations.rows.schema)
                df = df.withColumns(
                    {c: F.expr(e).cast(f.dataType) for c, e, f in key_specs}
                )
                aliases = (
                    f"{column} AS _{index}_{column}"
                    for column in violations.rows.columns
                )
                lookups.append((violations.select(*aliases), key_cols))
                waves.append((rule.name, col(wave)))
        first_wave = least(
            lit(None).cast("int"), lit(None), *(wave for _, wave in waves)
        )
        names = array(*(when(wave == col(WAVE), rule) for rule, wave in waves))
        violated = sort_array(
            array_except(names.cast("array<string>"), array(lit(None)))
        )
        joined = _left_join_lookups(df, lookups).withColumn(WAVE, first_wave)
        return joined.select(
            *columns, WAVE, when(isnotnull(WAVE), violated).alias(BROKEN_RULES)
        )

    def _evaluate(self, group: Sequence[Constraint]) -> None:
        """Find one rule's wave 0 violations, or try several checks on a table in a single scan."""
        try:
            table = self._table(group[0].table)
            if isinstance(group[0], Check):
                conditions = {
                    check: check_violation_condition(table, check) for check in group
                }
                table.rows.agg(*map(count_if, conditions.values())).first()
                self._conditions.update(conditions)
            else:
                (rule,) = group
                violations = self._offending_values(rule).withColumn("wave", lit(0))
                self._condemning[rule] = Lookup.store(violations, self._scratch)
                if isinstance(rule, Key) and rule.is_primary:
                    self._conditions[rule] = any_of(map(isnull, self._entries(rule)))
        except OBJECT_ERRORS as error:
            if len(group) == 1:
                self.ignored[group[0]] = summarize_error(error)
            else:
                for check in group:
                    self._evaluate([check])

    def _offending_values(self, rule: Key | UniqueIndex | ForeignKey) -> DataFrame:
        keys = _select_key_values(self._table(rule.table).rows, self._entries(rule))
        key_cols = keys.columns
        keys = keys.filter(~any_of(map(isnull, key_cols)))
        if not isinstance(rule, ForeignKey):
            return keys.groupBy(key_cols).count().filter("count > 1").drop("count")
        parent = self._table(rule.parent)
        parent_keys = _select_key_values(
            parent.rows, key_columns(parent, rule.parent_columns)
        )
        keys, parent_keys = skew.with_common_types(keys, parent_keys, key_cols)
        return keys.distinct().join(parent_keys.distinct(), key_cols, "left_anti")

    def _follow_references(self) -> None:
        """Cascade rejections by wave, rechecking only children of tables the last wave affected."""
        orphans = {
            r: self._condemning[r] for r in self.rules if isinstance(r, ForeignKey)
        }

        def store_violations(fk: ForeignKey) -> Lookup:
            rejected_parents = self._lost_parents(fk)
            return Lookup.store(orphans[fk].rows.union(rejected_parents), self._scratch)

        affected = set(self._tables)
        while pending := [fk for fk in orphans if fk.parent in affected]:
            updated = dict(
                zip(
                    pending,
                    map_concurrently(self._scratch.spark, store_violations, pending),
                )
            )
            affected = {
                r.table
                for r in pending
                if updated[r].row_count > self._condemning[r].row_count
            }
            self._condemning.update(updated)

    def _lost_parents(self, fk: ForeignKey) -> DataFrame:
        """Return parent keys whose rows are all rejected so far, with their last wave plus one."""
        parent = self._tables[fk.parent]
        referenced_cols = set(fk.parent_columns)
        marked = self.marked(fk.parent)
        key_rules = (
            r for r in self.rules if isinstance(r, Key) and r.table == fk.parent
        )
        # Duplicates of a unique key are all rejected together, so valid rows can be skipped here.
        if any(referenced_cols.issuperset(key.columns) for key in key_rules):
            marked = marked.filter(f"{WAVE} IS NOT NULL")
        parent_keys = _select_key_values(
            marked, key_columns(parent, fk.parent_columns), WAVE
        )
        key_cols = parent_keys.columns[:-1]
        return (
            parent_keys.filter(~any_of(map(isnull, key_cols)))
            .groupBy(key_cols)
            .agg(F.expr(f"IF(count({WAVE}) = count(*), max({WAVE}) + 1, NULL) AS wave"))
            .filter("wave IS NOT NULL")
        )

    def _entries(self, rule: Key | UniqueIndex | ForeignKey) -> list[str]:
        if isinstance(rule, UniqueIndex):
            return [to_spark_sql(entry) for entry in rule.entries]
        return key_columns(self._tables[rule.table], rule.columns)

    def _table(self, table_name: TableName | None) -> SourceTable:
        if table_name not in self._tables:
            raise PlanError(f"it needs a table that was not exported: {table_name}")
        return self._tables[table_name]


def _select_key_values(
    df: DataFrame, key_exprs: Sequence[str], *extra_cols: str
) -> DataFrame:
    return df.selectExpr(
        *(f"({expr}) AS key_{i}" for i, expr in enumerate(key_exprs)), *extra_cols
    )


def _left_join_lookups(
    df: DataFrame, lookups: Sequence[tuple[Lookup, list[str]]]
) -> DataFrame:
    """Left join all lookups, shuffling only rows that pass a large lookup's Bloom filter."""
    large_lookups = [
        (lookup, on) for lookup, on in lookups if not lookup.fits_broadcast
    ]
    for lookup, on in lookups:
        if lookup.fits_broadcast:
            df = lookup.join(df, on, "left")
    flags = [f"_passes_{index}" for index in range(len(large_lookups))]
    for (lookup, on), flag in zip(large_lookups, flags):
        df = key_filter.with_key_filter_flag(
            df, lookup.rows, on, lookup.row_count, flag
        )
    is_candidate = any_of(map(col, flags))
    candidates = df.filter(is_candidate)
    for lookup, on in large_lookups:
        candidates = lookup.join(candidates, on, "left")
    return union_all([candidates, df.filter(~is_candidate)])
