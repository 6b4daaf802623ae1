"""The catalog and migration plan for one database, prepared once and reused by later steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tableferry.catalog.scope import filter_by_schemas
from tableferry.errors import PlanError
from tableferry.functions.names import fold
from tableferry.functions.types import FALLBACK_TYPE
from tableferry.plans.constraints import (
    Constraint,
    Index,
    table_constraints,
    table_indexes,
)
from tableferry.plans.migration import plan_columns, store_plan
from tableferry.plans.tables import PlannedTable, bind_table_plan, table_plans
from tableferry.plans.views import plan_views
from tableferry.runtime import map_concurrently, run_steps_concurrently
from tableferry.storage.folders import Folder
from tableferry.storage.tables import Table
from tableferry.workflows.source import SourceDatabase
from tableferry.workflows.staging import RELATIONS, get_stored_catalog

_CONSTRAINT_RELATIONS = ("catalog_keys", "catalog_foreign_keys", "catalog_checks")
_REQUIRED_RELATIONS = (
    *_CONSTRAINT_RELATIONS,
    "catalog_index_expressions",
    "catalog_sequences",
)


@dataclass(frozen=True)
class PreparedMigration:
    """A source's catalog and plan stored in ``folder``, filtered to ``only_schemas``.

    Reads the output of ``store``, ``stage_catalog`` or the ``migration_plan`` job. Anything that
    has not been persisted is recomputed from the data dictionary on each access.
    """

    source: SourceDatabase
    folder: Folder
    only_schemas: Sequence[str] | None = None
    geometry_type: str = FALLBACK_TYPE

    def store(self) -> PreparedMigration:
        """Persist any missing metadata the migration needs, without overwriting existing data."""
        spark = self.folder.spark
        catalog = get_stored_catalog(self.folder)

        def store_columns() -> None:
            if not self._stored_plan.exists():
                store_plan(self.plan, self.folder / "plan")

        def store_views() -> None:
            if not self._stored_views.exists():
                self._stored_views.replace(self.views)

        def store_relations() -> None:
            if missing := sorted(set(_REQUIRED_RELATIONS) - catalog.members().keys()):
                staged = map_concurrently(
                    spark, lambda n: catalog.stage(self.relation(n)), missing
                )
                catalog.publish(dict(zip(missing, staged)))

        run_steps_concurrently(spark, store_columns, store_views, store_relations)
        return self

    @property
    def plan(self) -> DataFrame:
        """The planned columns, with user edits applied."""
        source = self.source
        if self._stored_plan.exists():
            return self._selected(self._stored_plan.read(), "orig_schema")
        return plan_columns(
            source.dictionary, source.edits, self.only_schemas, self.geometry_type
        )

    @property
    def views(self) -> DataFrame:
        """The catalog's views, with user edits applied."""
        if self._stored_views.exists():
            return self._selected(self._stored_views.read(), "schema_name")
        return plan_views(self.relation("catalog_views"), self.source.edits)

    def relation(self, name: str) -> DataFrame:
        """Return a catalog relation by its name in ``RELATIONS``."""
        catalog = get_stored_catalog(self.folder)
        if member := catalog.members().get(name):
            return self._selected(catalog.read(member), "schema_name")
        return filter_by_schemas(
            RELATIONS[name](self.source.dictionary), self.only_schemas
        )

    @cached_property
    def tables(self) -> list[PlannedTable]:
        """The exported tables in the plan, regardless of their migrate flags."""
        plans = table_plans(self.plan, self.source.table_names)
        return [
            bind_table_plan(t, plans)
            for t in self.source.tables
            if t.full_name in plans
        ]

    def table(self, schema_name: str, name: str) -> PlannedTable:
        """Look up a table by its source or normalized name. Raise ``PlanError`` if not found."""
        normalized_name = fold(schema_name), fold(name)
        if matches := [
            table for table in self.tables if table.full_name == normalized_name
        ]:
            return max(
                matches, key=lambda table: table.source.full_name == (schema_name, name)
            )
        raise PlanError(
            f"table {schema_name}.{name} is not in the plan, or was not exported"
        )

    @cached_property
    def constraints(self) -> list[Constraint]:
        """The key, foreign key and check constraints of the exported tables."""
        relations = map(self.relation, _CONSTRAINT_RELATIONS)
        return table_constraints(*relations, self.source.table_names)

    @cached_property
    def indexes(self) -> list[Index]:
        """The standalone indexes of the exported tables."""
        return table_indexes(
            self.relation("catalog_index_expressions"), self.source.table_names
        )

    @property
    def _stored_plan(self) -> Table:
        return Table(self.folder / "plan/columns")

    @property
    def _stored_views(self) -> Table:
        return Table(self.folder / "plan/views")

    def _selected(self, df: DataFrame, schema_column: str) -> DataFrame:
        source_df = df.filter(self.source.dictionary.sources)
        return filter_by_schemas(source_df, self.only_schemas, schema_column)
