"""Publish the full catalog for ad hoc queries and downstream jobs."""

from collections.abc import Mapping, Sequence
from inspect import unwrap
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog import code, constraints, grants, indexes, objects, partitions
from tableferry.catalog.scope import filter_by_schemas
from tableferry.functions.sql import literal, format_literals
from tableferry.plans import assessment
from tableferry.runtime import map_concurrently, union_all
from tableferry.sources.dictionary import DataDictionary, Relation
from tableferry.sources.dictionary_views import EXPORT_VIEWS
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir
from tableferry.storage.tables import TableGroupMember, TableGroup
from tableferry.workflows.auditing import create_audit_logs
from tableferry.workflows.target import Target

RELATIONS: dict[str, Relation] = {
    "catalog_schemas": objects.schemas,
    "catalog_tables": objects.tables,
    "catalog_table_comments": objects.table_comments,
    "catalog_columns": objects.columns,
    "catalog_column_comments": objects.column_comments,
    "catalog_views": objects.views,
    "catalog_sequences": objects.sequences,
    "catalog_segments": objects.segments,
    "cost_estimate": assessment.cost_estimate,
    "catalog_checks": constraints.checks,
    "catalog_keys": constraints.keys,
    "catalog_foreign_keys": constraints.foreign_keys,
    "catalog_index_expressions": indexes.index_expressions,
    "catalog_index_columns": indexes.index_columns,
    "catalog_indexes": indexes.indexes,
    "catalog_partition_columns": partitions.partition_columns,
    "catalog_partitions": partitions.partitions,
    "catalog_subpartition_columns": partitions.subpartition_columns,
    "catalog_subpartitions": partitions.subpartitions,
    "catalog_function_lines": code.function_lines,
    "catalog_functions": code.functions,
    "catalog_package_lines": code.package_lines,
    "catalog_packages": code.packages,
    "catalog_trigger_rows": code.trigger_rows,
    "catalog_triggers": code.triggers,
    "catalog_table_privs": grants.table_privs,
    "catalog_column_privs": grants.column_privs,
}


def register_catalog(dictionary: DataDictionary) -> None:
    """Register all ``RELATIONS`` as temporary views for SQL queries, without writing any data."""
    for name, relation in RELATIONS.items():
        relation(dictionary).createOrReplaceTempView(name)


def get_stored_catalog(folder: Folder) -> TableGroup:
    """Return the table group in which ``stage_catalog`` stores the ``RELATIONS``."""
    return TableGroup(folder / "catalog")


def stage_catalog(
    dictionary: DataDictionary,
    target: Target,
    only_schemas: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Replace the stored catalog and return a DataFrame for each stored relation.

    Each export is scanned once and written partitioned by dictionary view. Each relation is built
    once, from those partitions and the stored relations it depends on. A single manifest publishes
    them atomically, so readers see a complete catalog even if a run is interrupted. The audit logs
    are created if missing.
    """
    spark = target.spark
    catalog = get_stored_catalog(target.folder)
    with create_scratch_dir(spark, "dictionary") as scratch:

        def partition_by_view(export: str) -> DataFrame:
            df = dictionary.view(*EXPORT_VIEWS[export])
            return write_to_new_dir(df, scratch, ["dict_view"]).read()

        exports = dict(
            zip(EXPORT_VIEWS, map_concurrently(spark, partition_by_view, EXPORT_VIEWS))
        )
        staging = _StagingDictionary(exports, catalog, only_schemas)
        staged = map_concurrently(spark, staging.stage, map(unwrap, RELATIONS.values()))
    create_audit_logs(target)
    catalog.publish(dict(zip(RELATIONS, staged)))
    return dict(zip(RELATIONS, map_concurrently(spark, catalog.read, staged)))


class _StagingDictionary(DataDictionary):
    """A data dictionary that materializes each relation once, in the first thread to request it."""

    def __init__(
        self,
        exports: Mapping[str, DataFrame],
        catalog: TableGroup,
        schemas: Sequence[str] | None,
    ) -> None:
        super().__init__(exports.__getitem__)
        self._catalog, self._schemas = catalog, schemas
        self._staged: dict[Relation, TableGroupMember] = {}
        self._locks: dict[Relation, Lock] = {}

    def stage(self, relation: Relation) -> TableGroupMember:
        with self._locks.setdefault(relation, Lock()):
            if relation not in self._staged:
                df = filter_by_schemas(relation(self), self._schemas)
                self._staged[relation] = self._catalog.stage(df)
        return self._staged[relation]

    def derive(self, relation: Relation) -> DataFrame:
        return self._catalog.read(self.stage(relation))


def count_relation_rows(
    relations: Mapping[str, DataFrame], sources_df: DataFrame
) -> DataFrame:
    """Count rows per relation and ``source_id`` in ``sources_df``, including zero counts."""
    counts_df = (
        union_all(
            df.selectExpr("source_id", f"{literal(name)} AS relation_name")
            for name, df in relations.items()
        )
        .groupBy("source_id", "relation_name")
        .agg(expr("count(*) AS row_count"))
    )
    return (
        sources_df.select("source_id")
        .distinct()
        .selectExpr(
            "source_id",
            f"explode(array({format_literals(relations)})) AS relation_name",
        )
        .join(counts_df, ["source_id", "relation_name"], "left")
        .fillna({"row_count": 0})
    )
