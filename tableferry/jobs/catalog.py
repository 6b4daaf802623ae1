"""Jobs that inventory the objects to migrate, using every source's data dictionary exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import code, constraints, grants, indexes, objects, partitions
from tableferry.jobs.ledger import open_target
from tableferry.sources.dictionary import DataDictionary
from tableferry.workflows import staging


def catalog_stage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    only_schemas: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the full catalog and return row counts per source and relation."""
    dictionary = DataDictionary.from_folder(spark, data_dir)
    relations = staging.stage_catalog(
        dictionary, open_target(spark, work_dir), only_schemas
    )
    return staging.count_relation_rows(relations, dictionary.export("dict_objects"))


def catalog_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user schemas of every source database."""
    return objects.schemas(DataDictionary.from_folder(spark, data_dir))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user base tables to migrate."""
    return objects.tables(DataDictionary.from_folder(spark, data_dir))


def catalog_table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the comments on the tables to migrate."""
    return objects.table_comments(DataDictionary.from_folder(spark, data_dir))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of user tables and views, with source types, nullability and defaults."""
    return objects.columns(DataDictionary.from_folder(spark, data_dir))


def catalog_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column comments of user tables and views."""
    return objects.column_comments(DataDictionary.from_folder(spark, data_dir))


def catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user views with their full definitions."""
    return objects.views(DataDictionary.from_folder(spark, data_dir))


def catalog_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user sequences with their bounds, increments and last numbers."""
    return objects.sequences(DataDictionary.from_folder(spark, data_dir))


def catalog_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List storage usage per user object, for sizing a migration."""
    return objects.segments(DataDictionary.from_folder(spark, data_dir))


def catalog_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enforced check constraints."""
    return constraints.checks(DataDictionary.from_folder(spark, data_dir))


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of enforced primary and unique keys."""
    return constraints.keys(DataDictionary.from_folder(spark, data_dir))


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enforced foreign keys, pairing each referencing column with its referenced column."""
    return constraints.foreign_keys(DataDictionary.from_folder(spark, data_dir))


def catalog_index_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries of standalone indexes with their underlying expressions."""
    return indexes.index_expressions(DataDictionary.from_folder(spark, data_dir))


def catalog_index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List index entries, classifying each as a plain column or an expression."""
    return indexes.index_columns(DataDictionary.from_folder(spark, data_dir))


def catalog_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List indexes that do not back a constraint and must be recreated explicitly."""
    return indexes.indexes(DataDictionary.from_folder(spark, data_dir))


def catalog_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key columns of each list, range or hash partition."""
    return partitions.partition_columns(DataDictionary.from_folder(spark, data_dir))


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partitions, converting source high values to target partition bounds."""
    return partitions.partitions(DataDictionary.from_folder(spark, data_dir))


def catalog_subpartition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key columns of each subpartition."""
    return partitions.subpartition_columns(DataDictionary.from_folder(spark, data_dir))


def catalog_subpartitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subpartitions with their bounds within the parent partition."""
    return partitions.subpartitions(DataDictionary.from_folder(spark, data_dir))


def catalog_function_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source lines of standalone functions and procedures."""
    return code.function_lines(DataDictionary.from_folder(spark, data_dir))


def catalog_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List standalone functions and procedures with their full source code."""
    return code.functions(DataDictionary.from_folder(spark, data_dir))


def catalog_package_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source lines of package specifications and bodies."""
    return code.package_lines(DataDictionary.from_folder(spark, data_dir))


def catalog_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List package specifications and bodies with their full source code."""
    return code.packages(DataDictionary.from_folder(spark, data_dir))


def catalog_trigger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List migratable triggers with their raw source metadata."""
    return code.trigger_rows(DataDictionary.from_folder(spark, data_dir))


def catalog_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List migratable triggers with timing and level converted to the target format."""
    return code.triggers(DataDictionary.from_folder(spark, data_dir))


def catalog_table_privs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List privileges on user tables granted between users and roles."""
    return grants.table_privs(DataDictionary.from_folder(spark, data_dir))


def catalog_column_privs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column-level privileges granted between users and roles."""
    return grants.column_privs(DataDictionary.from_folder(spark, data_dir))
