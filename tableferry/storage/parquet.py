"""Parquet writes that collect row counts and metrics without a second scan."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tableferry.storage.folders import Folder, ManagedDirectory

DATA_PREFIX = "data"


@dataclass(frozen=True)
class WriteResult:
    """The location, schema and metrics of a completed write."""

    folder: ManagedDirectory
    schema: StructType
    row_count: int
    metrics: dict[str, Any]

    def read(self) -> DataFrame:
        """Read the written rows back without their original lineage."""
        return _create_reader(self.folder.spark, self.schema).parquet(self.folder.path)


def write_to_new_dir(
    rows: DataFrame,
    parent: Folder,
    partition_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
    **metrics: Column,
) -> WriteResult:
    """Write to a new subdirectory of ``parent``, observing the aggregates in ``metrics``.

    The aggregates are computed in the write stage, where Spark counts a retried task only once.
    """
    output_dir = parent.fresh_child(DATA_PREFIX)
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(observation, expr("count(*) AS _rows"), *aggregates)
    observed_df.write.options(**options or {}).partitionBy(*partition_by).parquet(
        output_dir.path
    )
    metric_values = dict(observation.get)
    return WriteResult(
        output_dir, rows.schema, metric_values.pop("_rows"), metric_values
    )


def read_parquet_dirs(
    parent: Folder, subdirs: Iterable[str], schema: StructType
) -> DataFrame:
    """Read the subdirectories as one DataFrame, which is empty if none are given."""
    if paths := [(parent / path).path for path in subdirs]:
        return _create_reader(parent.spark, schema).parquet(*paths)
    return parent.spark.range(0).select().to(schema.toNullable())


def _create_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Create a reader with the option required to read several partitioned directories at once."""
    return spark.read.option("ignoreInvalidPartitionPaths", True).schema(schema)
