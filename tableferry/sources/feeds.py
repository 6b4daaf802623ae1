"""Change feeds that are delivered as Parquet files, to be polled or read as streams."""

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.sql import literal, quote_identifier
from tableferry.sources.exports import (
    ExportFile,
    escape_glob_paths,
    list_files,
    read_export,
)
from tableferry.storage.tables import Table


@dataclass(frozen=True)
class Feed:
    """A change feed: a file the source rewrites, or a directory it adds complete files to.

    ``shape`` transforms raw rows into change log rows or row events. If ``schema`` is omitted, it
    is inferred from the files. Files are opened lazily, so a corrupt feed affects only its readers.
    """

    spark: SparkSession
    path: str
    shape: Callable[[DataFrame], DataFrame] = lambda df: df
    schema: str | None = None

    def files(self) -> list[ExportFile]:
        """List the files currently in the feed."""
        return list_files(self.spark, [self.path])

    def read(self, files: Iterable[ExportFile]) -> DataFrame:
        """Read the changes from one or more of the feed's files."""
        paths = escape_glob_paths(file.uri for file in files)
        if self.schema:
            return self.shape(read_export(self.spark, paths, self.schema))
        return self.shape(self.spark.read.parquet(*paths))


def refresh_file_listing(df: DataFrame) -> DataFrame:
    """Return ``df`` after refreshing its file listing, which Spark otherwise computes only once."""
    view_name = f"feed_{uuid.uuid4().hex}"
    catalog = df.sparkSession.catalog
    df.createTempView(view_name)
    catalog.refreshTable(view_name)
    catalog.dropTempView(view_name)
    return df


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed from a single file or a directory that keeps receiving files."""
    reader = spark.readStream.schema(read_export(spark, path, schema).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob can also match a single file.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def read_backlog(
    export_df: DataFrame, arrival_col: str, num_batches: int, staging: Table
) -> DataFrame:
    """Stream an exported feed in about ``num_batches`` micro-batches, oldest first.

    Micro-batches consume whole files, and export files are unordered. The rows are therefore first
    copied to ``staging`` in equal time ranges of ``arrival_col``, one range at a time. Each copy
    keeps the export's read parallelism and needs no shuffle. A restart reuses the staged files.
    """
    staging.create(export_df.schema)
    if missing_batches := [
        i for i in range(num_batches) if f"{i}/{num_batches}" not in staging.parts()
    ]:
        time_range = export_df.selectExpr(
            f"min({quote_identifier(arrival_col)})",
            f"max({quote_identifier(arrival_col)})",
        ).first()
        min_ts, max_ts = (ts or datetime.min for ts in time_range)
        boundaries = [
            min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
        ]
        lower_bounds = [
            "true",
            *(f"{quote_identifier(arrival_col)} > {literal(ts)}" for ts in boundaries),
            "false",
        ]
        for i in missing_batches:
            batch_df = export_df.filter(
                f"{lower_bounds[i]} AND ({lower_bounds[i + 1]}) IS NOT TRUE"
            )
            staging.append(batch_df, part=f"{i}/{num_batches}")
    parts_glob = staging.folder / f"{{{','.join(staging.parts().values())}}}"
    reader = export_df.sparkSession.readStream.schema(export_df.schema)
    files_per_batch = max(1, len(staging.read().inputFiles()) // num_batches)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(parts_glob.path)
