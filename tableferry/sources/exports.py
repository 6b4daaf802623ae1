"""Parquet exports of source tables."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from tableferry.errors import ExportError
from tableferry.functions.charsets import UTF_8, UTF_16BE, Charset
from tableferry.functions.names import fold
from tableferry.functions.sql import literal, quote_identifier
from tableferry.runtime import collect_metadata

SUFFIX = ".parquet"

_URI = "_metadata.file_path"
_FINGERPRINT = "xxhash64(path, length, modificationTime)"


def export_path(data_dir: str, name: str) -> str:
    """Return the path of the export ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}{SUFFIX}"


def read_export(
    spark: SparkSession, path: str | Sequence[str], schema: str
) -> DataFrame:
    """Read the declared columns from an export or a subset of its files.

    The declared columns are validated against the first file's footer. Spark would otherwise fill
    a missing column with nulls, which would then be migrated as real data.
    """
    paths = [path] if isinstance(path, str) else path
    df = spark.read.schema(schema).parquet(*paths)
    if missing := _missing_columns(df):
        raise ExportError(f"{paths[0]} lacks the declared columns {', '.join(missing)}")
    return df


def read_table_export(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the columns present in a table's export, restricted to ``schema`` if given.

    Errors from missing columns or a corrupt footer are deferred, so only this table's steps fail.
    """
    df = spark.read.schema(schema or "row_addr string").parquet(path)
    with suppress(Py4JJavaError):
        missing = _missing_columns(df)
        return df.drop(*missing) if schema else spark.read.parquet(path)
    return df


@contextmanager
def unreadable_files_as_export_errors() -> Iterator[None]:
    """Re-raise file read failures as a table-level ``ExportError``; let other errors propagate."""
    try:
        yield
    except Py4JJavaError as error:
        if match := re.search(r"\[FAILED_READ_FILE.*", str(error)):
            raise ExportError(match[0]) from error
        raise


def _missing_columns(df: DataFrame) -> list[str]:
    if not (files := df._jdf.inputFiles()):
        return []
    file_columns = _read_footer_columns(df.sparkSession, files[0])
    return [name for name in df.columns if name.lower() not in file_columns]


def _read_footer_columns(spark: SparkSession, uri: str) -> set[str]:
    """Read lowercase column names directly from the Parquet footer to avoid a Spark job."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
        hadoop_conf, path
    )
    schema = footer.getFileMetaData().getSchema()
    return {
        schema.getFieldName(index).lower() for index in range(schema.getFieldCount())
    }


class ExportFile(NamedTuple):
    """File metadata at listing time. The ``fingerprint`` changes when the file is rewritten."""

    uri: str
    size: int
    fingerprint: int


class ExportSlice(NamedTuple):
    """The rows in a subset of an export's files, or the whole export if ``files`` is empty."""

    rows: DataFrame
    files: Sequence[ExportFile] = ()


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[ExportFile]:
    """Recursively list the non-hidden files currently at ``paths``, sorted by URI."""
    metadata_df = _read_file_listing(spark, paths).selectExpr(
        _URI, "length", _FINGERPRINT
    )
    return sorted(map(ExportFile._make, collect_metadata(metadata_df, "files")))


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Decode URIs and escape glob characters so that Spark reads them as literal paths."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]


def files_checksum(df: DataFrame) -> int | None:
    """Return a checksum that changes when an input file is added, removed or rewritten."""
    if not (paths := escape_glob_paths(df.inputFiles())):
        return None
    return (
        _read_file_listing(df.sparkSession, paths)
        .selectExpr(f"bit_xor({_FINGERPRINT})")
        .first()[0]
    )


def file_slices(df: DataFrame, slice_bytes: int) -> list[ExportSlice]:
    """Split an export into slices of about ``slice_bytes``, each scanning only its own files.

    A DataFrame without file path metadata is returned as a single slice.
    """
    if len(uris := df.inputFiles()) < 2:
        return [ExportSlice(df)]
    try:
        df.select(_URI)
    except AnalysisException:
        return [ExportSlice(df)]
    groups, group_bytes = [], slice_bytes
    for file in list_files(df.sparkSession, escape_glob_paths(uris)):
        if group_bytes >= slice_bytes:
            groups, group_bytes = [*groups, []], 0
        groups[-1].append(file)
        group_bytes += file.size
    lower_bounds = [
        "true",
        *(f"{_URI} >= {literal(group[0].uri)}" for group in groups[1:]),
        "false",
    ]
    return [
        ExportSlice(
            df.filter(f"{lower_bounds[i]} AND ({lower_bounds[i + 1]}) IS NOT TRUE"),
            group,
        )
        for i, group in enumerate(groups)
    ]


def _read_file_listing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )


def find_field(schema: StructType, source_column: str) -> StructField | None:
    """Find the field for a data dictionary column by its source or case-folded name."""
    names = (
        name for name in (source_column, fold(source_column)) if name in schema.names
    )
    return next((schema[name] for name in names), None)


def row_address(columns: tuple[str, ...]) -> Column:
    """Build the row identifier used in reports by joining the column values with colons."""
    cast_exprs = ", ".join(
        f"CAST({quote_identifier(column)} AS STRING)" for column in columns
    )
    return expr(f"concat_ws(':', {cast_exprs}) AS row_addr")


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A source table's rows, with its schema and table names as spelled in the source.

    ``address`` names the columns that identify a row: a unique key or an exported row address.
    The character sets apply to text that was exported as raw bytes.
    """

    schema_name: str
    name: str
    rows: DataFrame
    address: tuple[str, ...]
    charset: Charset = UTF_8
    national_charset: Charset = UTF_16BE

    @property
    def full_name(self) -> tuple[str, str]:
        return self.schema_name, self.name

    def field(self, source_column: str) -> StructField | None:
        return find_field(self.rows.schema, source_column)
