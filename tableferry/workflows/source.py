"""The source database of a migration: its data dictionary, tables and plan edits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import constraints, objects
from tableferry.errors import ExportError
from tableferry.functions.charsets import get_charset
from tableferry.functions.names import fold, folded_name
from tableferry.plans.migration import EDITS_SCHEMA
from tableferry.plans.tables import (
    TableName,
    sort_by_ordinal,
    collect_metadata_by_table,
)
from tableferry.runtime import collect_metadata, report_frame, map_concurrently
from tableferry.sources.dictionary import DataDictionary
from tableferry.sources.exports import (
    SUFFIX,
    SourceTable,
    export_path,
    find_field,
    read_export,
    read_table_export,
)
from tableferry.sources.feeds import Feed
from tableferry.storage.folders import Folder, escape_file_name

LOGS_DIR = "logs"


@dataclass(frozen=True)
class SourceDatabase:
    """A database's data dictionary, tables, user edits to its plan, and optional change logs."""

    dictionary: DataDictionary
    tables: Sequence[SourceTable]
    edits: DataFrame | None = None
    logs: Mapping[TableName, Feed | DataFrame] = field(default_factory=dict)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, source_id: int
    ) -> SourceDatabase:
        """Load one source database and all of its exported tables from ``data_dir``.

        Export names follow ``get_export_name``; the schema may be omitted if unambiguous. A table's
        change log has the same name in the ``logs`` subfolder, and contains the table's columns
        plus ``op``, ``log_time`` and ``log_seq``.
        """
        dictionary = DataDictionary.from_folder(spark, data_dir).of_source(source_id)
        exports = _get_exports_by_table(dictionary, Folder(spark, data_dir))
        primary_keys = collect_metadata_by_table(
            constraints.keys(dictionary).filter("is_primary"), exports, "keys"
        )

        def read_table(name: TableName) -> SourceTable:
            df = read_table_export(spark, export_path(data_dir, exports[name]))
            key_columns = sort_by_ordinal(primary_keys.get(name, []), "column_name")
            return _with_row_addresses(
                name, df, [column.column_name for column in key_columns]
            )

        tables = map_concurrently(spark, read_table, sorted(exports))
        logs = _get_change_feeds(Folder(spark, data_dir) / LOGS_DIR, exports)
        return cls(dictionary, tables, read_plan_edits(spark, data_dir), logs)

    @classmethod
    def from_logs(cls, dictionary: DataDictionary, feed_dir: Folder) -> SourceDatabase:
        """Load a source with only the change logs in the ``logs`` subfolder, for catch-up runs."""
        logs_dir = feed_dir / LOGS_DIR
        return cls(
            dictionary,
            (),
            logs=_get_change_feeds(
                logs_dir, _get_exports_by_table(dictionary, logs_dir)
            ),
        )

    @property
    def table_names(self) -> list[TableName]:
        return [table.full_name for table in self.tables]

    def in_charsets(
        self, charset_name: str, national_charset_name: str
    ) -> SourceDatabase:
        """Return a copy that decodes raw text using the given character sets."""
        charset = get_charset(charset_name)
        national_charset = get_charset(national_charset_name)
        tables = [
            replace(table, charset=charset, national_charset=national_charset)
            for table in self.tables
        ]
        return replace(self, tables=tables)


def read_plan_edits(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read user edits to the plan, or return ``None`` if there are none."""
    path = export_path(data_dir, "plan_edits")
    return (
        read_export(spark, path, EDITS_SCHEMA) if Folder(spark, path).exists() else None
    )


def get_export_name(table: TableName) -> str:
    """Return a table's export name: its normalized schema and table names, joined by a dot."""
    return ".".join(escape_file_name(fold(part)) for part in table)


def _get_exports_by_table(
    dictionary: DataDictionary, folder: Folder
) -> dict[TableName, str]:
    tables_df = objects.tables(dictionary)
    files = folder.names() if folder.exists() else []
    export_names = [
        file.removesuffix(SUFFIX) for file in files if file.endswith(SUFFIX)
    ]
    parsed = ((name, *map(unquote, name.rpartition(".")[::2])) for name in export_names)
    exports_df = report_frame(
        tables_df.sparkSession, parsed, "export string, owner string, name string"
    )
    matches = collect_metadata(
        tables_df.withColumns(
            {"name": folded_name("table_name"), "home": folded_name("schema_name")}
        )
        .join(exports_df, "name")
        .filter("owner IN (home, '')"),
        "exported tables",
    )
    pairs = [((match.schema_name, match.table_name), match.export) for match in matches]
    counts = Counter(item for pair in pairs for item in pair)
    if ambiguous := sorted(
        {name for table, name in pairs if max(counts[table], counts[name]) > 1}
    ):
        raise ExportError(
            f"cannot tell which table is exported as {', '.join(ambiguous)}"
        )
    return dict(pairs)


def _get_change_feeds(
    logs_dir: Folder, exports: Mapping[TableName, str]
) -> dict[TableName, Feed]:
    return {
        table: Feed(logs_dir.spark, export_path(logs_dir.path, name), _to_change_log)
        for table, name in exports.items()
        if logs_dir.exists(name + SUFFIX)
    }


def _to_change_log(feed: DataFrame) -> DataFrame:
    metadata_exprs = ("op AS _op", "log_time AS _time", "log_seq AS _seq", "0 AS _step")
    return feed.selectExpr(*metadata_exprs, "* EXCEPT (op, log_time, log_seq)")


def _with_row_addresses(
    name: TableName, df: DataFrame, key: Sequence[str]
) -> SourceTable:
    """Identify rows by source ``row_addr``, falling back to the primary key, then file position."""
    if "row_addr" not in df.columns:
        key_fields = [find_field(df.schema, column) for column in key]
        if key_fields and None not in key_fields:
            return SourceTable(*name, df, tuple(field.name for field in key_fields))
        df = df.selectExpr(
            "*", "_metadata.file_path || ':' || _metadata.row_index AS row_addr"
        )
    return SourceTable(*name, df, ("row_addr",))
