"""Parquet tables with atomic commits.

Every write goes to a new directory and becomes visible once a manifest references it. Nothing is
overwritten, so concurrent readers never see a partial write, even after a job or executor failure.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tableferry.errors import StateError
from tableferry.storage.folders import Folder
from tableferry.storage.manifests import (
    Manifest,
    read_latest_manifest,
    publish_manifest,
)
from tableferry.storage.parquet import (
    DATA_PREFIX,
    WriteResult,
    read_parquet_dirs,
    write_to_new_dir,
)

_PART = "_part"


class Table:
    """A table made of named parts, each of which can be replaced independently."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return read_latest_manifest(self.folder).version

    def exists(self) -> bool:
        return bool(read_latest_manifest(self.folder).content)

    def parts(self) -> dict[str, str]:
        """Return the current part names mapped to their paths relative to the table directory."""
        return self._current()["parts"]

    def properties(self) -> dict[str, str]:
        """Return the table properties committed with the data, such as its freshness."""
        return self._current()["properties"]

    def unused_folders(self) -> list[str]:
        """List the paths of superseded and uncommitted writes, for the table's owner to delete.

        Partially superseded writes are listed as individual files. Deleting is safe only when
        there are no active writers and no readers of an older version.
        """
        live_paths = set(
            read_latest_manifest(self.folder).content.get("parts", {}).values()
        )
        live_dirs = {path.partition("/")[0] for path in live_paths}
        data_dirs = (
            name for name in self.folder.names() if name.startswith(f"{DATA_PREFIX}-")
        )
        unused = [name for name in data_dirs if name not in live_dirs]
        for data_dir in {
            path.partition("/")[0] for path in live_paths if path.endswith(".parquet")
        }:
            files = (f"{data_dir}/{name}" for name in (self.folder / data_dir).names())
            unused += [
                file
                for file in files
                if file.endswith(".parquet") and file not in live_paths
            ]
        return [(self.folder / path).path for path in unused]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to ``parts``."""
        snapshot = self._current()
        part_paths = snapshot["parts"]
        selected = (
            part_paths
            if parts is None
            else [part for part in parts if part in part_paths]
        )
        schema = StructType.fromJson(snapshot["schema"])
        return read_parquet_dirs(
            self.folder, (part_paths[part] for part in selected), schema
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema, {}
            )

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> WriteResult:
        """Write rows that readers cannot see until ``publish`` or ``adopt`` commits them."""
        return write_to_new_dir(rows, self.folder, partition_by)

    def publish(
        self, schema: StructType, parts: Mapping[str, str], **properties: str
    ) -> None:
        """Commit the staged directories, replacing all existing parts and properties."""
        self._publish(Manifest(self.version(), {}), schema, parts, **properties)

    def withdraw(self) -> None:
        """Drop the table for new readers without deleting any files."""
        if (manifest := read_latest_manifest(self.folder)).content:
            publish_manifest(self.folder, manifest, {})

    def adopt(
        self, *staged: WriteResult, schema: str | None = None, **properties: str
    ) -> None:
        """Replace the table with the staged writes; ``schema`` is required if there are none."""
        table_schema = StructType.fromDDL(schema) if schema else staged[0].schema
        self.publish(
            table_schema,
            {part.folder.name: part.folder.name for part in staged},
            **properties,
        )

    def replace(self, rows: DataFrame, **properties: str) -> DataFrame:
        """Replace the whole table and return the rows read back from storage."""
        staged = self.stage(rows)
        self.adopt(staged, **properties)
        return staged.read()

    def append(
        self, rows: DataFrame, part: str | None = None, **properties: str
    ) -> None:
        """Append rows and set properties. A named ``part`` is replaced, so retries are idempotent."""
        previous = read_latest_manifest(self.folder)
        staged = self.stage(rows)
        new_parts = {part or staged.folder.name: staged.folder.name}
        parts = previous.content.get("parts", {}) | new_parts
        self._publish(previous, rows.schema, parts, **properties)

    def put_parts(
        self,
        rows: DataFrame,
        part: Column,
        drop: Iterable[str] = (),
        order: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> int:
        """Write the rows partitioned by the ``part`` expression and return the row count.

        A single atomic commit replaces parts with the same name and removes those in ``drop``. Each
        file is sorted by ``order`` and written with the Parquet ``options``.
        """
        previous = read_latest_manifest(self.folder)
        output_df = rows.withColumn(_PART, part)
        output_df = (
            output_df.sortWithinPartitions(_PART, *order) if order else output_df
        )
        staged = write_to_new_dir(output_df, self.folder, [_PART], options)
        parts = dict(previous.content.get("parts", {}))
        for dropped_part in drop:
            parts.pop(dropped_part, None)
        for name in staged.folder.names():
            if name.startswith(f"{_PART}="):
                parts[unquote(name.partition("=")[2])] = f"{staged.folder.name}/{name}"
        self._publish(previous, rows.schema, parts)
        return staged.row_count

    def _publish(
        self,
        previous: Manifest,
        schema: StructType,
        parts: Mapping[str, str],
        **properties: str,
    ) -> None:
        properties = previous.content.get("properties", {}) | properties
        content = {
            "schema": schema.jsonValue(),
            "parts": dict(parts),
            "properties": properties,
        }
        publish_manifest(self.folder, previous, content)

    def _current(self) -> dict:
        manifest = read_latest_manifest(self.folder)
        if not manifest.content:
            raise StateError(f"no table has been published at {self.folder.path}")
        return manifest.content


class TableGroupMember(NamedTuple):
    """A member table's schema and data directories, relative to the group directory."""

    schema: StructType
    folders: Sequence[str]


class TableGroup:
    """Tables that share one manifest and are therefore committed together atomically."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def members(self) -> dict[str, TableGroupMember]:
        """Return the member tables as of the latest commit."""
        return {
            name: TableGroupMember(StructType.fromJson(schema), folders)
            for name, (schema, folders) in read_latest_manifest(
                self.folder
            ).content.items()
        }

    def read(self, member: str | TableGroupMember) -> DataFrame:
        """Read a committed table by name, or a member returned by ``members`` or ``stage``."""
        table = self.members().get(member) if isinstance(member, str) else member
        if table is None:
            raise StateError(
                f"no table {member} has been published at {self.folder.path}"
            )
        return read_parquet_dirs(self.folder, table.folders, table.schema)

    def stage(self, rows: DataFrame) -> TableGroupMember:
        """Write rows that readers cannot see until ``publish`` commits them."""
        return TableGroupMember(
            rows.schema, [write_to_new_dir(rows, self.folder).folder.name]
        )

    def publish(self, members: Mapping[str, TableGroupMember]) -> None:
        """Add or replace the given tables in a single atomic commit."""
        previous = read_latest_manifest(self.folder)
        content = {
            name: [m.schema.jsonValue(), list(m.folders)] for name, m in members.items()
        }
        publish_manifest(self.folder, previous, previous.content | content)
