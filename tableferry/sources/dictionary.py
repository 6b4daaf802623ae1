"""Read the data dictionaries of any number of source databases from five exported tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.dictionary_views import EXPORT_VIEWS
from tableferry.sources.exports import export_path, read_export

_OBJECT_SCHEMA = (
    "source_id bigint, dict_view string, owner_name string, object_name string"
)

EXPORT_SCHEMAS = {
    "dict_objects": f"""{_OBJECT_SCHEMA},
        temp_flag string, secondary_flag string, nested_flag string, dropped string,
        comment_text string, sql_text string, min_value decimal(28,0), max_value decimal(28,0),
        increment_by decimal(28,0), last_number decimal(28,0), cycle_flag string, cache_size int,
        partitioning_type string, subpartitioning_type string, table_name string,
        constraint_type string, status string, validated string, invalid string,
        deferrable_flag string, deferred_flag string, delete_rule string, r_owner string,
        r_constraint_name string, index_owner string, index_name string, table_owner string,
        uniqueness string, index_type string, trigger_type string, triggering_event string,
        when_clause string, referencing_names string, base_object_type string,
        crossedition string""",
    "dict_columns": f"""{_OBJECT_SCHEMA},
        column_name string, ordinal int, data_type string, data_type_owner string, char_len int,
        data_precision int, data_scale int, nullable_flag string, sql_text string,
        comment_text string, table_name string, table_owner string, descend string,
        object_type string""",
    "dict_storage": f"""{_OBJECT_SCHEMA},
        partition_name string, ordinal int, high_value string, subpartition_name string,
        segment_type string, size_bytes bigint""",
    "dict_code": f"""{_OBJECT_SCHEMA},
        object_type string, procedure_name string, line_no int, line_text string""",
    "dict_grants": f"""{_OBJECT_SCHEMA},
        privilege string, grantor string, grantee string, grantable string, column_name string""",
}

_VIEW_TO_EXPORT = {
    view: export for export, views in EXPORT_VIEWS.items() for view in views
}


class DataDictionary:
    """Provides access to data dictionary views by name, loading each export lazily.

    ``sources`` is the SQL predicate on ``source_id`` that the dictionary has been filtered by.
    """

    def __init__(
        self, open_export: Callable[[str], DataFrame], sources: str = "true"
    ) -> None:
        self._open_export = open_export
        self.export = cache(open_export)
        self.sources = sources

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> DataDictionary:
        """Create a dictionary from the ``dict_*.parquet`` exports in ``data_dir``."""
        return cls(
            lambda name: read_export(
                spark, export_path(data_dir, name), EXPORT_SCHEMAS[name]
            )
        )

    def view(self, *names: str) -> DataFrame:
        """Return the rows of one or more views, which must belong to the same export."""
        quoted_names = ", ".join(f"'{name}'" for name in names)
        return self.export(_VIEW_TO_EXPORT[names[0]]).filter(
            f"dict_view IN ({quoted_names})"
        )

    def of_source(self, source_id: int | None) -> DataDictionary:
        """Return the dictionary filtered to one source database, or an empty one for ``None``."""
        condition = "false" if source_id is None else f"source_id = {source_id:d}"
        return DataDictionary(
            lambda name: self._open_export(name).filter(condition), condition
        )

    def reopened(self) -> DataDictionary:
        """Return a copy with an empty cache, so that the exports are reloaded."""
        return DataDictionary(self._open_export, self.sources)

    def derive(self, relation: Relation) -> DataFrame:
        """Evaluate a ``shared`` relation against this dictionary."""
        return relation(self)


Relation = Callable[[DataDictionary], DataFrame]


def shared(relation: Relation) -> Relation:
    """Mark a relation as a shared dependency so that a dictionary can materialize it for reuse."""
    return wraps(relation)(lambda dictionary: dictionary.derive(relation))
