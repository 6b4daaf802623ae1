"""Column mappings between a live source database and the data dictionary exports."""

_SEQUENCE_FIELDS = """sequence_owner sequence_name min_value max_value increment_by last_number cycle_flag
    cache_size"""
_KEY_COLUMN_FIELDS = "owner name object_type column_name column_position=ordinal"
_GRANT_FIELDS = "owner table_name privilege grantor grantee grantable"

# Source columns by export and view. The first two map to owner_name and object_name; the rest are
# written as source=export where the names differ.
EXPORT_VIEWS = {
    "dict_objects": {
        "users": "username username",
        "tables": """owner table_name temporary=temp_flag secondary=secondary_flag
            nested=nested_flag dropped""",
        "mviews": "owner mview_name",
        "mview_logs": "log_owner log_table",
        "tab_comments": "owner table_name comments=comment_text",
        "views": "owner view_name text=sql_text",
        "sequences": _SEQUENCE_FIELDS,
        "sequences_now": _SEQUENCE_FIELDS,
        "part_tables": "owner table_name partitioning_type subpartitioning_type",
        "constraints": """owner constraint_name table_name constraint_type status validated invalid
            deferrable=deferrable_flag deferred=deferred_flag delete_rule r_owner r_constraint_name
            index_owner index_name search_condition=sql_text""",
        "indexes": "owner index_name table_owner table_name uniqueness index_type dropped",
        "triggers": """owner trigger_name table_owner table_name trigger_type triggering_event
            when_clause referencing_names base_object_type status crossedition
            trigger_body=sql_text""",
    },
    "dict_columns": {
        "tab_columns": """owner table_name column_name column_id=ordinal data_type data_type_owner
            char_length=char_len data_precision data_scale nullable=nullable_flag
            data_default=sql_text""",
        "col_comments": "owner table_name column_name comments=comment_text",
        "cons_columns": "owner constraint_name table_name column_name position=ordinal",
        "ind_columns": """index_owner index_name table_owner table_name column_name
            column_position=ordinal descend""",
        "ind_expressions": """index_owner index_name table_owner table_name
            column_position=ordinal column_expression=sql_text""",
        "part_key_columns": _KEY_COLUMN_FIELDS,
        "subpart_key_columns": _KEY_COLUMN_FIELDS,
    },
    "dict_storage": {
        "tab_partitions": """table_owner table_name partition_name partition_position=ordinal
            high_value""",
        "tab_subpartitions": """table_owner table_name partition_name subpartition_name
            subpartition_position=ordinal high_value""",
        "segments": "owner segment_name partition_name segment_type bytes=size_bytes",
    },
    "dict_code": {
        "procedures": "owner object_name object_type procedure_name",
        "source": "owner name type=object_type line=line_no text=line_text",
    },
    "dict_grants": {
        "tab_privs": _GRANT_FIELDS,
        "col_privs": f"{_GRANT_FIELDS} column_name",
    },
}


def source_relation(view: str) -> str:
    """Return a view's name in the source. Sequences are read twice: for planning and catch-up."""
    return f"DBA_{view.removesuffix('_now').upper()}"


def source_columns(export: str, view: str) -> dict[str, str]:
    """Map the view's export column names to their source column names."""
    owner_col, name_col, *column_specs = EXPORT_VIEWS[export][view].split()
    renames = {spec.rpartition("=")[2]: spec.partition("=")[0] for spec in column_specs}
    columns = {"owner_name": owner_col, "object_name": name_col, **renames}
    return {
        export_col: source_col.upper() for export_col, source_col in columns.items()
    }
