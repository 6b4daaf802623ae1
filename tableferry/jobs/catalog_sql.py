"""DuckDB reference queries that compute the catalog jobs' expected results from the exports."""

from tableferry.catalog.scope import SYSTEM_OWNERS

SYSTEM = "(" + ", ".join(f"'{owner}'" for owner in SYSTEM_OWNERS) + ")"

_IS_PERMANENT = "x.temp_flag = 'N' AND x.secondary_flag = 'N' AND x.nested_flag = 'NO'"
_IS_BASE_TABLE = f"x.dict_view = 'tables' AND {_IS_PERMANENT} AND x.dropped = 'NO'"
_IS_MATERIALIZED = "x.dict_view IN ('mviews', 'mview_logs')"
_IS_ENFORCED = f"""k.dict_view = 'constraints' AND k.status = 'ENABLED' AND k.validated = 'VALIDATED'
    AND k.owner_name NOT IN {SYSTEM}"""
_CONSTRAINT_COLUMNS = """k.source_id, k.owner_name AS schema_name, k.table_name,
    k.object_name AS constraint_name,
    coalesce(k.deferrable_flag = 'DEFERRABLE', false) AS is_deferrable,
    coalesce(k.deferred_flag = 'DEFERRED', false) AS is_deferred"""


def _object_exists_sql(
    alias: str, condition: str, name_column: str = "object_name"
) -> str:
    """Build an EXISTS check for a ``dict_objects`` row ``x`` matching ``alias`` and ``condition``."""
    return f"""EXISTS (FROM dict_objects x WHERE x.source_id = {alias}.source_id
        AND x.owner_name = {alias}.owner_name AND x.object_name = {alias}.{name_column} AND ({condition}))"""


CATALOG_SCHEMAS = f"""
SELECT DISTINCT source_id, owner_name AS schema_name
FROM dict_objects WHERE dict_view = 'users' AND owner_name NOT IN {SYSTEM}"""

CATALOG_TABLES = f"""
SELECT source_id, owner_name AS schema_name, object_name AS table_name
FROM (FROM dict_objects x WHERE {_IS_BASE_TABLE}) t
WHERE owner_name NOT IN {SYSTEM} AND NOT {_object_exists_sql("t", _IS_MATERIALIZED)}"""

CATALOG_TABLE_COMMENTS = f"""
SELECT t.*, c.comment_text AS table_comment
FROM ({CATALOG_TABLES}) t JOIN dict_objects c ON c.dict_view = 'tab_comments'
    AND c.source_id = t.source_id AND c.owner_name = t.schema_name AND c.object_name = t.table_name
"""

CATALOG_COLUMNS = f"""
SELECT source_id, owner_name AS schema_name, object_name AS table_name, column_name, ordinal,
    if(data_type_owner IS NULL, data_type, concat(data_type_owner, '.', data_type)) AS type_name,
    char_len, data_precision, data_scale, coalesce(nullable_flag = 'Y', false) AS nullable,
    sql_text AS default_value
FROM dict_columns c
WHERE dict_view = 'tab_columns' AND owner_name NOT IN {SYSTEM}
    AND {_object_exists_sql("c", f"x.dict_view = 'views' OR {_IS_BASE_TABLE}")} AND NOT {_object_exists_sql("c", _IS_MATERIALIZED)}"""

CATALOG_COLUMN_COMMENTS = f"""
SELECT c.source_id, c.schema_name, c.table_name, c.column_name, m.comment_text AS column_comment
FROM ({CATALOG_COLUMNS}) c JOIN dict_columns m ON m.dict_view = 'col_comments'
    AND m.source_id = c.source_id AND m.owner_name = c.schema_name
    AND m.object_name = c.table_name AND m.column_name = c.column_name"""

CATALOG_VIEWS = f"""
SELECT source_id, owner_name AS schema_name, object_name AS view_name, sql_text AS definition
FROM dict_objects WHERE dict_view = 'views' AND owner_name NOT IN {SYSTEM}"""

CATALOG_SEQUENCES = f"""
SELECT source_id, owner_name AS schema_name, object_name AS sequence_name, min_value, max_value,
    increment_by, coalesce(cycle_flag = 'Y', false) AS cyclical, cache_size, last_number
FROM dict_objects WHERE dict_view = 'sequences' AND owner_name NOT IN {SYSTEM}"""

CATALOG_SEGMENTS = f"""
SELECT source_id, owner_name AS schema_name, object_name AS segment_name, segment_type, size_bytes
FROM dict_storage WHERE dict_view = 'segments' AND owner_name NOT IN {SYSTEM}"""

CATALOG_CHECKS = f"""
SELECT {_CONSTRAINT_COLUMNS}, k.sql_text AS check_text
FROM dict_objects k
WHERE {_IS_ENFORCED} AND k.constraint_type = 'C' AND k.invalid IS NULL
    AND {_object_exists_sql("k", _IS_BASE_TABLE, "table_name")}"""

CATALOG_KEYS = f"""
SELECT {_CONSTRAINT_COLUMNS}, c.column_name, c.ordinal, k.constraint_type = 'P' AS is_primary
FROM dict_objects k JOIN dict_columns c USING (source_id, owner_name, object_name, table_name)
WHERE {_IS_ENFORCED} AND k.constraint_type IN ('P', 'U') AND c.dict_view = 'cons_columns'
    AND {_object_exists_sql("k", _IS_BASE_TABLE, "table_name")}
    AND NOT {_object_exists_sql("k", "x.dict_view = 'mviews'", "table_name")}"""

CATALOG_FOREIGN_KEYS = f"""
SELECT {_CONSTRAINT_COLUMNS}, k.delete_rule, c.column_name, c.ordinal, r.owner_name AS remote_schema,
    r.table_name AS remote_table, r.column_name AS remote_column
FROM dict_objects k JOIN dict_columns c USING (source_id, owner_name, object_name, table_name)
JOIN dict_columns r ON r.source_id = k.source_id AND r.owner_name = k.r_owner
    AND r.object_name = k.r_constraint_name AND r.ordinal = c.ordinal
WHERE {_IS_ENFORCED} AND k.constraint_type = 'R'
    AND c.dict_view = 'cons_columns' AND r.dict_view = 'cons_columns'"""

CATALOG_INDEX_EXPRESSIONS = f"""
SELECT t.*, i.object_name AS index_name, coalesce(i.uniqueness = 'UNIQUE', false) AS is_unique,
    c.ordinal, coalesce(c.descend = 'DESC', false) AS is_descending, c.column_name AS col_name,
    e.sql_text AS col_expression
FROM (FROM dict_columns WHERE dict_view = 'ind_columns') c
LEFT JOIN (FROM dict_columns WHERE dict_view = 'ind_expressions') e
    USING (source_id, owner_name, object_name, table_owner, table_name, column_name, ordinal)
JOIN dict_objects i USING (source_id, owner_name, object_name, table_owner, table_name)
JOIN ({CATALOG_TABLES}) t
    ON t.source_id = i.source_id AND t.schema_name = i.table_owner AND t.table_name = i.table_name
WHERE i.dict_view = 'indexes' AND i.index_type NOT IN ('LOB', 'DOMAIN')
    AND (i.dropped = 'NO' OR i.dropped IS NULL)
    AND NOT EXISTS (FROM dict_objects k WHERE k.dict_view = 'constraints'
        AND k.source_id = i.source_id AND k.owner_name = i.table_owner
        AND k.table_name = i.table_name AND k.index_name = i.object_name
        AND coalesce(k.index_owner, i.owner_name) = i.owner_name)"""

CATALOG_INDEX_COLUMNS = f"""
SELECT source_id, schema_name, table_name, index_name, ordinal, is_descending,
    CASE WHEN col_expression IS NULL THEN false
        ELSE NOT (is_descending AND regexp_full_match(col_expression, '"[^"]*"'))
    END AS is_expression,
    CASE WHEN col_expression IS NULL THEN col_name WHEN is_expression THEN col_expression
        ELSE col_expression[2:-2] END AS column_name
FROM ({CATALOG_INDEX_EXPRESSIONS})"""

CATALOG_INDEXES = f"""
SELECT DISTINCT source_id, schema_name, table_name, index_name, is_unique,
    NULL::VARCHAR AS where_clause
FROM ({CATALOG_INDEX_EXPRESSIONS})"""


def _partition_columns_sql(prefix: str, name_columns: str) -> str:
    return f"""
    SELECT source_id, owner_name AS schema_name, object_name AS table_name, {name_columns}, k.column_name,
        k.ordinal AS column_ordinal, t.{prefix}partitioning_type AS partition_type, p.ordinal,
        p.high_value
    FROM dict_objects t JOIN dict_storage p USING (source_id, owner_name, object_name)
    JOIN dict_columns k USING (source_id, owner_name, object_name)
    WHERE t.dict_view = 'part_tables' AND p.dict_view = 'tab_{prefix}partitions'
        AND k.dict_view = '{prefix}part_key_columns' AND k.object_type = 'TABLE'
        AND owner_name NOT IN {SYSTEM} AND t.partitioning_type IN ('LIST', 'RANGE', 'HASH')
        AND t.{prefix}partitioning_type IN ('LIST', 'RANGE', 'HASH')"""


def _ordered_bounds_sql(
    columns_query: str, name_columns: str, parent_key_suffix: str
) -> str:
    return f"""
    SELECT source_id, schema_name, table_name, {name_columns}, partition_type, partition_key,
        partition_type = 'LIST' AND coalesce(high_value = 'DEFAULT', false) AS is_default,
        CASE WHEN partition_type = 'HASH' THEN [(ordinal::BIGINT - 1)::VARCHAR]
            WHEN partition_type = 'RANGE' THEN [lag(high_value, 1, 'MINVALUE') OVER w, high_value]
            WHEN high_value = '' THEN [] ELSE string_split(high_value, ',') END AS bounds,
        row_number() OVER w AS place
    FROM (
        SELECT * EXCLUDE (column_name, column_ordinal), string_agg(
            column_name, ', ' ORDER BY column_ordinal NULLS LAST, column_name) AS partition_key
        FROM ({columns_query}) GROUP BY ALL HAVING count(*) = 1 OR partition_type = 'HASH')
    WINDOW w AS (
        PARTITION BY source_id, schema_name, table_name{parent_key_suffix}
        ORDER BY ordinal NULLS LAST, {name_columns})"""


_SUBPARTITION_NAME_COLUMNS = "partition_name, subpartition_name"
CATALOG_PARTITION_COLUMNS = _partition_columns_sql("", "partition_name")
CATALOG_SUBPARTITION_COLUMNS = _partition_columns_sql("sub", _SUBPARTITION_NAME_COLUMNS)
ORDERED_PARTITIONS = _ordered_bounds_sql(
    CATALOG_PARTITION_COLUMNS, "partition_name", ""
)
ORDERED_SUBPARTITIONS = _ordered_bounds_sql(
    CATALOG_SUBPARTITION_COLUMNS, _SUBPARTITION_NAME_COLUMNS, ", partition_name"
)
CATALOG_PARTITIONS = f"SELECT * EXCLUDE (place) FROM ({ORDERED_PARTITIONS})"
CATALOG_SUBPARTITIONS = f"SELECT * EXCLUDE (place) FROM ({ORDERED_SUBPARTITIONS})"

CATALOG_FUNCTION_LINES = f"""
SELECT DISTINCT source_id, owner_name AS schema_name, object_name AS function_name,
    object_type = 'PROCEDURE' AS is_procedure, s.line_no, s.line_text
FROM dict_code s JOIN dict_code p USING (source_id, owner_name, object_name, object_type)
WHERE s.dict_view = 'source' AND p.dict_view = 'procedures'
    AND object_type IN ('FUNCTION', 'PROCEDURE') AND owner_name NOT IN {SYSTEM}"""

CATALOG_FUNCTIONS = f"""
SELECT source_id, schema_name, function_name, is_procedure,
    string_agg(line_text, '' ORDER BY line_no NULLS LAST) AS source_text
FROM ({CATALOG_FUNCTION_LINES}) GROUP BY ALL"""

CATALOG_PACKAGE_LINES = f"""
SELECT DISTINCT source_id, owner_name AS schema_name, object_name AS package_name,
    s.object_type AS src_type, s.line_no, s.line_text
FROM dict_code s JOIN dict_code p USING (source_id, owner_name, object_name)
WHERE s.dict_view = 'source' AND s.object_type IN ('PACKAGE', 'PACKAGE BODY')
    AND p.dict_view = 'procedures' AND p.object_type = 'PACKAGE' AND p.procedure_name IS NULL
    AND owner_name NOT IN {SYSTEM}"""

CATALOG_PACKAGES = f"""
SELECT source_id, schema_name, package_name, src_type = 'PACKAGE BODY' AS is_body,
    string_agg(line_text, '' ORDER BY line_no NULLS LAST) AS source_text
FROM ({CATALOG_PACKAGE_LINES}) GROUP BY ALL"""

CATALOG_TRIGGER_ROWS = f"""
SELECT source_id, table_owner AS schema_name, table_name, object_name AS trigger_name,
    trigger_type, triggering_event, when_clause, referencing_names, sql_text AS trigger_body
FROM dict_objects
WHERE dict_view = 'triggers' AND base_object_type IN ('TABLE', 'VIEW') AND status = 'ENABLED'
    AND crossedition = 'NO' AND trigger_type <> 'COMPOUND' AND table_owner NOT IN {SYSTEM}"""

CATALOG_TRIGGERS = f"""
SELECT source_id, schema_name, table_name, trigger_name,
    CASE WHEN t.trigger_type LIKE 'BEFORE %' THEN 'BEFORE'
        WHEN t.trigger_type LIKE 'AFTER %' THEN 'AFTER' ELSE t.trigger_type END AS trigger_type,
    triggering_event, t.trigger_type LIKE '%EACH ROW' AS for_each_row, when_clause,
    referencing_names, trigger_body
FROM ({CATALOG_TRIGGER_ROWS}) t"""

_GRANT_COLUMNS = (
    "privilege, grantor, grantee, coalesce(grantable = 'YES', false) AS is_grantable"
)
_IS_USER_GRANT = f"""owner_name NOT IN {SYSTEM} AND grantor NOT IN {SYSTEM}
    AND grantee NOT IN {SYSTEM} AND NOT {_object_exists_sql("g", _IS_MATERIALIZED)}"""
_NOT_KNOWN_DROPPED = (
    f"x.dict_view = 'tables' AND {_IS_PERMANENT} AND coalesce(x.dropped = 'NO', true)"
)

CATALOG_TABLE_PRIVS = f"""
SELECT source_id, owner_name AS schema_name, object_name AS table_name, {_GRANT_COLUMNS}
FROM dict_grants g
WHERE dict_view = 'tab_privs' AND {_IS_USER_GRANT} AND {_object_exists_sql("g", _NOT_KNOWN_DROPPED)}"""

CATALOG_COLUMN_PRIVS = f"""
SELECT source_id, owner_name AS schema_name, object_name AS table_name, column_name, {_GRANT_COLUMNS}
FROM dict_grants g WHERE dict_view = 'col_privs' AND {_IS_USER_GRANT} AND {_object_exists_sql("g", _IS_BASE_TABLE)}"""

COST_ESTIMATE = f"""
WITH amounts (source_id, schema_name, task_type, amount) AS (
    SELECT source_id, schema_name, 'tables', 1 FROM ({CATALOG_TABLES})
    UNION ALL SELECT source_id, schema_name, 'data_migration', size_bytes
        FROM ({CATALOG_SEGMENTS}) JOIN ({CATALOG_TABLES}) USING (source_id, schema_name)
        WHERE segment_type = 'TABLE' AND segment_name = table_name
    UNION ALL SELECT source_id, schema_name, 'functions', strlen(source_text)
        FROM ({CATALOG_FUNCTIONS})
    UNION ALL SELECT source_id, schema_name, 'triggers', strlen(trigger_body)
        FROM ({CATALOG_TRIGGERS})
    UNION ALL SELECT source_id, schema_name, 'packages', strlen(source_text)
        FROM ({CATALOG_PACKAGES}) WHERE is_body
    UNION ALL SELECT source_id, schema_name, 'views', strlen(definition) FROM ({CATALOG_VIEWS}))
SELECT source_id, schema_name, task_type, coalesce(sum(amount), 0)::BIGINT AS task_content,
    CASE task_type WHEN 'tables' THEN 'count' WHEN 'data_migration' THEN 'bytes'
        ELSE 'characters' END AS task_unit,
    ceil(task_content / CASE task_type WHEN 'tables' THEN 10
        WHEN 'data_migration' THEN 26843545600 ELSE 512 END)::INT AS migration_hours
FROM amounts GROUP BY source_id, schema_name, task_type"""

_STAGED = {
    "catalog_schemas": CATALOG_SCHEMAS,
    "catalog_tables": CATALOG_TABLES,
    "catalog_table_comments": CATALOG_TABLE_COMMENTS,
    "catalog_columns": CATALOG_COLUMNS,
    "catalog_column_comments": CATALOG_COLUMN_COMMENTS,
    "catalog_views": CATALOG_VIEWS,
    "catalog_sequences": CATALOG_SEQUENCES,
    "catalog_segments": CATALOG_SEGMENTS,
    "catalog_checks": CATALOG_CHECKS,
    "catalog_keys": CATALOG_KEYS,
    "catalog_foreign_keys": CATALOG_FOREIGN_KEYS,
    "catalog_index_expressions": CATALOG_INDEX_EXPRESSIONS,
    "catalog_index_columns": CATALOG_INDEX_COLUMNS,
    "catalog_indexes": CATALOG_INDEXES,
    "catalog_partition_columns": CATALOG_PARTITION_COLUMNS,
    "catalog_partitions": CATALOG_PARTITIONS,
    "catalog_subpartition_columns": CATALOG_SUBPARTITION_COLUMNS,
    "catalog_subpartitions": CATALOG_SUBPARTITIONS,
    "catalog_function_lines": CATALOG_FUNCTION_LINES,
    "catalog_functions": CATALOG_FUNCTIONS,
    "catalog_package_lines": CATALOG_PACKAGE_LINES,
    "catalog_packages": CATALOG_PACKAGES,
    "catalog_trigger_rows": CATALOG_TRIGGER_ROWS,
    "catalog_triggers": CATALOG_TRIGGERS,
    "catalog_table_privs": CATALOG_TABLE_PRIVS,
    "catalog_column_privs": CATALOG_COLUMN_PRIVS,
}
CATALOG_STAGE = " UNION ALL ".join(
    f"""SELECT s.source_id, '{name}' AS relation_name, count(r.source_id) AS row_count
    FROM (SELECT DISTINCT source_id FROM dict_objects) s
    LEFT JOIN ({query}) r ON r.source_id = s.source_id GROUP BY s.source_id"""
    for name, query in _STAGED.items()
)
