"""DuckDB reference queries that compute the planning jobs' expected output from the exports."""

from tableferry.jobs import catalog_sql as catalog


def folded(identifier: str) -> str:
    """Build SQL that lowercases an all-uppercase identifier and truncates any to 63 bytes."""
    normalized = (
        f"if({identifier} = upper({identifier}), lower({identifier}), {identifier})"
    )
    valid_lengths = f"list_filter(range(1, 64), lambda size: strlen(left({normalized}, size)) <= 63)"
    return f"if(strlen({normalized}) <= 63, {normalized}, left({normalized}, len({valid_lengths})))"


def translated(sql_text: str) -> str:
    """Build an expression that translates SQL text to the target dialect."""
    parts = f"""string_split({sql_text}, '"')"""
    result = f"""array_to_string(list_transform({parts}, lambda piece, nth:
        if(nth % 2 = 0 AND nth < len({parts}), {folded("piece")}, piece)), '"')"""
    # Replace each keyword twice, because a match consumes the separator the next match needs.
    replacements = 2 * [
        ("sysdate", "current_date"),
        ("systimestamp", "current_timestamp"),
    ]
    for keyword, replacement in replacements:
        pattern = rf"(^|[^\pL\pN_]){keyword}($|[^\pL\pN_])"
        result = rf"regexp_replace({result}, '{pattern}', '\1{replacement}\2', 'gi')"
    return rf"""regexp_replace(
        regexp_replace({result}, '("[^"]*"\."[^"]*")\."nextval"', 'nextval(''\1'')', 'gi'),
        $$to_date\(\s*('[^,]*')\s*,\s*('[^,]*')[^)]*\)$$, 'to_date(\1, \2)', 'i')"""


def _dependency_levels_sql(nodes: str, edges: str) -> str:
    """Build SQL for the ``degree`` and ``level`` of each node (source_id, schema_name, name)."""
    return f"""
    WITH RECURSIVE nodes AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({nodes})),
    edges (id, target) AS ({edges}),
    reach AS (FROM edges UNION SELECT r.id, e.target FROM reach r JOIN edges e ON e.id = r.target),
    endless AS (SELECT id FROM reach WHERE target IN (SELECT id FROM reach WHERE id = target)),
    walks AS (
        SELECT id, id AS tip, 0 AS steps FROM nodes WHERE id NOT IN (FROM endless)
        UNION SELECT w.id, e.target, w.steps + 1 FROM walks w JOIN edges e ON e.id = w.tip)
    SELECT n.*, (SELECT count(*) FROM edges e WHERE e.id = n.id) AS degree,
        (SELECT max(steps) FROM walks w WHERE w.id = n.id) AS level
    FROM nodes n"""


COST_ESTIMATE = catalog.COST_ESTIMATE

COST_ROLLUP = f"""
WITH estimate AS ({COST_ESTIMATE})
SELECT source_id, schema_name,
    (row_number() OVER (PARTITION BY source_id, schema_name ORDER BY task_type))::INT
        AS report_line,
    task_type, task_content, task_unit, migration_hours::BIGINT AS migration_hours
FROM estimate
UNION ALL
SELECT source_id, schema_name, (count(*) + 1)::INT, NULL, NULL, NULL, sum(migration_hours)::BIGINT
FROM estimate GROUP BY source_id, schema_name"""

TRANSLATE_NAMES = f"""
SELECT *,
    count(DISTINCT (orig_schema, orig_table))
        OVER (PARTITION BY source_id, schema_name, table_name) > 1 AS table_collides,
    count(*) OVER (PARTITION BY source_id, orig_schema, orig_table, column_name) > 1
        AS column_collides
FROM (
    SELECT source_id, c.schema_name AS orig_schema, c.table_name AS orig_table,
        c.column_name AS orig_column, {folded("c.schema_name")} AS schema_name,
        {folded("c.table_name")} AS table_name, {folded("c.column_name")} AS column_name
    FROM ({catalog.CATALOG_COLUMNS}) c)"""

# Expected output of translate_types, excluding the Spark type, which is an implementation choice.
TARGET_TYPES = f"""
SELECT source_id, schema_name, table_name, column_name,
    if(mapped = '?', 'text', mapped) AS target_type, coalesce(mapped = '?', false) AS is_fallback
FROM (
    SELECT *, type_name AS t, data_precision AS p, least(coalesce(data_scale, 6), 6) AS k, CASE
        WHEN t IN ('VARCHAR2', 'NVARCHAR2') THEN printf('character varying(%d)', char_len)
        WHEN t IN ('CHAR', 'NCHAR') THEN printf('character(%d)', char_len)
        WHEN t IN ('CLOB', 'LONG', 'MDSYS.SDO_GEOMETRY') THEN 'text'
        WHEN t = 'FLOAT' AND p < 54 THEN printf('float(%d)', p)
        WHEN t = 'FLOAT' OR t = 'NUMBER' AND p IS NULL THEN 'numeric'
        WHEN t = 'NUMBER' AND data_scale = 0 AND p < 19
            THEN if(p < 5, 'smallint', if(p < 10, 'integer', 'bigint'))
        WHEN t = 'NUMBER' AND data_scale = 0 THEN printf('numeric(%d)', p)
        WHEN t = 'NUMBER' THEN printf('numeric(%d, %d)', p, data_scale)
        WHEN t = 'BINARY_FLOAT' THEN 'real'
        WHEN t = 'BINARY_DOUBLE' THEN 'double precision'
        WHEN t IN ('RAW', 'BLOB', 'BFILE', 'LONG RAW') THEN 'bytea'
        WHEN t = 'DATE' THEN 'timestamp(0) without time zone'
        WHEN t LIKE 'TIMESTAMP%'
            THEN printf('timestamp(%d) with%s time zone', k, if(length(t) < 17, 'out', ''))
        WHEN t LIKE 'INTERVAL%' THEN printf('interval(%d)', if(t[10:12] = 'DAY', k, 0))
        WHEN t IN ('SYS.XMLTYPE', 'PUBLIC.XMLTYPE') THEN 'xml'
        ELSE '?' END AS mapped
    FROM ({catalog.CATALOG_COLUMNS}))"""


def _table_aggregate_sql(aggregate: str, subquery: str, condition: str = "true") -> str:
    """Build a correlated aggregate over rows whose first three columns identify table ``t``."""
    return f"""(
        SELECT {aggregate} FROM ({subquery}) x (source, owner, name)
        WHERE source = t.source_id AND owner = t.schema_name AND name = t.table_name
            AND {condition})"""


_PARTITIONED_TABLES = """
SELECT source_id, owner_name, object_name FROM dict_objects WHERE dict_view = 'part_tables'"""
_IS_LONG = "type_name IN ('LONG', 'LONG RAW', 'SYS.XMLTYPE', 'PUBLIC.XMLTYPE')"
_IS_TABLE_SEGMENT = "segment_type IN ('TABLE', 'TABLE PARTITION', 'TABLE SUBPARTITION')"
MIGRATION_READINESS = f"""
SELECT t.*, {_table_aggregate_sql("count(*) > 0", catalog.CATALOG_KEYS, "is_primary")} AS has_primary_key,
    {_table_aggregate_sql("count(*)", catalog.CATALOG_COLUMNS)} AS column_count,
    {_table_aggregate_sql("count(*)", TARGET_TYPES, "is_fallback")} AS fallback_columns,
    {_table_aggregate_sql("count(*)", TRANSLATE_NAMES, "column_collides")} AS colliding_columns,
    {_table_aggregate_sql("count(*)", catalog.CATALOG_COLUMNS, _IS_LONG)} AS long_columns,
    {_table_aggregate_sql("count(*) > 0", _PARTITIONED_TABLES)}
        AND {_table_aggregate_sql("count(*) = 0", catalog.CATALOG_PARTITIONS)} AS loses_partitioning,
    {_table_aggregate_sql("coalesce(sum(size_bytes), 0)::BIGINT", catalog.CATALOG_SEGMENTS, _IS_TABLE_SEGMENT)}
        AS table_bytes
FROM ({catalog.CATALOG_TABLES}) t"""

TRANSLATE_EXPRESSIONS = f"""
WITH texts (source_id, schema_name, kind, object_name, item_name, body) AS (
    SELECT source_id, schema_name, 'default', table_name, column_name, default_value
        FROM ({catalog.CATALOG_COLUMNS})
    UNION ALL SELECT source_id, schema_name, 'check', table_name, constraint_name, check_text
        FROM ({catalog.CATALOG_CHECKS})
    UNION ALL SELECT source_id, schema_name, 'view', view_name, view_name, definition
        FROM ({catalog.CATALOG_VIEWS}))
SELECT * EXCLUDE (body), {translated("body")} AS translated FROM texts WHERE body IS NOT NULL"""


def _latest_edit_sql(condition: str) -> str:
    return f"""(
        SELECT new_text FROM plan_edits e
        WHERE e.source_id = n.source_id AND e.schema_name = n.schema_name
            AND e.object_name = n.table_name AND {condition}
        ORDER BY edit_id DESC LIMIT 1)"""


_COLUMN_SETTING_FILTER = "e.column_name = n.column_name AND setting"
MIGRATION_PLAN = f"""
SELECT n.* EXCLUDE (table_collides, column_collides), c.ordinal,
    coalesce({_latest_edit_sql(f"{_COLUMN_SETTING_FILTER} = 'type_name' AND new_text IS NOT NULL")}, t.target_type)
        AS target_type,
    c.nullable, {translated("c.default_value")} AS default_value,
    k.is_primary IS NOT NULL AS is_pkey,
    coalesce({_latest_edit_sql("setting = 'migrate' AND new_text IN ('true', 'false')")} = 'true', true)
        AS migrate,
    {_latest_edit_sql(f"{_COLUMN_SETTING_FILTER} = 'options'")} AS column_options
FROM ({catalog.CATALOG_COLUMNS}) c
JOIN ({catalog.CATALOG_TABLES}) USING (source_id, schema_name, table_name)
JOIN ({TARGET_TYPES}) t USING (source_id, schema_name, table_name, column_name)
LEFT JOIN (
    SELECT DISTINCT source_id, schema_name, table_name, column_name, is_primary
    FROM ({catalog.CATALOG_KEYS}) WHERE is_primary
) k USING (source_id, schema_name, table_name, column_name)
JOIN ({TRANSLATE_NAMES}) n ON n.source_id = c.source_id AND n.orig_schema = c.schema_name
    AND n.orig_table = c.table_name AND n.orig_column = c.column_name"""

PLAN_CODE_EDITS = f"""
WITH units (source_id, kind, orig_schema, orig_name, body) AS (
    SELECT source_id, 'function', schema_name, function_name, source_text
        FROM ({catalog.CATALOG_FUNCTIONS})
    UNION ALL SELECT source_id, 'trigger', schema_name, trigger_name, trigger_body
        FROM ({catalog.CATALOG_TRIGGERS})),
edits AS (
    SELECT source_id, schema_name, object_name, list([old_text, new_text] ORDER BY edit_id) AS steps
    FROM plan_edits WHERE setting = 'replace' AND old_text <> '' AND new_text IS NOT NULL
    GROUP BY ALL)
SELECT source_id, kind, orig_schema, orig_name,
    list_reduce(list_prepend([body], steps), lambda done, step:
        [replace(done[1], step[1], step[2])])[1] AS code_text,
    coalesce(len(steps), 0) AS edit_count
FROM (
    SELECT *, {folded("orig_schema")} AS schema_name, {folded("orig_name")} AS object_name
    FROM units
) LEFT JOIN edits USING (source_id, schema_name, object_name)"""

_FOREIGN_KEY_EDGES = f"""
    SELECT DISTINCT c.id, p.id
    FROM ({catalog.CATALOG_FOREIGN_KEYS}) f JOIN nodes c USING (source_id, schema_name, table_name)
    JOIN nodes p ON p.source_id = f.source_id AND p.schema_name = f.remote_schema
        AND p.table_name = f.remote_table AND p.id <> c.id"""
TABLE_LOAD_ORDER = f"""
SELECT source_id, schema_name, table_name, degree AS parent_count, level AS load_level
FROM ({_dependency_levels_sql(catalog.CATALOG_TABLES, _FOREIGN_KEY_EDGES)})"""

_VIEW_DEPENDENCY_EDGES = """
    SELECT a.id, b.id FROM nodes a JOIN nodes b ON a.source_id = b.source_id AND a.id <> b.id
        AND contains(a.definition, '"' || b.schema_name || '"."' || b.view_name || '"')"""
VIEW_BUILD_ORDER = f"""
SELECT source_id, schema_name, view_name, degree AS views_read, level AS build_level
FROM ({_dependency_levels_sql(catalog.CATALOG_VIEWS, _VIEW_DEPENDENCY_EDGES)})"""

SCHEMA_MIGRATION_GROUPS = f"""
WITH RECURSIVE members AS ({catalog.CATALOG_SCHEMAS}),
refs AS (
    SELECT DISTINCT source_id, schema_name AS one, remote_schema AS other
    FROM ({catalog.CATALOG_FOREIGN_KEYS})
    WHERE (source_id, schema_name) IN (FROM members)
        AND (source_id, remote_schema) IN (FROM members)),
links AS (FROM refs UNION SELECT source_id, other, one FROM refs),
reach AS (
    SELECT source_id, schema_name, schema_name AS fellow FROM members
    UNION SELECT r.source_id, r.schema_name, l.other
        FROM reach r JOIN links l ON l.source_id = r.source_id AND l.one = r.fellow)
SELECT source_id, schema_name, min(fellow) AS group_name, count(*) AS group_size
FROM reach GROUP BY ALL"""


PLAN_IMPACT = f"""
WITH RECURSIVE flags AS (
    SELECT DISTINCT source_id, orig_schema AS schema_name, orig_table AS table_name, migrate
    FROM ({MIGRATION_PLAN})),
causes AS (
    SELECT DISTINCT source_id, schema_name AS cause_schema, table_name AS cause_table,
        if(migrate IS NULL, 'unplanned', 'edited') AS reason
    FROM (
        SELECT source_id, owner_name AS schema_name, object_name AS table_name
        FROM dict_objects WHERE dict_view = 'tables'
    ) LEFT JOIN flags USING (source_id, schema_name, table_name)
    WHERE migrate IS NOT TRUE),
defined AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS longest FROM ({catalog.CATALOG_VIEWS})),
lost AS (
    SELECT *, cause_schema AS lost_schema, cause_table AS lost_name, 0 AS steps FROM causes
    UNION
    SELECT l.* REPLACE (v.schema_name AS lost_schema, v.view_name AS lost_name, steps + 1 AS steps)
    FROM lost l JOIN defined v ON v.source_id = l.source_id AND steps < longest
        AND contains(definition, '"' || lost_schema || '"."' || lost_name || '"')),
needs (source_id, lost_schema, lost_name, kind, schema_name, table_name, object_name) AS (
    SELECT source_id, schema_name, view_name, 'view', schema_name, view_name, view_name FROM defined
    UNION ALL
    SELECT source_id, schema_name, table_name, 'trigger', schema_name, table_name, trigger_name
    FROM ({catalog.CATALOG_TRIGGERS})
    UNION ALL
    SELECT source_id, remote_schema, remote_table, 'foreign key', schema_name, table_name,
        constraint_name
    FROM ({catalog.CATALOG_FOREIGN_KEYS}) JOIN flags USING (source_id, schema_name, table_name)
    WHERE migrate)
SELECT source_id, cause_schema, cause_table, reason, kind, schema_name, table_name, object_name,
    min(if(kind = 'view', steps, steps + 1)) AS distance
FROM lost JOIN needs USING (source_id, lost_schema, lost_name)
WHERE kind <> if(steps = 0, 'view', 'foreign key') GROUP BY ALL"""
