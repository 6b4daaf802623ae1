"""Map source column types to target types and Spark types."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tableferry.functions.sql import literal, format_literals

XML_TYPES = ("SYS.XMLTYPE", "PUBLIC.XMLTYPE")
# Source types whose values are subject to the load's size limit.
LONG_TYPES = ("LONG", "LONG RAW", *XML_TYPES)
# Source types that the source can neither sort nor compare.
LARGE_OBJECT_TYPES = ("CLOB", "NCLOB", "BLOB", "BFILE", *LONG_TYPES)
# Source types that hold bytes rather than text.
BINARY_TYPES = ("RAW", "BLOB", "BFILE", "LONG RAW")
# Name prefixes of the source's inline string types and national character set types.
STRING_TYPE_PREFIXES = ("VARCHAR", "CHAR", "NVARCHAR2", "NCHAR")
NATIONAL_TYPE_PREFIXES = ("NVARCHAR2", "NCHAR", "NCLOB")

FALLBACK_TYPE = "text"

# Target types without parameters that map to a non-string Spark type.
_SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "real": "float",
    "float": "double",
    "double precision": "double",
    "boolean": "boolean",
    "bytea": "binary",
    "date": "date",
}


def map_column_type(geometry_type: str = FALLBACK_TYPE) -> Column:
    """Map a catalog column's source type to a struct of ``target_type`` and ``is_fallback``.

    ``target_type`` is null if a required length or scale is missing from the data dictionary.
    """
    seconds_precision = "least(data_scale, 6)"
    mappings = {
        "type_name IN ('VARCHAR2', 'NVARCHAR2')": "concat('character varying(', char_len, ')')",
        "type_name IN ('CHAR', 'NCHAR')": "concat('character(', char_len, ')')",
        "type_name IN ('CLOB', 'LONG')": "'text'",
        "type_name = 'NUMBER'": """CASE
            WHEN data_precision IS NULL THEN 'numeric'
            WHEN NOT data_scale <=> 0 THEN concat('numeric(', data_precision, ', ', data_scale, ')')
            WHEN data_precision < 5 THEN 'smallint'
            WHEN data_precision < 10 THEN 'integer'
            WHEN data_precision < 19 THEN 'bigint'
            ELSE concat('numeric(', data_precision, ')') END""",
        "type_name = 'FLOAT' AND data_precision < 54": "concat('float(', data_precision, ')')",
        "type_name = 'FLOAT'": "'numeric'",
        "type_name = 'BINARY_FLOAT'": "'real'",
        "type_name = 'BINARY_DOUBLE'": "'double precision'",
        f"type_name IN ({format_literals(BINARY_TYPES)})": "'bytea'",
        "type_name = 'DATE'": "'timestamp(0) without time zone'",
        "startswith(type_name, 'TIMESTAMP')": f"""concat(
            'timestamp(', {seconds_precision}, ') ',
            IF(length(type_name) < 17, 'without', 'with'), ' time zone')""",
        "type_name LIKE 'INTERVAL_DAY%'": f"concat('interval(', {seconds_precision}, ')')",
        "startswith(type_name, 'INTERVAL')": "'interval(0)'",
        f"type_name IN ({format_literals(XML_TYPES)})": "'xml'",
        "type_name = 'MDSYS.SDO_GEOMETRY'": literal(geometry_type),
    }
    branches = " ".join(
        f"WHEN {condition} THEN struct({target} AS target_type, false AS is_fallback)"
        for condition, target in mappings.items()
    )
    fallback = f"struct('{FALLBACK_TYPE}' AS target_type, true AS is_fallback)"
    return expr(f"CASE {branches} ELSE {fallback} END")


def spark_type() -> Column:
    """Derive the Spark storage type from a catalog column's ``target_type``.

    Editing the target type in the plan therefore changes both. Spark does not support negative
    scales or precision above 38, so wider numbers are stored as strings. Numbers with no declared
    precision get a scale of 10 unless the source scale is 0. Loading fails on precision loss.
    """
    normalized_type = "lower(trim(target_type))"
    precision = rf"int('0' || regexp_extract(target_type, r'\(\s*(\d{{1,6}})'))"
    scale = r"int(regexp_extract(target_type || ',0', r',\s*(-?\d{1,6})'))"
    spark_precision = f"greatest({precision} - least({scale}, 0), {scale})"
    simple_type_branches = " ".join(
        f"WHEN {normalized_type} = '{target_type}' THEN '{storage_type}'"
        for target_type, storage_type in _SPARK_TYPES.items()
    )
    return expr(rf"""CASE
        WHEN startswith(target_type, 'character') THEN 'string'
        {simple_type_branches}
        WHEN {normalized_type} IN ('numeric', 'decimal') OR (target_type IS NULL AND type_name = 'NUMBER')
            THEN IF(data_scale = 0, 'decimal(38,0)', 'decimal(38,10)')
        WHEN {normalized_type} RLIKE r'^(numeric|decimal)\s*\(' AND {spark_precision} BETWEEN 1 AND 38
            THEN concat('decimal(', {spark_precision}, ',', greatest({scale}, 0), ')')
        WHEN startswith({normalized_type}, 'float(') THEN IF({precision} <= 24, 'float', 'double')
        WHEN {normalized_type} RLIKE '^timestamp(tz|.* with time zone)' THEN 'timestamp_ltz'
        WHEN startswith({normalized_type}, 'timestamp') THEN 'timestamp_ntz'
        WHEN startswith({normalized_type}, 'interval') THEN IF(startswith(type_name, 'INTERVAL YEAR'),
            'interval year to month', 'interval day to second')
        ELSE 'string' END""")
