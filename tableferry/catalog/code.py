"""Stored code: functions, procedures, packages and triggers.

Source lines can be heavily skewed towards one program unit, so they are aggregated or salted
before joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tableferry.catalog.scope import (
    SCHEMA_KEY,
    TABLE,
    is_user_schema,
    get_user_owned_rows,
)
from tableferry.operators.skew import skew_join
from tableferry.sources.dictionary import DataDictionary, shared

LINES_PER_BLOCK = 1024

_FUNCTION_KEY = [*SCHEMA_KEY, "function_name", "is_procedure"]
_PACKAGE_KEY = [*SCHEMA_KEY, "package_name"]
_LINE_COLUMNS = ["line_no", "line_text"]


def function_lines(dictionary: DataDictionary) -> DataFrame:
    """Return the deduplicated source lines of compiled standalone functions and procedures."""
    lines, compiled_units = _read_function_sources(dictionary)
    return skew_join(lines, compiled_units, _FUNCTION_KEY, "left_semi").distinct()


def functions(dictionary: DataDictionary) -> DataFrame:
    """Return the full source text of each standalone function and procedure."""
    lines, compiled_units = _read_function_sources(dictionary)
    return _concat_source_lines(lines, _FUNCTION_KEY).join(
        compiled_units, _FUNCTION_KEY, "left_semi"
    )


def package_lines(dictionary: DataDictionary) -> DataFrame:
    """Return the deduplicated specification and body lines of compiled packages."""
    lines, compiled_units = _read_package_sources(dictionary)
    return skew_join(lines, compiled_units, _PACKAGE_KEY, "left_semi").distinct()


def packages(dictionary: DataDictionary) -> DataFrame:
    """Return the full source text of each package specification and body."""
    lines, compiled_units = _read_package_sources(dictionary)
    source_texts = _concat_source_lines(lines, [*_PACKAGE_KEY, "src_type"]).join(
        compiled_units, _PACKAGE_KEY, "left_semi"
    )
    return source_texts.selectExpr(
        *_PACKAGE_KEY, "src_type = 'PACKAGE BODY' AS is_body", "source_text"
    )


def get_unit_sizes(dictionary: DataDictionary) -> DataFrame:
    """Return ``unit_type`` and ``size_bytes`` per compiled function, procedure and package body.

    Reads source lines and compiled entries in a single scan, without concatenating the text.
    """
    unit_filter = """object_type IN ('FUNCTION', 'PROCEDURE') OR IF(dict_view = 'source',
        object_type = 'PACKAGE BODY', object_type = 'PACKAGE' AND procedure_name IS NULL)"""
    return (
        dictionary.view("source", "procedures")
        .filter(f"{is_user_schema()} AND ({unit_filter})")
        .selectExpr(
            "source_id",
            "owner_name AS schema_name",
            "object_name AS unit_name",
            "IF(object_type = 'PACKAGE BODY', 'PACKAGE', object_type) AS unit_type",
            "dict_view = 'source' AS is_line",
            *_LINE_COLUMNS,
        )
        .distinct()
        .groupBy(*SCHEMA_KEY, "unit_name", "unit_type")
        .agg(
            expr("sum(octet_length(line_text)) FILTER (WHERE is_line) AS size_bytes"),
            expr("bool_or(is_line) AND bool_or(NOT is_line) AS is_complete"),
        )
        .filter("is_complete")
        .drop("is_complete")
    )


@shared
def trigger_rows(dictionary: DataDictionary) -> DataFrame:
    """Return enabled table and view triggers supported by the target, in source format."""
    migratable_filter = f"""
        base_object_type IN ('TABLE', 'VIEW') AND status = 'ENABLED' AND crossedition = 'NO'
        AND trigger_type <> 'COMPOUND' AND {is_user_schema("table_owner")}"""
    return (
        dictionary.view("triggers")
        .filter(migratable_filter)
        .selectExpr(
            "source_id",
            "table_owner AS schema_name",
            "table_name",
            "object_name AS trigger_name",
            "trigger_type",
            "triggering_event",
            "when_clause",
            "referencing_names",
            "sql_text AS trigger_body",
        )
    )


def triggers(dictionary: DataDictionary) -> DataFrame:
    """Return ``trigger_rows`` with the trigger type split into timing and a row-level flag."""
    return trigger_rows(dictionary).selectExpr(
        *TABLE,
        "trigger_name",
        r"regexp_replace(trigger_type, r'(?s)\A(BEFORE|AFTER) .*', '$1') AS trigger_type",
        "triggering_event",
        "endswith(trigger_type, 'EACH ROW') AS for_each_row",
        "when_clause",
        "referencing_names",
        "trigger_body",
    )


def _read_function_sources(dictionary: DataDictionary) -> tuple[DataFrame, DataFrame]:
    """Return function and procedure source lines, including duplicates, and compiled unit keys."""
    key_exprs = (
        "source_id",
        "owner_name AS schema_name",
        "object_name AS function_name",
        "object_type = 'PROCEDURE' AS is_procedure",
    )
    lines, compiled_units = (
        get_user_owned_rows(
            dictionary, view, "object_type IN ('FUNCTION', 'PROCEDURE')"
        )
        for view in ("source", "procedures")
    )
    return lines.selectExpr(*key_exprs, *_LINE_COLUMNS), compiled_units.selectExpr(
        *key_exprs
    )


def _read_package_sources(dictionary: DataDictionary) -> tuple[DataFrame, DataFrame]:
    """Return package source lines, including duplicates, and compiled package keys.

    An entry for a package member does not mark the package itself as compiled.
    """
    key_exprs = (
        "source_id",
        "owner_name AS schema_name",
        "object_name AS package_name",
    )
    lines = get_user_owned_rows(
        dictionary, "source", "object_type IN ('PACKAGE', 'PACKAGE BODY')"
    )
    compiled_units = get_user_owned_rows(
        dictionary, "procedures", "object_type = 'PACKAGE'"
    )
    return (
        lines.selectExpr(*key_exprs, "object_type AS src_type", *_LINE_COLUMNS),
        compiled_units.filter("procedure_name IS NULL").selectExpr(*key_exprs),
    )


def _concat_source_lines(lines: DataFrame, key_columns: list[str]) -> DataFrame:
    """Concatenate each program unit's source lines in line order.

    Lines are first aggregated into blocks to distribute the sort of a large unit across tasks.
    The final task only has to concatenate the blocks.
    """
    listagg_template = (
        "listagg({}) WITHIN GROUP (ORDER BY {} NULLS LAST) AS source_text"
    )
    return (
        lines.distinct()
        .groupBy(*key_columns, expr(f"line_no DIV {LINES_PER_BLOCK} AS block_no"))
        .agg(expr(listagg_template.format("line_text", "line_no")))
        .groupBy(*key_columns)
        .agg(expr(listagg_template.format("source_text", "block_no")))
    )
