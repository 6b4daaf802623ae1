"""Plan function and trigger migration by applying user-defined replacements to their source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tableferry.catalog import code
from tableferry.functions.names import folded_name
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

EDITS_PER_PASS = 10_000

_OBJECT_KEY = ["source_id", "schema_name", "object_name"]


def plan_code(
    dictionary: DataDictionary, edits: DataFrame, edits_per_pass: int = EDITS_PER_PASS
) -> DataFrame:
    """Return each function and trigger with its ``replace`` edits applied in creation order.

    Each edit applies to the previous edit's output, so an object's edits are collected into one
    array and joined to its source. More than ``edits_per_pass`` edits take multiple passes.
    """
    replacements = edits.filter(
        "setting = 'replace' AND old_text <> '' AND new_text IS NOT NULL"
    )
    (max_edits,) = (
        replacements.groupBy(*_OBJECT_KEY).count().agg(F.max("count")).first()
    )
    planned = _code_objects(dictionary)
    if (max_edits or 0) <= edits_per_pass:
        planned = _apply_replacements(planned, replacements)
    else:
        scratch_dir = create_scratch_dir(edits.sparkSession, "code-edits")
        rank = f"row_number() OVER (PARTITION BY {', '.join(_OBJECT_KEY)} ORDER BY edit_id)"
        batched = replacements.selectExpr(
            "*", f"({rank} - 1) DIV {edits_per_pass} AS pass_no"
        )
        batched = write_to_new_dir(batched, scratch_dir, ["pass_no"]).read()
        for pass_no in range(-(-max_edits // edits_per_pass)):
            edited = _apply_replacements(
                planned, batched.filter(f"pass_no = {pass_no}")
            )
            planned = write_to_new_dir(edited, scratch_dir).read()
    return planned.select(
        "source_id", "kind", "orig_schema", "orig_name", "code_text", "edit_count"
    )


def _code_objects(dictionary: DataDictionary) -> DataFrame:
    common_columns = ("source_id", "schema_name AS orig_schema", "0L AS edit_count")
    functions = code.functions(dictionary).selectExpr(
        *common_columns,
        "'function' AS kind",
        "function_name AS orig_name",
        "source_text AS code_text",
    )
    triggers = code.triggers(dictionary).selectExpr(
        *common_columns,
        "'trigger' AS kind",
        "trigger_name AS orig_name",
        "trigger_body AS code_text",
    )
    return functions.unionByName(triggers).withColumns(
        {
            "schema_name": folded_name("orig_schema"),
            "object_name": folded_name("orig_name"),
        }
    )


def _apply_replacements(planned: DataFrame, replacements: DataFrame) -> DataFrame:
    ordered_edits = replacements.groupBy(*_OBJECT_KEY).agg(
        expr("sort_array(collect_list(struct(edit_id, old_text, new_text))) AS steps")
    )
    edited_text = """aggregate(steps, code_text, (text, step) ->
        replace(text, step.old_text, step.new_text))"""
    return (
        planned.join(ordered_edits, _OBJECT_KEY, "left")
        .withColumns(
            {
                "code_text": expr(f"nvl({edited_text}, code_text)"),
                "edit_count": expr("edit_count + nvl(array_size(steps), 0)"),
            }
        )
        .drop("steps")
    )
