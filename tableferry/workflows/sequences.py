"""Store sequences as rows in a state table, since Spark has no sequence objects.

``last_number`` is the value reached in the source, and ``start_value`` is the next one to generate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tableferry.catalog import objects
from tableferry.plans.sequences import advance_sequences, target_sequences
from tableferry.sources.dictionary import DataDictionary
from tableferry.storage.parquet import write_to_new_dir
from tableferry.workflows.target import Target, replace_rows_by_key


def create_sequences(sequences_df: DataFrame, target: Target) -> DataFrame:
    """Upsert the sequences the target supports, log the rest as failures, and return them all."""
    definitions_df = target_sequences(sequences_df)
    keys_df = definitions_df.select("source_id", "orig_schema", "orig_sequence")
    replace_rows_by_key(
        target.sequences, definitions_df.filter("creatable").drop("creatable"), keys_df
    )
    message_expr = """format_string('source %s: cannot start at %s and step by %s between %s and %s',
        source_id, start_value, increment_by, min_value, max_value)"""
    unsupported_df = definitions_df.filter("NOT creatable")
    target.log_failure_rows(
        _build_sequence_failures(unsupported_df, "create sequence", message_expr)
    )
    return definitions_df


def sync_sequences(
    dictionary: DataDictionary, target: Target, **properties: str
) -> None:
    """Publish a new version of the state table with the source's current sequence values.

    A value that would put its sequence out of bounds is logged instead of stored. If the target
    has no sequences table yet, it is first created from the data dictionary.
    """
    if not target.sequences.exists():
        create_sequences(objects.sequences(dictionary), target)
    stored_df = target.sequences.read()
    current_df = objects.sequences(dictionary, "sequences_now")
    written = write_to_new_dir(
        advance_sequences(stored_df, current_df),
        target.sequences.folder,
        rejected=count("rejected"),
    )
    if written.metrics["rejected"]:
        message_expr = """format_string('source %s: cannot go on from %s between %s and %s',
            source_id, rejected, min_value, max_value)"""
        rejected_df = written.read().filter("rejected IS NOT NULL")
        target.log_failure_rows(
            _build_sequence_failures(rejected_df, "sync sequence", message_expr)
        )
    target.sequences.publish(
        stored_df.schema, {"all": written.folder.name}, **properties
    )


def sync_changed_sequences(dictionary: DataDictionary, target: Target) -> None:
    """Run ``sync_sequences`` unless the source checksum is unchanged since the last call."""
    hash_expr = "xxhash64(source_id, schema_name, sequence_name, last_number)"
    current_df = objects.sequences(dictionary, "sequences_now")
    checksum = str(
        current_df.selectExpr(f"sum(CAST({hash_expr} AS DECIMAL(20)))").first()[0]
    )
    if (
        not target.sequences.exists()
        or target.sequences.properties().get("synced") != checksum
    ):
        sync_sequences(dictionary, target, synced=checksum)


def _build_sequence_failures(
    sequences_df: DataFrame, operation: str, message_expr: str
) -> DataFrame:
    return sequences_df.selectExpr(
        f"'{operation}' AS operation",
        "schema_name",
        "sequence_name AS object_name",
        f"{message_expr} AS error_message",
        "CAST(NULL AS STRING) AS failed_sql",
    )
