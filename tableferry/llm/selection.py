"""Filter a corpus by an operator's keep/drop decisions, regardless of its ids and other columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tableferry.llm.batches import document_key
from tableferry.operators.lookup import Lookup
from tableferry.storage.folders import create_scratch_dir


def with_document_keys(docs: DataFrame) -> DataFrame:
    """Build operator input: ``doc_id``, ``text`` and the original row as a ``document`` struct.

    The new ``doc_id`` sorts like the original, but is never null and differs for different texts.
    """
    return docs.select(
        document_key("doc_id", "text").alias("doc_id"),
        "text",
        struct("*").alias("document"),
    )


def without(keyed_docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the original rows of the documents whose ``doc_id`` is not in ``rejected_df``.

    ``keyed_docs`` is the output of ``with_document_keys``.
    """
    rejected_keys = _store(rejected_df.select("doc_id"))
    return rejected_keys.join_sparse(
        keyed_docs, ["doc_id"], "left_anti", skewed=False
    ).select("document.*")


def select_kept_documents(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one original row for each ``doc_id`` that ``decisions`` marks as ``kept``.

    ``keyed_docs`` is the output of ``with_document_keys``.
    """
    key_stats = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    rejected_or_duplicate = _store(key_stats.filter("NOT kept OR rows > 1"))
    docs = keyed_docs.select("doc_id", "document")
    retained_df = rejected_or_duplicate.select("doc_id").join_sparse(
        docs, ["doc_id"], "left_anti", skewed=False
    )
    if (
        duplicate_keys := _store(
            rejected_or_duplicate.rows.filter("kept").select("doc_id")
        )
    ).row_count:
        duplicates = duplicate_keys.join_sparse(
            docs, ["doc_id"], "left_semi", skewed=False
        )
        retained_df = retained_df.unionByName(duplicates.dropDuplicates(["doc_id"]))
    return retained_df.select("document.*")


def _store(df: DataFrame) -> Lookup:
    return Lookup.store(df, create_scratch_dir(df.sparkSession, "selection"))
