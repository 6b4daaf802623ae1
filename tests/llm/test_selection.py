"""Test document filtering when the keep/drop decisions are too large to broadcast."""

from tableferry.llm.selection import with_document_keys, select_kept_documents, without
from tests.llm.support import documents
from tests.support import assert_rows

ROWS = [
    (1, None),
    (2, "same"),
    (2, "same"),
    (3, "stays"),
    (3, "goes"),
    (None, "goes"),
    (None, ""),
]


def test_drops_rejected_documents_and_preserves_duplicates(spark, nothing_is_small):
    docs = documents(spark, ROWS)
    result = without(
        with_document_keys(docs), with_document_keys(docs).filter("text = 'goes'")
    )
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.select("doc_id", "text"), [row for row in ROWS if row[1] != "goes"]
    )


def test_deduplicates_kept_documents(spark, nothing_is_small):
    docs = documents(spark, ROWS)
    decisions = with_document_keys(docs).selectExpr(
        "doc_id", "text IS DISTINCT FROM 'goes' AS kept"
    )
    result = select_kept_documents(with_document_keys(docs), decisions)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result.select("doc_id", "text"),
        [(1, None), (2, "same"), (3, "stays"), (None, "")],
    )
