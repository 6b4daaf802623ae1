"""Test that duplicate grouping is exact regardless of chunk size or fingerprint collisions."""

import random
from collections import Counter

import pytest

from tableferry.llm import jobs, jobs_sql
from tableferry.llm.exact_dedup import (
    PolynomialHashParams,
    find_exact_duplicates,
    fingerprint_texts,
)
from tableferry.runtime import report_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    run_duckdb_query,
)
from tests.support import assert_rows


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunked_fingerprint_matches_unchunked(spark, chunk_bytes):
    contents = [b"", b"\0", b"seven b", random.Random(1).randbytes(2500)]
    texts_df = report_frame(
        spark, [*enumerate(contents)] * 2, "key int, content binary"
    )

    def compute_reference_hashes(content):
        return [
            sum(byte * pow(base, pos, prime) for pos, byte in enumerate(content))
            % prime
            for base, prime in PolynomialHashParams().terms
        ]

    expected = [
        (key, [len(content), *compute_reference_hashes(content)], 2)
        for key, content in enumerate(contents)
    ]
    assert_rows(
        fingerprint_texts(texts_df, chunk_bytes, PolynomialHashParams()), expected
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, nothing_is_small):
    # With base 1, all permutations of the same bytes collide.
    texts = ["xy abc"] * 150 + [
        "xy acb",
        "xy acb",
        "yx abc",
        "xy cba",
        "xy cba",
        "other",
        "é",
    ]
    random.Random(2).shuffle(texts)
    group_sizes = Counter(texts)
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)),
        chunk_bytes=2,
        polynomials=PolynomialHashParams(((1, 251),)),
    )
    assert_rows(
        result_df,
        [
            (n, max_id_by_text[t], group_sizes[t], n == max_id_by_text[t])
            for n, t in enumerate(texts)
        ],
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, VERY_LONG_TEXT),
        (9, VERY_LONG_TEXT[:-1] + "!"),
        (10, "one id,"),
    ]
    expected = [
        *((1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)),
        *((4, 4, 2, True), (4, 4, 2, False)),
        *((7, 8, 2, False), (8, 8, 2, True)),
        *((doc_id, doc_id, 1, True) for doc_id in (3, 5, 5, None, -6, 9, 10)),
    ]
    assert_rows(find_exact_duplicates(documents(spark, rows)), expected)


def test_tables_without_duplicates(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])
    renamed_df = report_frame(
        spark, [("x", "a"), ("y", "b")], "`my.id` string, body string"
    )
    result_df = find_exact_duplicates(renamed_df, id_col="my.id", text_col="body")
    assert_rows(result_df, [("x", "x", 1, True), ("y", "y", 1, True)])


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, jobs_sql.EXACT_DUPLICATE_GROUPS)
    result_df = jobs.exact_duplicate_groups(spark, corpus_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
