"""Test the prefix-filtered join against a brute-force n-gram search."""

import random
import re
from collections import defaultdict

import pytest

from tableferry.llm import decontamination, jobs, jobs_sql
from tableferry.runtime import report_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    ascii_lower,
    documents,
    run_duckdb_query,
    generate_text,
)
from tests.support import assert_rows


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_overlap(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for pos in range(max(len(words) - 12, bool(words))):
            ngram_index[words[pos : pos + 13]].add(item_id)
    for doc_id, text in rows:
        words, matched_positions, matched_item_ids = tokenize_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for pos in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[pos : pos + length]):
                    matched_positions.update(range(pos, pos + length))
                    matched_item_ids |= item_ids - {None}
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), sorted(matched_item_ids), contaminated


def run_overlap_search(spark, rows, items, **options):
    benchmark_df = report_frame(spark, items, "item_id bigint, text string")
    return decontamination.find_benchmark_overlap(
        documents(spark, rows),
        benchmark_df.selectExpr("*", "1 AS doc_id", "2 AS window"),
        **options,
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = generate_text(random.Random(1), 20).split()
    excerpt = ", ".join(item_words[3:16]).replace("ka", "KA")
    rows = [
        (1, "x " * 247 + excerpt),
        (2, "x " * 248 + excerpt),
        (3, " ".join(item_words[:12])),
    ]
    expected = [
        (1, 260, 13, [(247, 260)], [9], True),
        (2, 261, 13, [(248, 261)], [9], False),
        (3, 12, 0, [], [], False),
    ]
    assert_rows(run_overlap_search(spark, rows, [(9, " ".join(item_words))]), expected)


@pytest.mark.parametrize("shingle_words, filter_bits", [(5, 28), (2, 3)])
def test_matches_reference_on_repetitive_texts_and_varied_item_lengths(
    spark, monkeypatch, nothing_is_small, shingle_words, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(2)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "é", "7"], [12, 6, 1, 1], k=num_words))

    items = [
        (1, "é é"),
        (2, "7 b 7"),
        (3, "rare"),
        *((n, generate_repetitive_text(n)) for n in range(6, 24)),
    ]
    excerpts = [text for _, text in items] + [""] * 10
    rows = [
        (
            n,
            f"{generate_repetitive_text(n % 20)} {rng.choice(excerpts)} {generate_repetitive_text(n % 7)}",
        )
        for n in range(200)
    ]
    assert_rows(
        run_overlap_search(spark, rows, items, shingle_words=shingle_words),
        reference_overlap(rows, items),
    )


def test_edge_case_rows_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "very same"),
        (3, "very same"),
        (10, "VERY, same"),
    ]
    items += [
        (None, "without an id"),
        (4, "two texts"),
        (4, "one id"),
        (5, VERY_LONG_TEXT[-9000:]),
    ]
    assert_rows(
        run_overlap_search(spark, EDGE_CASE_ROWS, items),
        reference_overlap(EDGE_CASE_ROWS, items),
    )


def test_empty_tables(spark):
    assert_rows(run_overlap_search(spark, [(1, "a b")], []), [(1, 2, 0, [], [], False)])
    assert_rows(run_overlap_search(spark, [], [(1, "a b")]), [])


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(small_dir, jobs_sql.BENCHMARK_OVERLAP)
    result_df = jobs.benchmark_overlap(spark, small_dir)
    assert result_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_rows(result_df, expected)
