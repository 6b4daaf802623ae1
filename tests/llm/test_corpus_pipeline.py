"""Test that each pipeline stage drops exactly the expected rows. All texts are synthetic."""

import random
import re
from pathlib import Path

import pytest

import corpus_pipeline
from tableferry.llm import jobs
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, sha256
from tests.llm.test_decontamination import reference_overlap
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_rows

DISTINCT_ROWS = list(dict.fromkeys(EDGE_CASE_ROWS))


def assert_stage_output(spark, stage, rows, data_dir, expected):
    input_df = documents(spark, rows)
    result_df = stage(spark, input_df, data_dir)
    assert result_df.dtypes == input_df.dtypes
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_drops_toxic_documents(spark, corpus_dir):
    toxic_text = "You stupid, pathetic idiot. What a worthless moron and loser."
    rows = [*EDGE_CASE_ROWS, (5, toxic_text), (None, toxic_text)]
    assert_stage_output(
        spark, corpus_pipeline.drop_toxic, rows, corpus_dir, EDGE_CASE_ROWS
    )


def test_exact_dedup_keeps_largest_id(spark, corpus_dir):
    rows = [*EDGE_CASE_ROWS, (0, "One id,"), (9, "but two texts.")]
    dropped_rows = [(1, None), (None, None), (5, "but two texts.")]
    expected = [row for row in DISTINCT_ROWS if row not in dropped_rows] + rows[-1:]
    assert_stage_output(
        spark, corpus_pipeline.drop_exact_duplicates, rows, corpus_dir, expected
    )


def test_near_dedup_keeps_one_document_per_group(spark, corpus_dir):
    text = generate_text(random.Random(1), 3000)
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{text} more"),
        (10, text.replace(" ", "\n")),
        (8, text),
    ]
    expected = [row for row in DISTINCT_ROWS if row[0] not in (1, 2, 3)] + rows[-1:]
    assert_stage_output(
        spark, corpus_pipeline.drop_near_duplicates, rows, corpus_dir, expected
    )


def test_drops_only_documents_reaching_contamination_threshold(spark, corpus_dir):
    benchmark_text = jobs.read_table(spark, corpus_dir, "benchmark").first().text
    expected = [
        *EDGE_CASE_ROWS,
        (8, f"{benchmark_text} {generate_text(random.Random(2), 5000)}"),
    ]
    rows = [*expected, (5, benchmark_text), (None, f"As they say: {benchmark_text}")]
    assert_stage_output(
        spark, corpus_pipeline.drop_contaminated, rows, corpus_dir, expected
    )


def test_every_row_is_tokenized(spark, corpus_dir):
    tokens_df = corpus_pipeline.tokenize(
        spark, documents(spark, EDGE_CASE_ROWS), corpus_dir
    )
    result_df = tokens_df.selectExpr(
        "doc_id", "decoded_sha256", "length(token_ids) = 4 * n_tokens"
    )
    assert_rows(
        result_df,
        [(doc_id, sha256(text or ""), True) for doc_id, text in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == []


def get_rss_bytes():
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


def test_stage_releases_previously_freed_memory_to_os(spark, small_dir):
    blocks = [b"x" * 50_000 for _ in range(4000)]
    # The remaining blocks fragment the heap, so the C allocator cannot trim it automatically.
    blocks[:] = blocks[::100]
    rss_before = get_rss_bytes()
    corpus_pipeline.tokenize(spark, documents(spark, []), small_dir)
    assert get_rss_bytes() < rss_before - 100_000_000


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, corpus, tmp_path):
    longest_texts = sorted(corpus.values(), key=len)[-20:]
    corpus = corpus | {
        10_000 + index: f"{text} more" for index, text in enumerate(longest_texts)
    }
    documents(spark, corpus.items()).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{corpus_dir}/{name}")
    corpus_dir = str(tmp_path)

    non_toxic_rows = (
        jobs.toxicity_scores(spark, corpus_dir).filter("predicted = 0").collect()
    )
    max_id_by_text = {
        corpus[doc_id]: doc_id
        for doc_id in sorted(row.doc_id for row in non_toxic_rows)
    }
    groups = reference_duplicate_groups(
        (doc_id, text) for text, doc_id in max_id_by_text.items()
    )
    deduped_rows = [
        (doc_id, corpus[doc_id]) for doc_id, _, min_id in groups if doc_id == min_id
    ]
    items = jobs.read_table(spark, corpus_dir, "benchmark").collect()
    expected_ids = [
        row[0] for row in reference_overlap(deduped_rows, items) if not row[-1]
    ]
    assert (
        len(corpus)
        > len(non_toxic_rows)
        > len(max_id_by_text)
        > len(deduped_rows)
        > len(expected_ids)
    )

    result_df = corpus_pipeline.run(spark, corpus_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows(
        result_df, [(doc_id, sha256(corpus[doc_id])) for doc_id in expected_ids]
    )
