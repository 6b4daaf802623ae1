"""Test importance resampling against a pure-Python reference that scores and sorts documents."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tableferry.llm import jobs, jobs_sql
from tableferry.llm.resampling import (
    HashedNgrams,
    top_n_condition,
    fit_importance_model,
    resample,
)
from tableferry.runtime import report_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    run_duckdb_query,
    generate_text,
    sha256,
)
from tests.support import assert_rows, get_physical_plan


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def features(text, ngrams):
    words = tokenize_words(text)
    return [
        zlib.crc32(" ".join(words[start : start + length]).encode()) % ngrams.buckets
        for length in range(1, ngrams.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_resample(rows, target_rows, ngrams, percent, min_words):
    source_counts, target_counts = (
        Counter(b for _, text in dataset for b in features(text, ngrams))
        for dataset in (rows, target_rows)
    )
    source_total = source_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored, eligible = [], []
    for index, (doc_id, text) in enumerate(rows):
        buckets = features(text, ngrams)
        uniform = (
            int(sha256(f"2024:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, buckets))
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append((doc_id, len(buckets), weight, score))
        if len(tokenize_words(text)) >= min_words:
            eligible.append((-score, doc_id is not None, doc_id or 0, index))
    selected = sorted(eligible)[: percent * len(eligible) // 100]
    ranks = {index: rank for rank, (*_, index) in enumerate(selected, 1)}
    return [(*row, ranks.get(index)) for index, row in enumerate(scored)]


def assert_resample_matches_reference(
    spark, rows, target_rows, ngrams, percent, min_words
):
    docs = documents(spark, rows)
    model = fit_importance_model(docs, documents(spark, target_rows), grams=ngrams)
    result = resample(docs, model, percent, min_words)
    assert_rows(
        result, reference_resample(rows, target_rows, ngrams, percent, min_words)
    )
    return result


def test_selects_documents_similar_to_target(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, n % 9) + " Prime numbers" * 3 * (n % 5 == 0))
        for n in range(500)
    ]
    target_rows = [
        (n, "prime numbers, " * 3 + generate_text(rng, 2)) for n in range(200)
    ]
    result = assert_resample_matches_reference(
        spark, rows, target_rows, HashedNgrams(3, 5000), 20, 5
    )
    assert {row.doc_id % 5 for row in result.filter("rank IS NOT NULL").collect()} == {
        0
    }


@pytest.mark.parametrize("wanted", [0, 1, 77, 150, 299, 300])
def test_top_n_cutoff_is_exact_with_ties_and_extreme_values(spark, wanted):
    rng = random.Random(2)
    extremes = [-(2**63), -1, 0, 2**63 - 1]
    rows = [(rng.choice([-5, 10**12]), rng.choice(extremes), n) for n in range(300)]
    df = report_frame(spark, rows, "a bigint, b bigint, c int")
    is_top_n = top_n_condition(df, [col(name) for name in "abc"], wanted)
    assert_rows(df.filter(is_top_n), sorted(rows)[:wanted])


def test_ranks_span_range_partitions_and_cutoff_splits_duplicates(spark):
    rows = [(7, "one text")] * 200 + [(n, "one text") for n in range(100)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_resample_matches_reference(spark, rows, rows[:1], HashedNgrams(), 50, 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("percent", [0, 60, 100])
def test_handles_edge_case_rows(spark, percent):
    rows = EDGE_CASE_ROWS if percent == 60 else EDGE_CASE_ROWS[:-1]
    assert_resample_matches_reference(
        spark, rows, EDGE_CASE_ROWS[:6], HashedNgrams(2, 97), percent, 0
    )


def test_handles_empty_source_or_target(spark):
    assert_resample_matches_reference(
        spark, [], [(1, "a target")], HashedNgrams(), 10, 0
    )
    assert_resample_matches_reference(
        spark, [(1, "no target"), (2, "none")], [], HashedNgrams(), 50, 0
    )


def test_rejects_invalid_settings(spark):
    docs = documents(spark, [])
    model = fit_importance_model(docs, docs)
    for settings in ({"percent": 101}, {"id_col": "text"}):
        with pytest.raises(ValueError):
            resample(docs, model, **settings)
    with pytest.raises(ValueError):
        HashedNgrams(buckets=0)


def test_job_matches_reference_sql(spark, corpus_dir):
    result = jobs.benchmark_like_sample(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert_rows(result, run_duckdb_query(corpus_dir, jobs_sql.BENCHMARK_LIKE_SAMPLE))
