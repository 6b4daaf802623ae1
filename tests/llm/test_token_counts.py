"""Test that token counts summed over pre-tokens match the length of the full-text encoding."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tableferry.llm import jobs
from tableferry.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_rows

FRAGMENTS = [
    *"ab   \n\r\t▁▁12.,=é日本😀\0\x01\x02\xa0ﬁ́",
    *(
        "<s>",
        "</s>",
        "<unk>",
        "<0x0A>",
        " the",
        "ing",
        "привет",
        " " * 19,
        "-" * 40,
        "na" * 30,
    ),
]


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return str(tokenizer_dir / jobs.PIECE_TOKENIZER)


def reference_token_counts(model_path, rows):
    encode = SentencePieceProcessor(model_file=model_path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("max_broadcast_terms", [0, 40, 100_000])
def test_counts_are_independent_of_broadcast_threshold(
    spark, model_path, max_broadcast_terms
):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(14)))) for n in range(4000)
    ]
    docs = documents(spark, rows)
    counts = count_tokens(docs, model_path, max_broadcast_terms=max_broadcast_terms)
    assert_rows(counts, reference_token_counts(model_path, rows))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "null", "none"]
)
def test_counts_each_row_independently(spark, model_path, rows):
    counts = count_tokens(documents(spark, rows), model_path, max_broadcast_terms=500)
    assert_rows(counts, reference_token_counts(model_path, rows))


def test_job_flags_documents_over_token_limit(spark, model_path, corpus_dir, corpus):
    expected = [
        (*row, row[2] > 4096)
        for row in reference_token_counts(model_path, corpus.items())
    ]
    assert any(row[3] for row in expected)
    assert_rows(jobs.token_counts(spark, corpus_dir), expected)
