"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import random
import struct

import pytest
from tokenizers import Tokenizer

from tableferry.llm import byte_pairs, jobs
from tableferry.runtime import report_frame
from tests.llm.support import EDGE_CASE_ROWS, documents, sha256
from tests.support import assert_rows, get_physical_plan

FRAGMENTS = [
    *"aab  \n\n\t''stdm1.!é日😀\0\x1c\x85\xa0　́²Ⅷ՘\U00011de0",
    *(
        "ll",
        "re",
        "ve",
        "'S",
        "\r\n",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        " the",
        "aaaa",
        "====",
    ),
]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return byte_pairs.load_model(tokenizer_dir / jobs.BYTE_PAIR_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / jobs.BYTE_PAIR_TOKENIZER))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_matches_reference_on_edge_case_texts(spark, model, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)]
    texts += ["a" * 10_001, " " * 999, "".join(rng.choices("etaoinshr", k=20_000))]
    texts += [
        "".join(f"a{chr(code_point)}1" for code_point in range(0xE000, 0x32000, 7))
    ]
    encoded_df = byte_pairs.encode(documents(spark, enumerate(texts)), model)
    assert_rows(
        encoded_df,
        [
            (doc_id, encode_token_ids(library, text))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, model, packed):
    encoded_df = byte_pairs.encode(
        documents(spark, EDGE_CASE_ROWS), model, packed=packed
    )
    decoded_df = byte_pairs.decode(encoded_df, model).drop("token_ids")
    assert_rows(decoded_df, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_decode_matches_reference_on_arbitrary_ids(spark, model, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(6)) for _ in range(900)
    ]
    df = report_frame(
        spark, zip([*id_lists, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows(
        byte_pairs.decode(df, model).select("decoded"), zip([*expected, "", "a"])
    )


def test_encodes_invalid_utf8_as_replacement_characters(spark, model, library):
    # Deliberately invalid UTF-8.
    df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert_rows(byte_pairs.encode(df, model), [(1, encode_token_ids(library, "a�b"))])


def test_empty_input_returns_no_rows(spark, model):
    assert (
        byte_pairs.decode(
            byte_pairs.encode(documents(spark, []), model), model
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        byte_pairs.load_model(tokenizer_dir / "word_bpe_49k.json")


def test_job_computes_digests_without_shuffle(spark, corpus_dir, corpus, library):
    result_df = jobs.token_round_trip(spark, corpus_dir)
    plan = get_physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("over_slices") == 1
    encoded = {
        doc_id: encode_token_ids(library, text) for doc_id, text in corpus.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(corpus[doc_id]),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows(result_df, expected)
