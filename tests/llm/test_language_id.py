"""Test naive Bayes over hashed n-grams for accuracy and against a reference implementation."""

import math
from collections import Counter

import pytest

from tableferry.llm import jobs
from tableferry.llm.language_id import (
    CharacterNgrams,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, assign_fold
from tests.support import assert_rows, get_physical_plan

TRAINING_ROWS = [
    (1, "The weather is fine and the children are outside", "en"),
    (2, "They thought that it would rain", "en"),
    (3, "Das Wetter ist schön und die Kinder sind draußen", "de"),
    (4, "Погода хорошая и дети гуляют", "ru"),
    (5, None, "ru"),
    (6, "ceci ne compte pas", None),
]


def fit_profiles(spark, rows, **options):
    return fit_language_profiles(documents(spark, rows, "lang string"), **options)


def extract_char_ngrams(text):
    padded = f" {(text or '').lower()} "
    return [
        padded[pos : pos + n] for n in range(1, 5) for pos in range(len(padded) - n + 1)
    ]


@pytest.mark.parametrize("block_characters", [3, 1000])
def test_probabilities_match_reference_naive_bayes(
    spark, monkeypatch, block_characters
):
    monkeypatch.setattr(
        "tableferry.llm.language_id._BLOCK_CHARACTERS", block_characters
    )
    ngrams = CharacterNgrams(bits=20)
    texts = ["the", "schön", "ДЕТИ", "x", "ist it", "an und"]
    profiles = fit_profiles(spark, TRAINING_ROWS, grams=ngrams)
    predictions_df = identify_languages(documents(spark, enumerate(texts)), profiles)
    for doc_id, *actual in predictions_df.collect():
        joint_scores = {}
        for language in ("de", "en", "ru"):
            language_texts = [
                text for _, text, label in TRAINING_ROWS if label == language
            ]
            counts = Counter(
                ngram for text in language_texts for ngram in extract_char_ngrams(text)
            )
            total = counts.total() + 0.1 * ngrams.buckets
            likelihoods = (
                (counts[ngram] + 0.1) / total
                for ngram in extract_char_ngrams(texts[doc_id])
            )
            joint_scores[language] = len(language_texts) * math.prod(likelihoods)
        best_language = max(joint_scores, key=joint_scores.get)
        assert actual == [
            best_language,
            pytest.approx(joint_scores[best_language] / sum(joint_scores.values())),
        ]


def test_edge_case_rows_and_ties(spark):
    identical_profiles = fit_profiles(
        spark, [(None, "same text", "b"), (None, "same text", "a")]
    )
    rows = [*EDGE_CASE_ROWS, (8, "12 + 3 = 15 😀")]
    expected = [
        (doc_id, *(("a", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0.0)))
        for doc_id, text in rows
    ]
    assert_rows(
        identify_languages(documents(spark, rows), identical_profiles), expected
    )


def test_empty_tables(spark):
    profiles = fit_profiles(spark, [])
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), profiles), [(1, "und", 0.0)]
    )
    assert_rows(identify_languages(documents(spark, []), profiles), [])


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="over 2 values"):
        fit_profiles(spark, TRAINING_ROWS, grams=CharacterNgrams(bits=23))


def test_job_is_accurate_on_held_out_fold(spark, corpus_dir):
    predictions_df = jobs.predicted_languages(spark, corpus_dir)
    plan = get_physical_plan(predictions_df)
    assert "Exchange" not in plan and plan.count("over_slices") == 1
    rows = predictions_df.join(
        jobs.read_table(spark, corpus_dir).drop("text"), "doc_id"
    ).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) > 0.97 * len(is_correct)
