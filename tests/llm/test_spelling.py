"""Test spelling variants from the pivotal similarity join against a brute-force pairwise search."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tableferry.llm import jobs, jobs_sql, spelling
from tableferry.llm.spelling import group_spelling_variants, extract_words
from tableferry.runtime import report_frame
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, documents, run_duckdb_query
from tests.support import assert_rows


def is_one_edit_apart(shorter, longer):
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def reference_spelling_variants(texts, min_length=6, min_count=5, pattern="[a-zÀ-ÿ]+"):
    all_counts = Counter(
        word for text in texts for word in re.findall(pattern, ascii_lower(text))
    )
    counts = {
        w: count
        for w, count in all_counts.items()
        if len(w) >= min_length and count >= min_count
    }
    neighbours = {word: [] for word in counts}
    preferred_forms = {}
    for shorter, longer in combinations(sorted(counts, key=len), 2):
        if len(longer) - len(shorter) < 2 and is_one_edit_apart(shorter, longer):
            neighbours[shorter].append(longer)
            neighbours[longer].append(shorter)
    for word, variants in neighbours.items():
        if candidates := [
            variant for variant in variants if counts[variant] >= 5 * counts[word]
        ]:
            preferred_forms[word] = min(
                candidates, key=lambda variant: (-counts[variant], variant)
            )
    for word in counts:
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        yield word, form, root, counts[word], len(neighbours[word]), counts.get(form)


def make_rows_from_word_counts(counts):
    return [
        (doc_id, f"{word}, " * count)
        for doc_id, (word, count) in enumerate(counts.items())
    ]


def test_selects_forms_by_frequency_and_resolves_chains_to_root(spark):
    counts = {
        "Colour": 625,
        "colours": 125,
        "coloürs": 25,
        "coloürsx": 5,
        "coloud": 126,
    }
    counts |= {
        "tiered": 5,
        "tiéred": 25,
        "tizred": 25,
        "ÀLONELY": 5,
        "seldom": 4,
        "short": 9,
    }
    expected = [
        ("colour", None, "colour", 625, 2, None),
        ("colours", "colour", "colour", 125, 2, 625),
        ("coloürs", "colours", "colour", 25, 2, 125),
        ("coloürsx", "coloürs", "colour", 5, 1, 25),
        ("coloud", None, "coloud", 126, 1, None),
        ("tiered", "tizred", "tizred", 5, 2, 25),
        ("tiéred", None, "tiéred", 25, 2, None),
        ("tizred", None, "tizred", 25, 2, None),
        ("Àlonely", None, "Àlonely", 5, 0, None),
    ]
    assert_rows(
        group_spelling_variants(
            extract_words(documents(spark, make_rows_from_word_counts(counts)))
        ),
        expected,
    )


def test_finds_all_neighbours_of_words_with_repeated_bigrams(spark, nothing_is_small):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for size in range(4, 10)
        for letters in product("aé", repeat=size)
    ]
    words += ["".join(rng.choices("abcÿ", k=rng.randrange(4, 8))) for _ in range(900)]
    rows = make_rows_from_word_counts(
        {word: rng.choice([1, 1, 5, 25]) for word in words}
    )
    result = group_spelling_variants(
        extract_words(documents(spark, rows)), min_length=4, min_count=1
    )
    assert_rows(result, reference_spelling_variants((text for _, text in rows), 4, 1))


def test_handles_non_latin_characters(spark):
    rng = random.Random(2)
    rows = make_rows_from_word_counts(
        {"".join(rng.choices("日本語😀я", k=4 + n % 2)): 1 + n % 6 for n in range(400)}
    )
    words = extract_words(documents(spark, rows), pattern="[^, ]+")
    result = group_spelling_variants(words, min_length=4, min_count=1)
    assert_rows(
        result, reference_spelling_variants((text for _, text in rows), 4, 1, "[^, ]+")
    )


def test_pivots_are_minimum_weight_disjoint_bigrams():
    rng = np.random.default_rng(3)
    positions = np.array([rng.permutation(5)[:3] for _ in range(300)])
    weights = rng.integers(1, 9, positions.shape)
    pivots = spelling.choose_pivots(positions, weights)
    for offsets, costs, pivot_mask in zip(positions, weights, pivots):
        disjoint_pairs = [
            (a, b)
            for a, b in combinations(range(3), 2)
            if abs(offsets[a] - offsets[b]) > 1
        ]
        assert tuple(np.flatnonzero(pivot_mask)) in disjoint_pairs
        assert costs[pivot_mask].sum() == min(
            costs[a] + costs[b] for a, b in disjoint_pairs
        )


def test_prunes_candidate_pairs_that_only_share_bigrams(spark, folder):
    rng = random.Random(4)
    words = {"".join(rng.choices("abcdefghijkl", k=10)) for _ in range(20_000)}
    vocabulary = report_frame(
        spark, ((word, 1) for word in words), "word string, n bigint"
    )
    assert spelling.find_candidate_pairs(vocabulary, folder).count() < len(words) / 4


def test_handles_edge_case_rows(spark):
    long_word = "".join(random.Random(5).choices("abcdé", k=9000))
    rows = [
        *EDGE_CASE_ROWS,
        (8, f"{long_word} " * 5 + long_word[:4000] + long_word[4001:]),
    ]
    result = group_spelling_variants(
        extract_words(documents(spark, rows)), min_length=4, min_count=1
    )
    assert_rows(result, reference_spelling_variants((text for _, text in rows), 4, 1))


def test_returns_no_rows_for_null_words_or_empty_input(spark):
    null_words = report_frame(spark, [(None, 1)] * 9, "term string, n int")
    assert_rows(group_spelling_variants(null_words, word_col="term"), [])
    assert_rows(group_spelling_variants(extract_words(documents(spark, []))), [])


@pytest.mark.parametrize("setting", [{"min_length": 3}, {"min_ratio": 1}])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        group_spelling_variants(extract_words(documents(spark, [])), **setting)


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, jobs_sql.SPELLING_VARIANTS)
    assert_rows(jobs.spelling_variants(spark, corpus_dir), expected)
