"""Test suffix tree language model scores against a recursive reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tableferry.llm import jobs, suffix_tree
from tableferry.llm.suffix_tree import fit_language_model, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    tokenize_on_whitespace,
    documents,
    assign_fold,
)

END = ""


class ReferenceModel:
    def __init__(self, texts, min_count=5):
        self.counts = Counter()
        for text in texts:
            tokens = (END, *tokenize_on_whitespace(text), END)
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tokens[start:end] for start in range(max(0, end - 4), end)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)
        self.successors = defaultdict(list)
        for ngram, count in self.counts.items():
            if count >= min_count and len(ngram) > 1:
                self.successors[ngram[:-1]].append(ngram[-1])
        divergent_contexts = [
            context for context in list(self.successors) if self.diverges(context)
        ]
        self.kept = {
            context[start:]
            for context in divergent_contexts
            for start in range(len(context))
        }
        self.back_off = cache(self.back_off)

    def observed(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / (self.total + self.distinct + 1)
        return self.counts[*context, token] / self.counts[context]

    def diverges(self, context):
        tokens = self.successors[context]
        context_probs, suffix_probs = (
            [self.observed(c, t) for t in tokens] for c in (context, context[1:])
        )
        prob_pairs = zip(
            [*context_probs, 1 - sum(context_probs)],
            [*suffix_probs, 1 - sum(suffix_probs)],
        )
        kl_divergence = sum(p * math.log(p / q) for p, q in prob_pairs if p > 1e-12)
        return (
            self.counts[context] * kl_divergence
            > len(tokens) * math.log(self.total + 1) / 2
        )

    def probability(self, context, token):
        if not context:
            return self.observed(context, token)
        if context not in self.kept:
            return self.probability(context[1:], token)
        if token in self.successors[context]:
            return (self.counts[*context, token] - 0.75) / self.counts[context]
        return self.back_off(context) * self.probability(context[1:], token)

    def back_off(self, context):
        tokens = self.successors[context]
        context_mass, suffix_mass = (
            sum(self.probability(c, t) for t in tokens) for c in (context, context[1:])
        )
        return (1 - context_mass) / (1 - suffix_mass)

    def scores(self, text):
        tokens = (END, *tokenize_on_whitespace(text), END)
        transitions = [
            (tokens[max(0, i - 3) : i], tokens[i]) for i in range(1, len(tokens))
        ]
        return (
            len(transitions),
            sum((token,) in self.counts for _, token in transitions),
            math.fsum(
                math.log10(self.probability((), token)) for _, token in transitions
            ),
            math.fsum(
                math.log10(self.probability(*transition)) for transition in transitions
            ),
        )


def assert_scores(result, expected):
    def sort_rows(rows):
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1]))

    assert sort_rows(result.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def generate_sentences(rng, count):
    """Generate texts in which the word after "saw the" depends on the word before that phrase."""
    phrases = ["Cats saw the mouse", "dogs saw the cat", "and", "so", "x" * 50, "the"]
    return [" ".join(rng.choices(phrases, k=rng.randrange(6))) for _ in range(count)]


def test_long_contexts_predict_held_out_texts(spark):
    rng = random.Random(1)
    train_texts = generate_sentences(rng, 500)
    held_out_texts = [
        "cats saw the mouse",
        "cats saw the cat",
        "new",
        *generate_sentences(rng, 50),
    ]
    rows = list(enumerate(held_out_texts))
    model = fit_language_model(documents(spark, enumerate(train_texts)))
    reference = ReferenceModel(train_texts)
    result = score_texts(documents(spark, rows), model, max_broadcast_terms=3)
    assert_scores(result, [(doc_id, *reference.scores(text)) for doc_id, text in rows])

    assert ("cats", "saw", "the") in reference.kept and (
        "and",
        "cats",
        "saw",
    ) not in reference.kept
    likely, unlikely = result.filter("doc_id < 2").orderBy("doc_id").collect()
    assert likely.score > likely.base_score + 2 and likely.score > unlikely.score + 2
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1]
    for context in reference.kept:
        total = sum(
            reference.probability(context, token) for token in [*vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_fits_and_scores_edge_case_rows_individually(spark):
    train_rows = EDGE_CASE_ROWS[:-1]
    model = fit_language_model(documents(spark, train_rows), min_count=2)
    reference = ReferenceModel([text for _, text in train_rows], min_count=2)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_scores(score_texts(documents(spark, EDGE_CASE_ROWS), model), expected)


def test_handles_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert_scores(score_texts(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0, 0)])
    assert_scores(score_texts(documents(spark, []), model), [])


def test_rejects_out_of_range_discount(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        fit_language_model(documents(spark, []), discount=1)


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    phrase = "seldom seen words"
    model = fit_language_model(
        documents(spark, enumerate(["a " * 100_000] * 60 + [phrase] * 5))
    )
    (row,) = score_texts(documents(spark, [(1, phrase)]), model).collect()
    assert row.score == pytest.approx(math.log10(4.25 / 65 * (4.25 / 5) ** 3))


def test_shuffle_joins_and_saturated_filter_do_not_change_scores(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(suffix_tree, "MAX_FILTER_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_RANGE", 100)
    texts = generate_sentences(random.Random(2), 300)
    docs = documents(spark, enumerate(texts))
    reference = ReferenceModel(texts)
    result = score_texts(docs, fit_language_model(docs), max_broadcast_terms=0)
    assert_scores(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )


def test_small_model_scores_larger_corpus_across_partitions_and_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "MAX_BROADCAST_TERMS", 2)
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_RANGE", 40)
    rng = random.Random(3)
    train_texts = generate_sentences(rng, 120)
    texts = generate_sentences(rng, 500)
    model = fit_language_model(documents(spark, enumerate(train_texts)))
    reference = ReferenceModel(train_texts)
    result = score_texts(documents(spark, enumerate(texts)), model, waves=2)
    assert_scores(
        result, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )


def test_job_trains_on_six_of_seven_folds(spark, corpus_dir, corpus):
    reference = ReferenceModel(
        text for doc_id, text in corpus.items() if assign_fold(doc_id, 7) != 2
    )
    scores = {doc_id: reference.scores(text) for doc_id, text in corpus.items()}
    expected = [
        (i, assign_fold(i, 7) == 2, *s[:2], reference.total, *s[2:])
        for i, s in scores.items()
    ]
    assert_scores(jobs.language_model_scores(spark, corpus_dir), expected)
    assert sum(row[-1] - row[-2] for row in expected if row[1]) > 0
