"""Test the factorization machine's held-out accuracy. All insults and groups are fictional."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import jobs, toxicity
from tableferry.llm.toxicity import (
    FeatureSpace,
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tableferry.runtime import report_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    assign_fold,
    generate_text,
)
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def remarks(spark):
    """Return documents where each slur is toxic for only one group, so no word alone is predictive."""
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        slur, group = rng.randrange(2), rng.randrange(2)
        text = f"{['Zorbs', 'Quexes'][group]} {generate_text(rng, 6)} {['wimply', 'jaxed'][slur]}"
        rows.append((doc_id, text, int(slur == group)))
    return documents(spark, rows, "toxic int")


def held_out_accuracy(labelled_docs, config):
    model = fit_toxicity_model(
        labelled_docs, labelled_docs.filter("doc_id < 1000"), training=config
    )
    scores = score_toxicity(labelled_docs, model).filter("doc_id >= 1000")
    labelled_scores = scores.join(labelled_docs.select("doc_id", "toxic"), "doc_id")
    return labelled_scores.selectExpr("avg(int(predicted = toxic))").first()[0]


@pytest.fixture
def random_model() -> ToxicityModel:
    rng = np.random.default_rng(1)
    features = FeatureSpace(np.array([-1, 0]), 5, 11)
    shapes = 1, features.width, (3, features.width)
    return ToxicityModel(features, *(rng.normal(0, 0.2, shape) for shape in shapes))


TEXTS = pa.array(
    ["", "Snarfing zorbs, snarfing quexes", generate_text(random.Random(5), 4)]
)


def test_probabilities_match_explicit_pairwise_sum(random_model):
    inputs = random_model.features.inputs(TEXTS)
    vectors = random_model.factors.T
    for probability, (start, end) in zip(
        random_model.probabilities(inputs)[0], pairwise(inputs.offsets)
    ):
        entries = list(zip(inputs.columns[start:end], inputs.values[start:end]))
        logit = random_model.bias[0] + sum(
            random_model.weights[i] * value for i, value in entries
        )
        logit += sum(
            vectors[i] @ vectors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences(random_model):
    inputs = random_model.features.inputs(TEXTS)
    labels = np.array([0, 1, 0])

    def compute_perturbed_loss(params, index, delta):
        params[index] += delta
        probabilities, _ = random_model.probabilities(inputs)
        params[index] -= delta
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    param_arrays = random_model.bias, random_model.weights, *random_model.factors
    for params, gradients in zip(
        param_arrays, random_model.gradients(inputs, labels, len(labels))
    ):
        for index, gradient in enumerate(gradients):
            loss_diff = compute_perturbed_loss(
                params, index, 1e-6
            ) - compute_perturbed_loss(params, index, -1e-6)
            assert gradient == pytest.approx(loss_diff / 2e-6, abs=1e-5)


def test_counts_do_not_saturate():
    inputs = FeatureSpace(np.array([-1]), 5, 11).inputs(pa.array(["ox " * 70_000]))
    assert inputs.values[0] == pytest.approx(np.log(70_001))


def test_training_uses_examples_equally_regardless_of_chunk_size(remarks, monkeypatch):
    config = TrainingConfig(max_examples=300, steps=4)
    chunks = []
    original_unpack = toxicity.SparseRows.unpack
    baseline_model = fit_toxicity_model(remarks, remarks, training=config)
    monkeypatch.setattr(toxicity, "PART_BYTES", 30_000)
    monkeypatch.setattr(
        toxicity.SparseRows, "unpack", lambda r: chunks.append(r) or original_unpack(r)
    )
    chunked_model = fit_toxicity_model(remarks, remarks, training=config)
    usage_counts = Counter(bytes(row) for rows in chunks for row in rows)
    assert (
        list(usage_counts.values()) == [5] * 300
        and max(sum(map(len, rows)) for rows in chunks) < 30_000
    )
    assert np.allclose(baseline_model.weights, chunked_model.weights, atol=1e-4)


def test_examples_are_fetched_once_for_all_epochs(remarks, monkeypatch):
    fetched_rows = []
    original_to_local_iterator = type(remarks).toLocalIterator

    def record_fetched_rows(df):
        for row in original_to_local_iterator(df):
            fetched_rows.append(row)
            yield row

    monkeypatch.setattr(toxicity, "PART_BYTES", 30_000)
    monkeypatch.setattr(type(remarks), "toLocalIterator", record_fetched_rows)
    fit_toxicity_model(
        remarks, remarks, training=TrainingConfig(max_examples=300, steps=4)
    )
    assert len(fetched_rows) == 300


def test_tied_labels_count_as_toxic(spark):
    docs = documents(
        spark, [(1, "labelled twice"), (2, "copied"), (3, "copied"), (4, "harmless")]
    )
    labels = report_frame(
        spark, [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0)], LABELS_SCHEMA
    )
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, labels, training=TrainingConfig(steps=100))
    )
    assert sorted(row.doc_id for row in scored.collect() if row.predicted) == [1, 2, 3]


def test_pairwise_interactions_outperform_linear_model(remarks):
    assert held_out_accuracy(remarks, TrainingConfig()) > 0.97
    assert held_out_accuracy(remarks, TrainingConfig(factors=0)) < 0.65


def test_learns_interaction_with_infrequent_group_term(spark):
    """Each group term appears in 10% of the texts, while 600 other terms each appear in 20%."""
    rng, rows = random.Random(4), []
    common_text = " ".join(f"{n:03}" for n in range(300))
    for doc_id in range(1200):
        slur, group = rng.randrange(2), rng.randrange(8)
        text = f"{group}zorbs {['wimply', 'jaxed'][slur]}"
        rows.append(
            (doc_id, text, int(slur == group % 2))
            if doc_id % 5
            else (doc_id, common_text, 0)
        )
    rows = [
        (doc_id, f"{text} {generate_text(rng, 2)}", toxic)
        for doc_id, text, toxic in rows
    ]
    assert (
        held_out_accuracy(documents(spark, rows, "toxic int"), TrainingConfig()) > 0.97
    )


def test_bounded_sample_is_independent_of_row_order(remarks):
    config = TrainingConfig(max_examples=100, steps=20)
    model, reordered_model = (
        fit_toxicity_model(df, df, training=config)
        for df in (remarks, remarks.orderBy("text"))
    )
    assert np.array_equal(model.features.cues, reordered_model.features.cues)
    assert np.allclose(model.weights, reordered_model.weights) and np.allclose(
        model.factors, reordered_model.factors
    )


@pytest.mark.parametrize("exact", [True, False])
def test_duplicates_of_long_toxic_text_do_not_displace_insult_features(spark, exact):
    rng = random.Random(3)
    labels = [int(n % 4 == 0) for n in range(400)]
    rows = [
        (n, generate_text(rng, 9) + " Snarfing snarfers!" * label, label)
        for n, label in enumerate(labels)
    ]
    long_text = " ".join(f"w{n}x" for n in range(3000))
    rows += [
        (n, long_text if exact else f"{long_text} {n}", 1) for n in range(1000, 1300)
    ]
    labelled_docs = documents(spark, rows, "toxic int")
    model = fit_toxicity_model(labelled_docs, labelled_docs)
    held_out_rows = [
        (n, generate_text(rng, 9) + " snarfing snarfers" * (n % 2)) for n in range(40)
    ]
    scored = score_toxicity(documents(spark, held_out_rows), model).collect()
    assert all(row.predicted == row.doc_id % 2 for row in scored)
    if exact:
        deduplicated_model = fit_toxicity_model(
            labelled_docs, labelled_docs.filter("doc_id <= 1000")
        )
        assert np.array_equal(model.weights, deduplicated_model.weights)


def test_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 9) + " Snarfing snarfers!" * (n % 4 == 0))
        for n in range(10, 400)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows]
    labels += [
        (1, 0),
        (2, None),
        (3, 7),
        (4, 0),
        (4, 0),
        (5, 0),
        (7, 0),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS),
        report_frame(spark, labels, LABELS_SCHEMA),
    )
    held_out_rows = [
        (8, "you SNARFED snarf"),
        (9, VERY_LONG_TEXT + " snarfing snarfers" * 20),
    ]
    scored = score_toxicity(
        documents(spark, EDGE_CASE_ROWS + held_out_rows), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert sorted(row.doc_id for row in scored if row.predicted) == [8, 9]
    null_score, empty_score = (row.score for row in scored if row.doc_id in (1, 2))
    assert null_score == pytest.approx(empty_score)


def test_predicts_non_toxic_without_training_examples(spark):
    model = fit_toxicity_model(
        documents(spark, []), report_frame(spark, [], LABELS_SCHEMA)
    )
    (row,) = score_toxicity(documents(spark, [(1, "anything at all")]), model).collect()
    assert (row.score, row.predicted) == (pytest.approx(0.1), 0)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_fold(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores)
    rows = scores.join(jobs.read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    predictions_by_label = [
        [r.predicted for r in rows if r.held_out and r.toxic == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) < 0.01
        and np.mean(predictions_by_label[1]) > 0.85
    )
