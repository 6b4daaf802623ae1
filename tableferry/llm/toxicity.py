"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short latent vector, and every pair of terms in a text
contributes the dot product of their vectors. This captures interactions: an insult combined with
the name of a group can score higher or lower than the sum of the two.

Terms are the lowercased words of a text plus their prefixes of three to six characters, which serve
as language-independent stems. No term is dropped. Cues (terms that are significant on their own)
are hashed into one range of feature columns and all other terms into another, so the model has a
fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, log, when, xxhash64

from tableferry.llm import bloom
from tableferry.llm.arrays import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_binary_array,
    hash_terms,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    split_words,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import WriteResult, write_to_new_dir

THRESHOLD = 0.5
# Approximate memory budget for training examples in the Python driver process. Examples are loaded
# in chunks of a quarter of this size, because fetching and unpacking them makes copies.
PART_BYTES = 16 << 20

_STEM_LENGTHS = (3, 4, 5, 6)
_NO_TERM = np.uint64(0)
# Binary layout of one sparse entry (feature column and value) as sent to the driver.
_CELL = np.dtype([("column", "<u4"), ("value", "<f4")])
# Keep batches small, because tasks hold five indices per word plus the factors of each term.
_SLICE_BYTES, _SLICE_ROWS = 1 << 20, 512
# The cue Bloom filter takes 2 MiB and has almost no false positives for up to 100,000 cues.
_CUE_CELLS = 1 << 18

# A text's serialized features and its label.
Example = tuple[bytes, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the model.

    Training uses at most ``max_examples`` labelled texts. The driver spools them to a temporary
    file once, then reads it for as many full epochs as it takes to reach at least ``steps``
    batches. It holds one chunk of sparse rows at a time, so its memory use does not grow with the
    volume of text.
    """

    max_examples: int = 20_000
    # Cues are terms that a G-test finds significantly overrepresented in toxic texts.
    min_cue_significance: float = 15.0
    cue_columns: int = 1 << 15
    # Number of hash buckets shared by all other (context) terms, which may matter only in pairs.
    context_columns: int = 1 << 18
    factors: int = 8
    weight_penalty: float = 0.1
    factor_penalty: float = 3.0
    steps: int = 400
    batch_size: int = 256
    learning_rate: float = 0.05


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the texts whose ids are labelled 0 or 1, sampling if there are too many.

    The sample is the ``training.max_examples`` distinct texts with the lowest hashes, so the model
    does not depend on row order. Null ids and other labels are skipped, and an id with several
    labels takes the highest. Duplicate texts count once, as toxic if at least half of their
    labelled copies are toxic. With no training examples, every score is 0.1.
    """
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("text"))
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id", "digest").distinct(), "id")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), expr("int(avg(label) >= 0.5) AS label"))
        .orderBy("digest")
        .limit(training.max_examples)
    )
    examples = texts.join(broadcast(sampled_labels), ["id", "digest"]).groupBy(
        "digest", "label"
    )
    with create_scratch_dir(docs.sparkSession, "toxicity") as scratch_dir:
        sample = write_to_new_dir(
            examples.agg(F.max("text").alias("text")),
            scratch_dir,
            toxic=expr("count_if(label = 1)"),
        )
        features = _select_features(sample, training)
        features_col = make_batched_udf(
            features.packed, "binary", _SLICE_BYTES, _SLICE_ROWS
        )(col("text"))
        packed = write_to_new_dir(
            sample.read().select("digest", features_col.alias("cells"), "label"),
            scratch_dir,
            size=expr("nvl(sum(length(cells)), 0)"),
        )
        with TemporaryFile() as spool_file:
            return ToxicityModel.fit(
                features, _make_epoch_reader(packed, spool_file), training
            )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5, else 0).

    Runs as a single scan without a shuffle. Null and empty texts are scored as having no terms,
    and long texts are not truncated. Rows with null or duplicate ids are scored independently,
    other columns are ignored, and an empty input produces an empty result.
    """
    model_arrays = model.features.cues, model.bias, model.weights, model.factors
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_arrays)
    bucket_counts = model.features.cue_columns, model.features.context_columns

    def score_batch(texts: pa.Array) -> pa.Array:
        cues, *params = broadcast_model.value
        return ToxicityModel(FeatureSpace(cues, *bucket_counts), *params).score(texts)

    score = make_batched_udf(score_batch, "double", _SLICE_BYTES, _SLICE_ROWS)(
        sanitize_text(text_col)
    )
    scored_df = docs.select(column(id_col), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


@dataclass(frozen=True)
class SparseRows:
    """A feature matrix in compressed sparse row (CSR) format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, rows: Sequence[bytes]) -> SparseRows:
        """Deserialize rows produced by ``FeatureSpace.packed``."""
        entries = np.frombuffer(b"".join(rows), _CELL)
        offsets = lengths_to_offsets([len(row) // _CELL.itemsize for row in rows])
        return cls(
            entries["column"].astype(int), entries["value"].astype(float), offsets
        )

    def squared(self) -> SparseRows:
        """Return the element-wise square of this matrix."""
        return SparseRows(self.columns, np.square(self.values), self.offsets)

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ column_weights``."""
        return segment_sums(
            self.values * column_weights.take(self.columns), self.offsets
        )

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Compute the vector-matrix product ``row_weights @ X``."""
        products = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, products, width).astype(np.float32)


@dataclass(frozen=True)
class FeatureSpace:
    """A hashed feature space: a Bloom filter of cues, and bucket counts for cues and context."""

    cues: np.ndarray
    cue_columns: int
    context_columns: int

    @property
    def width(self) -> int:
        """The number of feature columns: cues, context, and a final column for text length."""
        return self.cue_columns + self.context_columns + 1

    def inputs(self, texts: pa.Array) -> SparseRows:
        """Build log-count features. Only context is L2-normalized, so length never dilutes cues."""
        words, hashes = _hash_terms(texts)
        context_buckets = self.cue_columns + hashes % self.context_columns
        is_cue = bloom.might_contain(self.cues, hashes.view(np.int64))
        indices = np.where(is_cue, hashes % self.cue_columns, context_buckets).view(
            np.int64
        )[:, words.codes]
        indices = (indices + offsets_to_segment_ids(words.offsets) * self.width)[
            (hashes != _NO_TERM)[:, words.codes]
        ]
        row_bounds = np.arange(len(texts) + 1) * self.width
        indices, counts = np.unique(
            np.append(indices, row_bounds[1:] - 1), return_counts=True
        )
        columns = indices % self.width
        offsets = np.searchsorted(indices, row_bounds)

        values = np.log1p(counts)
        length_positions = offsets[1:] - 1
        values[length_positions] = 0
        is_context = columns >= self.cue_columns
        norms = np.sqrt(segment_sums(np.square(values) * is_context, offsets))
        values /= np.where(
            is_context, np.repeat(np.maximum(norms, 1), np.diff(offsets)), 1
        )
        values[length_positions] = np.log2(1 + np.diff(words.offsets)) / 4
        return SparseRows(columns, values, offsets)

    def packed(self, texts: pa.Array) -> pa.Array:
        """Serialize each row of ``inputs`` to a binary value."""
        inputs = self.inputs(texts)
        entries = np.empty(len(inputs.columns), _CELL)
        entries["column"], entries["value"] = inputs.columns, inputs.values
        return to_binary_array(entries.view(np.uint8), inputs.offsets * _CELL.itemsize)


@dataclass(frozen=True)
class ToxicityModel:
    """A second-order logistic factorization machine. ``factors`` has one row per latent factor."""

    features: FeatureSpace
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: FeatureSpace,
        read_epoch: Callable[[], Iterable[Example]],
        training: TrainingConfig,
    ) -> ToxicityModel:
        """Minimize the L2-regularized log loss with Adam, decaying the learning rate to zero.

        Every call to ``read_epoch`` must yield the same examples. Batches span epoch boundaries so
        that they differ between epochs. Parameters of columns unused by any example stay zero.
        """
        is_active, num_examples, num_toxic = np.zeros(features.width, bool), 0, 0
        for inputs, labels in _iter_training_batches(read_epoch()):
            is_active[inputs.columns], num_examples, num_toxic = (
                True,
                num_examples + len(labels),
                num_toxic + labels.sum(),
            )
        compact_indices = np.cumsum(is_active) - 1
        rng = np.random.default_rng(0)
        model = cls(
            features,
            np.full(
                1,
                np.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9)),
                np.float32,
            ),
            np.zeros(is_active.sum(), np.float32),
            rng.normal(0, 0.01, (training.factors, is_active.sum())).astype(np.float32),
        )
        batch_size = min(training.batch_size, num_examples)
        num_epochs = num_examples and -(-training.steps * batch_size // num_examples)
        num_steps = num_examples and -(-num_epochs * num_examples // batch_size)
        examples = chain.from_iterable(read_epoch() for _ in range(num_epochs))

        params = (model.bias, model.weights, *model.factors)
        penalties = (
            0,
            training.weight_penalty,
            *[training.factor_penalty] * training.factors,
        )
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step in range(1, num_steps + 1):
            grads = [
                penalty / num_examples * param
                for penalty, param in zip(penalties, params)
            ]
            for inputs, labels in _iter_training_batches(islice(examples, batch_size)):
                compact_inputs = replace(
                    inputs, columns=compact_indices[inputs.columns]
                )
                for grad, partial_grad in zip(
                    grads, model.gradients(compact_inputs, labels, batch_size)
                ):
                    grad += partial_grad
            learning_rate = training.learning_rate * min(
                1, 2 - 2 * step / (num_steps + 1)
            )
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)

        full_params = np.zeros((1 + training.factors, features.width), np.float32)
        full_params[:, is_active] = params[1:]
        return cls(features, model.bias, full_params[0], full_params[1:])

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.probabilities(self.features.inputs(texts))[0])

    def probabilities(self, inputs: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's probability and its per-factor sums.

        Pairwise interactions are computed in linear time from the square of the sum minus the sum
        of the squares.
        """
        factor_sums = [inputs.row_sums(factor) for factor in self.factors]
        sum_of_squares = inputs.squared().row_sums(
            np.einsum("fc,fc->c", self.factors, self.factors)
        )
        interactions = (sum(map(np.square, factor_sums)) - sum_of_squares) / 2
        return (
            np.exp(
                -np.logaddexp(
                    0, -(self.bias + inputs.row_sums(self.weights) + interactions)
                )
            ),
            factor_sums,
        )

    def gradients(
        self, inputs: SparseRows, labels: np.ndarray, batch_size: int
    ) -> Sequence[np.ndarray]:
        """Return these rows' share of a batch's mean log loss gradient (bias, weights, factors)."""
        probabilities, factor_sums = self.probabilities(inputs)
        errors = (probabilities - labels) / batch_size
        width = len(self.weights)
        self_interactions = inputs.squared().column_sums(errors, width)
        factor_grads = (
            inputs.column_sums(errors * factor_sum, width) - self_interactions * factor
            for factor_sum, factor in zip(factor_sums, self.factors)
        )
        return (
            errors.sum(keepdims=True),
            inputs.column_sums(errors, width),
            *factor_grads,
        )


def _make_epoch_reader(
    packed: WriteResult, spool_file: BinaryIO
) -> Callable[[], Iterable[Example]]:
    """Return a function that yields all examples, ordered by text hash, each time it is called.

    The examples are written to ``spool_file``, which must be empty, so they pass through the driver
    JVM only once. Fetching them for every epoch would inflate its heap.
    """
    num_partitions = packed.metrics["size"] // (PART_BYTES // 4) + 1
    sorted_df = (
        packed.read()
        .repartitionByRange(num_partitions, "digest")
        .sortWithinPartitions("digest")
    )
    examples = sorted_df.select("cells", "label").toLocalIterator()
    sizes_and_labels = [
        (spool_file.write(packed_row), label) for packed_row, label in examples
    ]

    def read_epoch() -> Iterator[Example]:
        spool_file.seek(0)
        for size, label in sizes_and_labels:
            yield spool_file.read(size), label

    return read_epoch


def _iter_training_batches(
    examples: Iterable[Example],
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield the examples' features and labels in chunks of a few megabytes."""
    rows, labels, num_bytes = [], [], 0
    for packed_row, label in examples:
        if num_bytes > PART_BYTES // 4:
            yield SparseRows.unpack(rows), np.array(labels)
            rows, labels, num_bytes = [], [], 0
        rows.append(packed_row)
        labels.append(label)
        num_bytes += len(packed_row)
    yield SparseRows.unpack(rows), np.array(labels)


def _hash_terms(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts and hash the distinct words: one row for full words, one per prefix length."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    distinct_words = words.distinct.cast(pa.large_string())
    word_lengths = pc.utf8_length(distinct_words).to_numpy()
    hash_rows = [~hash_terms(distinct_words)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            distinct_words, 0, stem_length
        ).dictionary_encode()
        hashes = hash_terms(stems.dictionary)[stems.indices.to_numpy()]
        hash_rows.append(np.where(word_lengths >= stem_length, hashes, _NO_TERM))
    return words, np.stack(hash_rows)


def _count_document_frequencies(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices:
        words, hashes = _hash_terms(batch["text"])
        for hash_row in hashes.view(np.int64):
            terms = pa.array(hash_row).dictionary_encode()
            codes = terms.indices.to_numpy()[words.codes]
            doc_terms, _ = TokenizedTexts(
                terms.dictionary, codes, words.offsets
            ).frequencies()
            labels = batch["label"].to_numpy()[
                offsets_to_segment_ids(doc_terms.offsets)
            ]
            yield doc_terms.distinct, np.bincount(doc_terms.codes), np.bincount(
                doc_terms.codes, labels
            )


def _select_features(sample: WriteResult, training: TrainingConfig) -> FeatureSpace:
    partial_counts = map_batches(
        sample.read().select("text", "label"),
        _count_document_frequencies,
        "term bigint, texts bigint, toxic bigint",
    )
    term_counts = (
        partial_counts.filter(f"term <> {_NO_TERM}")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    )
    significance = _g_statistic(sample.metrics["toxic"], sample.row_count)
    cues = term_counts.filter("texts > 1").filter(
        significance >= training.min_cue_significance
    )
    cue_filter = bloom.build_bloom_filter(cues.selectExpr("term AS hash"), _CUE_CELLS)
    return FeatureSpace(cue_filter, training.cue_columns, training.context_columns)


def _g_statistic(total_toxic: int, total_texts: int) -> Column:
    """Return a term's G statistic, or 0 unless ``toxic`` / ``texts`` exceeds the base rate."""

    def log_likelihood(toxic: Column, texts: Column) -> Column:
        class_counts = (toxic, texts - toxic)
        return sum(
            when(count > 0, count * log(count / texts)).otherwise(0)
            for count in class_counts
        )

    toxic, texts = col("toxic"), col("texts")
    split_log_likelihood = log_likelihood(toxic, texts) + log_likelihood(
        total_toxic - toxic, total_texts - texts
    )
    log_ratio = split_log_likelihood - log_likelihood(
        lit(total_toxic), lit(total_texts)
    )
    return when(toxic * total_texts > texts * total_toxic, 2 * log_ratio).otherwise(0)
