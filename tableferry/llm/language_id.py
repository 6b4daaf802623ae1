"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    decode_code_points,
    get_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
    segment_sums,
    to_struct_array,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text

UNDETERMINED = "und"
# Maximum model size (languages times buckets): 128 MiB of log probabilities.
MAX_MODEL_CELLS = 1 << 24

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class CharacterNgrams:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets."""

    longest: int = 4
    bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse text-by-bucket matrices as CSR column indices and row offsets.

        Each block covers a bounded number of characters, and together they count all n-grams. Texts
        are lowercased and padded with a space on each side. An n-gram that would cross into the
        previous text gets the sentinel index ``buckets``, meaning no n-gram.
        """
        space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
        padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
        lengths = pc.utf8_length(padded).to_numpy()
        code_points = decode_code_points(get_bytes_and_offsets(padded)[0])
        offsets = lengths_to_offsets(lengths)
        for start in range(0, len(code_points), _BLOCK_CHARACTERS):
            context_start = max(0, start - self.longest)
            end = min(len(code_points), start + _BLOCK_CHARACTERS)
            indices = np.empty((end - context_start, self.longest), np.int64)
            hashes = np.zeros(end - context_start, np.uint64)
            for lookback in range(self.longest):
                hashes = (
                    np.roll(hashes, 1) + code_points[context_start:end]
                ) * GOLDEN_GAMMA
                indices[:, lookback] = hashes >> (64 - self.bits)
                invalid = ranges(offsets[:-1], np.minimum(lengths, lookback))
                indices[
                    invalid[(invalid >= start) & (invalid < end)] - context_start,
                    lookback,
                ] = self.buckets
            yield indices[start - context_start :].ravel(), (
                offsets.clip(start, end) - start
            ) * self.longest


@dataclass(frozen=True)
class LanguageProfiles:
    """Naive Bayes model: sorted languages, log priors and language-by-bucket log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    grams: CharacterNgrams


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    grams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageProfiles:
    """Fit language profiles by counting the n-grams of all labelled texts in one scan.

    Each task pre-aggregates its counts, so a dominant language causes no skew. Null text is treated
    as empty, and duplicate rows are each counted. Raises ``ValueError`` if there are so many
    languages that the model would exceed ``MAX_MODEL_CELLS``; reduce ``grams.bits`` in that case.
    """
    labelled = docs.select(
        sanitize_text(text_col).alias("text"),
        column(language_col).cast("string").alias("language"),
    ).filter("language IS NOT NULL")
    max_languages = MAX_MODEL_CELLS // grams.buckets
    row_width = grams.buckets + 1
    doc_counts = sorted(
        labelled.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{language_col} has over {max_languages} values, too many for {grams.bits} bits"
        )
    languages = [language for language, _ in doc_counts]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cell_counts = np.zeros(len(languages) * row_width, np.int64)
        for batch in batches:
            row_starts = (
                pc.index_in(batch["language"], pa.array(languages)).to_numpy()
                * row_width
            )
            for indices, offsets in grams.blocks(batch["text"]):
                np.add.at(cell_counts, indices + row_starts.repeat(np.diff(offsets)), 1)
        nonzero_cells = np.flatnonzero(cell_counts)
        yield nonzero_cells, cell_counts[nonzero_cells]

    partial_counts = map_batches(labelled, count_ngrams, "cell int, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(languages), row_width), smoothing, np.float64)
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    # Store the row total in the sentinel (no n-gram) column so that its log probability is 0.
    counts[:, -1] = counts[:, :-1].sum(axis=1)
    log_priors = np.log([doc_count for _, doc_count in doc_counts])
    return LanguageProfiles(
        languages, log_priors, np.log(counts / counts[:, -1:]), grams
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, most likely language ``lang_pred`` and its probability ``score``.

    Runs in one scan without a shuffle. Ties resolve to the language that sorts first. Texts that are
    null, empty or contain no letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Long texts are not truncated. Rows with null or duplicate ids are classified
    independently, other columns are ignored, and empty input produces an empty result.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(profiles.log_probabilities)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    grams = profiles.grams
    log_priors = profiles.log_priors

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(log_priors))
        scores = np.zeros(len(texts))
        rows_with_letters = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\p{L}")
        ).to_numpy()
        if len(rows_with_letters) and len(log_priors):
            log_joint = log_priors + sum(
                np.column_stack(
                    [
                        segment_sums(row.take(indices), offsets)
                        for row in log_probs_bc.value
                    ]
                )
                for indices, offsets in grams.blocks(texts.take(rows_with_letters))
            )
            label_indices[rows_with_letters] = log_joint.argmax(axis=1)
            scores[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return to_struct_array(lang_pred=labels.take(label_indices), score=scores)

    predict_udf = make_batched_udf(predict, "struct<lang_pred:string,score:double>")
    predictions = docs.select(
        column(id_col).alias("id"), predict_udf(sanitize_text(text_col)).alias("found")
    )
    return predictions.select(col("id").alias(id_col), "found.*")
