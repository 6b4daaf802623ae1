"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

A window is a run of consecutive words from a benchmark item, treated as a set of shingles. A
document that contains the window contains all of its shingles, so with shingles ordered by
ascending frequency, the required prefix is just the rarest one. That shingle is the join key. Each
candidate match is checked against length and position bounds, then verified word by word.

The corpus is scanned once. A bounded-size bitset selects every passage that could contain a window,
and only those candidate passages are stored and joined. The benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    translate,
)

from tableferry.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_terms,
    list_array,
    ranges,
    split_words,
    to_struct_array,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.operators.lookup import Lookup
from tableferry.runtime import collect_metadata
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

# Cap the bitset at 2 ** 28 bits (32 MiB). As it saturates, more passages reach the join.
MAX_FILTER_BITS = 28

_WORD = r"[0-9a-z[^\x00-\x7F]]+"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
    shingle_words: int = 5,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids``, ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    item's windows have ``window_words`` words; a shorter item is a single window. Every word within
    a window occurrence is a hit. ``hit_spans`` holds the runs of hits as zero-based, end-exclusive
    ranges, and ``item_ids`` the sorted ids of the matching items. A document is contaminated if it
    has hits and they make up at least ``min_hit_percent`` of its words. ``shingle_words`` only
    affects performance.

    Null and empty texts have no words, so such documents are clean and such items match nothing.
    Long texts are not truncated. An item with a null id produces hits but is not listed, and
    duplicate items are listed once. Documents with null or duplicate ids are checked independently.
    Other columns are ignored. An empty benchmark leaves all documents clean, and an empty corpus
    produces an empty result.
    """
    scratch_dir = create_scratch_dir(docs.sparkSession, "decontamination")
    items = benchmark.select(column(item_id_col), sanitize_text(item_text_col)).toDF(
        "item", "text"
    )
    item_windows = Lookup.store(
        _build_benchmark_windows(items, window_words), scratch_dir
    )
    windows = item_windows.rows.selectExpr(
        "window", "length", f"least(length, {shingle_words}) AS width"
    ).distinct()

    shingle_filter = _build_filter(windows, item_windows.row_count)
    scan_udf = make_batched_udf(
        shingle_filter.passages,
        "struct<n_words:bigint,passages:array<struct<start:bigint,text:string>>>",
    )
    scanned_df = docs.select(
        column(id_col).alias("id"), scan_udf(sanitize_text(text_col)).alias("found")
    )
    documents = write_to_new_dir(
        scanned_df.select(monotonically_increasing_id().alias("row"), "id", "found.*"),
        scratch_dir,
    ).read()

    shingles = _build_document_shingles(
        documents, list(shingle_filter.shortest), window_words
    )
    occurrences = (
        _build_prefix_index(windows, shingles, scratch_dir)
        .join(shingles, ["shingle"])
        .filter("offset <= before AND before - offset + length <= size(context)")
        .filter(
            "array_join(slice(context, greatest(before - offset, 0) + 1, length), ' ') = window"
        )
        .selectExpr(
            "row", "window", "position - offset AS start", "start + length AS end"
        )
    )
    hits = _merge_hit_spans(
        item_windows.select("window", "item").join(occurrences, ["window"])
    )
    return documents.join(hits, "row", "left").select(
        col("id").alias(id_col),
        "n_words",
        expr("nvl(hit, 0) AS n_hit"),
        expr("nvl(spans, array()) AS hit_spans"),
        expr("nvl(items, array()) AS item_ids"),
        expr(f"nvl(100 * hit >= {min_hit_percent} * n_words, false) AS contaminated"),
    )


@dataclass(frozen=True)
class ShingleFilter:
    """A bitset of benchmark shingle hashes, with the minimum window length per shingle width."""

    bits: int
    cells: np.ndarray
    shortest: dict[int, int]

    def passages(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count and the candidate passages that could contain a window."""
        words = _tokenize(texts)
        candidate_idx = np.flatnonzero(self._may_be_hit(words))
        text_starts = words.offsets[
            np.searchsorted(words.offsets, candidate_idx, "right") - 1
        ]
        passage_starts = np.flatnonzero(
            (np.diff(candidate_idx, prepend=-2) > 1) | (candidate_idx == text_starts)
        )
        candidate_words = words.distinct.take(words.codes[candidate_idx]).cast(
            pa.string()
        )
        passages = to_struct_array(
            start=(candidate_idx - text_starts)[passage_starts],
            text=pc.binary_join(
                list_array(
                    candidate_words, np.append(passage_starts, len(candidate_idx))
                ),
                " ",
            ),
        )
        offsets = np.searchsorted(candidate_idx[passage_starts], words.offsets)
        return to_struct_array(
            n_words=np.diff(words.offsets), passages=list_array(passages, offsets)
        )

    def _may_be_hit(self, words: TokenizedTexts) -> np.ndarray:
        hashes = hash_terms(words.distinct)[words.codes]
        is_candidate = np.zeros(len(hashes), bool)
        for width, min_length in self.shortest.items():
            bit_positions = _compute_bit_positions(hashes, width, self.bits)
            in_filter = (
                self.cells[bit_positions >> 6] >> (bit_positions & 63) & 1
            ).astype(bool)
            match_idx = np.flatnonzero(in_filter & _find_shingle_starts(words, width))
            # Length filter: even the shortest window needs this many more consecutive matches.
            run_ends = match_idx[min_length - width :]
            run_starts = match_idx[: len(run_ends)]
            run_starts = run_starts[run_ends - run_starts == min_length - width]
            for step in range(min_length):
                is_candidate[run_starts + step] = True
        return is_candidate


def _build_filter(windows: DataFrame, window_count: int) -> ShingleFilter:
    """Build the bitset on the executors so that only the filter is collected to the driver."""
    min_lengths_df = windows.groupBy("width").agg(F.min("length"))
    min_length_by_width = dict(collect_metadata(min_lengths_df, "shingle widths"))
    bits = min(MAX_FILTER_BITS, window_count.bit_length() + 10)

    def iter_bit_positions(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices:
            for width in min_length_by_width:
                words = _tokenize(
                    batch["window"].filter(pc.equal(batch["width"], width))
                )
                hashes = hash_terms(words.distinct)[words.codes]
                yield (
                    _compute_bit_positions(hashes, width, bits)[
                        _find_shingle_starts(words, width)
                    ],
                )

    nonzero_blocks = (
        map_batches(windows.select("window", "width"), iter_bit_positions, "slot int")
        .groupBy(expr("shiftright(slot, 6) AS place"))
        .agg(expr("bit_or(shiftleft(1L, slot & 63)) AS cell"))
        .toArrow()
    )
    blocks = np.zeros(max(1, (1 << bits) // 64), np.int64)
    blocks[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["cell"].to_numpy()
    return ShingleFilter(bits, blocks, min_length_by_width)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _compute_bit_positions(
    word_hashes: np.ndarray, width: int, bits: int
) -> np.ndarray:
    """Compute the filter bit position for the shingle starting at each word."""
    hashes = np.zeros_like(word_hashes)
    for step in range(width):
        hashes = (hashes + np.roll(word_hashes, -step)) * GOLDEN_GAMMA
    return (hashes >> (64 - bits)).view(np.int64)


def _find_shingle_starts(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return a mask of the words that start a complete shingle within their text."""
    is_shingle_start = np.ones(len(words.codes), bool)
    tail_lengths = np.minimum(np.diff(words.offsets), width - 1)
    is_shingle_start[ranges(words.offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_shingle_start


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    return (
        items.select(
            "item", regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
        )
        .filter("size(words) > 0")
        .selectExpr("*", f"least(size(words), {window_words}) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS first")
        .selectExpr(
            "item", "array_join(slice(words, first, length), ' ') AS window", "length"
        )
        .distinct()
    )


def _build_document_shingles(
    documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Explode passages into shingles, each with its ``context`` and offset in it (``before``)."""
    return (
        documents.selectExpr("row", "inline(passages)")
        .select(
            "row",
            "start",
            split("text", " ").alias("words"),
            explode(lit(widths).cast("array<int>")).alias("width"),
        )
        .filter("size(words) >= width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS at")
        .selectExpr(
            "row",
            "start + at AS position",
            "array_join(slice(words, at + 1, width), ' ') AS shingle",
            f"least(at, {window_words} - width) AS before",
            f"slice(words, at - before + 1, before + {window_words}) AS context",
        )
    )


def _build_prefix_index(
    windows: DataFrame, shingles: DataFrame, scratch_dir: Folder
) -> Lookup:
    """Index each window's rarest shingle and offset. Drop windows with any unmatched shingle."""
    frequencies = Lookup.store(shingles.groupBy("shingle").count(), scratch_dir)
    window_shingles = windows.selectExpr(
        "*", "explode(sequence(0, length - width)) AS offset"
    ).selectExpr(
        "*", "array_join(slice(split(window, ' '), offset + 1, width), ' ') AS shingle"
    )
    rarest_shingles = (
        frequencies.join(window_shingles, ["shingle"], "left")
        .groupBy("window", "length")
        .agg(expr("min(struct(nvl(count, 0) AS count, shingle, offset)) AS prefix"))
        .filter("prefix.count > 0")
        .select("window", "length", "prefix.shingle", "prefix.offset")
    )
    return Lookup.store(rarest_shingles, scratch_dir)


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Collect each document's matching items and merge its overlapping or adjacent spans.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next
    start.
    """
    return (
        occurrences.groupBy("row")
        .agg(
            expr("sort_array(collect_set(item)) AS items"),
            expr("collect_set(struct(start, end)) AS places"),
        )
        .selectExpr(
            "*", "sort_array(places.start) AS starts", "sort_array(places.end) AS ends"
        )
        .selectExpr(
            "row",
            "items",
            """zip_with(
                filter(starts, (start, i) -> nvl(start > get(ends, i - 1), true)),
                filter(ends, (end, i) -> nvl(end < get(starts, i + 1), true)),
                (start, end) -> named_struct('start', start, 'end', end)) AS spans""",
        )
        .selectExpr(
            "*",
            "aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start) AS hit",
        )
    )
