"""Map rare spellings to common ones using a pivotal prefix join (Deng, Li and Feng, 2014).

A word's *prefix* is its three rarest bigrams, and its *pivots* are the two non-overlapping prefix
bigrams with the lowest total frequency. A single edit cannot affect both pivots. So for two words
at edit distance 1, the one whose prefix ends with the rarer bigram has a pivot in the other's
prefix.

The shared bigram also gives a position filter. If the edit comes after it, it has the same offset
from the start of both words; otherwise it has the same offset from the end. The bigram and the
word's midpoint leave at most three gaps for the edit, and the words must match outside the edited
gap. The join key includes these constraints, so sharing a bigram is not enough to produce a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from tableferry.llm.arrays import (
    decode_code_points,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.operators.chains import resolve_chain_ends
from tableferry.operators.skew import skew_join
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
GRAM_LENGTH, PREFIX_GRAMS, PIVOTS = 2, 3, 2

# Number of buckets for bigram counts, enough to avoid collisions between Latin-1 bigrams.
_BIGRAM_BUCKETS = 1 << 16
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SLICE_BYTES = 1 << 20


def extract_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = LATIN_WORD,
) -> DataFrame:
    """Return one row per match of ``pattern``, with the id and the ASCII-lowercased ``word``.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are each
    processed. Other columns are ignored.
    """
    matches = explode_outer(
        regexp_extract_all(sanitize_text(text_col), lit(pattern), 0)
    )
    matches_df = docs.select(column(id_col).alias("id"), matches.alias("run")).filter(
        "run IS NOT NULL"
    )
    word = translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return matches_df.select(col("id").alias(id_col), word.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: int = 5,
) -> DataFrame:
    """Return each distinct ``word`` with ``form``, ``root``, count ``n``, ``n_near``, ``form_n``.

    Only words with at least ``min_length`` characters and ``min_count`` occurrences are included.
    Two words are neighbours if they differ by one insertion, deletion or substitution. A word's
    form is its most frequent neighbour if that is at least ``min_ratio`` times as frequent, and
    null otherwise. Ties are broken by code point order. The root is the end of the chain of forms.

    Null words are skipped, duplicate rows are each counted, and long words are not truncated.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_length <= PREFIX_GRAMS:
        raise ValueError(
            f"words need more than {PREFIX_GRAMS} characters to have a prefix"
        )
    if min_ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    word_counts = (
        occurrences.groupBy(sanitize_text(word_col).alias("word"))
        .agg(count("*").alias("n"))
        .filter((char_length("word") >= min_length) & (col("n") >= min_count))
    )
    folder = create_scratch_dir(occurrences.sparkSession, "spellings")
    with folder.fresh_child("search") as scratch:
        vocabulary = write_to_new_dir(word_counts, scratch).read()
        neighbours = (
            find_one_edit_pairs(vocabulary, scratch)
            .selectExpr("stack(2, one.word, other, other.word, one) AS (word, near)")
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                expr("min_by(near, struct(-near.n, near.word)) AS best"),
            )
        )
        words_with_forms = vocabulary.join(
            neighbours.hint("merge"), "word", "left"
        ).select(
            "word",
            "n",
            expr("nvl(n_near, 0) AS n_near"),
            when(col("best.n") >= min_ratio * col("n"), col("best")).alias("form"),
        )
        words = write_to_new_dir(words_with_forms, folder).read()
    edges = words.selectExpr(
        "word AS node", "form.word AS next", "0 AS weight", "word AS payload"
    )
    roots = resolve_chain_ends(edges, folder).select("node AS word", "payload AS root")
    return roots.join(words, ["word"], skewed=False).selectExpr(
        "word", "form.word AS form", "root", "n", "n_near", "form.n AS form_n"
    )


def find_one_edit_pairs(vocabulary: DataFrame, scratch: Folder) -> DataFrame:
    """Return distinct pairs of (``word``, ``n``) at edit distance 1, as ``one`` and ``other``."""
    return (
        find_candidate_pairs(vocabulary, scratch)
        .filter("levenshtein(one.word, other.word, 1) = 1")
        .select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        .distinct()
    )


def find_candidate_pairs(vocabulary: DataFrame, scratch: Folder) -> DataFrame:
    """Join pivots of ``one`` to the prefix of ``other``, applying position and length filters."""
    entries = _entries(write_to_new_dir(_with_prefixes(vocabulary), scratch).read())
    pivots = entries.filter("is_pivot").selectExpr(
        "key", "entry AS one", "bound", "surplus"
    )
    prefixes = entries.selectExpr(
        "key", "entry AS other", "bound AS other_bound", "surplus AS other_surplus"
    )
    return (
        skew_join(prefixes, pivots.hint("merge"), ["key"], "inner")
        .filter(
            "bound <= other_bound AND surplus + other_surplus < 2 AND one.word <> other.word"
        )
        .select("one", "other")
    )


def choose_pivots(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a mask of the ``PIVOTS`` disjoint bigrams with minimum total weight in each row.

    Uses dynamic programming. For each bigram, ``cost`` is the minimum weight of a disjoint
    selection of the current size that ends with that bigram.
    """
    can_follow = positions[:, None, :] - positions[:, :, None] >= GRAM_LENGTH
    cost, predecessors = weights.astype(float), []
    for _ in range(PIVOTS - 1):
        candidate_costs = np.where(can_follow, cost[:, :, None], np.inf)
        predecessors.append(candidate_costs.argmin(axis=1))
        cost = candidate_costs.min(axis=1) + weights
    rows = np.arange(len(cost))
    current = cost.argmin(axis=1)
    is_pivot = np.zeros(cost.shape, bool)
    is_pivot[rows, current] = True
    for predecessor in reversed(predecessors):
        current = predecessor[rows, current]
        is_pivot[rows, current] = True
    return is_pivot


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of the words' bigrams in position order, and per-word offsets."""
    code_points = decode_code_points(get_bytes_and_offsets(words)[0])
    lengths = pc.utf8_length(words).to_numpy()
    buckets = ((code_points[:-1] << 8) + code_points[1:]) % _BIGRAM_BUCKETS
    return np.delete(
        buckets, lengths_to_offsets(lengths)[1:-1] - 1
    ), lengths_to_offsets(lengths - 1)


def _count_bigrams(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    counts = np.zeros(_BIGRAM_BUCKETS, np.int64)
    for batch in slices:
        counts += np.bincount(
            _extract_bigrams(batch["word"])[0], minlength=_BIGRAM_BUCKETS
        )
    nonempty_buckets = np.flatnonzero(counts)
    yield nonempty_buckets, counts[nonempty_buckets]


def _with_prefixes(vocabulary: DataFrame) -> DataFrame:
    """Add ``grams`` (the word's prefix) and ``bound`` (the highest frequency rank in it)."""
    partial_counts = map_batches(
        vocabulary.select("word"), _count_bigrams, "cell int, count bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    frequency = np.zeros(_BIGRAM_BUCKETS, np.int64)
    frequency[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    rank = np.argsort(np.argsort(frequency, kind="stable")).astype(np.int32)

    def compute_prefixes(words: pa.Array) -> pa.Array:
        buckets, offsets = _extract_bigrams(words)
        # The stable sort keeps repeated bigrams in position order, which an edit cannot change.
        by_rarity = np.argsort(
            offsets_to_segment_ids(offsets) * _BIGRAM_BUCKETS + rank[buckets],
            kind="stable",
        )
        rarest = by_rarity[offsets[:-1, None] + np.arange(PREFIX_GRAMS)]
        positions = rarest - offsets[:-1, None]
        is_pivot = choose_pivots(positions, frequency[buckets[rarest]])
        grams = to_struct_array(position=positions.ravel(), is_pivot=is_pivot.ravel())
        grams_per_word = list_array(grams, np.arange(len(words) + 1) * PREFIX_GRAMS)
        return to_struct_array(grams=grams_per_word, bound=rank[buckets[rarest[:, -1]]])

    return_type = "struct<grams:array<struct<position:int,is_pivot:boolean>>,bound:int>"
    prefix = make_batched_udf(compute_prefixes, return_type, _SLICE_BYTES)(col("word"))
    return vocabulary.withColumn("prefix", prefix).select("word", "n", "prefix.*")


def _entries(words: DataFrame) -> DataFrame:
    """Build a join ``key`` for each combination of prefix bigram, candidate length and edit gap.

    ``surplus`` is 1 if the candidate is the shorter word. Positions refer to the shorter word.
    """
    gaps_expr = """stack(4,
        before, 0, least(before, middle), before >= 0,
        before, middle, before, before > middle,
        position, after, middle, after < middle,
        position, greatest(after, middle), shorter, after <= shorter
    ) AS (place, gap_start, gap_end, exists)"""
    outside_gap_expr = "left(word, gap_start), right(word, shorter - gap_end)"
    return (
        words.selectExpr(
            "word", "n", "bound", "char_length(word) AS length", "inline(grams)"
        )
        .selectExpr("*", "explode(array(0, 1)) AS surplus")
        .selectExpr(
            "*",
            "length - surplus AS shorter",
            "int((length - surplus) DIV 2) AS middle",
            "position - surplus AS before",
            f"position + {GRAM_LENGTH} AS after",
            f"substring(word, position + 1, {GRAM_LENGTH}) AS gram",
        )
        .selectExpr("*", gaps_expr)
        .filter("exists")
        .selectExpr(
            f"xxhash64(gram, place, shorter, gap_start, gap_end, {outside_gap_expr}) AS key",
            "struct(word, n) AS entry",
            "bound",
            "surplus",
            "is_pivot",
        )
    )
