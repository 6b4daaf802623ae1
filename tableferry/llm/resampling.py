"""Drawing the documents that resemble a target corpus, by importance resampling (Xie et al., 2023).

Both corpora are summed up as counts of hashed word n-grams. A document's weight is the log of how
much likelier its n-grams are in the target. Adding Gumbel noise and taking the highest scores then
draws without replacement, in proportion to those odds.

Nothing is sorted to find the cutoff: counts over the stored scores close in on it. All logarithms
are kept as whole thousandths, so sums are exact and no result depends on the partitioning.
"""

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count_if,
    expr,
    floor,
    left,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
)
from pyspark.sql.types import IntegralType

from tableferry.llm.arrays import (
    ALPHANUMERIC,
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_words,
    to_struct_array,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.llm.ranking import with_global_index
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

SCALE = 1000
# The gains are broadcast at eight bytes a bucket.
MAX_BUCKETS = 1 << 22
# One counting job tries the midpoints of so many successive halvings.
BISECTIONS_PER_JOB = 5

_SPACE = pa.scalar(b" ", pa.large_binary())


@dataclass(frozen=True)
class HashedNgrams:
    """Runs of up to ``longest`` words, joined by blanks and filed by their CRC-32.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case.
    """

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and 1 to {MAX_BUCKETS} buckets"
            )

    def by_length(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For single words, then for pairs and so on: the texts' buckets, with their offsets."""
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        yield self._buckets_of(words.distinct)[words.codes], words.offsets
        for length in range(2, self.longest + 1):
            counts = (np.diff(words.offsets) - length + 1).clip(0)
            starts = ranges(words.offsets[:-1], counts)
            members = (
                words.distinct.take(words.codes[starts + at]) for at in range(length)
            )
            grams = pc.binary_join_element_wise(*members, _SPACE)
            yield self._buckets_of(grams), lengths_to_offsets(counts)

    def count(self, docs: DataFrame, text_col: str) -> np.ndarray:
        """How many n-grams of all texts each bucket holds. Every task adds up its own first."""

        def count_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in slices:
                for buckets, _ in self.by_length(batch["text"]):
                    counts += np.bincount(buckets, minlength=self.buckets)
            filled = np.flatnonzero(counts)
            yield filled, counts[filled]

        texts = docs.select(sanitize_text(text_col).alias("text"))
        partial = map_batches(texts, count_slices, "bucket int, count bigint")
        totals = partial.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return counts

    def _buckets_of(self, grams: pa.Array) -> np.ndarray:
        return (
            np.fromiter(map(zlib.crc32, grams.to_pylist()), np.int64, len(grams))
            % self.buckets
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per bucket, the log of its odds in the target against the corpus, in thousandths."""

    grams: HashedNgrams
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Each text's ``n_words``, ``n_features`` and ``weight``, the sum of their gains."""
        found = list(self.grams.by_length(texts))
        counts = [np.diff(offsets) for _, offsets in found]
        weights = sum(
            segment_sums(self.gains[buckets], offsets) for buckets, offsets in found
        )
        return to_struct_array(
            n_words=counts[0], n_features=sum(counts), weight=weights
        )


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    text_col: str = "text",
    grams: HashedNgrams = HashedNgrams(),
) -> ImportanceModel:
    """Compare all texts of the two tables, with one added to every bucket. Gains are rounded down.

    Null texts have no features, repeated rows count each time, and other columns are ignored. An
    empty table stands for a corpus in which all buckets are equally likely.
    """
    own, wanted = (grams.count(table, text_col) + 1.0 for table in (docs, target))
    odds = (wanted * own.sum()) / (own * wanted.sum())
    return ImportanceModel(
        grams, np.array([math.floor(SCALE * math.log(ratio)) for ratio in odds])
    )


def resample(
    docs: DataFrame,
    importance: ImportanceModel,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row, the id, ``n_features``, ``weight``, ``score`` and, if it is drawn, its ``rank``.

    ``score`` is the weight plus noise from a hash of ``seed`` and the id, which must be an integer.
    Of the rows with ``min_words`` words or more, ``percent`` in a hundred are drawn, rounded down:
    those with the highest scores. Ranks count from 1, and ties go to the smaller id.

    A null or empty text has weight 0, and very long ones are weighed whole. A null id is hashed as
    empty text and is smaller than any other. Repeated rows are each a row of their own, so the
    cutoff may fall between them. Other columns are ignored; an empty table gives an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    if not isinstance(docs.select(column(id_col)).schema[0].dataType, IntegralType):
        raise ValueError(f"{id_col} must hold integers")
    grams = importance.grams
    gains = docs.sparkSession.sparkContext.broadcast(importance.gains)
    weigh = make_batched_udf(
        lambda texts: ImportanceModel(grams, gains.value).weigh(texts),
        "struct<n_words:bigint,n_features:bigint,weight:bigint>",
    )
    scored = (
        docs.select(
            column(id_col).alias("id"), weigh(sanitize_text(text_col)).alias("found")
        )
        .select("id", "found.*", monotonically_increasing_id().alias("row"))
        .withColumn("score", col("weight") + _gumbel_noise(seed))
    )
    folder = create_scratch_dir(docs.sparkSession, "resampling")
    eligible = col("n_words") >= min_words
    written = write_to_new_dir(scored, folder, eligible=count_if(eligible))
    scores = written.read()

    wanted = math.floor(Fraction(str(percent)) * written.metrics["eligible"] / 100)
    order = [
        expr(key) for key in ("-score", "int(id IS NOT NULL)", "nvl(id, 0)", "row")
    ]
    drawn = eligible & top_n_condition(scores.filter(eligible), order, wanted)
    ranked = with_global_index(scores.filter(drawn), order, "position", folder)
    return ranked.unionByName(scores.filter(~drawn), allowMissingColumns=True).select(
        col("id").alias(id_col),
        "n_features",
        "weight",
        "score",
        expr("position + 1 AS rank"),
    )


def top_n_condition(rows: DataFrame, order: Sequence[Column], wanted: int) -> Column:
    """The condition that holds for just the first ``wanted`` rows, found by counting alone.

    ``order`` consists of integers that are never null, and leaves no ties. Its first key is
    bisected until exactly enough rows lie at or below a value. If too many share that value, the
    next key decides among them.
    """
    if not wanted:
        return lit(False)
    key, *tie_breakers = order
    least, high = rows.agg(F.min(key), F.max(key)).first()
    low, up_to_low = least - 1, 0
    while True:
        steps = range(1, 2**BISECTIONS_PER_JOB + 1)
        probes = sorted(
            {low + ((high - low) * step >> BISECTIONS_PER_JOB) for step in steps}
            - {low}
        )
        counts = rows.agg(*(count_if(key <= probe) for probe in probes)).first()
        enough = bisect_left(counts, wanted)
        high = probes[enough]
        if counts[enough] == wanted:
            return key <= high
        if enough:
            low, up_to_low = probes[enough - 1], counts[enough - 1]
        if high - low == 1:
            tied = top_n_condition(
                rows.filter(key == high), tie_breakers, wanted - up_to_low
            )
            return (key < high) | ((key == high) & tied)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), expr("nvl(string(id), '')")), 256)
    uniform = (conv(left(digest, lit(8)), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))
