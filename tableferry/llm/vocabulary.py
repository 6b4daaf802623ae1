"""Build a corpus vocabulary table of any size, and sum its per-term values for each document."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tableferry.llm.arrays import (
    TokenizedTexts,
    hash_terms,
    list_array,
    segment_sums,
    to_struct_array,
)
from tableferry.llm.batches import make_batched_udf, map_batches
from tableferry.llm.hash_index import HashIndex, lookup_hashes, build_hash_index
from tableferry.operators.skew import skew_join
from tableferry.runtime import collect_metadata
from tableferry.storage.folders import Folder
from tableferry.storage.parquet import write_to_new_dir

MAX_BROADCAST_TERMS = 1 << 19

# Terms of at least this many bytes use their SHA-256 digest, which has this length, as join key.
_KEY_BYTES = 32
_KEY = f"IF(length(term) < {_KEY_BYTES}, term, unhex(sha2(term, 256)))"

TokenizeFn = Callable[[pa.Array], TokenizedTexts]


def count_terms(texts: DataFrame, tokenize: TokenizeFn) -> DataFrame:
    """Return each distinct ``term`` in the ``text`` column with its join ``key`` and ``count``."""

    def count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            terms = tokenize(batch["text"])
            yield terms.distinct, np.bincount(terms.codes)

    partial_counts = map_batches(
        texts.select("text"), count_batch_terms, "term binary, count bigint"
    )
    term_counts = partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
    return term_counts.selectExpr("term", f"{_KEY} AS key", "count")


def find_terms(terms: pa.Array, keys: pa.Array, index: HashIndex) -> np.ndarray:
    """Return each term's position in the join ``keys``, or -1. ``index`` indexes their hashes."""
    is_long = pc.greater_equal(pc.binary_length(terms), _KEY_BYTES)
    if digests := [
        hashlib.sha256(term).digest() for term in terms.filter(is_long).to_pylist()
    ]:
        terms = pc.replace_with_mask(
            terms, is_long, pa.array(digests, pa.large_binary())
        )
    positions = lookup_hashes(index, hash_terms(terms).view(np.int64))
    hits = np.flatnonzero(positions >= 0)
    # On a hash collision, fall back to an exact lookup by the terms' bytes.
    if not terms.take(hits).equals(keys.take(positions[hits])):
        return pc.index_in(terms, value_set=keys).fill_null(-1).to_numpy()
    return positions


def sum_over_terms(
    texts: DataFrame,
    tokenize: TokenizeFn,
    vocabulary: DataFrame,
    compute_stats: Callable[[pa.Array, TokenizedTexts], dict[str, np.ndarray]],
    stats_schema: str,
    scratch_dir: Folder,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    skewed: bool = False,
) -> DataFrame:
    """Join each row's term frequencies to ``vocabulary``, and sum frequency times value.

    ``texts`` has ``id`` and ``text``. ``vocabulary`` has ``key``, ``count`` and the value columns;
    out-of-vocabulary terms contribute nothing. The result has ``id``, one sum per value column, and
    the fields in ``stats_schema``, which ``compute_stats`` produces in the same scan.

    The join is split by frequency. The most frequent terms, bounded in number and length, are
    broadcast and joined map-side. Only the remaining terms are shuffled, and since none of them is
    frequent, that join has no hot keys. If the vocabulary was built from a different corpus, set
    ``skewed`` to detect and split keys that are hot only in ``texts``.
    """
    value_fields = [
        field for field in vocabulary.schema if field.name not in ("key", "count")
    ]
    value_cols = [field.name for field in value_fields]
    is_frequent = col("count") >= min_count_threshold(vocabulary, max_broadcast_terms)
    frequent_vocab = vocabulary.filter(is_frequent).toArrow()
    frequent_keys = frequent_vocab["key"].cast(pa.large_binary()).combine_chunks()
    hashes = hash_terms(frequent_keys).view(np.int64)
    sort_order = np.argsort(hashes)
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        (
            frequent_keys.take(sort_order),
            build_hash_index(hashes[sort_order]),
            {
                name: np.append(frequent_vocab[name].to_numpy()[sort_order], 0)
                for name in value_cols
            },
        )
    )

    def join_frequent(batch: pa.Array) -> pa.Array:
        keys, index, columns = broadcast_vocab.value
        terms = tokenize(batch)
        doc_terms, frequencies = terms.frequencies()
        positions = find_terms(doc_terms.distinct, keys, index)[doc_terms.codes]
        sums = {
            n: segment_sums(frequencies * v[positions], doc_terms.offsets)
            for n, v in columns.items()
        }
        misses = np.flatnonzero(positions < 0)
        rare_terms = to_struct_array(
            term=doc_terms.distinct.take(doc_terms.codes[misses]), n=frequencies[misses]
        )
        rare_terms = list_array(rare_terms, np.searchsorted(misses, doc_terms.offsets))
        return to_struct_array(**compute_stats(batch, terms), **sums, rare=rare_terms)

    fields_ddl = ",".join(
        [stats_schema, *(field.simpleString() for field in value_fields)]
    )
    join_udf = make_batched_udf(
        join_frequent, f"struct<{fields_ddl},rare:array<struct<term:binary,n:int>>>"
    )
    partial_sums = texts.select("id", join_udf(col("text")).alias("found")).select(
        monotonically_increasing_id().alias("row"), "id", "found.*"
    )
    documents = write_to_new_dir(partial_sums, scratch_dir).read()
    rare_terms = documents.selectExpr("row", "inline(rare)").selectExpr(
        "row", f"{_KEY} AS key", "n"
    )
    rare_vocab = vocabulary.filter(~is_frequent).drop("count").hint("merge")
    joined_df = (
        skew_join(rare_terms, rare_vocab, ["key"], "inner")
        if skewed
        else rare_terms.join(rare_vocab, "key")
    )
    rare_sums = joined_df.groupBy("row").agg(
        *(expr(f"sum(n * {n}) AS rare_{n}") for n in value_cols)
    )
    totals = {name: expr(f"{name} + nvl(rare_{name}, 0)") for name in value_cols}
    output_cols = documents.drop("row", "rare").columns
    return (
        documents.join(rare_sums, "row", "left").withColumns(totals).select(output_cols)
    )


def min_count_threshold(vocabulary: DataFrame, max_terms: int) -> int:
    """Return the smallest power-of-two minimum count that keeps at most ``max_terms`` terms."""
    histogram = vocabulary.groupBy(expr("length(bin(count)) AS bits")).count()
    buckets = sorted(collect_metadata(histogram, "bit lengths", 64), reverse=True)
    running_totals = accumulate(size for _, size in buckets)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(buckets, running_totals)
            if total > max_terms
        ),
        1,
    )
