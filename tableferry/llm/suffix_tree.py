"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The root of
the tree is a unigram model with add-one smoothing. The root and the deeper nodes are stored as
tables of any size, with token sequences identified by 64-bit hashes. In both counting and scoring,
each text position is shuffled once, as a packed window of the tokens ending at that position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from tableferry.llm import bloom
from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    NOT_WHITESPACE,
    TokenizedTexts,
    to_binary_array,
    get_bytes_and_offsets,
    mix_hashes,
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_words,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.llm.hash_index import HashIndex, lookup_hashes, build_hash_index
from tableferry.llm.token_windows import (
    CELLS_SCHEMA,
    Codebook,
    WindowRouting,
    combine_hashes,
    iter_context_suffix_hashes,
    build_windows,
)
from tableferry.llm.vocabulary import (
    MAX_BROADCAST_TERMS,
    count_terms,
    min_count_threshold,
    sum_over_terms,
)
from tableferry.operators.lookup import Lookup
from tableferry.operators.skew import skew_join
from tableferry.runtime import release_shuffles, union_all
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

# Words are never empty, so the empty term can mark both the end of a text and the start of the next.
_END = pa.array([b""], pa.large_binary())
# Caps the Bloom filter at 32 MiB. An overfull filter shuffles more rows but has no false negatives.
MAX_FILTER_CELLS = 1 << 22
# Sequences are aggregated by hash range. This is the approximate number of tokens per range.
TOKENS_PER_RANGE = 1 << 20
# Tokens sampled per range to detect hot sequences, which only affect shuffle partitioning.
SAMPLED_PER_RANGE = 1 << 12
MAX_HOT_SEQUENCES = 1 << 19

# Sentinel range ids for hot sequences and single words, which belong to no hash range.
_HOT, _WORD = -1, -2
_SLICE_BYTES = 1 << 20
# Number of consecutive texts whose partial sums are shuffled together and aggregated by one task.
_BLOCK_TEXTS = 1 << 14
_PARTIAL_SUMS = "sums binary, places binary, block bigint"
_COUNTED = """hash bigint, context bigint, suffix bigint, count bigint, suffix_count bigint,
    length int, range bigint"""
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """A materialized vocabulary (``key``, ``hash``, ``count``) and its context tree.

    ``tree`` holds each sequence's ``hash``, ``range`` and ``gain``. The gains of all sequences in a
    text sum to its log10 probability minus its log10 probability under the root unigram model.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    tree: DataFrame
    routing: Broadcast


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    max_context: int = 3,
    min_count: int = 5,
    min_divergence: float = 1.0,
    discount: float = 0.75,
) -> LanguageModel:
    """Fit a model by counting words and sequences and pruning uninformative contexts.

    A sequence is frequent if it occurs at least ``min_count`` times, regardless of corpus size. A
    context of up to ``max_context`` tokens is retained if it is a suffix of a retained context or
    passes the divergence test: its count times the Kullback-Leibler divergence of its next-token
    distribution from its suffix's must exceed ``min_divergence`` times the description length of
    its frequent successors (half the log of the corpus size each). ``discount`` is subtracted from
    those successors' counts, and all other tokens share the remaining probability mass by backing
    off to the suffix's distribution.

    Null texts are treated as empty, duplicate rows are each counted, and other columns are ignored.
    A model fitted on empty input has an empty vocabulary and scores every text as 0.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    if max_context < 1:
        raise ValueError("max_context must be at least 1")
    texts = docs.select(sanitize_text(text_col).alias("text"))
    folder = create_scratch_dir(docs.sparkSession, "language-model")
    hash_udf = make_batched_udf(lambda terms: pa.array(_hash_terms(terms)), "bigint")
    write_result = write_to_new_dir(
        count_terms(texts, tokens_of).select(
            "key", "count", hash_udf(col("term")).alias("hash")
        ),
        folder,
        total=expr("nvl(sum(count), 0)"),
    )
    vocabulary = write_result.read()
    total_tokens = write_result.metrics["total"]
    words = vocabulary.filter(col("count") >= min_count).selectExpr(
        "hash",
        "count",
        f"{total_tokens + write_result.row_count + 1}L AS suffix_count",
        f"{_WORD}L AS range",
    )

    with folder.fresh_child("sequences") as scratch:
        words, width = Lookup.store(words, scratch), max_context + 1
        routing = _broadcast_routing(texts, words, total_tokens, width)
        release_shuffles(docs.sparkSession)
        counts = _count_frequent_sequences(
            texts, words.rows, routing, min_count, scratch
        )
        release_shuffles(docs.sparkSession)
        sequences = write_to_new_dir(
            _with_context_counts(counts, words.rows, width), scratch
        ).read()
        penalty = min_divergence * math.log(total_tokens + 1) / 2
        gains = _build_context_tree(
            _with_probabilities(sequences, discount), max_context, penalty, scratch
        )
        tree = write_to_new_dir(gains, folder).read()
    return LanguageModel(
        vocabulary, total_tokens, write_result.row_count, tree, routing
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
    waves: int = 4,
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability, with each token predicted from its longest retained
    context. ``base_score`` uses only the root unigram model, and ``n_known`` counts the tokens seen
    in training. Up to ``max_broadcast_terms`` of the most frequent words are broadcast, and the
    rest use a shuffle join. The tree's hash ranges are processed in up to ``waves`` jobs, so that
    only one wave's windows are on executor disks at a time.

    A null or empty text consists of just the end token, and long texts are not truncated. Rows with
    null or duplicate ids are scored independently, other columns are ignored, and empty input
    produces an empty result.
    """
    if waves < 1:
        raise ValueError("waves must be at least 1")
    spark, routing = docs.sparkSession, model.routing
    folder = create_scratch_dir(spark, "language-scores")
    word_gains = Lookup.store(
        model.tree.filter(col("range") == _WORD).drop("range"), folder
    )
    release_shuffles(spark)
    words = word_gains.join(
        model.vocabulary, ["hash"], "left", skewed=False
    ).selectExpr(
        "key",
        "count",
        "1L AS n_known",
        "log10(count + 1) AS log_count",
        "nvl(gain, 0) AS gain",
    )

    def encode_tokens(
        _: pa.Array, tokens: TokenizedTexts
    ) -> dict[str, np.ndarray | pa.Array]:
        hashes = _hash_terms(tokens.distinct)[tokens.codes]
        window_routing = routing.value
        codes, literals = window_routing.book.encode(
            hashes, tokens.offsets, window_routing.width
        ).packed()
        return {
            "n_tokens": np.diff(tokens.offsets),
            "codes": codes,
            "spelled": literals,
        }

    row_key = struct(
        column(id_col).alias("id"), monotonically_increasing_id().alias("number")
    )
    unigram_sums = sum_over_terms(
        docs.select(row_key.alias("id"), sanitize_text(text_col).alias("text")),
        tokens_of,
        words,
        encode_tokens,
        "n_tokens:bigint,codes:binary,spelled:binary",
        folder,
        max_broadcast_terms,
        skewed=True,
    ).withColumn("number", col("id.number"))
    # A wave with fewer ranges than cores would leave some cores idle.
    max_waves = routing.value.range_count // spark.sparkContext.defaultParallelism
    sequence_gains = _compute_sequence_gains(
        unigram_sums, model, max(1, min(waves, max_waves)), folder
    )

    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = col("log_count") - col("n_tokens") * log_total
    return unigram_sums.join(sequence_gains, "number", "left").select(
        col("id.id").alias(id_col),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        (base_score + expr("gain + nvl(more, 0)")).alias("score"),
    )


def tokens_of(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the end token, which is the last distinct term."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, _END]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_salted_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        salt = (remaining + 1).view(np.uint64) * GOLDEN_GAMMA
        return salt + (uint64_view[positions] & _LOW_BYTES[remaining.clip(max=8)])

    hashes = read_salted_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    offsets = 8 * ranges(np.ones_like(n_extra), n_extra)
    extra_chunks = read_salted_chunks(
        starts[long_spans].repeat(n_extra) + offsets,
        lengths[long_spans].repeat(n_extra) - offsets,
    )
    hashes[long_spans] += segment_sums(
        mix_hashes(extra_chunks), lengths_to_offsets(n_extra)
    )
    return mix_hashes(hashes).view(np.int64)


def _hash_terms(terms: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(terms)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and offsets matching ``tokens_of``, without deduplicating terms."""
    data, byte_offsets = get_bytes_and_offsets(
        pc.ascii_lower(pc.binary_join_element_wise("", texts, "", " "))
    )
    boundaries = np.flatnonzero(np.diff(NOT_WHITESPACE[data])) + 1
    starts = boundaries[::2]
    offsets = np.searchsorted(boundaries[::2], byte_offsets)
    hashes = _hash_spans(data, starts, boundaries[1::2] - starts)
    return np.insert(hashes, offsets[1:], _hash_terms(_END)), offsets + np.arange(
        len(offsets)
    )


def _broadcast_routing(
    texts: DataFrame, words: Lookup, tokens: int, width: int
) -> Broadcast:
    """Broadcast a ``WindowRouting`` with a codebook of frequent ``words`` and the hot sequences."""
    sc = texts.sparkSession.sparkContext
    is_common = col("count") >= min_count_threshold(words.rows, MAX_BROADCAST_TERMS)
    common_words = words.rows.filter(is_common).select("hash", "count").toArrow()
    filter_size = min(MAX_FILTER_CELLS, 1 << (words.row_count // 2).bit_length())
    codebook = Codebook.of(
        common_words.sort_by([("count", "descending")])["hash"].to_numpy(),
        bloom.build_bloom_filter(words.rows, filter_size),
    )
    hot_index = _find_hot_sequences(texts, sc.broadcast(codebook), width)
    return sc.broadcast(
        WindowRouting(codebook, hot_index, width, tokens // TOKENS_PER_RANGE + 1)
    )


def _find_hot_sequences(texts: DataFrame, codebook: Broadcast, width: int) -> HashIndex:
    """Sample the texts to find sequences whose windows would fill at least half a range."""
    fraction = min(1.0, SAMPLED_PER_RANGE / TOKENS_PER_RANGE)

    def count_sequences(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices:
            encoded = codebook.value.encode(*_hash_tokens(batch["text"]), width)
            for parts in iter_context_suffix_hashes(
                build_windows(encoded.hashes, encoded.window_ends(), width)
            ):
                yield np.unique(combine_hashes(*parts), return_counts=True)

    sample_counts = map_batches(
        texts.sample(fraction, seed=0), count_sequences, "hash bigint, count bigint"
    )
    totals = sample_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    hot_sequences = totals.filter(col("count") >= fraction * TOKENS_PER_RANGE / 2)
    top_sequences = (
        hot_sequences.orderBy(desc("count")).limit(MAX_HOT_SEQUENCES).toArrow()
    )
    return build_hash_index(np.sort(top_sequences["hash"].to_numpy()))


def _group_sorted_batches(
    slices: Iterator[pa.RecordBatch], name: str
) -> Iterator[tuple[int, Iterator]]:
    """Group batches by the sorted column ``name``, yielding each value and its sub-batches."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in slices:
            boundaries = np.flatnonzero(np.diff(batch[name].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(split_batches(), lambda batch: batch[name][0].as_py())


def _count_frequent_sequences(
    texts: DataFrame,
    words: DataFrame,
    routing: Broadcast,
    min_count: int,
    scratch: Folder,
) -> DataFrame:
    """Return the ``hash``, exact ``count``, ``length`` and ``range`` of each frequent sequence.

    Each row also has the ``context`` (the sequence without its last token), ``suffix`` and
    ``suffix_count``. A range receives every occurrence of its sequences and their suffixes, except
    for ``words`` and hot sequences, whose counts are aggregated globally and joined afterwards.
    """
    max_buffered = 2 * TOKENS_PER_RANGE

    def pack_windows(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices:
            encoded = routing.value.book.encode(
                *_hash_tokens(batch["text"]), routing.value.width
            )
            yield routing.value.cells(encoded, np.arange(len(batch)))

    def count_by_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        levels, n_buffered = [[] for _ in range(routing.value.width - 1)], 0
        for batch in batches:
            text_ids, sequences = routing.value.unpack(batch)
            for level, (context, suffix, valid) in zip(levels, sequences):
                level.append(
                    (context[valid], suffix[valid], np.broadcast_to(1, valid.sum()))
                )
            if (n_buffered := n_buffered + len(text_ids)) > max_buffered:
                levels, n_buffered = [
                    [_merge_sequence_counts(level)[1:]] for level in levels
                ], 0
        return map(_merge_sequence_counts, levels)

    def find_frequent(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for range_id, batches in _group_sorted_batches(slices, "range"):
            prev_level = None
            for length, (hashes, context, suffix, counts) in enumerate(
                count_by_length(batches), start=2
            ):
                is_hot = routing.value.is_hot(hashes)
                selected = np.flatnonzero(is_hot | (counts >= min_count))
                suffix_counts = np.zeros_like(selected)
                if prev_level:
                    suffix_counts = prev_level[1][
                        np.searchsorted(prev_level[0], suffix[selected])
                    ]
                columns = (
                    values[selected] for values in (hashes, context, suffix, counts)
                )
                range_ids = np.where(is_hot[selected], _HOT, range_id)
                yield *columns, suffix_counts, np.full(len(selected), length), range_ids
                prev_level = hashes, counts * ~is_hot

    packed = map_batches(texts, pack_windows, CELLS_SCHEMA, _SLICE_BYTES)
    by_range = packed.repartition("range").sortWithinPartitions("range")
    range_counts = write_to_new_dir(
        map_batches(by_range, find_frequent, _COUNTED, _SLICE_BYTES), scratch
    ).read()
    is_hot = col("range") == _HOT
    needs_suffix_count = col("suffix_count") == 0
    hot_counts = (
        range_counts.filter(is_hot)
        .groupBy(range_counts.drop("count").columns)
        .agg(expr("sum(count) count"))
    )
    hot_counts = write_to_new_dir(
        hot_counts.filter(col("count") >= min_count), scratch
    ).read()
    global_counts = union_all([words, hot_counts]).selectExpr(
        "hash AS suffix", "count AS suffix_count"
    )
    sequences = range_counts.filter(~is_hot).unionByName(hot_counts)
    unresolved = sequences.filter(needs_suffix_count).drop("suffix_count")
    resolved = Lookup.store(global_counts, scratch).join(unresolved, ["suffix"])
    return sequences.filter(~needs_suffix_count).unionByName(resolved)


def _compute_sequence_gains(
    texts: DataFrame, model: LanguageModel, waves: int, folder: Folder
) -> DataFrame:
    """Sum the gains of multi-token sequences as ``more``, keyed by each encoded text's ``number``.

    Each task loads one range of the tree and streams the windows against it. If the input is much
    larger than the training corpus, each range is replicated across several salted keys (``lane``).
    """
    spark, routing = texts.sparkSession, model.routing
    hot_nodes = model.tree.filter(col("range") == _HOT).select("hash", "gain").toArrow()
    hot_broadcast = spark.sparkContext.broadcast(
        {name: hot_nodes[name].to_numpy() for name in ("hash", "gain")}
    )
    total_tokens = texts.agg(F.sum("n_tokens")).first()[0] or 0
    n_salts = max(1, total_tokens // (routing.value.range_count * TOKENS_PER_RANGE))

    def lookup_gains(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, batches in _group_sorted_batches(slices, "lane"):
            nodes = [hot_broadcast.value]
            for is_window_side, side_batches in _group_sorted_batches(batches, "side"):
                if is_window_side:
                    yield from _sum_window_gains(side_batches, nodes, routing.value)
                else:
                    nodes.extend(side_batches)

    def compute_wave_gains(wave: int) -> DataFrame:
        def pack_windows(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slices:
                encoded = routing.value.book.decode(batch)
                yield routing.value.cells(
                    encoded, batch["number"].to_numpy(), wave, waves
                )

        packed = map_batches(
            texts.select("codes", "spelled", "number"),
            pack_windows,
            CELLS_SCHEMA,
            _SLICE_BYTES,
        )
        salted_key = f"range * {n_salts} + pmod(hash(first), {n_salts}) AS lane"
        nodes = model.tree.filter(
            f"range >= 0 AND range % {waves} = {wave}"
        ).selectExpr(
            "X'' AS codes",
            "hash",
            "gain",
            f"explode(sequence(range * {n_salts}, (range + 1) * {n_salts} - 1)) AS lane",
            "0 AS side",
        )
        combined = union_all(
            [packed.selectExpr("*", salted_key, "1 AS side").drop("range"), nodes]
        )
        by_salted_key = combined.repartition("lane").sortWithinPartitions(
            "lane", "side"
        )
        partial_sums = map_batches(
            by_salted_key, lookup_gains, _PARTIAL_SUMS, _SLICE_BYTES
        )
        by_block = partial_sums.repartition("block").sortWithinPartitions("block")
        return map_batches(
            by_block, _sum_by_text, "number bigint, more double", _SLICE_BYTES
        )

    wave_results = []
    for wave in range(waves):
        if wave_results:
            # Spark holds a reference to its latest plan, so run a trivial job to release the last wave.
            spark.range(1, numPartitions=1).collect()
            release_shuffles(spark)
        wave_results.append(write_to_new_dir(compute_wave_gains(wave), folder).read())
    return union_all(wave_results).groupBy("number").agg(F.sum("more").alias("more"))


def _sum_window_gains(
    batches: Iterator[pa.RecordBatch], nodes: list, routing: WindowRouting
) -> Iterator[tuple]:
    """Look up window gains in ``nodes`` and yield per-text partial sums, packed by text block."""
    hashes, gains = (
        np.concatenate([part[name] for part in nodes]) for name in ("hash", "gain")
    )
    order = np.argsort(hashes)
    index, gains = build_hash_index(hashes[order]), np.append(gains[order], 0)
    for batch in batches:
        text_ids, sequences = routing.unpack(batch)
        window_gains = sum(
            gains[lookup_hashes(index, combine_hashes(*parts))] * valid
            for *parts, valid in sequences
        )
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        sums = np.add.reduceat(window_gains, starts)
        blocks, positions = np.divmod(text_ids[starts[sums != 0]], _BLOCK_TEXTS)
        offsets = np.flatnonzero(np.diff(blocks, prepend=-1, append=-2))
        columns = sums[sums != 0], positions.astype(np.uint16)
        packed = (
            to_binary_array(values.view(np.uint8), values.itemsize * offsets)
            for values in columns
        )
        yield *packed, blocks[offsets[:-1]]


def _sum_by_text(slices: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Aggregate packed partial sums, sorted by block, into text ids and their totals."""
    for block, batches in _group_sorted_batches(slices, "block"):
        totals = np.zeros(_BLOCK_TEXTS)
        for batch in batches:
            positions = np.frombuffer(
                get_bytes_and_offsets(batch["places"])[0], np.uint16
            )
            totals += np.bincount(
                positions,
                np.frombuffer(get_bytes_and_offsets(batch["sums"])[0]),
                _BLOCK_TEXTS,
            )
        positions = np.flatnonzero(totals)
        yield block * _BLOCK_TEXTS + positions, totals[positions]


def _merge_sequence_counts(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Return the hash, context, suffix and total count of each distinct sequence, sorted by hash."""
    context, suffix, counts = map(np.concatenate, zip(*parts))
    hashes = combine_hashes(context, suffix)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    first_indices = order[starts]
    return [
        hashes[starts],
        context[first_indices],
        suffix[first_indices],
        np.add.reduceat(counts[order], starts),
    ]


def _with_context_counts(counts: DataFrame, words: DataFrame, width: int) -> DataFrame:
    """Add each context's count, range (``home``) and suffix count (``chances``) to its sequences."""
    contexts = union_all([words, counts.filter(col("length") < width)]).selectExpr(
        "hash AS context",
        "count AS context_count",
        "suffix_count AS chances",
        "range AS home",
    )
    return skew_join(counts, contexts.hint("merge"), ["context"], "inner")


def _with_probabilities(sequences: DataFrame, discount: float) -> DataFrame:
    """Add the conditional probabilities of each sequence's last token.

    ``observed`` and ``smoothed`` condition on the full context, before and after discounting.
    ``expected`` and ``inherited`` are the equivalents for the backoff context, which is one token
    shorter. Bigrams back off to the root.
    """
    suffix_count = col("suffix_count")
    backoff_total = col("chances")
    root_count = when(col("length") == 2, suffix_count + 1)
    return sequences.withColumns(
        {
            "observed": col("count") / col("context_count"),
            "smoothed": (col("count") - discount) / col("context_count"),
            "expected": root_count.otherwise(suffix_count) / backoff_total,
            "inherited": root_count.otherwise(suffix_count - discount) / backoff_total,
        }
    )


def _build_context_tree(
    sequences: DataFrame, max_context: int, penalty: float, scratch: Folder
) -> DataFrame:
    """Build the tree from the contexts that pass the divergence test and all their suffixes.

    A retained context adds a backoff weight, ``others``, to the log10 probability its suffix gives
    any next token. A frequent successor cancels that weight and adds its own log ratio. The gains
    over a position's suffixes therefore sum to the prediction of the longest retained context.
    """

    def build_kl_term(observed: str, expected: str) -> str:
        eps = f"{np.finfo(float).eps}D"
        return f"({observed}) * ln(greatest({observed}, {eps}) / greatest({expected}, {eps}))"

    # Infrequent successors are pooled into a single outcome for the test.
    infrequent_term = build_kl_term("1 - sum(observed)", "1 - sum(expected)")
    divergence = expr(
        f"sum({build_kl_term('observed', 'expected')}) + {infrequent_term}"
    )
    contexts = sequences.groupBy("context", "home", "context_count").agg(
        (col("context_count") * divergence > penalty * F.count("*")).alias("passes"),
        expr("log10((1 - sum(smoothed)) / (1 - sum(inherited))) AS others"),
    )
    contexts = write_to_new_dir(contexts.drop("context_count"), scratch).read()
    required_hashes = contexts.filter("passes").selectExpr("context AS hash")
    for length in range(max_context, 1, -1):
        level = sequences.filter(col("length") == length)
        suffixes = (
            level.join(required_hashes, "hash", "left_semi").select("suffix").distinct()
        )
        required_hashes = required_hashes.union(
            write_to_new_dir(suffixes, scratch).read()
        )
    retained_contexts = contexts.drop("passes").join(
        required_hashes.toDF("context"), "context", "left_semi"
    )
    retained_contexts = Lookup.store(retained_contexts, scratch)
    release_shuffles(scratch.spark)
    successors = retained_contexts.select("context", "others").join(
        sequences, ["context"]
    )
    return (
        successors.selectExpr(
            "hash", "range", "log10(smoothed / inherited) - others AS gain"
        )
        .union(retained_contexts.rows)
        .groupBy("hash", "range")
        .agg(F.sum("gain").alias("gain"))
    )
