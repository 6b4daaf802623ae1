"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of ``byte * base ** position`` modulo a prime, for two primes. Each
chunk contributes its own fingerprint times ``base ** offset``, so the chunks of a very large text
can be hashed in separate tasks and then summed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit

from tableferry.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    ranges,
    segment_sums,
)
from tableferry.llm.batches import column, document_key, make_batched_udf
from tableferry.operators.lookup import Lookup
from tableferry.runtime import union_all
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

CHUNK_BYTES = 1 << 16
# Upper bound on the average number of copies of a chunk compared per salt value.
COPIES_PER_SALT = 32


@dataclass(frozen=True)
class PolynomialHashParams:
    """Pairs of a base and a prime below ``2 ** 31``. They affect performance, not correctness."""

    terms: tuple[tuple[int, int], ...] = (
        (950_706_376, 2_147_483_647),
        (40_014, 2_147_483_563),
    )

    def hash_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's fingerprint under each polynomial."""
        data, byte_offsets = get_bytes_and_offsets(chunks)
        lengths = np.diff(byte_offsets)
        positions = ranges(np.zeros_like(lengths), lengths)
        hashes = [
            segment_sums(
                _compute_modular_powers(base, prime, lengths.max()).take(positions)
                * data,
                byte_offsets,
            )
            % prime
            for base, prime in self.terms
        ]
        offsets = np.arange(len(chunks) + 1) * len(self.terms)
        return list_array(np.column_stack(hashes).ravel(), offsets)

    def shifted_sql(self, chunk_bytes: int) -> list[str]:
        """Return SQL per polynomial that shifts a chunk's ``hashes`` to the offset of its ``number``."""
        shifted_exprs = []
        for term_index, (base, prime) in enumerate(self.terms):
            # Square-and-multiply: one factor for each set bit in the chunk number.
            factors = ", ".join(
                f"{pow(base, chunk_bytes << bit, prime)}L" for bit in range(31)
            )
            shifted_exprs.append(
                f"""aggregate(sequence(0, length(bin(number)) - 1), hashes[{term_index}], (share, bit) ->
                    IF(getbit(number, bit) = 1, share * array({factors})[bit] % {prime}, share))"""
            )
        return shifted_exprs


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: PolynomialHashParams = PolynomialHashParams(),
) -> DataFrame:
    """Group identical texts and return each row's id, ``keep_id``, ``group_size`` and ``kept``.

    Texts are compared byte for byte. In each group, the row with the largest id is kept, and
    ``keep_id`` is its id. Only texts that share a fingerprint are re-read and compared, so a hash
    collision costs time but never groups different texts.

    Null text is treated as empty, and long texts are not truncated. Null ids sort first. Duplicate
    rows all count towards ``group_size`` and each produce an output row, but exactly one row per
    group is kept. Other columns are ignored, and empty input produces an empty result.
    """
    folder = create_scratch_dir(docs.sparkSession, "exact-duplicates")
    content = coalesce(column(text_col).cast("string").cast("binary"), lit(b""))
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), content.alias("content")
    )
    fingerprints = write_to_new_dir(
        fingerprint_texts(texts, chunk_bytes, polynomials), folder
    ).read()
    with folder.fresh_child("comparison") as scratch:
        members = _verify_duplicate_candidates(
            texts, fingerprints, chunk_bytes, scratch
        )
        group_sizes = members.groupBy("leader").agg(F.sum("copies").alias("total"))
        members = Lookup.store(group_sizes, scratch).join(members, ["leader"])
        groups = Lookup.store(members.select("key", "leader", "total"), folder)
    return (
        groups.join(fingerprints, ["key"], "left", skewed=False)
        .selectExpr("*", "explode(sequence(1, copies)) AS copy")
        .select(
            col("key.id").alias(id_col),
            expr("nvl(leader, key).id AS keep_id"),
            expr("nvl(total, copies) AS group_size"),
            expr("copy = 1 AND nvl(leader, key) = key AS kept"),
        )
    )


def fingerprint_texts(
    texts: DataFrame, chunk_bytes: int, polynomials: PolynomialHashParams
) -> DataFrame:
    """Return the ``fingerprint`` of the binary ``content`` and the number of ``copies`` per ``key``.

    Each text's first chunk is hashed without a shuffle. The remaining chunks are repartitioned
    across the cluster.
    """
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError(
            "chunk_bytes must be from 1 to 2 ** 24, or the sums could overflow"
        )
    tail_chunks = _split_into_chunks(
        texts.filter(f"length(content) > {chunk_bytes}"), chunk_bytes, first=1
    )
    chunks = _split_into_chunks(texts, chunk_bytes, last="0").union(
        tail_chunks.repartition("key", "number")
    )
    hashes = make_batched_udf(polynomials.hash_chunks, "array<bigint>", 1 << 18)(
        col("chunk")
    )
    hashed_chunks = chunks.select(
        "key", "number", length("chunk").alias("size"), hashes.alias("hashes")
    )
    # Duplicate rows contribute each chunk once per copy, so divide the sums by the copy count.
    copies_sql = "count_if(number = 0)"
    sum_exprs = (
        f"(sum({shifted_expr}) DIV {copies_sql}) % {prime}"
        for shifted_expr, (_, prime) in zip(
            polynomials.shifted_sql(chunk_bytes), polynomials.terms
        )
    )
    return hashed_chunks.groupBy("key").agg(
        expr(
            f"array(sum(size) DIV {copies_sql}, {', '.join(sum_exprs)}) AS fingerprint"
        ),
        expr(f"{copies_sql} AS copies"),
    )


def _verify_duplicate_candidates(
    texts: DataFrame, fingerprints: DataFrame, chunk_bytes: int, scratch: Folder
) -> DataFrame:
    """Return the duplicate candidates, each with a ``leader`` verified to have the same text.

    Candidates that match their leader's fingerprint but not its text are regrouped in another pass.
    """
    candidates = _assign_leaders(fingerprints, scratch)
    if not candidates.row_count:
        return candidates.rows
    candidate_texts = candidates.select("key").join_sparse(
        texts, ["key"], "left_semi", skewed=False
    )
    chunks = write_to_new_dir(
        _split_into_chunks(candidate_texts, chunk_bytes), scratch
    ).read()
    verified = []
    while (
        collisions := Lookup.store(_find_hash_collisions(chunks, candidates), scratch)
    ).row_count:
        verified.append(
            collisions.join(candidates.rows, ["key"], "left_anti", skewed=False)
        )
        pending = collisions.join(candidates.rows, ["key"], "left_semi", skewed=False)
        candidates = _assign_leaders(pending.select(fingerprints.columns), scratch)
    return union_all([*verified, candidates.rows])


def _assign_leaders(fingerprints: DataFrame, scratch: Folder) -> Lookup:
    groups = (
        fingerprints.groupBy("fingerprint")
        .agg(F.max("key").alias("leader"), F.count("*").alias("members"))
        .filter("members > 1")
        .selectExpr(
            "fingerprint", "leader", f"int(ceil(members / {COPIES_PER_SALT})) AS lanes"
        )
    )
    return Lookup.store(
        Lookup.store(groups, scratch).join(fingerprints, ["fingerprint"]), scratch
    )


def _find_hash_collisions(chunks: DataFrame, candidates: Lookup) -> DataFrame:
    """Return the keys of candidates that differ from their leader in any chunk.

    The sort-merge join buffers one leader chunk at a time. The join is salted on ``lane`` to avoid
    skew: leader chunks are replicated per salt value, so each task gets only a few copies of a chunk.
    """
    candidate_chunks = candidates.select("key", "leader", "lanes").join(
        chunks, ["key"], skewed=False
    )
    leader_chunks = (
        candidate_chunks.filter("key = leader")
        .distinct()
        .selectExpr(
            "leader",
            "number",
            "chunk AS original",
            "explode(sequence(1, lanes)) AS lane",
        )
    )
    member_chunks = candidate_chunks.filter("key <> leader").selectExpr(
        "key", "leader", "number", "chunk", "1 + pmod(hash(key), lanes) AS lane"
    )
    pairs = member_chunks.join(
        leader_chunks.hint("merge"), ["leader", "number", "lane"]
    )
    return pairs.filter("chunk <> original").select("key").distinct()


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, first: int = 0, last: str | None = None
) -> DataFrame:
    """Split each text into numbered chunks. An empty text produces one empty chunk."""
    last = last or f"int(greatest(length(content) - 1, 0) DIV {chunk_bytes})"
    return texts.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS number"
    ).selectExpr(
        "key",
        "number",
        f"substring(content, number * {chunk_bytes} + 1, {chunk_bytes}) AS chunk",
    )


def _compute_modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers
