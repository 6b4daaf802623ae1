"""Balance shards by bytes, tokens and rows using vector bin packing (Panigrahy et al., 2011).

Each group of documents that must be co-located is a vector of its fractions of the three totals.
In descending order of size, each group is assigned to the shard whose residual capacity has the
highest dot product with it, among the shards with enough byte capacity left.

This heuristic is sequential, so the work is split at two levels. Groups are bucketed into a few
size tiers, which are processed in order. Each tier is hash-partitioned into lanes, and each lane
packs its own portion of every shard's residual capacity. No group is large relative to its lane,
so the combined result is balanced.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tableferry.llm.arrays import NOT_WHITESPACE, get_bytes_and_offsets
from tableferry.llm.batches import column, make_batched_udf, sanitize_text
from tableferry.llm.ranking import with_global_index
from tableferry.operators.lookup import Lookup
from tableferry.runtime import collect_metadata, union_all
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

# The dimensions to balance and their weights in the dot product.
DIMENSIONS = ("size", "n_tokens", "n_rows")
WEIGHTS = (4, 1, 1)
# Maximum size ratio between groups in the same tier.
TIER_RATIO = 256
# Approximate number of groups per shard in each lane.
GROUPS_PER_SHARD_AND_LANE = 1024


def assign_shards(
    docs: DataFrame,
    num_shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None,
    tokens_col: str | None = None,
) -> DataFrame:
    """Return each row's id, ``size``, ``n_tokens``, and zero-based ``shard`` and ``slot`` in it.

    ``size`` is the text's byte length plus one for a separator. ``n_tokens`` comes from
    ``tokens_col``, with null and negative values treated as 0, and defaults to the number of words
    split on ASCII whitespace plus one end token. Rows with the same ``group_col`` value (including
    null), or by default the same text, go to the same shard. Slots are contiguous and ordered by a
    hash of the id, so rows are in pseudorandom order within each shard.

    Bytes take priority if the three dimensions cannot all be balanced. Groups are never split, so a
    group above the target shard size fills one oversized shard and the other shards split the rest.
    Ties go to the lowest shard number, and the result does not depend on input row order.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with
    null or duplicate ids each get a slot. Other columns are ignored, and empty input produces an
    empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text = coalesce(column(text_col).cast("string"), lit(""))
    if tokens_col:
        token_count = greatest(column(tokens_col).cast("bigint"), lit(0))
    else:
        token_count = (
            make_batched_udf(_count_words, "bigint")(sanitize_text(text_col)) + 1
        )
    doc_stats = docs.select(
        column(id_col).alias("id"),
        # A hash collision is harmless: it only puts both groups in the same shard.
        xxhash64(column(group_col) if group_col else text).alias("group"),
        (octet_length(text).cast("bigint") + 1).alias("size"),
        token_count.alias("n_tokens"),
    ).withColumn("row", monotonically_increasing_id())

    work_dir = create_scratch_dir(docs.sparkSession, "shards")
    with work_dir.fresh_child("packing") as scratch_dir:
        staged_df = write_to_new_dir(doc_stats, scratch_dir).read()
        groups = staged_df.groupBy("group").agg(
            F.sum("size").alias("size"),
            F.sum("n_tokens").alias("n_tokens"),
            count("*").alias("n_rows"),
        )
        assigned_df = _assign_groups_to_shards(groups, num_shards, scratch_dir).join(
            staged_df, ["group"]
        )
        sort_keys = ["shard", xxhash64("id", "group"), "row"]
        indexed_df = with_global_index(assigned_df, sort_keys, "position", work_dir)
    shard_offsets = indexed_df.groupBy("shard").agg(F.min("position").alias("first"))
    return indexed_df.join(broadcast(shard_offsets), "shard").select(
        col("id").alias(id_col),
        "size",
        "n_tokens",
        "shard",
        expr("position - first AS slot"),
    )


def pack_bins(vectors: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each of ``vectors`` to a bin, given one row of residual ``capacity`` per bin.

    Each dimension is normalized by the amount still unassigned, so the one that runs out first is
    balanced first. The first dimension is also a capacity constraint: a vector goes to a bin where
    it fits in that dimension, falling back to the bin with the most free space.
    """
    residual = capacity.astype(float)
    bins = np.empty(len(vectors), np.int32)
    free_space = residual[:, 0]
    remaining = vectors[::-1].cumsum(axis=0)[::-1]
    scaled = vectors * WEIGHTS / np.where(remaining > 0, remaining, 1) ** 2
    for i, vector in enumerate(vectors):
        dot_products = residual @ scaled[i]
        best_bin = dot_products.argmax()
        if free_space[best_bin] < vector[0]:
            fits = free_space >= vector[0]
            best_bin = (
                np.where(fits, dot_products, -np.inf).argmax()
                if fits.any()
                else free_space.argmax()
            )
        residual[best_bin] -= vector
        bins[i] = best_bin
    return bins


def balanced_fill_level(loads: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the per-dimension level reached by spreading the remaining load over the emptier bins."""
    cumulative_loads = (
        totals - loads.sum(axis=0) + np.sort(loads, axis=0).cumsum(axis=0)
    )
    return (cumulative_loads / np.arange(1, len(loads) + 1)[:, None]).min(axis=0)


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    in_word = NOT_WHITESPACE.take(data)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(after_boundary[:-1] & in_word), offsets))
    )


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, scratch_dir: Folder
) -> Lookup:
    """Build a ``group`` to ``shard`` lookup, collecting only shard and tier totals to the driver."""
    write_result = write_to_new_dir(
        groups, scratch_dir, **{name: F.sum(name) for name in DIMENSIONS}
    )
    totals = np.array([write_result.metrics[name] or 1 for name in DIMENSIONS])
    max_fraction = greatest(
        *(col(name) / int(total) for name, total in zip(DIMENSIONS, totals))
    )
    tiered_df = write_result.read().withColumn(
        "tier", floor(-log(float(TIER_RATIO), max_fraction))
    )
    tier_stats = collect_metadata(
        tiered_df.groupBy("tier").agg(count("*"), F.sum("size")), "tiers"
    )

    loads = np.zeros((num_shards, len(DIMENSIONS)), np.int64)
    assignments = [
        write_result.read().withColumn("shard", lit(None).cast("int")).limit(0)
    ]
    for tier, num_groups, tier_bytes in sorted(tier_stats):
        num_lanes = -(-num_groups // (num_shards * GROUPS_PER_SHARD_AND_LANE))
        packer = _make_lane_packer(
            (balanced_fill_level(loads, totals) - loads) / tier_bytes, totals
        )
        groups_by_lane = (
            tiered_df.filter(col("tier") == tier)
            .drop("tier")
            .groupBy(pmod("group", num_lanes))
        )
        assignments.append(
            write_to_new_dir(
                groups_by_lane.applyInArrow(packer, assignments[0].schema), scratch_dir
            ).read()
        )
        tier_loads = assignments[-1].groupBy("shard").sum(*DIMENSIONS)
        for shard, *load in collect_metadata(tier_loads, "shards"):
            loads[shard] += load
    return Lookup.store(union_all(assignments).select("group", "shard"), scratch_dir)


def _make_lane_packer(capacity_per_byte: np.ndarray, totals: np.ndarray) -> Callable:
    """Build a function that packs a lane into residual capacity proportional to its bytes."""

    def pack_lane(groups: pa.Table) -> pa.Table:
        group_loads = np.column_stack([groups[name].to_numpy() for name in DIMENSIONS])
        vectors = group_loads / totals
        order = np.lexsort((groups["group"].to_numpy(), -vectors.sum(axis=1)))
        shard_ids = pack_bins(
            vectors[order], capacity_per_byte * group_loads[:, 0].sum() / totals
        )
        return groups.take(order).append_column("shard", pa.array(shard_ids))

    return pack_lane
