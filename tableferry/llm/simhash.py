"""Find near-duplicates with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

If two fingerprints are within Hamming distance ``d``, at least one of their ``m`` segments is
within ``d // m``. Each distinct fingerprint is therefore indexed by segment and probes the few
segment values within that radius of its own. Candidates are then verified on the full fingerprint.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from tableferry.llm.arrays import (
    NOT_WHITESPACE,
    get_bytes_and_offsets,
    ranges,
    split_words,
)
from tableferry.llm.batches import column, make_batched_udf, map_batches, sanitize_text
from tableferry.operators.components import connected_components
from tableferry.operators.key_filter import split_by_keys
from tableferry.operators.lookup import Lookup
from tableferry.operators.skew import skew_join
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

SEED = 42
# Upper bound on the average number of fingerprints per index page.
PAGE_SIZE = 256

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the document's connected component, including its own.

    Null and empty texts have fingerprint 0, which is matched like any other, and long texts are not
    truncated. A tied majority vote yields a 0 bit. Duplicate rows are preserved. Rows with null ids
    are matched normally but excluded from the minimum, so ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input produces an empty result.
    """
    work_dir = create_scratch_dir(docs.sparkSession, "simhash")
    simhash_udf = make_batched_udf(
        partial(fingerprints, shingle_words=shingle_words), "bigint", 1 << 20
    )
    doc_fingerprints = write_to_new_dir(
        docs.select(
            column(id_col).alias("id"),
            simhash_udf(sanitize_text(text_col)).alias("fingerprint"),
        ),
        work_dir,
    ).read()
    with work_dir.fresh_child("index") as scratch_dir:
        edges = link_fingerprints(doc_fingerprints, max_distance, scratch_dir)
        roots = connected_components(edges, work_dir).select(
            "node AS fingerprint", "root"
        )
    clustered_df = roots.join(doc_fingerprints, ["fingerprint"], "left").selectExpr(
        "id", "fingerprint", "nvl(root, fingerprint) AS root"
    )
    component_ids = (
        clustered_df.groupBy("root")
        .agg(F.min("id").alias("least"), count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        Lookup.store(component_ids.drop("size"), work_dir)
        .join(clustered_df, ["root"], "left")
        .select(
            col("id").alias(id_col),
            "fingerprint",
            expr("nvl(least, id) AS component_id"),
        )
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are words joined
    by spaces, weighted by frequency. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    data, byte_offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(words.distinct, 0, 0, b" ").take(words.codes)
    )
    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        (byte_offsets[starts] + 1).data,
        byte_offsets[starts + widths.repeat(shingle_counts)].data,
    )
    buffer = data.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], SEED) for start, end in spans), "<u8"
    )

    # Building a histogram per byte takes an eighth of the work of counting each bit.
    row_offsets = np.arange(len(texts)).repeat(shingle_counts) * 256
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            row_offsets + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority = (
            2 * (histogram.astype(np.float64) @ _BITS_OF_BYTE) > shingle_counts[:, None]
        )
        result[:, byte_index] = np.packbits(majority, bitorder="little")
    return pa.array(result.view("<i8").ravel())


def link_fingerprints(
    rows: DataFrame, max_distance: int, scratch_dir: Folder
) -> DataFrame:
    """Return edges (``node``, ``target``) with the same connectivity as all near-duplicate pairs.

    Identical fingerprints are deduplicated. Skewed buckets are split into pages that separate tasks
    search, and each task emits only a spanning forest of its verified pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    distinct_df = write_to_new_dir(
        rows.select("fingerprint").distinct(), scratch_dir
    ).read()
    boundaries = np.linspace(0, 64, max_distance // 2 + 2).astype(int).tolist()
    radius = max_distance // (len(boundaries) - 1)
    segments = array(
        *(_segment_masks(low, high, radius) for low, high in pairwise(boundaries))
    )
    entries = distinct_df.select("fingerprint", inline(segments)).withColumn(
        "value", expr("fingerprint & mask")
    )

    bucket_keys = ["segment", "value"]
    page_keys = ["segment", "value", "page"]
    # Most buckets hold one fingerprint, so this table grows with the corpus. Do not broadcast it.
    write_result = write_to_new_dir(
        entries.groupBy(bucket_keys).agg(
            expr(f"int(ceil(count(*) / {PAGE_SIZE})) AS pages"),
            expr("min(fingerprint) AS lowest"),
        ),
        scratch_dir,
    )
    bucket_stats = write_result.read()
    skewed_buckets = Lookup.store(
        bucket_stats.filter("pages > 1").drop("lowest"), scratch_dir
    )
    pages = (
        skewed_buckets.join(
            entries.select("fingerprint", *bucket_keys), bucket_keys, "left"
        )
        .withColumn("page", expr("pmod(hash(fingerprint), nvl(pages, 1))"))
        .groupBy(page_keys)
        .agg(collect_list("fingerprint").alias("members"))
    )
    probes = entries.selectExpr(
        "fingerprint", *bucket_keys, "explode(flips) AS flip"
    ).selectExpr("fingerprint", "segment", "value ^ flip AS value")
    filtered_probes, _ = split_by_keys(
        probes, bucket_stats, bucket_keys, write_result.row_count
    )
    # Matching is symmetric, so only the larger fingerprint of each pair needs to probe.
    page_probes = (
        skew_join(filtered_probes, bucket_stats.hint("merge"), bucket_keys, "inner")
        .filter("lowest < fingerprint")
        .selectExpr(
            "fingerprint", *bucket_keys, "explode(sequence(0, pages - 1)) AS page"
        )
    )
    candidates = page_probes.join(pages.hint("merge"), page_keys).select(
        "members", "fingerprint"
    )
    verify = partial(_verify_links, max_distance=max_distance)
    return map_batches(candidates, verify, "node bigint, target bigint", 1 << 20)


def _segment_masks(low: int, high: int, radius: int) -> Column:
    """Build a struct of a segment's id, bitmask and all masks flipping up to ``radius`` bits."""

    def build_mask(bits: Iterable[int]) -> Column:
        return expr(f"{np.uint64(sum(1 << bit for bit in bits)).view(np.int64)}L")

    bit_flips = (
        bits
        for size in range(radius + 1)
        for bits in combinations(range(low, high), size)
    )
    return struct(
        lit(low).alias("segment"),
        build_mask(range(low, high)).alias("mask"),
        array(*map(build_mask, bit_flips)).alias("flips"),
    )


def _verify_links(
    slices: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple]:
    for batch in slices:
        candidates = batch["members"].flatten().to_numpy()
        probes = (
            batch["fingerprint"].to_numpy().repeat(batch["members"].value_lengths())
        )
        is_match = (
            np.bitwise_count((candidates ^ probes).view(np.uint64)) <= max_distance
        )
        yield _spanning_forest(probes[is_match], candidates[is_match])


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.append(left, right), return_inverse=True)
    endpoints = endpoints.reshape(2, len(left))
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]
