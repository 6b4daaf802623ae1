"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each normalised line gets SimHash fingerprints, which are split into blocks. By the pigeonhole
principle, two fingerprints that differ in fewer positions than there are blocks share at least one
block, so blocks serve as join keys (Manku, Jain and Das Sarma, 2007). Length and fingerprint
distance filters discard chance matches before any text is shuffled. The remaining pairs are
verified by edit distance.

Large steps run in waves, so disk usage scales with the corpus size rather than the number of pairs.
The normalised text is replaced by its fingerprints one partition at a time, and is recomputed for
the lines that may need to be compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lag,
    lower,
    max_by,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    split,
    struct,
    trim,
)

from tableferry.llm.batches import document_key, sanitize_text
from tableferry.llm.edit_similarity import with_similarity
from tableferry.llm.line_fingerprints import (
    BLOCKS,
    SKETCH_COLUMNS,
    SKETCH_BITS,
    fingerprint_lines,
    sketch_distance_sql,
    with_sketch,
)
from tableferry.operators.components import connected_components
from tableferry.operators.key_filter import split_by_keys
from tableferry.operators.lookup import Lookup
from tableferry.operators.waves import WaveScheduler
from tableferry.runtime import union_all
from tableferry.storage.folders import Folder, create_scratch_dir
from tableferry.storage.parquet import WriteResult, read_parquet_dirs, write_to_new_dir

# Upper bound on the average number of lines per page (the part of a bucket one task processes).
PAGE_SIZE = 256
# Preceding lines paired with each line per bucket, and how many of the nearest are compared first.
NEIGHBOURS, CLOSEST = 2, 2
# Number of partitions of normalised text. Each is deleted once it has been fingerprinted.
TEXT_SHARES = 4

# Match word separators from their first non-space character. Java's regex engine checks an explicit
# list of common letters much faster than Unicode categories.
_LATIN = "".join(letter for letter in map(chr, range(256)) if letter.islower())
_PUNCTUATION = rf"[^ {_LATIN}](?<![\p{{L}}\p{{N}}\p{{M}}])[^\p{{L}}\p{{N}}\p{{M}}]*+"
_PAGE_KEY = ["bucket", "page"]
_LINE_POSITION_HASH = "xxhash64(key, number)"
_ZSTD_OPTIONS = {"compression": "zstd"}
# Approximate on-disk bytes for a line without its text, its SimHash votes, one block, and one pair.
_LINE_BYTES = 40
_VOTES_BYTES = 280
_BLOCK_BYTES = 12
_PAIR_BYTES = 100


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_distance: int = 72,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Deduplicate lines and return each row's id, remaining ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds and numbered from 0. Normalisation lowercases a line and joins its
    runs of letters and digits with spaces. Two lines match if their normalised forms are equal, or
    if they are candidates and their edit distance is at most ``1 - min_similarity`` times the longer
    length. Only the first occurrence in each connected component is kept, ordered by id and then by
    line number. Lines without a letter or digit are always kept, and kept lines are not modified.

    Two lines are candidates if they share a fingerprint block and their 192-bit sketches differ in
    at most ``max_distance`` bits. Lines that differ by one word almost always qualify. Recall drops
    as edits get denser, to about 95% with a typo in every fifth word of a long line.

    Null text is treated as one empty line, and long texts and lines are not truncated. Null ids sort
    first, and a checksum of the text breaks ties between equal ids. Duplicate rows count as one
    document and all get the same result. Other columns are ignored, and empty input produces an
    empty result.
    """
    if not 0 <= max_distance <= SKETCH_BITS:
        raise ValueError(f"max_distance must be from 0 to {SKETCH_BITS}")
    folder = create_scratch_dir(docs.sparkSession, "repeated-lines")
    documents = docs.select(
        document_key(id_col, text_col).alias("key"),
        split(sanitize_text(text_col), "\n").alias("lines"),
    )
    raw_lines = documents.select(
        "key", posexplode_outer("lines").alias("number", "raw")
    )
    is_candidate = _is_candidate_pair(max_distance, min_similarity)
    with folder.fresh_child("search") as scratch:
        total_bytes = expr(f"nvl(sum(octet_length(text) + {_LINE_BYTES}L), 0)")
        lines = normalise_lines(raw_lines)
        partitioned_lines = lines.withColumn(
            "share", expr(f"pmod(line.digest, {TEXT_SHARES})")
        )
        stored_lines = write_to_new_dir(
            partitioned_lines, scratch, ["share"], _ZSTD_OPTIONS, size=total_bytes
        )
        scheduler = WaveScheduler(stored_lines.metrics["size"])
        occurrences = write_to_new_dir(
            stored_lines.read().drop("text", "share"), scratch
        ).read()
        members = _find_bucket_members(stored_lines, scheduler, scratch).read()
        neighbours = write_to_new_dir(
            _rank_neighbours(members, is_candidate), scratch
        ).read()
        scheduler.release(scratch)
        # In smaller buckets, the neighbour pairs already cover every pair of lines.
        large_buckets = members.filter(col("size") > min(NEIGHBOURS + 1, PAGE_SIZE))
        candidate_texts = _candidate_line_texts(
            raw_lines, occurrences, neighbours, large_buckets, scratch
        )
        roots = _cluster_similar_lines(
            neighbours,
            large_buckets,
            candidate_texts,
            is_candidate,
            min_similarity,
            scheduler,
            scratch,
        )
        removed_lines = Lookup.store(
            _duplicate_lines_per_document(occurrences, roots, scratch), folder
        )
    scheduler.release(folder)

    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n])"
    )
    return removed_lines.join_sparse(documents, ["key"], "left", skewed=False).select(
        col("key.id").alias(id_col),
        array_join(expr(f"IF(isnull(removed), lines, {kept_lines_sql})"), "\n").alias(
            "text"
        ),
        size("lines").alias("n_lines"),
        expr("nvl(removed, array()) AS removed_lines"),
    )


def normalise_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the ``key``, ``number`` and normalised ``text`` of each ``raw`` line containing a word.

    The ``line`` struct holds 96 hash bits and the length, and is a compact surrogate key for the text.
    """
    cleaned_text = regexp_replace(lower("raw"), _PUNCTUATION, " ")
    collapse_spaces_sql = (
        "IF(contains(text, '  '), regexp_replace(text, '  +', ' '), text)"
    )
    line_key_sql = "struct(xxhash64(text) AS digest, crc32(text) AS checksum, length(text) AS length)"
    # The one-element explode keeps Spark from normalising each line again for the filter.
    return (
        raw_lines.select(
            "key", "number", explode_outer(array(trim(cleaned_text))).alias("text")
        )
        .filter("text <> ''")
        .withColumn("text", expr(collapse_spaces_sql))
        .withColumn("line", expr(line_key_sql))
    )


def _cluster_similar_lines(
    neighbours: DataFrame,
    large_buckets: DataFrame,
    lines: WriteResult,
    is_candidate: Column,
    min_similarity: float,
    scheduler: WaveScheduler,
    scratch: Folder,
) -> Lookup:
    """Map each matched line (``node``) to its component ``root`` without an all-pairs comparison.

    The first pass compares each line with its nearest neighbours, which connects most variants of a
    line. The second compares it with its remaining neighbours that are still in another component.
    In ``large_buckets``, lines outside the largest component are also compared with all other
    lines. This finds every edge that could still merge two components.
    """

    def compare_pairs(pairs: DataFrame, texts: Lookup, folder: Folder) -> DataFrame:
        return _verify_pairs(pairs, texts, min_similarity, folder)

    def find_new_edges(pairs: DataFrame, texts: Lookup, folder: Folder) -> DataFrame:
        pending_pairs = pairs.distinct().join(
            compared_pairs, ["node", "target"], "left_anti"
        )
        results = write_to_new_dir(
            compare_pairs(pending_pairs, texts, folder), folder
        ).read()
        return results.filter("similar").drop("similar")

    nearest_pairs = neighbours.filter(col("rank") <= CLOSEST).drop("rank")
    remaining_pairs = neighbours.filter(col("rank") > CLOSEST).drop("rank")
    compared_pairs = _compare_in_waves(
        compare_pairs, nearest_pairs, lines, scheduler, scratch
    )
    roots = connected_components(compared_pairs.filter("similar"), scratch)
    disconnected_pairs = (
        _with_roots(remaining_pairs, roots)
        .filter("node_root <> target_root")
        .select("node", "target")
    )
    second_pass_pairs = _cross_group_pairs(
        large_buckets, roots, is_candidate, scratch
    ).union(write_to_new_dir(disconnected_pairs, scratch).read())
    scheduler.release(scratch)
    edges = _compare_in_waves(
        find_new_edges, second_pass_pairs, lines, scheduler, scratch
    )
    if edges.isEmpty():
        return roots
    edges = _with_roots(edges, roots).selectExpr(
        "node_root AS node", "target_root AS target"
    )
    merged_roots = connected_components(edges, scratch)
    relabelled = merged_roots.select("node AS root", "root AS merged").join(
        roots.rows, ["root"], "left"
    )
    new_nodes = merged_roots.rows.join(roots.rows, "node", "left_anti")
    return Lookup.store(
        new_nodes.union(relabelled.selectExpr("node", "nvl(merged, root)")), scratch
    )


def _with_roots(pairs: DataFrame, roots: Lookup) -> DataFrame:
    """Add ``node_root`` and ``target_root``. A line with no edges is its own root."""
    for endpoint in ("node", "target"):
        pairs = roots.select(f"node AS {endpoint}", "root").join(
            pairs, [endpoint], "left"
        )
        pairs = pairs.withColumn(f"{endpoint}_root", coalesce("root", endpoint)).drop(
            "root"
        )
    return pairs


def _find_bucket_members(
    lines: WriteResult, scheduler: WaveScheduler, scratch: Folder
) -> WriteResult:
    """Write an ``entry`` for each line that shares a ``bucket``, along with the bucket's ``size``.

    Deletes the stored ``lines`` as a side effect.
    """

    def find_shared_buckets(entries: DataFrame, _: Folder) -> DataFrame:
        return (
            entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )

    estimated_bytes = lines.row_count * BLOCKS * _BLOCK_BYTES
    with scratch.fresh_child("fingerprints") as folder:
        entries = with_sketch(
            _replace_with_fingerprints(lines, scheduler, folder)
        ).select(
            explode("blocks").alias("bucket"),
            struct("line", *SKETCH_COLUMNS).alias("entry"),
        )
        buckets = Lookup.store(
            scheduler.store(
                find_shared_buckets, entries, "bucket", estimated_bytes, folder
            ),
            folder,
        )
        return write_to_new_dir(buckets.join_sparse(entries, ["bucket"]), scratch)


def _paginate_buckets(members: DataFrame) -> DataFrame:
    """Salt each bucket, replacing ``size`` with a page count ``pages`` and a hashed ``page``."""
    return (
        members.withColumn("pages", expr(f"int(ceil(size / {PAGE_SIZE}))"))
        .withColumn("page", expr("pmod(hash(bucket, entry.line), pages)"))
        .drop("size")
    )


def _replace_with_fingerprints(
    lines: WriteResult, scheduler: WaveScheduler, folder: Folder
) -> DataFrame:
    """Fingerprint and delete the stored lines one partition at a time to limit peak disk usage."""

    def fingerprint_wave(wave_lines: DataFrame, _: Folder) -> DataFrame:
        return fingerprint_lines(wave_lines)

    parts = []
    estimated_bytes = lines.row_count * _VOTES_BYTES // TEXT_SHARES
    for name in lines.folder.names():
        if name.startswith("share="):
            with lines.folder.own_child(name):
                partition = read_parquet_dirs(lines.folder, [name], lines.schema)
                parts.append(
                    scheduler.store(
                        fingerprint_wave,
                        partition,
                        "line.digest",
                        estimated_bytes,
                        folder,
                    )
                )
    return union_all(parts or [fingerprint_lines(lines.read())])


def _candidate_line_texts(
    raw_lines: DataFrame,
    occurrences: DataFrame,
    neighbours: DataFrame,
    large_buckets: DataFrame,
    scratch: Folder,
) -> WriteResult:
    """Write the ``line`` and ``text`` of all candidate lines, plus a few false positives.

    One occurrence of each line is selected by position and normalised again. No text is shuffled.
    """
    endpoints = neighbours.selectExpr("explode(array(node, target)) AS line")
    with scratch.fresh_child("suspects") as folder:
        candidate_keys = Lookup.store(
            endpoints.union(large_buckets.select("entry.line")).distinct(), folder
        )
        selected_positions = (
            candidate_keys.join_sparse(occurrences, ["line"], "left_semi")
            .groupBy("line")
            .agg(expr(f"min({_LINE_POSITION_HASH}) AS place"))
        )
        lines_with_position = raw_lines.withColumn("place", expr(_LINE_POSITION_HASH))
        candidate_lines, _ = split_by_keys(
            lines_with_position, selected_positions, ["place"], candidate_keys.row_count
        )
        return write_to_new_dir(
            normalise_lines(candidate_lines).select("line", "text"),
            scratch,
            options=_ZSTD_OPTIONS,
        )


def _is_candidate_pair(max_distance: int, min_similarity: float) -> Column:
    """Build a predicate on the sketch distance and length ratio of entries ``one`` and ``other``."""
    lengths_sql = "one.line.length, other.line.length"
    return expr(f"""{sketch_distance_sql("one", "other")} <= {max_distance}
        AND least({lengths_sql}) >= {min_similarity} * greatest({lengths_sql})""")


def _rank_neighbours(members: DataFrame, is_candidate: Column) -> DataFrame:
    """Pair each ``node`` with the ``target`` lines just before it in a bucket, ranked by distance."""
    page_window = Window.partitionBy(_PAGE_KEY).orderBy(
        "entry.line.digest", "entry.line"
    )
    preceding_entries = array(
        *(lag("entry", offset + 1).over(page_window) for offset in range(NEIGHBOURS))
    )
    rank_window = Window.partitionBy("node").orderBy("distance", "target")
    distance_sql = f"{sketch_distance_sql('one', 'other')} AS distance"
    return (
        _paginate_buckets(members)
        .select(col("entry").alias("one"), preceding_entries.alias("before"))
        .select("one", explode("before").alias("other"))
        .filter(is_candidate)
        .selectExpr("one.line AS node", "other.line AS target", distance_sql)
        .repartition("node")
        .groupBy("node", "target")
        .agg(F.min("distance").alias("distance"))
        .select("node", "target", row_number().over(rank_window).alias("rank"))
    )


def _cross_group_pairs(
    members: DataFrame, roots: Lookup, is_candidate: Column, scratch: Folder
) -> DataFrame:
    """Return candidate pairs that span two components, with the greater line key as ``node``.

    Each pair is emitted only from the first bucket its fingerprints share. Lines outside a bucket's
    largest component are assigned to separate pages with negative numbers. All lines probe those
    pages, and only lines outside the largest component also probe the other pages.
    """
    labelled = roots.join(
        members.withColumn("node", col("entry.line")), ["node"], "left", False
    )
    labelled = labelled.withColumn("root", coalesce("root", "node")).drop("node")
    multi_component_buckets = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("root", "count").alias("largest"),
            expr(f"int(ceil((sum(count) - max(count)) / {PAGE_SIZE})) AS outer_pages"),
        )
        .filter("outer_pages > 0")
    )
    bucket_lookup = Lookup.store(multi_component_buckets, scratch)
    preceding_window = (
        Window.partitionBy("entry")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    paged_members = _paginate_buckets(
        bucket_lookup.join_sparse(labelled, ["bucket"])
    ).withColumn(
        "entry",
        col("entry").withField(
            "earlier", collect_list("bucket").over(preceding_window)
        ),
    )
    paged_members = write_to_new_dir(paged_members, scratch).read()
    probe_pages_sql = (
        "explode(sequence(-outer_pages, IF(root = largest, 0, pages) - 1)) AS page"
    )
    index_page_sql = "IF(root = largest, page, -1 - pmod(hash(bucket, entry.line), outer_pages)) AS page"
    probe_side = paged_members.selectExpr(
        "bucket", "entry AS one", "root AS own_root", probe_pages_sql
    )
    index_side = paged_members.selectExpr(
        "bucket", index_page_sql, "entry AS other", "root"
    )
    return (
        probe_side.join(index_side.hint("merge"), _PAGE_KEY)
        .filter(is_candidate & expr("root <> own_root AND one.line > other.line"))
        .filter("NOT arrays_overlap(one.earlier, other.earlier)")
        .selectExpr("one.line AS node", "other.line AS target")
    )


def _compare_in_waves(
    compare: Callable[[DataFrame, Lookup, Folder], DataFrame],
    pairs: DataFrame,
    lines: WriteResult,
    scheduler: WaveScheduler,
    scratch: Folder,
) -> DataFrame:
    """Apply ``compare`` to the pairs and their line texts, in as many waves as needed.

    Pairs are counted up front but not materialised, so at most one wave of them is on disk at a time.
    """
    endpoint_counts = (
        pairs.selectExpr("explode(array(node, target)) AS line").groupBy("line").count()
    )
    with scratch.fresh_child("texts") as folder:
        required_lines = Lookup.store(
            endpoint_counts,
            folder,
            keys=expr(f"nvl(sum(count), 0) * {_PAIR_BYTES} DIV 2"),
            texts=expr("nvl(sum(count * line.length), 0) DIV 2"),
        )
        line_texts = lines.read().select("line", "text")
        byte_estimates = required_lines.written.metrics
        required_texts = required_lines.select("line").join_sparse(
            line_texts, ["line"], "left_semi"
        )
        texts = Lookup.store(required_texts.distinct(), folder)
        scheduler.release(scratch)
        shuffle_bytes = byte_estimates["keys"] + (
            0 if texts.fits_broadcast else byte_estimates["texts"]
        )
        return scheduler.store(
            lambda wave_pairs, wave_dir: compare(wave_pairs, texts, wave_dir),
            pairs,
            "node.digest",
            shuffle_bytes,
            scratch,
        )


def _verify_pairs(
    pairs: DataFrame, texts: Lookup, min_similarity: float, scratch: Folder
) -> DataFrame:
    """Compare each pair's texts by edit distance and add a ``similar`` flag."""
    # Pairs are small but expensive to compare, so partition by parallelism rather than data size.
    num_partitions = scratch.spark.sparkContext.defaultParallelism
    pairs = write_to_new_dir(pairs, scratch).read().repartition(num_partitions)
    for endpoint, text_alias in (("node", "a"), ("target", "b")):
        pairs = texts.select(f"line AS {endpoint}", f"text AS {text_alias}").join(
            pairs, [endpoint]
        )
    return with_similarity(pairs.select("node", "target", "a", "b"), min_similarity)


def _duplicate_lines_per_document(
    occurrences: DataFrame, roots: Lookup, scratch: Folder
) -> DataFrame:
    """Return the sorted line numbers to drop, as ``removed``, for each document that has any."""
    labelled = roots.select("node AS line", "root").join_sparse(
        occurrences, ["line"], "left"
    )
    labelled = labelled.selectExpr(
        "nvl(root, line) AS root", "struct(key, number) AS place"
    )
    first_occurrences = (
        labelled.groupBy("root")
        .agg(F.min("place").alias("keeper"), count("*").alias("count"))
        .filter("count > 1")
    )
    return (
        Lookup.store(first_occurrences.drop("count"), scratch)
        .join_sparse(labelled, ["root"])
        .filter("place <> keeper")
        .groupBy("place.key")
        .agg(expr("sort_array(collect_set(place.number)) AS removed"))
    )
