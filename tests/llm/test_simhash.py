"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tableferry.llm import jobs, simhash
from tableferry.runtime import report_frame
from tests.llm.support import (
    EDGE_CASE_ROWS,
    tokenize_on_whitespace,
    documents,
    generate_text,
    find_component_roots,
    replace_one_word,
)
from tests.support import assert_rows, get_physical_plan


def fingerprint(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_pairs_within_distance(values, distance=3):
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= distance
    ]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    roots = find_component_roots(values, find_pairs_within_distance(values))
    min_id_by_root = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_id_by_root.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def assert_duplicate_groups(spark, rows):
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_duplicate_groups(rows)
    ]
    assert_rows(simhash.find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_index_yields_same_connected_components_as_brute_force(
    spark, folder, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "PAGE_SIZE", 8)
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1, *range(0, 1200, 3)}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            flipped_bits = rng.sample(range(64), distance + rng.randrange(2))
            value ^= sum(1 << bit for bit in flipped_bits)
            values.add(value)
    nodes = [to_signed_int64(value) for value in values]
    fingerprints = report_frame(spark, zip(nodes * 2), "fingerprint bigint")
    edges = simhash.link_fingerprints(fingerprints, distance, folder).collect()
    expected_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in find_pairs_within_distance(values, distance)
    ]
    actual_roots = find_component_roots(nodes, edges)
    expected_roots = find_component_roots(nodes, expected_edges)
    assert all(actual_roots[a] == actual_roots[b] for a, b in expected_edges)
    assert all(expected_roots[a] == expected_roots[b] for a, b in edges)
    assert len(edges) <= 8 * len(nodes)


def test_bucket_directory_is_not_broadcast(spark, folder):
    fingerprints = spark.range(100).selectExpr("xxhash64(id) AS fingerprint")
    plan = get_physical_plan(
        simhash.link_fingerprints(fingerprints, 3, folder)
    ).splitlines()
    joins = [line for line in plan if "Join" in line and "lowest" in line]
    assert joins and not any("Broadcast" in line for line in joins)


def test_handles_large_groups_of_exact_and_near_duplicates(spark, nothing_is_small):
    rng = random.Random(1)
    original = generate_text(rng, 250)
    texts = [original] * 200 + [replace_one_word(rng, original) for _ in range(200)]
    texts += [generate_text(rng, rng.randrange(6)) for _ in range(200)]
    rng.shuffle(texts)
    assert_duplicate_groups(spark, list(enumerate(texts)))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_assigns_group_to_every_row(spark, rows):
    assert_duplicate_groups(spark, rows)


def test_job_returns_hex_fingerprints(spark, corpus_dir, corpus):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(corpus.items())
    ]
    assert_rows(jobs.near_duplicate_groups(spark, corpus_dir), expected)
