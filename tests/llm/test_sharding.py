"""Test that shards are balanced in all dimensions, co-locate groups and number rows without gaps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tableferry.llm import jobs, sharding
from tableferry.llm.sharding import assign_shards
from tests.llm.support import EDGE_CASE_ROWS, tokenize_on_whitespace, documents
from tests.support import assert_rows, get_physical_plan


def compute_shard_loads(rows, num_shards):
    loads = np.zeros((num_shards, 3))
    for row in rows:
        loads[row.shard] += row.size, row.n_tokens, 1
    return loads


def compute_relative_range(loads):
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def assert_valid_sharding(rows, get_group_key):
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[get_group_key(row)].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())


def generate_mixed_texts(count):
    """Generate texts with varied word lengths and counts so no load dimension determines another."""
    rng = random.Random(1)
    return [
        f"{index} " + f"{'x' * rng.choice([1, 40])} " * int(rng.lognormvariate(2.5, 1))
        for index in range(count)
    ]


def test_pack_bins_selects_bin_with_highest_dot_product():
    vectors = np.random.default_rng(2).random((200, 3))
    capacity = np.tile(vectors.sum(axis=0) / 5, (5, 1))
    residual = capacity.copy()
    for index, assigned_bin in enumerate(sharding.pack_bins(vectors, capacity)):
        vector, scale = vectors[index], vectors[index:].sum(axis=0)
        dot_products = {
            bin_id: sum(sharding.WEIGHTS * (remaining / scale) * (vector / scale))
            for bin_id, remaining in enumerate(residual)
            if remaining[0] >= vector[0]
        }
        bin_scores = dot_products or dict(enumerate(residual[:, 0]))
        assert assigned_bin == max(bin_scores, key=bin_scores.get)
        residual[assigned_bin] -= vector


def test_balances_shards_with_multiple_lanes_and_tiers(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(sharding, "GROUPS_PER_SHARD_AND_LANE", 64)
    monkeypatch.setattr(sharding, "TIER_RATIO", 16)
    texts = generate_mixed_texts(4000)
    texts += texts[:300] + texts[:1] * 40
    rows = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert_valid_sharding(rows, lambda row: texts[row.doc_id])
    assert (
        len(rows) == len(texts)
        and (
            compute_relative_range(compute_shard_loads(rows, 8)) < [0.002, 0.03, 0.05]
        ).all()
    )


def test_skewed_group_leaves_other_shards_balanced(spark, nothing_is_small):
    texts = generate_mixed_texts(2000) + ["copy " * 100] * 1000
    rows = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert_valid_sharding(rows, lambda row: texts[row.doc_id])
    loads = compute_shard_loads(rows, 8)
    assert (
        loads[0].tolist() == [501_000, 101_000, 1000]
        and (compute_relative_range(loads[1:]) < 0.03).all()
    )


def test_balances_bytes_when_row_counts_cannot_be_balanced(spark):
    texts = generate_mixed_texts(2000) + [None, ""] * 500
    rows = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert_valid_sharding(rows, lambda row: texts[row.doc_id] or "")
    assert compute_relative_range(compute_shard_loads(rows, 8))[0] < 0.002


def test_uses_custom_group_and_token_columns_and_ignores_row_order(spark):
    rows = [
        (n, f"text {n}", [None, *"abcde"][n % 6], [None, -1, 7][n % 3])
        for n in range(60)
    ]
    docs = documents(spark, rows, "site string, pieces int")
    result, reordered_result = (
        assign_shards(df, 3, group_col="site", tokens_col="pieces")
        for df in (docs, docs.orderBy("text"))
    )
    assert_rows(result, reordered_result)
    assert_valid_sharding(result.collect(), lambda row: row.doc_id % 6)
    assert compute_shard_loads(result.collect(), 3)[:, 1].sum() == 20 * 7


def test_handles_edge_case_rows(spark):
    rows = assign_shards(documents(spark, EDGE_CASE_ROWS), 4).collect()
    assert_valid_sharding(rows, lambda row: row.size)
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len((text or "").encode()) + 1, len(tokenize_on_whitespace(text)) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert_rows(assign_shards(documents(spark, [])), [])
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(documents(spark, []), 0)


def test_job_shards_sample_corpus(spark, corpus_dir, corpus):
    result = jobs.balanced_shards(spark, corpus_dir)
    assert "Window" not in get_physical_plan(result)
    rows = result.collect()
    assert_valid_sharding(rows, lambda row: corpus[row.doc_id])
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in corpus.items()
    )
    assert (
        compute_relative_range(compute_shard_loads(rows, 16)) < [0.002, 0.1, 0.1]
    ).all()
