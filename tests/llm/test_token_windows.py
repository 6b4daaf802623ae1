"""Test that packed windows preserve every n-gram and co-locate its occurrences, except hot keys."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm.arrays import mix_hashes, lengths_to_offsets
from tableferry.llm.hash_index import build_hash_index
from tableferry.llm.token_windows import Codebook, WindowRouting, combine_hashes

END, RANKS, WIDTH = 0, 20_000, 4
NONE_PASS, ALL_PASS = 0, -1


def hash_tokens(tokens):
    return mix_hashes(np.array(tokens, np.uint64) + 1).view(np.int64)


def hash_window(tokens):
    return (
        hash_tokens(tokens)
        if len(tokens) == 1
        else combine_hashes(hash_window(tokens[:-1]), hash_window(tokens[1:]))
    )


def make_routing(hot_ngrams=(), filter_cell=ALL_PASS):
    codebook = Codebook.of(hash_tokens(range(RANKS)), np.array([filter_cell]))
    hot_hashes = np.array(
        sorted(hash_window(ngram)[0] for ngram in hot_ngrams), np.int64
    )
    return WindowRouting(codebook, build_hash_index(hot_hashes), WIDTH, range_count=16)


def collect_routed_windows(routing, texts, waves=1):
    """Yield (range ID, text ID, hash) for each n-gram in the packed cells."""
    token_hashes = hash_tokens(
        [token for text in texts.values() for token in (*text, END)]
    )
    encoded = routing.book.encode(
        token_hashes, lengths_to_offsets([len(t) + 1 for t in texts.values()]), WIDTH
    )
    decoded = routing.book.decode(
        pa.record_batch(list(encoded.packed()), ["codes", "spelled"])
    )
    for wave in range(waves):
        columns = routing.cells(decoded, np.array(list(texts)), wave, waves)
        batch = pa.record_batch(list(columns), ["codes", "spelled", "first", "range"])
        for range_id in set(columns[-1]):
            text_ids, ngrams = routing.unpack(batch.filter(columns[-1] == range_id))
            for *hash_parts, is_complete in ngrams:
                yield from (
                    (range_id, *pair)
                    for pair in zip(
                        text_ids[is_complete], combine_hashes(*hash_parts)[is_complete]
                    )
                )


@pytest.mark.parametrize("waves", [1, 3])
@pytest.mark.parametrize("filter_cell", [NONE_PASS, ALL_PASS])
def test_routes_each_occurrence_once_and_colocates_non_hot_ngrams(waves, filter_cell):
    rng = np.random.default_rng(1)
    # These tokens cover both sides of each boundary where the encoded length changes.
    vocabulary = [1, 2, 124, 125, 16_380, 16_381, RANKS - 1, RANKS, RANKS + 1]
    text_ids = [0, 1, 300, 70_000, 1 << 33, 5, 6]
    texts = {
        n: list(rng.choice(vocabulary, size))
        for n, size in zip(text_ids, [0, 1, *[150] * 5])
    }
    hot_ngrams = [(1, 2), (2, 1, 2), (1, 1)]
    routed = list(
        collect_routed_windows(make_routing(hot_ngrams, filter_cell), texts, waves)
    )

    expected = Counter()
    for text_id, text in texts.items():
        tokens = [END, *text, END]
        for length in range(2, WIDTH + 1):
            for start in range(len(tokens) - length + 1):
                ngram = tokens[start : start + length]
                if filter_cell == ALL_PASS or max(ngram) < RANKS:
                    expected[text_id, hash_window(ngram)[0]] += 1
    assert Counter(row[1:] for row in routed) == expected

    ranges_by_hash = defaultdict(set)
    for range_id, _, ngram_hash in routed:
        ranges_by_hash[ngram_hash].add(range_id)
    assert {h for h in ranges_by_hash if len(ranges_by_hash[h]) > 1} <= {
        hash_window(ngram)[0] for ngram in hot_ngrams
    }


def test_distributes_hot_ngrams_evenly_across_ranges():
    routing = make_routing([(1, 1), (1, 1, 1), (1, 1, 1, 1)])
    range_sizes = Counter(
        range_id
        for range_id, *_ in collect_routed_windows(
            routing, {n: [1] * 200 for n in range(400)}
        )
    )
    assert (
        len(range_sizes) == 16
        and max(range_sizes.values()) < 2 * range_sizes.total() / 16
    )


def test_emits_no_windows_when_all_tokens_are_filtered_out():
    assert not list(
        collect_routed_windows(
            make_routing(filter_cell=NONE_PASS), {0: [RANKS, RANKS + 1]}
        )
    )
