"""Test that hash index lookups match a dict and that term lookups resolve hash collisions."""

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import vocabulary
from tableferry.llm.hash_index import lookup_hashes, build_hash_index

BOUNDARY_HASHES = [-(2**63), -1, 0, 1, 2, 2**63 - 1]


@pytest.mark.parametrize("size", [0, 1, 3, 6, 1000])
def test_lookup_returns_hash_positions(size):
    hashes = np.append(
        BOUNDARY_HASHES, np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 2000)
    )
    indexed_hashes = np.sort(hashes[:size])
    positions = {value: pos for pos, value in enumerate(indexed_hashes)}
    assert lookup_hashes(build_hash_index(indexed_hashes), hashes).tolist() == [
        positions.get(value, -1) for value in hashes
    ]


def test_find_terms_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        vocabulary, "hash_terms", lambda terms: np.zeros(len(terms), np.uint64)
    )
    terms, keys = (
        pa.array(list(letters), pa.large_binary()) for letters in ("cba", "ab")
    )
    assert vocabulary.find_terms(
        terms, keys, build_hash_index(np.zeros(2, int))
    ).tolist() == [-1, 1, 0]
