"""Fixtures for the corpus operators. Set ``TOKENIZER_DIR`` to the directory of tokenizer files."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry.operators import skew


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, str]:
    """Return the sample texts keyed by document ID."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def nothing_is_small(monkeypatch, small_keys_are_hot) -> None:
    """Force small inputs through the shuffle and salted joins intended for large tables."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
