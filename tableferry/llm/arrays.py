"""Vectorized helpers for text batches, which tasks represent as a flat array plus offsets.

Segment ``i`` of such an array is ``array[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = [bytes([value]) for value in range(256)]
# Lookup tables marking the bytes that belong to a word, for two definitions of a word.
NOT_WHITESPACE = np.array([not byte.isspace() for byte in _BYTES])
ALPHANUMERIC = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded terms of a text batch: ``codes`` indexes ``distinct``, in text order."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, byte_offsets: np.ndarray, starts: np.ndarray
    ) -> TokenizedTexts:
        """Split the bytes into terms at ``starts``, which must include each text's first byte."""
        encoded = to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, byte_offsets),
        )

    def frequencies(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return the distinct terms of each text and their frequencies in that text."""
        vocab_size = max(1, len(self.distinct))
        keys, counts = np.unique(
            offsets_to_segment_ids(self.offsets) * vocab_size + self.codes,
            return_counts=True,
        )
        offsets = np.searchsorted(keys, np.arange(len(self.offsets)) * vocab_size)
        return TokenizedTexts(self.distinct, keys % vocab_size, offsets), counts


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> TokenizedTexts:
    """Split texts into words, defined as maximal runs of the bytes marked in ``word_bytes``."""
    data, byte_offsets = get_bytes_and_offsets(texts)
    is_word_byte = word_bytes.take(data)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[byte_offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1][is_word_byte])
    delimiters_before = np.searchsorted(np.flatnonzero(~is_word_byte), byte_offsets)
    return TokenizedTexts.cut(
        data[is_word_byte], byte_offsets - delimiters_before, starts
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array without copying the bytes."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of ``get_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not UTF-8 continuation bytes."""
    return (data & 0xC0) != 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each term that is stable across processes."""
    data, offsets = get_bytes_and_offsets(terms)
    positions = ranges(np.ones(len(terms), np.int64), np.diff(offsets)).view(np.uint64)
    return mix_hashes(
        segment_sums(mix_hashes(positions * GOLDEN_GAMMA + data), offsets)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so each bit depends on all input bits."""
    for shift, multiplier in _MIX_STEPS:
        hashes = (hashes ^ (hashes >> shift)) * multiplier
    return hashes ^ (hashes >> 31)


def build_byte_adjacency(tokens: Iterable[bytes]) -> np.ndarray:
    """Build the ``can_join`` lookup table of byte pairs that are adjacent in any token."""
    table = np.zeros(1 << 16, bool)
    table[
        [left << 8 | right for token in tokens for left, right in zip(token, token[1:])]
    ] = True
    return table


def can_join(data: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Flag bytes that can share a token with the previous byte. Splitting before others is safe."""
    is_joinable = np.zeros(len(data), bool)
    is_joinable[1:] = adjacency.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    return is_joinable
