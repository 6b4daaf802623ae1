"""Sliding token windows, packed into a few bytes each for shuffling.

A window contains every sequence that ends at a given token. Windows are partitioned into ranges by
the hash of their last two tokens, which co-locates all occurrences of those sequences. If that
bigram is a hot key, the shortest non-hot suffix is used instead. If the whole window is hot, the
key is salted with the text id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tableferry.llm import bloom
from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix_hashes,
    lengths_to_offsets,
    segment_sums,
)
from tableferry.llm.hash_index import HashIndex, lookup_hashes, build_hash_index

# ``BLANK`` marks a token too rare to be in any sequence, and ``SPELLED`` one whose literal hash is
# stored alongside the codes. Codes from ``RANKED`` up are the most frequent tokens (1 to 3 bytes).
BLANK, SPELLED, RANKED = 1, 2, 3
# A text id delta this large or larger is not encoded, and starts a new packed row instead.
MAX_STEP = 1 << 20
CELLS_SCHEMA = "codes binary, spelled binary, first bigint, range bigint"


@dataclass(frozen=True)
class EncodedSegments:
    """Token segments, with a code and a hash for each token."""

    codes: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def packed(self) -> tuple[pa.Array, pa.Array]:
        """Serialize each segment's codes and literal hashes into two binary arrays."""
        return _encode_varints(
            self.codes, self.hashes[self.codes == SPELLED], self.offsets
        )

    def window_ends(self) -> np.ndarray:
        """Return the end positions of bigrams in which neither token is ``BLANK``."""
        is_known = self.codes != BLANK
        return np.flatnonzero(is_known[1:] & is_known[:-1]) + 1


@dataclass(frozen=True)
class Codebook:
    """A dictionary encoding of the most frequent tokens, and a Bloom filter of non-blank tokens."""

    index: HashIndex
    codes: np.ndarray
    hashes: np.ndarray
    frequent: np.ndarray

    @classmethod
    def of(cls, ranked_hashes: np.ndarray, bloom_filter: np.ndarray) -> Codebook:
        order = np.argsort(ranked_hashes)
        codes = np.append(order + RANKED, SPELLED).astype(np.uint32)
        hashes = np.append(np.zeros(RANKED, np.int64), ranked_hashes)
        return cls(build_hash_index(ranked_hashes[order]), codes, hashes, bloom_filter)

    def encode(
        self, hashes: np.ndarray, offsets: np.ndarray, width: int
    ) -> EncodedSegments:
        """Encode texts terminated by an end token, left-padding each with blanks and an end token."""
        codes = self.codes[lookup_hashes(self.index, hashes)]
        unranked = np.flatnonzero(codes == SPELLED)
        codes[unranked[~bloom.might_contain(self.frequent, hashes[unranked])]] = BLANK

        def left_pad(values: np.ndarray, pad_value: int) -> np.ndarray:
            padding = np.tile(
                [*[pad_value] * (width - 1), values[-1]], len(offsets) - 1
            )
            return np.insert(values, offsets[:-1].repeat(width), padding)

        padded_offsets = offsets + width * np.arange(len(offsets))
        return EncodedSegments(
            left_pad(codes, BLANK),
            left_pad(hashes * (codes != BLANK), 0),
            padded_offsets,
        )

    def decode(self, batch: pa.RecordBatch) -> EncodedSegments:
        """Deserialize the ``codes`` and ``spelled`` columns, inverting ``EncodedSegments.packed``."""
        data, byte_offsets = get_bytes_and_offsets(batch["codes"])
        starts = np.flatnonzero(np.append(True, data < 0x80))[:-1]
        padded = np.append(data, np.zeros(4, np.uint8))
        raw = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))[starts]
        high_bits = raw >> 1 & 0x3F80 | (raw >> 2 & 0x1FC000) * (raw >> 15 & 1)
        codes = raw & 0x7F | high_bits * (raw >> 7 & 1)
        hashes = self.hashes.take(codes, mode="clip")
        hashes[codes == SPELLED] = np.frombuffer(
            get_bytes_and_offsets(batch["spelled"])[0], np.int64
        )
        return EncodedSegments(codes, hashes, np.searchsorted(starts, byte_offsets))


@dataclass(frozen=True)
class WindowRouting:
    """Encodes windows of ``width`` tokens and partitions them into ``range_count`` hash ranges."""

    book: Codebook
    hot: HashIndex
    width: int
    range_count: int

    def is_hot(self, hashes: np.ndarray) -> np.ndarray:
        return lookup_hashes(self.hot, hashes) >= 0

    def cells(
        self,
        texts: EncodedSegments,
        text_ids: np.ndarray,
        wave: int = 0,
        waves: int = 1,
    ) -> tuple:
        """Pack windows into ``CELLS_SCHEMA`` rows, for ranges where ``range % waves == wave``.

        Text ids are delta-encoded: each window is followed by its text id minus the previous one.
        """
        ends = texts.window_ends()
        window_text_ids = text_ids.repeat(np.diff(texts.offsets))[ends]
        range_ids = self._homes(texts.hashes, ends, window_text_ids)
        selected = np.flatnonzero(range_ids % waves == wave)
        selected = selected[np.argsort(range_ids[selected], kind="stable")]
        ends, window_text_ids, range_ids = (
            ends[selected],
            window_text_ids[selected],
            range_ids[selected].astype(np.int64),
        )

        deltas = np.diff(window_text_ids, prepend=0)
        starts = np.flatnonzero(
            np.diff(range_ids, prepend=-1) | (deltas < 0) | (deltas >= MAX_STEP)
        )
        deltas[starts] = 0
        token_codes = [texts.codes[ends - lag] for lag in reversed(range(self.width))]
        codes = np.column_stack(
            [*token_codes, (deltas + RANKED).astype(np.uint32)]
        ).ravel()
        window, position = np.divmod(np.flatnonzero(codes == SPELLED), self.width + 1)
        literals = texts.hashes[ends[window] - self.width + 1 + position]
        offsets = np.append(starts, len(ends)) * (self.width + 1)
        return (
            *_encode_varints(codes, literals, offsets),
            window_text_ids[starts],
            range_ids[starts],
        )

    def unpack(self, batch: pa.RecordBatch) -> tuple[np.ndarray, Iterator[tuple]]:
        """Return each window's text id and an iterator over sequences by length, starting at 2.

        Each item holds the context hashes, the suffix hashes and a mask of blank-free sequences.
        """
        encoded = self.book.decode(batch)
        stride = self.width + 1
        *token_codes, deltas = encoded.codes.reshape(-1, stride).T
        offsets = encoded.offsets // stride
        cumulative_deltas = np.cumsum(deltas - RANKED, dtype=np.int64)
        base_ids = batch["first"].to_numpy() - cumulative_deltas[offsets[:-1]]
        valid_masks = np.logical_and.accumulate(
            [codes != BLANK for codes in reversed(token_codes)]
        )[1:]
        hash_pairs = iter_context_suffix_hashes(
            encoded.hashes.reshape(-1, stride).T[:-1].copy()
        )
        sequences = ((*pair, valid) for pair, valid in zip(hash_pairs, valid_masks))
        return cumulative_deltas + base_ids.repeat(np.diff(offsets)), sequences

    def _homes(
        self, hashes: np.ndarray, ends: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        keys = combine_hashes(hashes[ends - 1], hashes[ends])
        hot_indices = np.flatnonzero(self.is_hot(keys))
        _, *longer_sequences = iter_context_suffix_hashes(
            build_windows(hashes, ends[hot_indices], self.width)
        )
        for parts in (*longer_sequences, (keys[hot_indices], text_ids[hot_indices])):
            keys[hot_indices] = np.where(
                self.is_hot(keys[hot_indices]),
                combine_hashes(*parts),
                keys[hot_indices],
            )
        range_ids = ((keys >> 32) + 2**31) * self.range_count >> 32
        return range_ids.astype(np.min_scalar_type(self.range_count))


def combine_hashes(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash a sequence from its context (last token dropped) and suffix (first token dropped)."""
    return mix_hashes(
        context.view(np.uint64) * GOLDEN_GAMMA + suffix.view(np.uint64)
    ).view(np.int64)


def build_windows(hashes: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one column per end position, holding the ``width`` hashes ending there."""
    return hashes[ends + np.arange(1 - width, 1)[:, None]]


def iter_context_suffix_hashes(
    windows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and suffix hashes of each window's trailing n-gram, for n from 2 up."""
    while len(windows) > 1:
        yield windows[-2], windows[-1]
        windows = (
            combine_hashes(windows[:-1], windows[1:])
            if len(windows) > 2
            else windows[:0]
        )


def _encode_varints(
    codes: np.ndarray, literals: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode codes as varints. Each byte has 7 data bits and a continuation bit, and is nonzero."""
    has_second_byte, has_third_byte = (np.minimum(codes >> bits, 1) for bits in (7, 14))
    payload = codes & 0x7F | codes << 1 & 0x7F00 | codes << 2 & 0x7F0000
    data = (
        (payload | has_second_byte << 7 | has_third_byte << 15)
        .astype("<u4", copy=False)
        .view(np.uint8)
    )
    byte_offsets = offsets + lengths_to_offsets(
        segment_sums(has_second_byte + has_third_byte, offsets)
    )
    literal_offsets = np.searchsorted(np.flatnonzero(codes == SPELLED), offsets)
    return to_binary_array(data[data != 0], byte_offsets), to_binary_array(
        literals.view(np.uint8), 8 * literal_offsets
    )
