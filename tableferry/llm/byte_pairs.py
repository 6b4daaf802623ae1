"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import BinaryType
from tokenizers import Regex, normalizers

from tableferry.llm.arrays import (
    TokenizedTexts,
    build_byte_adjacency,
    to_binary_array,
    can_join,
    decode_code_points,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    ranges,
    is_character_start,
    to_struct_array,
)
from tableferry.llm.batches import column, make_batched_udf, sanitize_text

TOKEN_ID_DTYPE = np.dtype("<u4")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 2 << 20


def encode(
    docs: DataFrame,
    model: BytePairModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row and return its id and ``token_ids``, without adding special tokens.

    Token ids are returned as an array or, if ``packed``, as binary with four little-endian bytes
    per id. A special token's string that appears in a text is encoded as that token.

    Null and empty texts produce no tokens, and long texts are not truncated. Rows with null or
    duplicate ids are encoded independently, other columns are ignored, and empty input produces
    empty output. When identical pairs overlap, the leftmost is merged.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        return (_pack_token_ids if packed else list_array)(*model.encode(texts))

    encode_udf = make_batched_udf(
        encode_batch, "binary" if packed else "array<int>", _SLICE_BYTES
    )
    return docs.select(
        column(id_col), encode_udf(sanitize_text(text_col)).alias("token_ids")
    )


def decode(
    encoded_df: DataFrame, model: BytePairModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids from ``encode``, adding or replacing column ``decoded``.

    Special tokens are included in the text, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. A null input decodes to an empty string. All rows and columns are preserved.
    """
    packed = isinstance(encoded_df.schema[ids_col].dataType, BinaryType)

    def decode_batch(values: pa.Array) -> pa.Array:
        if not packed:
            ids = values.flatten().fill_null(-1).to_numpy()
            return model.decode(
                ids, lengths_to_offsets(pc.list_value_length(values).to_numpy())
            )
        data, byte_offsets = get_bytes_and_offsets(values)
        if (byte_offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(
                f"packed ids must have {TOKEN_ID_DTYPE.itemsize} bytes each"
            )
        return model.decode(
            data.view(TOKEN_ID_DTYPE), byte_offsets // TOKEN_ID_DTYPE.itemsize
        )

    ids = coalesce(column(ids_col), lit(b"") if packed else array())
    return encoded_df.withColumn(
        "decoded", make_batched_udf(decode_batch, "string")(ids)
    )


def round_trip(
    docs: DataFrame,
    model: BytePairModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode and decode each row, returning its id, packed ``token_ids`` and ``decoded`` text.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task, not two.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = model.encode(texts)
        return to_struct_array(
            token_ids=_pack_token_ids(*encoded), decoded=model.decode(*encoded)
        )

    round_trip_udf = make_batched_udf(
        round_trip_batch, "struct<token_ids:binary,decoded:string>", _SLICE_BYTES
    )
    result_df = docs.select(
        column(id_col).alias("id"),
        round_trip_udf(sanitize_text(text_col)).alias("found"),
    )
    return result_df.select(col("id").alias(id_col), "found.*")


def load_model(path: str) -> BytePairModel:
    """Load a ``tokenizers`` JSON file on the driver.

    Raises ``ValueError`` unless it describes a plain byte-level BPE tokenizer.
    """
    config = json.loads(Path(path).read_bytes())
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = config["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    pairs = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    merges = [[vocabulary[part] for part in (a, b, a + b)] for a, b in pairs]
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    byte_decoder = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
    id_to_bytes = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in vocabulary.items()
    }
    id_to_bytes |= {i: content for content, i in special_ids.items()}

    ranks = np.arange(len(pairs))
    rank_by_id = np.full(max(id_to_bytes) + 1, -1)
    rank_by_id[merged] = ranks
    if (np.maximum(rank_by_id[left], rank_by_id[right]) > ranks).any():
        raise ValueError(f"{path} has merges that come before those of their parts")
    keys = left << 32 | right
    order = np.argsort(keys)
    return BytePairModel(
        tokens=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        ),
        byte_ids=np.array([vocabulary[character] for character in alphabet], np.int32),
        special_ids=special_ids,
        pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
        merged_ids=merged.astype(np.int32),
        adjacent=build_byte_adjacency(id_to_bytes.values()),
        character_classes=_get_character_classes(),
    )


@dataclass(frozen=True)
class BytePairModel:
    """A BPE vocabulary and its merge rules, stored as arrays."""

    # Token bytes indexed by id, with a trailing empty entry for unknown ids.
    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    special_ids: dict[bytes, int]
    # Sorted keys of the mergeable pairs, ending in a sentinel that never matches, and their ranks.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    adjacent: np.ndarray
    character_classes: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Each distinct word is encoded only once."""
        words = self._pre_tokenize(texts)
        ids = pa.LargeListArray.from_arrays(*self._encode_words(words.distinct)).take(
            words.codes
        )
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[words.offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids``, as delimited by ``offsets``, into a string."""
        unknown_id = len(self.tokens) - 1
        data, byte_offsets = get_bytes_and_offsets(
            self.tokens.take(np.minimum(ids.astype(np.uint64), unknown_id))
        )
        texts = to_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _pre_tokenize(self, texts: pa.Array) -> TokenizedTexts:
        data, byte_offsets = get_bytes_and_offsets(texts)
        char_starts = np.flatnonzero(is_character_start(data))
        special_starts, special_ends = np.searchsorted(
            char_starts, self._special_spans(data, byte_offsets)
        ).T
        is_boundary = np.zeros(len(char_starts) + 1, bool)
        is_boundary[
            np.concatenate(
                [
                    np.searchsorted(char_starts, byte_offsets),
                    special_starts,
                    special_ends,
                ]
            )
        ] = True
        is_word_start = _find_word_starts(
            decode_code_points(data), is_boundary, self.character_classes
        )
        is_word_start[ranges(special_starts + 1, special_ends - special_starts - 1)] = (
            False
        )
        return TokenizedTexts.cut(data, byte_offsets, char_starts[is_word_start])

    def _special_spans(self, data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        spans = [
            match.span()
            for start, end in pairwise(byte_offsets.tolist())
            for match in pattern.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return per-word offsets and flat token ids."""
        data, byte_offsets = get_bytes_and_offsets(words)
        # Split where no token can span: the result is the same, but long words need fewer passes.
        is_word_start = ~can_join(data, self.adjacent)
        is_word_start[byte_offsets[:-1]] = True
        ids = self._merge(self.byte_ids.take(data), is_word_start)
        special_tokens = pa.array(list(self.special_ids), pa.large_binary())
        for word_idx in pc.indices_nonzero(pc.is_in(words, special_tokens)).to_pylist():
            ids[byte_offsets[word_idx] : byte_offsets[word_idx + 1]] = -1
            ids[byte_offsets[word_idx]] = self.special_ids[words[word_idx].as_py()]
        token_positions = np.flatnonzero(ids >= 0)
        return np.searchsorted(token_positions, byte_offsets), ids[token_positions]

    def _merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges to all words at once; ``is_word_start`` delimits them in ``symbols``.

        Each pass merges every occurrence of each word's lowest-ranked pair and finalizes words with
        no mergeable pairs. The result holds each token id at its first byte's position, else -1.
        """
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, is_word_start, positions)
        while len(symbols):
            starts = np.flatnonzero(is_word_start)
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            result[positions[finished_idx]] = symbols[finished_idx]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            ranks[pair_starts] = -1
            is_active[pair_starts + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols, is_word_start, positions, ranks = (
                a[active_idx] for a in (symbols, is_word_start, positions, ranks)
            )

            merged_idx = np.flatnonzero(ranks < 0)
            changed_idx = np.append(
                merged_idx, merged_idx[~is_word_start[merged_idx]] - 1
            )
            ranks[changed_idx] = self._ranks(symbols, is_word_start, changed_idx)
        return result

    def _ranks(
        self, symbols: np.ndarray, is_word_start: np.ndarray, pair_starts: np.ndarray
    ) -> np.ndarray:
        """Look up the merge ranks of the pairs at ``pair_starts`` using binary search."""
        next_idx = (pair_starts + 1) % max(1, len(symbols))
        keys = symbols[pair_starts].astype(np.int64) << 32 | symbols[next_idx]
        key_idx = np.searchsorted(self.pair_keys, keys)
        is_mergeable = (self.pair_keys[key_idx] == keys) & ~is_word_start[next_idx]
        return np.where(is_mergeable, self.pair_ranks[key_idx], _NO_MERGE)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(
        ids.astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) % 2 == 0]


def _find_word_starts(
    code_points: np.ndarray, is_boundary: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Flag characters that start a byte-level split pattern match. No match crosses a boundary.

    A match is a run of one character class. The last whitespace character before another run is a
    separate match, or joins that run if it is a space. An apostrophe that starts a match may be
    grouped with a contraction suffix.
    """
    char_classes = class_table.take(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for step, letter in enumerate(suffix, 1):
            candidates = candidates[~is_boundary[candidates + step]]
            candidates = candidates[code_points[candidates + step] == ord(letter)]
        is_word_start[candidates + 1] = False
        is_word_start[candidates + 1 + len(suffix)] = True
    return is_word_start[:-1]


def _get_character_classes() -> np.ndarray:
    """Classify code points using ``tokenizers`` regexes, as Python's Unicode version differs."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    class_table = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(negated_pattern), "")
        # Process in chunks: the library's per-byte alignments use far more memory than the text.
        for chunk in code_points.reshape(-1, 1 << 12):
            members = class_filter.normalize_str(
                chunk.tobytes().decode("utf-32-le", "ignore")
            )
            class_table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return class_table


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise a code point from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    latin1_chars = bytes(range(256)).decode("latin-1")
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in latin1_chars
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )
