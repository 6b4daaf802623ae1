"""Count SentencePiece tokens without running the tokenizer on full documents."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tableferry.llm.arrays import (
    TokenizedTexts,
    build_byte_adjacency,
    can_join,
    get_bytes_and_offsets,
    is_character_start,
)
from tableferry.llm.batches import column, make_batched_udf, sanitize_text
from tableferry.llm.vocabulary import MAX_BROADCAST_TERMS, count_terms, sum_over_terms
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir

_SPACE_MARKER = "▁"
# Probe text that any Unicode normalisation or whitespace cleanup would change.
_NORMALISATION_PROBE = " Aﬁ①é  \t"


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and exact ``n_tokens`` under the model.

    Texts are split into pre-tokens at boundaries that no model piece can span. Each distinct
    pre-token is encoded once, and its piece count is joined to the per-document pre-token
    frequencies and summed. ``max_broadcast_terms`` only affects how that join is executed.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Rows with
    null or duplicate ids are counted independently, other columns are ignored, and empty input
    produces an empty result. ``model_path`` is only read on the driver.
    """
    model = PieceModel.from_file(model_path)
    pre_tokenizer = model.pre_tokenizer
    folder = create_scratch_dir(docs.sparkSession, "token-counts")
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    piece_count = make_batched_udf(model.count_pieces, "bigint")(col("term"))
    term_counts = count_terms(texts, pre_tokenizer.cut).select(
        "key", "count", piece_count.alias("n_tokens")
    )
    doc_totals = sum_over_terms(
        texts,
        pre_tokenizer.cut,
        write_to_new_dir(term_counts, folder).read(),
        lambda batch, _: {"n_bytes": pc.binary_length(batch)},
        "n_bytes:bigint",
        folder,
        max_broadcast_terms,
    )
    return doc_totals.select(col("id").alias(id_col), "n_bytes", "n_tokens")


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text at character boundaries whose adjacent byte pair occurs in no model piece."""

    adjacent: np.ndarray

    def cut(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend the model's dummy prefix (a leading space) and split each text into pre-tokens."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = get_bytes_and_offsets(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_start = is_character_start(data) & ~can_join(data, self.adjacent)
        is_start[offsets[offsets < len(data)]] = True
        return TokenizedTexts.cut(data, offsets, np.flatnonzero(is_start))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with byte fallback and no text normalisation."""

    processor: SentencePieceProcessor
    pre_tokenizer: PreTokenizer
    # A character that occurs in no piece, prepended to separate a pre-token from the dummy prefix.
    spacer: bytes

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        """Load a model, raising ``ValueError`` if summing pre-token counts would not be exact."""
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        piece_ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        pieces = [
            processor.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
            for i in piece_ids
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        ]
        unused_bytes = set(range(1, 128)).difference(*pieces)
        normalised = processor.normalize(_NORMALISATION_PROBE).replace(
            _SPACE_MARKER, " "
        )
        if normalised != f" {_NORMALISATION_PROBE}":
            raise ValueError(f"{path} changes texts by more than a leading blank")
        if not unused_bytes or not any(map(processor.is_byte, piece_ids)):
            raise ValueError(
                f"{path} needs byte fallback, and an ASCII character in no piece"
            )
        return cls(
            processor,
            PreTokenizer(build_byte_adjacency(pieces)),
            bytes([min(unused_bytes)]),
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of pieces each pre-token encodes to."""
        prefixed = [
            self.spacer + pre_token for pre_token in [b"", *pre_tokens.to_pylist()]
        ]
        counts = np.fromiter(
            map(len, self.processor.encode(prefixed, num_threads=1)), np.int64
        )
        return pa.array(counts[1:] - counts[0])
