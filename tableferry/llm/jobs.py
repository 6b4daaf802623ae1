"""Predefined report jobs over a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Each job is a function of ``(spark, data_dir)`` that applies one operator to all documents. Large
outputs, such as token ids, are reported as SHA-256 digests so that runs are cheap to compare.
Models are trained on all but one fold of the documents, and ``held_out`` marks that fold. Documents
with a null id belong to no fold: they are excluded from training and marked as held out.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tableferry.llm import byte_pairs
from tableferry.llm.decontamination import find_benchmark_overlap
from tableferry.llm.exact_dedup import find_exact_duplicates
from tableferry.llm.language_id import (
    CharacterNgrams,
    fit_language_profiles,
    identify_languages,
)
from tableferry.llm.line_dedup import remove_repeated_lines
from tableferry.llm.personal_data import find_personal_data
from tableferry.llm.resampling import fit_importance_model, resample
from tableferry.llm.sharding import assign_shards
from tableferry.llm.simhash import find_near_duplicates
from tableferry.llm.spelling import group_spelling_variants, extract_words
from tableferry.llm.suffix_tree import fit_language_model, score_texts
from tableferry.llm.token_counts import count_tokens
from tableferry.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tableferry.sources.exports import export_path

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
# PII types that are detected by pattern alone. Each gets its own count column.
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One of five folds is held out."""
    scores = score_toxicity(
        read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scores.select("doc_id", _is_held_out(0, of=5), "score", "predicted")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model of the corpus. One of seven folds is held out."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = transform(
            spans, lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    model_path = _resolve_tokenizer_path(tokenizer_dir, PIECE_TOKENIZER)
    counts = count_tokens(read_table(spark, data_dir), model_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents. Fingerprints are reported in hexadecimal."""
    groups = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the amount of overlap and the matched items."""
    overlap = find_benchmark_overlap(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines across documents, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, data_dir))


def predicted_languages(
    spark: SparkSession, data_dir: str, bits: int = CharacterNgrams.bits
) -> DataFrame:
    """Predict each document's language. One of three folds is held out.

    Reducing the n-gram hash width ``bits`` by one doubles the maximum number of languages.
    """
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    profiles = fit_language_profiles(
        docs.filter(~held_out), grams=CharacterNgrams(bits=bits)
    )
    return identify_languages(docs, profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    # Pack the digest into the id struct to avoid joining it back afterwards.
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir).select(
        struct("doc_id", digest).alias("id"), "text"
    )
    return find_exact_duplicates(docs, id_col="id").selectExpr(
        "id.doc_id", "keep_id.doc_id AS keep_id", "group_size", "kept", "id.text_sha256"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map likely misspellings to their canonical forms."""
    return group_spelling_variants(extract_words(read_table(spark, data_dir)))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping duplicates in the same shard.

    ``law`` identifies this sharding guarantee. It does not cover where a document would move if a
    shard were added, so ``grown_shard`` is null.
    """
    # Pack the checksum into the id struct to avoid joining it back afterwards.
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = read_table(spark, data_dir).select(
        struct("doc_id", checksum).alias("id"), "text"
    )
    return assign_shards(docs, shards, id_col="id").selectExpr(
        "id.doc_id",
        "size",
        "id.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "n_tokens",
    )


def benchmark_like_sample(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Sample and rank documents by importance resampling towards the benchmark's word distribution."""
    docs = read_table(spark, data_dir)
    return resample(
        docs,
        fit_importance_model(docs, read_table(spark, data_dir, "benchmark")),
        percent,
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(export_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(0, of=5))
    return fit_toxicity_model(read_table(spark, data_dir), labels)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed ``token_ids``, their count and digest, and the decoded text's digest.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    model = byte_pairs.load_model(
        _resolve_tokenizer_path(tokenizer_dir, BYTE_PAIR_TOKENIZER)
    )
    return byte_pairs.round_trip(docs, model).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {byte_pairs.TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _is_held_out(fold: int, of: int) -> Column:
    return expr(f"nvl(crc32(string(doc_id)) % {of} = {fold}, true)").alias("held_out")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
