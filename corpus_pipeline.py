"""Five-stage pipeline that converts raw documents to token ids. Each stage feeds the next.

A stage is a function of ``(spark, docs, sf_dir)``. ``docs`` requires ``doc_id`` and ``text``
columns, and ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.

The first four stages filter ``docs`` and preserve all columns, regardless of names or null values.
Every stage processes the full text, treats null text as empty, evaluates rows with null or
duplicate ids by their own text, and returns an empty result for empty input.

Each stage first releases memory freed by earlier work in the application process, so that memory
usage does not accumulate across stages.
"""

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm import jobs
from tableferry.llm.decontamination import find_benchmark_overlap
from tableferry.llm.exact_dedup import find_exact_duplicates
from tableferry.llm.selection import with_document_keys, select_kept_documents, without
from tableferry.llm.simhash import find_near_duplicates
from tableferry.llm.toxicity import score_toxicity
from tableferry.runtime import release_memory
from tableferry.storage.folders import create_scratch_dir
from tableferry.storage.parquet import write_to_new_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a model trained on labelled data."""
    release_memory(spark)
    scores = score_toxicity(
        with_document_keys(docs),
        jobs.train_toxicity_model(spark, sf_dir),
        id_col="document",
    )
    return scores.filter("predicted = 0").select("document.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even if ids are tied."""
    release_memory(spark)
    keyed_docs = with_document_keys(docs)
    return select_kept_documents(keyed_docs, find_exact_duplicates(keyed_docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each cluster of near-duplicates."""
    release_memory(spark)
    keyed_docs = with_document_keys(docs)
    clusters = find_near_duplicates(keyed_docs, shingle_words=3, max_distance=3)
    return select_kept_documents(
        keyed_docs, clusters.selectExpr("doc_id", "doc_id = component_id AS kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows in which at least 5% of the words overlap with benchmark passages."""
    release_memory(spark)
    keyed_docs = with_document_keys(docs)
    overlap = find_benchmark_overlap(
        keyed_docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return without(keyed_docs, overlap.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and decoded text."""
    release_memory(spark)
    return jobs.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing results to the checkpoint directory.

    Each intermediate result is deleted once the next one has been written.
    """
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = write_to_new_dir(stage(spark, docs, sf_dir), scratch_dir / name)
        if previous_output:
            previous_output.folder.remove()
        docs, previous_output = output.read(), output
    return docs
