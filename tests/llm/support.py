"""Small test corpora and pure Python reference implementations. All texts are synthetic."""

import hashlib
import random
import re
import zlib
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.runtime import report_frame

SYLLABLES = "ka lo mi ne ru sha tor vel zin dé ö ba cu fi go".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """id key row score predicted found term count line lines number fingerprint root node
    content kept keep_id spans token_ids decoded n_tokens document words window start label
    language removed copies size""".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def replace_one_word(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


# Longer than the slices into which tasks split their input.
VERY_LONG_TEXT = "\n".join(
    generate_text(random.Random(line), 600) for line in range(900)
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Twice the very same row."),
    (4, "Twice the very same row."),
    (5, "One id,"),
    (5, "but two texts."),
    (None, "A text without an id."),
    (None, None),
    (-6, "Nul\0 ÄÖ İ ß 日本語 😀 é x y\x1c\x85z"),
    (7, VERY_LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns.

    ``CONFLICTING_COLUMNS`` are added as nulls to expose column name collisions.
    """
    df = report_frame(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.repartition(3).withColumns(
        {name: lit(None).cast("int") for name in CONFLICTING_COLUMNS}
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the root of its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        parents[find(src)] = find(dst)
    return {node: find(node) for node in parents}


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()
