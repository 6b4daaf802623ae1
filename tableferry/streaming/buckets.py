"""Tables bucketed and sorted by key hash, so that point lookups read only a few Parquet pages.

The hash determines the bucket, and thus the directory. Within its files, Parquet statistics prune
the scan to the matching row group and page, and Bloom filters skip row groups without the hash.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from tableferry.functions.sql import format_literals, quote_identifiers
from tableferry.runtime import collect_metadata, union_all
from tableferry.storage.parquet import read_parquet_dirs
from tableferry.storage.tables import Table

MAX_PARTS_PER_BUCKET = 32
ROWS_PER_GROUP, ROWS_PER_PAGE = 100_000, 2_000
# Spark pushes IN lists down to Parquet as individual values up to HASHES_PER_LIST, and as a single
# range beyond that. HASHES_PER_SCAN keeps a scan's generated code small enough to compile.
HASHES_PER_LIST, HASHES_PER_SCAN = 10, 120

_HASH = "_key_hash"


def collect_key_hashes(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Collect the distinct key hashes to the driver. ``df`` must be small."""
    return [
        value
        for (value,) in collect_metadata(df.select(_hash_key(key)).distinct(), "keys")
    ]


class BucketedTable:
    """A table hash-partitioned by key into ``count`` buckets."""

    def __init__(self, table: Table, key: Sequence[str], num_buckets: int) -> None:
        self.table = table
        self.key = key
        self.count = num_buckets

    def read(self) -> DataFrame:
        return self.table.read().drop(_HASH)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the given keys hash to, skipping all other files."""
        buckets_df = keys_df.select(pmod(_hash_key(self.key), self.count)).distinct()
        bucket_ids = {
            bucket for (bucket,) in collect_metadata(buckets_df, "buckets", self.count)
        }
        return self.table.read(
            p for p in self.table.parts() if _parse_bucket_id(p) in bucket_ids
        ).drop(_HASH)

    def look_up(self, hashes: Collection[int]) -> DataFrame:
        """Look up rows by hashes from ``collect_key_hashes``, reading only the matching pages."""
        empty_df = self.table.read([])
        parts = self.table.parts()
        parts_by_bucket = _group_parts_by_bucket(parts)
        scans = [empty_df]
        for batch in _split_into_batches(
            sorted(hashes, key=lambda h: (h % self.count, h)), HASHES_PER_SCAN
        ):
            bucket_ids = {key_hash % self.count for key_hash in batch}
            paths = (
                parts[part] for bucket in bucket_ids for part in parts_by_bucket[bucket]
            )
            predicates = (
                f"{_HASH} IN ({format_literals(chunk)})"
                for chunk in _split_into_batches(batch, HASHES_PER_LIST)
            )
            df = read_parquet_dirs(self.table.folder, paths, empty_df.schema)
            scans.append(df.filter(" OR ".join(predicates)))
        return union_all(scans).drop(_HASH)

    def append(self, df: DataFrame) -> None:
        """Append the rows, then compact any bucket that exceeds ``MAX_PARTS_PER_BUCKET``."""
        self._file(df.withColumn(_HASH, _hash_key(self.key)))
        part_groups = _group_parts_by_bucket(self.table.parts()).values()
        if to_compact := [
            p
            for parts in part_groups
            if len(parts) > MAX_PARTS_PER_BUCKET
            for p in parts
        ]:
            self._file(self.table.read(to_compact), replacing=to_compact)

    def _file(self, df: DataFrame, replacing: Sequence[str] = ()) -> None:
        bucket = pmod(_HASH, self.count)
        # Rebalance to avoid small files while still splitting a skewed bucket across tasks.
        rebalanced_df = (
            df.withColumn("_bucket", bucket)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )
        part = concat_ws("_", bucket, lit(uuid.uuid4().hex))
        options = {
            "parquet.block.row.count.limit": ROWS_PER_GROUP,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            f"parquet.enable.dictionary#{_HASH}": False,
            f"parquet.bloom.filter.enabled#{_HASH}": True,
            f"parquet.bloom.filter.fpp#{_HASH}": 0.001,
            "parquet.bloom.filter.max.bytes": max(4096, 4 * ROWS_PER_GROUP),
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        self.table.put_parts(
            rebalanced_df, part, replacing, order=[_HASH], options=options
        )


def _hash_key(key: Sequence[str]) -> Column:
    return xxhash64(*quote_identifiers(key))


def _parse_bucket_id(part: str) -> int:
    return int(part.partition("_")[0])


def _group_parts_by_bucket(parts: Iterable[str]) -> dict[int, list[str]]:
    parts_by_bucket = defaultdict(list)
    for part in parts:
        parts_by_bucket[_parse_bucket_id(part)].append(part)
    return parts_by_bucket


def _split_into_batches(values: Sequence[int], size: int) -> list[Sequence[int]]:
    return [values[start : start + size] for start in range(0, len(values), size)]
