"""Key lookups whose cost scales with the number of keys rather than the table size.

Tables are hash-bucketed by key into ``of_<count>=<bucket>`` directories of a few megabytes each. A lookup reads only
the buckets for its keys. Within a bucket, rows are sorted by key in small Parquet pages, so page statistics let the
reader skip pages that contain no requested key.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.numbers import hash_bucket
from tastemill.session import IN_FILTER_PUSHDOWN_THRESHOLD, estimate_source_bytes
from tastemill.sources.folders import HadoopFileSystem, literal_glob
from tastemill.sources.scratch import scratch_path

BUCKET_BYTES = 4 << 20
_MAX_BUCKETS = 1 << 16
_PAGE_ROWS = 1024
# Lookups of up to this many keys use a pushed-down filter that can be checked against file statistics.
_MAX_PUSHDOWN_KEYS = 1000
# Bloom filter sizing: the maximum number of 64-bit words (one per key, capped to fit in a broadcast),
# and the number of bits set per key.
_MOST_FILTER_WORDS, _FILTER_BITS = 1 << 21, 4
_BUCKET_DIR_PATTERN = re.compile(r"of_(\d+)=(\d+)$")

RowFilter = Callable[[DataFrame], DataFrame]


class KeyLookup:
    """Filters rows by key, using predicate pushdown for small key sets and a semi join otherwise.

    ``keys`` must have a single non-null ``bigint`` or ``string`` column with the same name as the rows' key column.
    """

    def __init__(self, keys: DataFrame):
        (self.column,), self._keys = keys.columns, keys

    def __call__(self, rows: DataFrame) -> DataFrame:
        if self._few is None:
            return rows.join(self._keys, self.column, "left_semi").select(rows.columns)
        return rows.filter(self._is_listed)

    def among(self, parts: Sequence[str]) -> list[str]:
        """Prune a table's bucket directories to those that may contain a requested key."""
        if (num_buckets := parse_bucket_count(parts)) == 1:
            return list(parts)
        bucket_ids = {str(bucket % num_buckets) for bucket in self._finest_buckets}
        return [part for part in parts if part.rpartition("=")[2] in bucket_ids]

    @cached_property
    def _few(self) -> dict[int | str, int] | None:
        """A mapping from key to bucket id (out of ``_MAX_BUCKETS``), or None if there are too many to push down."""
        key_buckets = self._keys.select(
            "*", hash_bucket(_MAX_BUCKETS, self.column)
        ).take(_MAX_PUSHDOWN_KEYS + 1)
        return dict(key_buckets) if len(key_buckets) <= _MAX_PUSHDOWN_KEYS else None

    @cached_property
    def _is_listed(self) -> Column:
        literals = (
            f"{key}L" if isinstance(key, int) else f"string(X'{key.encode().hex()}')"
            for key in self._few
        )
        in_clauses = (
            f"`{self.column}` IN ({', '.join(batch)})"
            for batch in batched(literals, IN_FILTER_PUSHDOWN_THRESHOLD)
        )
        return F.expr(" OR ".join(in_clauses) or "false")

    @cached_property
    def _finest_buckets(self) -> set[int]:
        if self._few is not None:
            return set(self._few.values())
        buckets = self._keys.select(hash_bucket(_MAX_BUCKETS, self.column)).distinct()
        return set(buckets.toArrow().column(0).to_pylist())


class KeyedCopy:
    """A scratch copy of a DataFrame, bucketed for lookups by its first column."""

    def __init__(self, rows: DataFrame):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = scratch_path(rows.sparkSession)
        write_buckets(rows, self._folder, rows.columns[:1], choose_bucket_count(rows))

    def read(self, lookup: KeyLookup | None = None) -> DataFrame:
        """Read a superset of the rows matching ``lookup``. A single-bucket copy is cheaper to scan than to filter."""
        if (
            lookup is None
            or parse_bucket_count(parts := parts_of(self._spark, self._folder)) == 1
        ):
            return read_parts(self._spark, [self._folder], self._schema)
        return lookup(read_parts(self._spark, lookup.among(parts), self._schema))


def choose_bucket_count(rows: DataFrame) -> int:
    """Choose a power-of-two bucket count based on the size of the source files."""
    return min(
        1 << (estimate_source_bytes(rows) // BUCKET_BYTES).bit_length(), _MAX_BUCKETS
    )


def parse_bucket_count(parts: Sequence[str]) -> int:
    """Parse a table's bucket count from its directory names. Empty buckets have no directory."""
    return (
        int(match[1])
        if parts and (match := _BUCKET_DIR_PATTERN.search(parts[0]))
        else 1
    )


def write_buckets(
    rows: DataFrame, folder: str, order: Sequence[str], count: int, **options: str
) -> None:
    """Write a new directory bucketed by the first column of ``order``. A single bucket gets no subdirectory."""
    partition_cols = [f"of_{count}"] if count > 1 else []
    for partition_col in partition_cols:
        # Rebalancing lets several tasks write a bucket skewed by a hot key.
        rows = rows.withColumn(partition_col, hash_bucket(count, order[0])).hint(
            "rebalance", partition_col
        )
    writer = rows.sortWithinPartitions(*partition_cols, *order).write.option(
        "parquet.page.row.count.limit", _PAGE_ROWS
    )
    writer.save(folder, partitionBy=partition_cols, **{"format": "parquet", **options})


@lru_cache(maxsize=512)
def parts_of(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """List the bucket directories of a completed write. The output is immutable, so the listing is safe to cache."""
    buckets = filter(
        _BUCKET_DIR_PATTERN.match, HadoopFileSystem(spark, folder).names_in(folder)
    )
    return tuple(f"{folder}/{name}" for name in buckets) or (folder,)


def read_parts(
    spark: SparkSession, parts: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read entire data directories or individual bucket directories."""
    options = {"format": "parquet", "recursiveFileLookup": "true", **options}
    return spark.read.load(list(map(literal_glob, parts)), schema=schema, **options)


def bloom_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that keeps all rows matching ``keys``, plus a few false positives, without shuffling the rows."""
    num_words = min(max(keys.count(), 1), _MOST_FILTER_WORDS)
    word_index = hash_bucket(num_words, *keys.columns)
    key_hash = F.xxhash64(F.lit(1), *keys.columns)
    mask: Column = F.lit(0).cast("bigint")
    for i in range(_FILTER_BITS):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    bitset = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return lambda rows: rows.join(bitset, might_contain, "left_semi")
