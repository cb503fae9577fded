"""Find occurrences of hashed word n-grams that appear more than once in the corpus.

There is about one occurrence per word, and most are unique. They are therefore shuffled as arrays rather than rows:
all occurrences are bucketed by hash, then the duplicates are bucketed by document. When there are so many buckets
that a batch would be split into tiny arrays, the shuffle runs in multiple passes, as in a radix sort.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    to_list_array,
    unpack_list_array,
    run_offsets,
    run_start_mask,
    splitmix64,
)
from tastemill.session import task_count

BUCKET_OCCURRENCES = 2_000_000
FAN_OUT = 4096

# Columns of equal length: doc_id, hash, and optionally check (additional hash bits) and position.
Occurrences = dict[str, np.ndarray]

_COLUMN_TYPES = {
    "doc_id": "long",
    "hash": "long",
    "check": "long",
    "position": "int",
    "role": "byte",
}
# An occurrence's role within its batch: the only one with its hash, the first of several, or a subsequent duplicate.
_ONLY, _FIRST, _LATER = range(3)


def find_repeated_occurrences(
    df: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    columns: list[str],
    expected: float,
    report: str,
) -> DataFrame:
    """Return ``(doc_id, repeated)`` rows listing the ``report`` values of occurrences with a non-unique hash.

    ``extract`` returns the occurrences in a batch of ``df``, with the given ``columns``. ``expected`` is the estimated
    total occurrence count and determines the number of buckets. Documents with no repeated occurrences are omitted.

    A hash that appears multiple times in a batch is already known to be repeated, so only one occurrence is sent to
    its hash bucket to match those from other batches. The rest are partitioned by document, which prevents very
    common passages from causing skew.
    """
    num_tasks = task_count(df.sparkSession, expected / BUCKET_OCCURRENCES)
    num_buckets = max(num_tasks, ceil(expected / BUCKET_OCCURRENCES))
    hash_shuffle = _BucketShuffle(
        [*columns, "role"], _hash_partition_key, num_buckets, num_tasks
    )
    doc_shuffle = _BucketShuffle(
        ["doc_id", report], _document_partition_key, num_buckets, num_tasks
    )

    def bucket_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in map(extract, batches):
            yield hash_shuffle.pack({**found, "role": _assign_roles(found)})

    def select_duplicates(bucket: pa.Table) -> pa.Table:
        found = hash_shuffle.unpack(bucket)
        is_duplicate = (found["role"] != _ONLY) | (_assign_roles(found) != _ONLY)
        return pa.table(
            doc_shuffle.pack(
                {name: found[name][is_duplicate] for name in doc_shuffle.columns}
            )
        )

    def group_by_document(bucket: pa.Table) -> pa.Table:
        doc_ids, values = doc_shuffle.unpack(bucket).values()
        order = np.argsort(doc_ids)
        offsets = run_offsets(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[offsets[:-1]]],
                "repeated": to_list_array(offsets, values[order]),
            }
        )

    # Roles depend on batch contents, so sort to ensure that a retried task produces the same batches.
    bucketed_df = df.sortWithinPartitions("doc_id").mapInArrow(
        bucket_by_hash, hash_shuffle.schema
    )
    duplicates_df = hash_shuffle.deliver(bucketed_df).applyInArrow(
        select_duplicates, doc_shuffle.schema
    )
    return doc_shuffle.deliver(duplicates_df).applyInArrow(
        group_by_document, f"doc_id long, repeated array<{_COLUMN_TYPES[report]}>"
    )


@dataclass(frozen=True)
class _BucketShuffle:
    """Shuffles occurrences by partition key (``address``), packed as one row of arrays per batch and destination."""

    columns: list[str]
    address: Callable[[Occurrences], np.ndarray]
    buckets: int
    tasks: int

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "destination int",
                *(f"`{name}` array<{_COLUMN_TYPES[name]}>" for name in self.columns),
            ]
        )

    @property
    def spans(self) -> list[int]:
        """The number of consecutive buckets per destination in each shuffle pass."""
        spans = [1]
        while spans[0] * FAN_OUT < self.buckets:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def pack(self, found: Occurrences, pass_index: int = 0) -> pa.RecordBatch:
        destinations = (self.address(found) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        ) // self.spans[pass_index]
        order = np.argsort(destinations, kind="stable")
        offsets = run_offsets(destinations[order])
        list_arrays = {
            name: to_list_array(offsets, found[name][order]) for name in self.columns
        }
        return pa.record_batch(
            {
                "destination": destinations[order[offsets[:-1]]].astype(np.int32),
                **list_arrays,
            }
        )

    def unpack(self, packed: pa.Table | pa.RecordBatch) -> Occurrences:
        return {name: unpack_list_array(packed[name])[1] for name in self.columns}

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by bucket. Intermediate passes salt each destination to spread it across tasks."""
        for pass_index, span in enumerate(self.spans[:-1], 1):
            salt = F.spark_partition_id() % ceil(self.tasks * span / self.buckets)
            shuffled_df = packed_df.withColumn("lane", salt).repartition(
                self.tasks, "destination", "lane"
            )
            packed_df = shuffled_df.sortWithinPartitions("destination").mapInArrow(
                self._repacker(pass_index), self.schema
            )
        return packed_df.repartitionById(self.tasks, "destination").groupBy(
            "destination"
        )

    def _repacker(
        self, pass_index: int
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (
            self.pack(self.unpack(batch), pass_index) for batch in batches
        )


def _hash_partition_key(found: Occurrences) -> np.ndarray:
    partition_keys = found["hash"].astype(np.uint64)
    is_later_duplicate = found["role"] == _LATER
    partition_keys[is_later_duplicate] = splitmix64(found["doc_id"][is_later_duplicate])
    return partition_keys


def _document_partition_key(found: Occurrences) -> np.ndarray:
    return splitmix64(found["doc_id"])


def _assign_roles(found: Occurrences) -> np.ndarray:
    keys = [found[name] for name in ("hash", "check") if name in found]
    order = np.argsort(keys[0])
    is_run_start = run_start_mask(*(key[order] for key in keys))
    if len(keys) > 1 and not np.array_equal(
        is_run_start, run_start_mask(keys[0][order])
    ):
        # Collisions on the first half of the hash are rare, so only sort by both halves when one occurs.
        order = np.lexsort(keys)
        is_run_start = run_start_mask(*(key[order] for key in keys))
    roles = np.full(len(order), _ONLY, np.int8)
    (
        roles[order[is_run_start & ~np.roll(is_run_start, -1)]],
        roles[order[~is_run_start]],
    ) = (_FIRST, _LATER)
    return roles
