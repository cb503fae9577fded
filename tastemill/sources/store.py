"""The directory-based table store shared by all jobs.

Spark writes each change to a new directory, which is then committed with an empty marker file. Nothing is modified
in place, so readers never see a partial write and an interrupted job leaves the previous version readable. A write
may carry a label and is skipped if that label is already committed to the table, which makes retries and replayed
batches idempotent. Each table supports one writer at a time.
"""

import hashlib
import uuid
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.session import configure
from tastemill.sources.folders import HadoopFileSystem, literal_glob
from tastemill.sources.lookups import (
    KeyLookup,
    RowFilter,
    choose_bucket_count,
    parts_of,
    read_parts,
    write_buckets,
)
from tastemill.sources.scratch import new_run_path, create_small_dataframe
from tastemill.sources.tables import Table

# Tiered compaction: every 8th delta is merged with the previous 7, every 64th with the previous 63, and so on.
_COMPACTION_THRESHOLD = 8
# Token prefix for multi-table transactions. Their writes become visible only once the token has its own commit marker.
_JOINT = "joint"


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the store."""


def _all_rows(rows: DataFrame) -> DataFrame:
    return rows


class _Write(NamedTuple):
    """A committed directory covering versions ``first`` to ``last``; a full snapshot if ``first`` is 0."""

    last: int
    first: int
    label: str
    folder: str

    @classmethod
    def named(cls, folder: str) -> "_Write":
        last, first, label, _ = folder.split("-")
        return cls(int(last), int(first), label, folder)

    @classmethod
    def new(
        cls, last: int, first: int, label: str | None, token: str | None = None
    ) -> "_Write":
        digest = "none" if label is None else _hash_label(label)
        return cls.named(
            f"{last:09d}-{first:09d}-{digest}-{token or uuid.uuid4().hex[:12]}"
        )


class Store:
    """A collection of versioned tables stored under ``root``.

    Until a table is replaced, its initial rows come from the read-only ``base`` store or, if there is no base,
    from plain Parquet at ``<root>/<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, base: "Store | None" = None):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._base = base
        self._folders = HadoopFileSystem(spark, self.root)
        self._own_writes: dict[Table, set[_Write]] = {}

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Create a temporary store for this run, using ``data_dir`` as its read-only base."""
        base = cls(spark, data_dir)
        if not base._folders.exists(base.root):
            raise FileNotFoundError(base.root)
        return cls(spark, new_run_path(spark), base)

    def read(self, table: Table, row_filter: RowFilter = _all_rows) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        ``row_filter`` filters rows by all or part of their key before deltas are merged; see ``KeyLookup``.
        """
        if layers := self._layers(table, row_filter):
            return reduce(lambda older, newer: _merge_rows(table, older, newer), layers)
        if table.required:
            raise MissingTableError(
                f"{(self._base or self).root} has no table {table.name}"
            )
        return create_small_dataframe(self.spark, [], table.schema)

    def exists(self, table: Table) -> bool:
        """Return whether the table has committed writes or initial data."""
        return bool(self._layers(table, _all_rows))

    def version(self, table: Table) -> int:
        """Return the table's version, which is the number of writes committed so far."""
        return max((write.last for write in self._writes(table)), default=0)

    def has(self, table: Table, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and any(
            write.label == _hash_label(label) for write in self._writes(table)
        )

    def replace(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has(table, label):
            self._replace(table, rows, label)

    def replace_together(
        self, rows_by_table: Mapping[Table, DataFrame], label: str | None = None
    ) -> None:
        """Overwrite several tables atomically, so that either all writes are committed or none are."""
        if not all(self.has(table, label) for table in rows_by_table):
            token = f"{_JOINT}{uuid.uuid4().hex[:12]}"
            for table, rows in rows_by_table.items():
                self._replace(table, rows, label, token)
            self._folders.touch(self._joint_marker(token))

    def append(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Append rows to a table that has no key."""
        if table.key:
            raise ValueError(f"{table.name} has a key; use upsert")
        self._change(table, rows, label)

    def upsert(self, table: Table, rows: DataFrame, label: str | None = None) -> None:
        """Insert or replace the rows for every key in ``rows``. Other keys are neither changed nor rewritten."""
        if not table.key:
            raise ValueError(f"{table.name} has no key; use append")
        self._change(table, rows, label)

    def last_appended(self, table: Table) -> DataFrame:
        """Return the rows added by the latest write to a table without a key."""
        *earlier_writes, latest_write = self._writes(table)
        compacted = [
            write
            for write in _get_visible_writes(earlier_writes)
            if write.first >= latest_write.first > 0
        ]
        rows = self._scan(table, [latest_write])
        return rows.exceptAll(self._scan(table, compacted)) if compacted else rows

    def prune(self, keep: int = 256) -> None:
        """Delete directories written by this instance that were superseded more than ``keep`` versions ago."""
        for table, own_writes in list(self._own_writes.items()):
            if len(own_writes) <= keep:
                continue
            writes = self._writes(table)
            old_writes = [
                write for write in writes if write.last <= writes[-1].last - keep
            ]
            for write in own_writes.intersection(old_writes).difference(
                _get_visible_writes(old_writes)
            ):
                self._folders.remove(self._marker(table, write.folder))
                self._folders.remove(self._data(table, write.folder))
                own_writes.discard(write)

    def superseded(self, table: Table) -> list[str]:
        """List the data directories that new readers do not need. Those from earlier runs must be deleted manually."""
        writes = self._writes(table)
        return [
            self._data(table, write.folder)
            for write in sorted(set(writes).difference(_get_visible_writes(writes)))
        ]

    def _layers(self, table: Table, row_filter: RowFilter) -> list[DataFrame]:
        """Return the table's snapshot, if any, and the merged deltas to apply to it, oldest first."""
        writes = _get_visible_writes(self._writes(table))
        parquet_path = f"{self.root}/{table.name}.parquet"
        if writes and writes[0].first == 0:
            layers = [self._scan(table, [writes.pop(0)], row_filter)]
        elif self._base:
            layers = self._base._layers(table, row_filter)
        elif self._folders.exists(parquet_path):
            layers = [
                row_filter(
                    self.spark.read.schema(table.schema).parquet(
                        literal_glob(parquet_path)
                    )
                )
            ]
        else:
            layers = []
        return (
            [*layers, self._net_changes(table, writes, row_filter)]
            if writes
            else layers
        )

    def _net_changes(
        self, table: Table, deltas: list[_Write], row_filter: RowFilter
    ) -> DataFrame:
        """Return all appended rows or, for a keyed table, the rows from each key's latest upsert."""
        if not table.key or len(deltas) == 1:
            return self._scan(table, deltas, row_filter)
        version_rank = F.expr(
            f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _write DESC)"
        )
        upserts = self._scan(table, deltas, row_filter, "_write int")
        return (
            upserts.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_write", "_age")
        )

    def _replace(
        self, table: Table, rows: DataFrame, label: str | None, token: str | None = None
    ) -> None:
        rows, num_buckets = _cast_to_schema(table, rows), (
            choose_bucket_count(rows) if table.bucketed else 1
        )
        if table.order and num_buckets == 1:
            # Add the source partition id as the last range key so that even identical rows can span partitions.
            rows = rows.withColumn("_source", F.spark_partition_id())
            rows = rows.repartitionByRange(*_order(table), "_source").drop("_source")
        self._publish(
            table,
            rows,
            num_buckets,
            _Write.new(self.version(table) + 1, 0, label, token),
        )

    def _change(self, table: Table, rows: DataFrame, label: str | None) -> None:
        if self.has(table, label):
            return
        visible_writes = _get_visible_writes(self._writes(table))
        version, compaction_span = (
            visible_writes[-1].last + 1 if visible_writes else 1
        ), 1
        while version % (compaction_span * _COMPACTION_THRESHOLD) == 0:
            compaction_span *= _COMPACTION_THRESHOLD
        rows = _cast_to_schema(table, rows)
        first_version = version
        num_buckets = 1
        if writes_to_compact := [
            write for write in visible_writes if write.first > version - compaction_span
        ]:
            existing_rows = self._net_changes(table, writes_to_compact, _all_rows)
            rows = _merge_rows(table, existing_rows, rows)
            first_version = writes_to_compact[0].first
            num_buckets = choose_bucket_count(existing_rows) if table.bucketed else 1
        rows = rows.withColumn("_write", F.lit(version)) if table.key else rows
        self._publish(
            table, rows, num_buckets, _Write.new(version, first_version, label)
        )

    def _publish(
        self, table: Table, rows: DataFrame, num_buckets: int, write: _Write
    ) -> None:
        data_path = self._data(table, write.folder)
        if table.bucketed:
            write_buckets(
                rows, data_path, table.order, num_buckets, format=table.format
            )
        else:
            (
                rows.sortWithinPartitions(*_order(table)) if table.order else rows
            ).write.save(data_path, table.format)
        self._folders.touch(self._marker(table, write.folder))
        self._own_writes.setdefault(table, set()).add(write)

    def _writes(self, table: Table) -> list[_Write]:
        def is_committed(folder: str) -> bool:
            token = folder.rpartition("-")[2]
            return not token.startswith(_JOINT) or self._folders.exists(
                self._joint_marker(token)
            )

        return sorted(
            map(
                _Write.named,
                filter(is_committed, self._folders.names_in(self._marker(table, ""))),
            )
        )

    def _scan(
        self,
        table: Table,
        writes: list[_Write],
        row_filter: RowFilter = _all_rows,
        *extra_fields: str,
    ) -> DataFrame:
        paths = [self._data(table, write.folder) for write in writes]
        if (
            table.bucketed
            and isinstance(row_filter, KeyLookup)
            and row_filter.column == table.order[0]
        ):
            paths = [
                path
                for folder in paths
                for path in row_filter.among(parts_of(self.spark, folder))
            ]
        return row_filter(
            read_parts(
                self.spark,
                paths,
                ", ".join([table.schema, *extra_fields]),
                format=table.format,
            )
        )

    def _joint_marker(self, token: str) -> str:
        return f"{self.root}/_published/{token}"

    def _data(self, table: Table, folder: str) -> str:
        return f"{self.root}/{table.name}/{folder}"

    def _marker(self, table: Table, folder: str) -> str:
        return f"{self.root}/{table.name}/_published/{folder}"


def _get_visible_writes(writes: list[_Write]) -> list[_Write]:
    """Return the writes not superseded by a later overwrite or compaction, oldest first."""
    visible_writes: list[_Write] = []
    for write in reversed(writes):
        if not visible_writes or write.last < visible_writes[0].first:
            visible_writes.insert(0, write)
    return visible_writes


def _merge_rows(table: Table, older: DataFrame, newer: DataFrame) -> DataFrame:
    return newer.unionByName(
        older.join(newer, list(table.key), "left_anti") if table.key else older
    )


def _cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in table.fields
        )
    )


def _order(table: Table) -> list[Column]:
    return [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in table.order
    ]


def _hash_label(label: str) -> str:
    return hashlib.sha256(label.encode()).hexdigest()[:24]
