"""Table import and export through external Spark data sources such as MongoDB, JDBC, ORC or JSON."""

import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.folders import HadoopFileSystem
from tastemill.sources.lookups import (
    KeyLookup,
    choose_bucket_count,
    parse_bucket_count,
    parts_of,
    read_parts,
    write_buckets,
)
from tastemill.sources.tables import Table

# The table name option for connectors that do not use "table".
_TABLE_OPTIONS = {"jdbc": "dbtable", "mongodb": "collection"}

Options = Mapping[str, str] | Sequence[tuple[str, str]]


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source with its options. ``names`` maps the store's top-level column names to the source's."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source and rename its columns to match the store."""
        df = spark.read.format(self.format).options(**self.options).load()
        return df.withColumnsRenamed(
            {source_name: store_name for store_name, source_name in self.names.items()}
        )

    def add(self, df: DataFrame) -> None:
        """Append rows to the source without truncating it.

        Connectors that match on a key turn this into an upsert, as MongoDB's does with ``idFieldList``.
        """
        df.withColumnsRenamed(dict(self.names)).write.save(
            format=self.format, mode="append", **self.options
        )


class ExternalStore(Protocol):
    """Named serving tables read by the shop. Each table supports one writer at a time."""

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of the table."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty."""

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Replace the rows for each key in ``df``. Requires a single-column key and may evaluate ``df`` repeatedly."""


def external_store(
    spark: SparkSession, source_format: str, options: Options = ()
) -> ExternalStore:
    """Return a file-backed store if the ``path`` option is set, otherwise one backed by a database connector."""
    options = dict(options)
    if paths := [options.pop(name) for name in list(options) if name.lower() == "path"]:
        return FileTables(spark, paths[0], source_format, options)
    return ConnectorTables(spark, source_format, options)


@dataclass(frozen=True)
class ConnectorTables:
    """Database-backed tables. Upserts require a connector that matches on a key, such as MongoDB's."""

    spark: SparkSession
    format: str
    options: Mapping[str, str]

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.load(**self._address(table)).select(table.columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        df.write.save(mode="overwrite", **self._address(table))

    def upsert(self, table: Table, df: DataFrame) -> None:
        df.write.save(
            mode="append", idFieldList=",".join(table.key), **self._address(table)
        )

    def _address(self, table: Table) -> dict[str, str]:
        return {
            "format": self.format,
            _TABLE_OPTIONS.get(self.format, "table"): table.name,
            **self.options,
        }


class FileTables:
    """File-backed tables. The latest manifest in ``<root>/<table>/_manifests`` lists one data directory per line.

    Those directories contain each row exactly once, so any reader of the format can load them directly. Commits are
    atomic: new directories are written before the new manifest, so readers never see a partial write and an
    interrupted commit leaves the previous version intact. An upsert rewrites only the buckets containing its keys.
    Directories written by this instance are deleted ``keep`` commits after being superseded; those from earlier
    runs must be cleaned up manually.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str,
        options: Mapping[str, str],
        keep: int = 256,
    ):
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._keep = keep
        self._options, self._folders = {
            "format": file_format,
            **options,
        }, HadoopFileSystem(spark, self._root)
        self._own: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def parts(self, table: Table) -> list[str]:
        """Return the data directories of the table's current version."""
        if not (version := self._version(table)):
            return []
        lines = self._folders.read_text(self._manifest(table, version)).split()
        return [f"{self._home(table)}/{line}" for line in lines]

    def read(self, table: Table) -> DataFrame:
        return read_parts(self._spark, self.parts(table), table.schema, **self._options)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._change(
            table,
            df,
            choose_bucket_count(df) if table.key else 1,
            dropped=self.parts(table),
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        (key,), parts = table.key, self.parts(table)
        affected_parts = KeyLookup(df.select(key)).among(parts)
        unchanged = read_parts(
            self._spark, affected_parts, table.schema, **self._options
        ).join(df, key, "left_anti")
        self._change(
            table,
            unchanged.unionByName(df),
            parse_bucket_count(parts),
            dropped=affected_parts,
        )

    def _change(
        self, table: Table, df: DataFrame, num_buckets: int, dropped: list[str]
    ) -> None:
        version = self._version(table) + 1
        version_dir = f"{self._home(table)}/{version:09d}-{uuid.uuid4().hex[:12]}"
        if table.key:
            write_buckets(
                df.select(table.columns),
                version_dir,
                table.key,
                num_buckets,
                **self._options,
            )
        else:
            df.select(table.columns).write.save(version_dir, **self._options)
        new_parts = parts_of(self._spark, version_dir)
        manifest = self._manifest(table, version)
        parts = sorted(set(self.parts(table)).difference(dropped).union(new_parts))
        self._folders.write_text(
            manifest,
            "".join(f"{part.removeprefix(self._home(table))[1:]}\n" for part in parts),
        )

        self._own.update(new_parts, [manifest])
        self._superseded.append(
            self._own.intersection([*dropped, self._manifest(table, version - 1)])
        )
        if len(self._superseded) > self._keep:
            for path in self._superseded.popleft():
                self._folders.remove(path)
                self._own.discard(path)

    def _version(self, table: Table) -> int:
        names = self._folders.names_in(f"{self._home(table)}/_manifests")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _manifest(self, table: Table, version: int) -> str:
        return f"{self._home(table)}/_manifests/{version:09d}"

    def _home(self, table: Table) -> str:
        return f"{self._root}/{table.name}"
