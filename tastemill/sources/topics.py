"""Streaming sources and sinks backed by Parquet directories or Kafka topics."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastemill.sources.folders import HadoopFileSystem, literal_glob
from tastemill.sources.formats import accepted, parse_messages
from tastemill.sources.tables import Table

_ID_HEADER = "message_id"
_PARTITION_BITS = 16


class Topic(Protocol):
    """A stream of text records, each with an id and an arrival time."""

    def subscribe(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the table's columns."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``(message_id, arrived_at, message_key, body)`` rows."""


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by a Parquet directory or a single recorded file. Publishing is exactly-once."""

    path: str
    files_per_batch: int = 1000

    def subscribe(self, spark: SparkSession, table: Table) -> DataFrame:
        path = literal_glob(str(self.path))
        if HadoopFileSystem(spark, str(self.path)).is_file(str(self.path)):
            # The file source requires a directory or a glob, so pass a single file as a glob with one match.
            parent_dir, separator, filename = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        return (
            spark.readStream.schema(table.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", str(self.path))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of UTF-8 messages. Requires Spark's Kafka connector; a new subscriber starts at the latest offset.

    Publishing is at-least-once. Message ids are sent in a header so that subscribers can detect duplicates.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, table: Table) -> DataFrame:
        options = {"subscribe": self.name, "includeHeaders": True, **self._connection()}
        reader = spark.readStream.format("kafka").options(**options)
        return from_kafka_records(reader.load()).toDF(*table.columns)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(topic=self.name, **self._connection())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``(message_id, arrived_at, body)`` rows.

    The id is derived from the id header, falling back to the offset and partition. Header-based ids are odd and
    fallback ids are even, so the two never collide in a topic that contains both.
    """
    header_id = f"try_cast(string(get(filter(headers, header -> header.key = '{_ID_HEADER}'), 0).value) AS bigint)"
    return records.selectExpr(
        f"coalesce(2 * {header_id} + 1, 2 * (shiftleft(`offset`, {_PARTITION_BITS}) + `partition`)) AS message_id",
        "`timestamp` AS arrived_at",
        "make_valid_utf8(string(value)) AS body",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert keyed messages to the schema expected by Spark's Kafka sink."""
    header = f"named_struct('key', '{_ID_HEADER}', 'value', binary(string(message_id)))"
    return messages.selectExpr(
        "message_key AS key", "body AS value", f"array({header}) AS headers"
    )


def parse_rating_events(messages: DataFrame) -> DataFrame:
    """Parse valid rating messages into rating events, using the message id as the event id."""
    return accepted(parse_messages(messages)).withColumnRenamed(
        "message_id", "event_id"
    )


def read_recorded_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a recorded table from ``data_dir`` as a streaming DataFrame."""
    return FileTopic(f"{data_dir}/{table.name}.parquet").subscribe(spark, table)
