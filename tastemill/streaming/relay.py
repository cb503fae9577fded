"""Stream ratings from the application log to the rating topic, and from the topic into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import TRIGGER_INTERVAL
from tastemill.sources import tables
from tastemill.sources.formats import (
    RATING_COLUMNS,
    accepted,
    log_payload,
    parse_messages,
    filter_malformed,
)
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import new_run_path
from tastemill.sources.store import Store
from tastemill.sources.topics import FileTopic, Topic, read_recorded_stream
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch, start

_RELAYED_MESSAGE_SCHEMA = "message_id bigint, message_key string, body string"


def relayed_messages(log: DataFrame) -> DataFrame:
    """Extract non-empty log payloads without validation, keyed by their first field to preserve per-user order."""
    messages = log.select(
        F.col("record_id").alias("message_id"),
        "arrived_at",
        log_payload("body").alias("body"),
    )
    return messages.filter("body <> ''").withColumn(
        "message_key", F.substring_index("body", "|", 1)
    )


def start_relay(
    log: DataFrame,
    destination: Topic,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Publish the rating payloads of a log stream as rating messages."""
    return start(destination.publisher(relayed_messages(log)), store, "relay", interval)


def start_rating_store(
    messages: DataFrame, store: Store, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Append deduplicated ratings to ``streamed_ratings`` and malformed messages to ``rejected_messages``."""

    def write_batch(parsed: DataFrame, idempotency_key: str) -> None:
        store.append(
            tables.REJECTED_MESSAGES, filter_malformed(parsed), idempotency_key
        )
        land_ratings(store, tables.STREAMED_RATINGS, accepted(parsed), idempotency_key)

    return for_each_batch(
        parse_messages(messages), store, "rating_store", write_batch, interval
    )


def land_ratings(
    store: Store, table: tables.Table, ratings: DataFrame, idempotency_key: str
) -> None:
    """Append the distinct ratings that are not already in ``table``.

    Deduplicating against the table itself catches duplicates however late they arrive. A redelivered rating has
    the same ``ts``, so only the files that cover the batch's timestamps are scanned.
    """
    ratings = ratings.select(*RATING_COLUMNS)
    existing = store.read(table, KeyLookup(ratings.select("ts").distinct()))
    store.append(
        table,
        ratings.distinct().join(existing, list(RATING_COLUMNS), "left_anti"),
        idempotency_key,
    )


def stream_log_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the recorded log and return the messages published to the destination topic."""
    topic = FileTopic(new_run_path(spark))
    log = read_recorded_stream(spark, data_dir, tables.APP_LOG)
    start_relay(
        log, topic, Store.over(spark, data_dir), AVAILABLE_NOW
    ).awaitTermination()
    return (
        spark.read.schema(_RELAYED_MESSAGE_SCHEMA)
        .parquet(topic.path)
        .toDF("record_id", "message_key", "payload")
    )


def stream_rating_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded rating messages and return the ``streamed_ratings`` table."""
    store = Store.over(spark, data_dir)
    start_rating_store(
        read_recorded_stream(spark, data_dir, tables.RATING_MESSAGES),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return store.read(tables.STREAMED_RATINGS)
