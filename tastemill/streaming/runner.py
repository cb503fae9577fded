"""Start checkpointed streams that resume after a restart without losing or duplicating input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastemill.sources.scratch import materialize, scratch_scope
from tastemill.sources.store import Store

# Pass as the trigger interval to process all available input and then stop.
AVAILABLE_NOW = None

BatchHandler = Callable[[DataFrame, str], None]


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the store under ``name``."""
    writer = (
        writer.trigger(availableNow=True)
        if interval is AVAILABLE_NOW
        else writer.trigger(processingTime=interval)
    )
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}").start()


def for_each_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch, idempotency_key)`` per micro-batch. The handler must pass the key to every store write.

    A batch replayed after a restart has the same key, so writes that were already committed are skipped.
    Each batch is materialized once and read through the store's session, because Spark disables adaptive query
    execution, including skew join optimization, in the session of a stateful stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(store.spark):
            handler(materialize(batch), f"{name}:{query_id}:{batch_id}")
        store.prune()

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        store,
        name,
        interval,
    )
