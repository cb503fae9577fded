"""Real-time serving: each rating message upserts its user's recommendations into the storefront's external store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import TRIGGER_INTERVAL
from tastemill.functions.numbers import finite_or_null
from tastemill.operators.ranking import flatten
from tastemill.plans.serving import get_latest_lists
from tastemill.sources import tables
from tastemill.sources.external import ExternalStore, Options, external_store
from tastemill.sources.scratch import new_run_path
from tastemill.sources.store import Store
from tastemill.sources.topics import read_recorded_stream
from tastemill.streaming.recommender import start_stored_history_recommender
from tastemill.streaming.runner import AVAILABLE_NOW

USER_LISTS = tables.Table(
    "user_lists", f"{tables.STREAM_RECS.schema}, origin string", key=("user_id",)
)


def start_list_publisher(
    messages: DataFrame,
    store: Store,
    source_format: str,
    options: Options = (),
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Run the stored-history recommender and upsert each user's current list into the external table ``user_lists``.

    On startup, the table is overwritten with each user's live list, falling back to their latest served list. This
    recovers from interrupted writes without ever restoring a stale list.
    """
    external = external_store(store.spark, source_format, options)
    live_lists = store.read(tables.STREAM_RECS)
    fallback_lists = get_latest_lists(store.read(tables.SERVED_LISTS)).join(
        live_lists, "user_id", "left_anti"
    )
    external.replace(
        USER_LISTS,
        _with_origin("kept", fallback_lists).union(_with_origin("live", live_lists)),
    )
    return start_stored_history_recommender(
        messages,
        store,
        interval,
        publish=lambda lists: external.upsert(USER_LISTS, _with_origin("live", lists)),
    )


def published_entries(external: ExternalStore) -> DataFrame:
    """Flatten ``user_lists`` to ``(user_id, rank, product_id, score, origin)``. An empty list yields one rank-0 row."""
    entries = flatten(external.read(USER_LISTS), keep_empty=True)
    return entries.select(
        "user_id",
        "rank",
        "product_id",
        finite_or_null("score").alias("score"),
        "origin",
    )


def _with_origin(origin: str, lists: DataFrame) -> DataFrame:
    return lists.select("user_id", "recs", F.lit(origin).alias("origin"))


def stream_publish_lists(
    spark: SparkSession, data_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Rewrite the history tables for lookup by user, replay the recorded messages and return the published lists."""
    store = Store.over(spark, data_dir)
    options = {"path": new_run_path(spark)}
    for table in (tables.RECENT_LISTS, tables.RATINGS):
        store.replace(table, store.read(table))
    messages = read_recorded_stream(spark, data_dir, tables.RATING_MESSAGES)
    start_list_publisher(
        messages, store, source_format, options, AVAILABLE_NOW
    ).awaitTermination()
    return published_entries(external_store(spark, source_format, options))
