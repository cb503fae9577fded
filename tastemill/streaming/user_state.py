"""Maintain each user's recent ratings and rated products in two queryable state tables.

Rated products are stored as one row per user-product pair rather than one set per user, so row and task sizes stay
bounded for highly active users. Both updates are set unions, so they are order-independent and idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import TRIGGER_INTERVAL
from tastemill.operators.cleaning import is_complete, rated_pairs
from tastemill.operators.history import get_recent_events
from tastemill.sources import tables
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store
from tastemill.sources.topics import read_recorded_stream
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch


def seed_rated_products(store: Store) -> None:
    """Initialize ``rated_products`` from the stored ratings, or backfill it if they changed since the last startup."""
    idempotency_key = f"ratings:{store.version(tables.RATINGS)}"
    pairs = rated_pairs(store.read(tables.RATINGS)).distinct()
    if store.version(tables.RATED_PRODUCTS):
        missing_pairs = pairs.join(
            store.read(tables.RATED_PRODUCTS), pairs.columns, "left_anti"
        )
        store.append(tables.RATED_PRODUCTS, missing_pairs, idempotency_key)
    else:
        store.replace(tables.RATED_PRODUCTS, pairs, idempotency_key)


def update_user_state(
    store: Store, events: DataFrame, idempotency_key: str
) -> tuple[DataFrame, DataFrame]:
    """Merge complete events into the state tables and return the affected users' recent ratings and rated products."""
    user_lookup = KeyLookup(events.select("user_id").distinct())
    history = store.read(tables.RECENT_RATINGS, user_lookup).drop("recency")
    recent = materialize(
        get_recent_events(history.union(events.select(history.columns)).distinct())
    )
    store.upsert(tables.RECENT_RATINGS, recent, idempotency_key)
    rated = materialize(store.read(tables.RATED_PRODUCTS, user_lookup))
    batch_pairs = rated_pairs(events).distinct()
    store.append(
        tables.RATED_PRODUCTS,
        batch_pairs.join(rated, rated.columns, "left_anti"),
        idempotency_key,
    )
    return recent, rated.union(batch_pairs)


def start_user_state(
    events: DataFrame, store: Store, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Update the state tables without generating recommendations. The recommender also updates them; don't run both."""
    seed_rated_products(store)

    def process_batch(batch: DataFrame, idempotency_key: str) -> None:
        update_user_state(store, batch, idempotency_key)

    return for_each_batch(
        events.filter(is_complete()), store, "user_state", process_batch, interval
    )


def current_user_state(store: Store) -> DataFrame:
    """Return the recent ratings joined with each user's count of rated products."""
    rated_counts = (
        store.read(tables.RATED_PRODUCTS)
        .groupBy("user_id")
        .agg(F.count("*").alias("rated_count"))
    )
    recent = store.read(tables.RECENT_RATINGS).select(
        "user_id", "recency", "event_id", "product_id", "score"
    )
    return recent.join(rated_counts, "user_id")


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded events and return the resulting state for every user."""
    store = Store.over(spark, data_dir)
    start_user_state(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return current_user_state(store)
