"""Real-time recommender that replaces a user's list in ``stream_recs`` whenever they rate a product.

Only a user's latest list is visible, so each micro-batch scores its users once, based on their latest rating so far.
This also makes the results independent of batch boundaries, late data and restarts. Histories, rated products and
neighbours are looked up by key, so the cost of a batch is roughly independent of the size of those tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import HISTORY_SIZE, TRIGGER_INTERVAL
from tastemill.operators.cleaning import is_complete, rated_pairs
from tastemill.operators.ranking import flatten, get_latest_by_key, collect_ordered_list
from tastemill.operators.realtime import (
    SimilaritySource,
    StoredSimilarities,
    VectorSimilarities,
    rank_candidates,
)
from tastemill.sources import tables
from tastemill.sources.formats import (
    accepted,
    parse_messages,
    parse_recent_entries,
    recent_list_key,
)
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import materialize, new_run_path
from tastemill.sources.store import Store
from tastemill.sources.topics import (
    FileTopic,
    Topic,
    parse_rating_events,
    read_recorded_stream,
)
from tastemill.streaming.relay import start_relay
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch
from tastemill.streaming.user_state import seed_rated_products, update_user_state

# Callback that receives each batch's new ``(user_id, recs)`` rows. A replayed batch delivers the same rows again.
Publisher = Callable[[DataFrame], None]


def start_recommender(
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    similarities: SimilaritySource | Callable[[], SimilaritySource] | None = None,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Update users' recommendations, recent ratings and rated products from a stream of events.

    By default, the store's neighbour lists are read once at startup. A callable ``similarities`` is invoked per batch.
    """
    similarities = similarities or StoredSimilarities(
        store.read(tables.NEIGHBOUR_LISTS)
    )
    seed_rated_products(store)

    def update_recs(batch: DataFrame, label: str) -> None:
        recent_ratings, rated_products = update_user_state(store, batch, label)
        batch_similarities = similarities() if callable(similarities) else similarities
        _replace_lists(
            store,
            user_lists(
                recent_ratings.filter("recency = 1"),
                recent_ratings,
                rated_products,
                batch_similarities,
            ),
            label,
            publish,
        )

    return for_each_batch(
        events.filter(is_complete()), store, "recommender", update_recs, interval
    )


def start_stored_history_recommender(
    messages: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Update recommendations from rating messages, using externally maintained ``recent_lists`` and ``ratings``.

    Messages only supply the seed product; each user's latest message by arrival time is used.
    """
    similarities = StoredSimilarities(store.read(tables.NEIGHBOUR_LISTS))

    def update_recs(batch: DataFrame, label: str) -> None:
        user_lookup = KeyLookup(batch.select("user_id").distinct())
        stored_messages = store.read(tables.LAST_MESSAGES, user_lookup)
        latest_messages = materialize(
            get_latest_by_key(
                stored_messages.union(batch.select(stored_messages.columns)),
                ["user_id"],
                ["arrived_at", "message_id"],
            )
        )
        store.upsert(tables.LAST_MESSAGES, latest_messages, label)

        list_keys = latest_messages.select(
            recent_list_key(F.col("user_id")).alias("list_key")
        )
        recent_lists = store.read(tables.RECENT_LISTS, KeyLookup(list_keys))
        recent_ratings = materialize(
            parse_recent_entries(
                recent_lists.withColumn("entries", F.slice("entries", 1, HISTORY_SIZE))
            )
        )
        rated_products = rated_pairs(store.read(tables.RATINGS, user_lookup)).distinct()
        _replace_lists(
            store,
            user_lists(latest_messages, recent_ratings, rated_products, similarities),
            label,
            publish,
        )

    return for_each_batch(
        accepted(parse_messages(messages)),
        store,
        "stored_history_recommender",
        update_recs,
        interval,
    )


def start_live_path(
    log: DataFrame, via: Topic, store: Store, interval: str | None = TRIGGER_INTERVAL
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the log relay to the rating topic ``via`` and the recommender consuming it. Each resumes independently."""
    relay = start_relay(log, via, store, interval)
    if interval is AVAILABLE_NOW:
        relay.awaitTermination()
    events = parse_rating_events(via.subscribe(store.spark, tables.RATING_MESSAGES))
    return relay, start_recommender(events, store, interval)


def user_lists(
    latest_ratings: DataFrame,
    recent_ratings: DataFrame,
    rated_products: DataFrame,
    similarities: SimilaritySource,
) -> DataFrame:
    """Return ``(user_id, recs)`` for each row of ``latest_ratings``. Empty lists are kept to overwrite stale ones."""
    triggers = latest_ratings.selectExpr("user_id AS moment", "user_id", "product_id")
    history_agg = F.expr("collect_list(struct(product_id, score)) AS history")
    histories = recent_ratings.groupBy(F.col("user_id").alias("moment")).agg(
        history_agg
    )
    exclusions = rated_products.selectExpr(
        "user_id", "product_id", "bigint(NULL) AS since"
    )
    candidates = materialize(
        similarities.near(triggers.select("product_id")).candidates(
            triggers, exclusions
        )
    )
    candidate_similarities = similarities.near(
        candidates.selectExpr("candidate_id AS product_id"),
        recent_ratings.select("product_id"),
    )
    ranked = rank_candidates(
        candidates, histories, candidate_similarities
    ).withColumnRenamed("priority", "score")
    recs = ranked.groupBy("moment").agg(
        collect_ordered_list("rank", "product_id", "score").alias("recs")
    )
    return triggers.join(recs, "moment", "left").selectExpr(
        "user_id", "coalesce(recs, array()) AS recs"
    )


def _replace_lists(
    store: Store, recs: DataFrame, label: str, publish: Publisher | None
) -> None:
    recs = materialize(recs) if publish else recs
    store.upsert(tables.STREAM_RECS, recs, label)
    if publish:
        publish(recs)


def current_recommendations(store: Store) -> DataFrame:
    """Flatten ``stream_recs`` to ``(user_id, rank, product_id, priority)``. An empty list yields one row of rank 0."""
    return flatten(store.read(tables.STREAM_RECS), keep_empty=True).withColumnRenamed(
        "score", "priority"
    )


def stream_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded events and return each user's final recommendations."""
    store = Store.over(spark, data_dir)
    start_recommender(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return current_recommendations(store)


def stream_recommender_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``stream_recommender``, but compute similarities directly from the exported model's product factors."""
    store = Store.over(spark, data_dir)
    similarities = VectorSimilarities(store.read(tables.PRODUCT_FACTORS))
    start_recommender(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
        similarities,
    ).awaitTermination()
    return current_recommendations(store)


def stream_recommender_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return recommendations scored against the stored recent-rating lists."""
    store = Store.over(spark, data_dir)
    messages = read_recorded_stream(spark, data_dir, tables.RATING_MESSAGES)
    start_stored_history_recommender(messages, store, AVAILABLE_NOW).awaitTermination()
    return current_recommendations(store)


def stream_log_to_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded application log through the relay and recommender and return the final recommendations."""
    store = Store.over(spark, data_dir)
    log = read_recorded_stream(spark, data_dir, tables.APP_LOG)
    for query in start_live_path(
        log, FileTopic(new_run_path(spark)), store, AVAILABLE_NOW
    ):
        query.awaitTermination()
    return current_recommendations(store)
