"""Streaming popularity metrics: running product statistics, sliding-window rankings and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import LIST_SIZE, TRIGGER_INTERVAL
from tastemill.functions.dates import DAY, HOUR, is_valid_epoch, period_start
from tastemill.operators.als import rating_counts
from tastemill.operators.cleaning import complete_events, deduplicate_events
from tastemill.operators.ranking import popularity_order, top_k
from tastemill.operators.totals import rating_totals, sum_by_key, with_average
from tastemill.sources import tables
from tastemill.sources.formats import accepted, parse_messages
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.merges import add_to_stored_totals
from tastemill.sources.store import Store
from tastemill.sources.topics import read_recorded_stream
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch

_RANKING_WINDOW = DAY
_RANKING_SLIDE = 6 * HOUR
# With this many counters per kind, a count is underestimated by at most 1/2,001 of the total message count.
_NUM_COUNTERS = 2000
_HEAVY_HITTER_FRACTION = 0.005


def start_live_statistics(
    events: DataFrame, store: Store, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Maintain each product's rating count and mean score in ``live_statistics``, seeded from the stored ratings."""
    if not store.version(tables.LIVE_STATISTICS):
        initial_totals = rating_totals(store.read(tables.RATINGS)).withColumn(
            "added_count", F.lit(0)
        )
        store.replace(tables.LIVE_STATISTICS, with_average(initial_totals))

    def update_statistics(batch: DataFrame, label: str) -> None:
        batch_totals = rating_totals(batch).withColumn(
            "added_count", F.col("rating_count")
        )
        store.upsert(
            tables.LIVE_STATISTICS,
            with_average(
                add_to_stored_totals(store, tables.LIVE_STATISTICS, batch_totals)
            ),
            label,
        )

    ratings = deduplicate_events(events.filter("product_id IS NOT NULL")).select(
        "product_id", "score"
    )
    return for_each_batch(
        ratings, store, "live_statistics", update_statistics, interval
    )


def live_statistics(store: Store) -> DataFrame:
    """Return each product's current rating count and mean score; ``event_count`` counts only streamed ratings."""
    columns = ["product_id", "rating_count", "added_count AS event_count", "avg_score"]
    return store.read(tables.LIVE_STATISTICS).selectExpr(*columns)


def start_hot_products(
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    k: int = LIST_SIZE,
) -> StreamingQuery:
    """Maintain the ``k`` most rated products per 24-hour window, sliding every six hours, in ``hot_products``."""
    latest_start = period_start(F.col("ts"), _RANKING_SLIDE)
    window_starts = F.sequence(
        latest_start - _RANKING_WINDOW + _RANKING_SLIDE,
        latest_start,
        F.lit(_RANKING_SLIDE),
    )
    windowed = complete_events(events.filter(is_valid_epoch("ts"))).withColumn(
        "window_start", F.explode(window_starts)
    )
    counts = windowed.groupBy("window_start", "product_id").agg(
        F.count("*").alias("rating_count")
    )

    def update_rankings(updates: DataFrame, label: str) -> None:
        # Counts only increase, so a window's new top k can be computed from its previous top k and updated counts.
        previous = store.read(
            tables.HOT_PRODUCTS, KeyLookup(updates.select("window_start").distinct())
        ).drop("rank")
        merged = previous.unionByName(updates).groupBy("window_start", "product_id")
        merged = merged.agg(F.max("rating_count").alias("rating_count"))
        store.upsert(
            tables.HOT_PRODUCTS,
            top_k(merged, ["window_start"], popularity_order(), k),
            label,
        )

    return for_each_batch(
        counts, store, "hot_products", update_rankings, interval, mode="update"
    )


def start_heavy_hitters(
    messages: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    counters: int = _NUM_COUNTERS,
) -> StreamingQuery:
    """Maintain a bounded number of user and product counters in ``heavy_hitters``, regardless of id cardinality.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012): add the batch's counts, retain the largest
    counters, and decrement each by the largest evicted count. ``undercount`` is the sum of those decrements.
    """

    def update_summary(batch: DataFrame, label: str) -> None:
        summary = store.read(tables.HEAVY_HITTERS)
        merged_counts = sum_by_key(
            summary.select("kind", "id", "counter").union(rating_counts(batch)),
            "kind",
            "id",
        )
        top_counts = top_k(
            merged_counts, ["kind"], [F.desc("counter"), "id"], counters + 1
        )
        decrement = F.max(F.expr(f"if(rank > {counters}, counter, 0)")).over(
            Window.partitionBy("kind")
        )
        previous_totals = summary.select(
            "kind", "undercount", "message_count"
        ).distinct()
        retained = (
            top_counts.withColumn("cut", decrement)
            .filter(f"rank <= {counters}")
            .join(previous_totals, "kind", "left")
            .fillna(0)
        )
        update_exprs = [
            "counter - cut AS counter",
            "undercount + cut AS undercount",
            f"message_count + {batch.count()}L AS message_count",
        ]
        store.replace(
            tables.HEAVY_HITTERS,
            retained.selectExpr("kind", "id", *update_exprs),
            label,
        )

    ratings = accepted(parse_messages(messages)).select("user_id", "product_id")
    return for_each_batch(ratings, store, "heavy_hitters", update_summary, interval)


def heavy_hitters(
    store: Store, min_fraction: float = _HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return ids that may exceed ``min_fraction`` of all messages, with the midpoint of their count bounds."""
    candidates = store.read(tables.HEAVY_HITTERS).filter(
        F.expr("counter + undercount") > min_fraction * F.col("message_count")
    )
    return candidates.selectExpr(
        "kind", "id", "counter + undercount DIV 2 AS count_estimate", "message_count"
    )


def stream_rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded events and return the final product statistics."""
    store = Store.over(spark, data_dir)
    start_live_statistics(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return live_statistics(store)


def stream_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded events and return the top products for each window."""
    store = Store.over(spark, data_dir)
    start_hot_products(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return store.read(tables.HOT_PRODUCTS)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return the most frequent products and suspiciously active users."""
    store = Store.over(spark, data_dir)
    start_heavy_hitters(
        read_recorded_stream(spark, data_dir, tables.RATING_MESSAGES),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return heavy_hitters(store)
